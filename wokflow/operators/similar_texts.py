"""Approximate nearest-neighbour search by TF-IDF cosine similarity, without a self-join on terms.

Each pass sorts documents by a weighted MinHash of their terms, which places those that share high-weight
terms together, and compares them within fixed-size blocks (an LSH forest; Bawa, Condie and Ganesan,
2005). The per-document cost of a pass is independent of term or text frequency. If the quality target
is not met, documents are then compared with those containing their top terms, in tiles of bounded size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    log,
    md5,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from wokflow.operators.joins import lookup_join
from wokflow.operators.ranking import add_row_index, sample_n_rows, top_k
from wokflow.operators.tfidf import comparable_vectors
from wokflow.operators.tiles import (
    TileScores,
    group_by_tile,
    flatten_lists,
    keep_top_k_matches,
    match_in_cells,
    match_schema,
    match_tile,
)
from wokflow.session import materialize

BLOCK_ROWS = 2_048

# Number of documents searched exactly, as a baseline for deciding when the quality target is met.
CALIBRATION_SAMPLE_SIZE = 300

_PASSES_PER_CHECK = 4
_SIGNATURE_TERMS = 3
_CELLS_PER_BLOCK = 8
_POSTINGS_PER_BATCH = 1 << 16


def _shared_term_products(queries: pa.Table, candidates: pa.Table) -> TileScores:
    """Score a tile using an inverted index. Documents with the same `owner` or no shared term never match."""
    candidate_rows, terms = flatten_lists(candidates["terms"])
    encoded = terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    order = np.argsort(term_ids, kind="stable")
    candidate_rows, weights = (
        candidate_rows[order],
        flatten_lists(candidates["weights"])[1].to_numpy()[order],
    )
    # An extra, empty posting list handles query terms that no candidate contains.
    sizes = np.bincount(term_ids, minlength=len(encoded.dictionary) + 1)
    starts = sizes.cumsum() - sizes

    query_rows, query_terms = flatten_lists(queries["terms"])
    query_terms = (
        pc.index_in(query_terms, encoded.dictionary)
        .fill_null(len(encoded.dictionary))
        .to_numpy()
    )
    query_weights = flatten_lists(queries["weights"])[1].to_numpy()
    query_owners = queries["owner"].to_numpy()
    owners = candidates["owner"].to_numpy()

    def score_queries(rows: slice) -> np.ndarray:
        scores = np.zeros((rows.stop - rows.start, len(owners)))
        entries = np.arange(*query_rows.searchsorted([rows.start, rows.stop]))
        # Multiply each query term by its whole posting list, in batches to bound memory use.
        batch_ids = sizes[query_terms[entries]].cumsum() // _POSTINGS_PER_BATCH
        for batch in np.split(entries, np.flatnonzero(np.diff(batch_ids)) + 1):
            counts = sizes[query_terms[batch]]
            postings = (starts[query_terms[batch]] - counts.cumsum() + counts).repeat(
                counts
            ) + np.arange(counts.sum())
            flat_idx = ((query_rows[batch] - rows.start) * len(owners)).repeat(
                counts
            ) + candidate_rows[postings]
            np.add.at(
                scores.ravel(),
                flat_idx,
                weights[postings] * query_weights[batch].repeat(counts),
            )
        np.putmask(
            scores, (scores == 0) | (query_owners[rows, None] == owners), -np.inf
        )
        return np.minimum(scores, 1, out=scores)

    return TileScores(score_queries)


def _match_sorted_blocks(
    vectors: DataFrame, passes: range, k: int, block_rows: int
) -> DataFrame:
    def hash_weighted_term(term: Column, weight: Column) -> Column:
        # Each term draws an exponential waiting time, seeded identically in all documents; higher weights shorten it.
        term_hash = xxhash64("pass", term)
        uniform = (shiftrightunsigned(term_hash, 12) + 0.5) / 2**52
        return struct(
            (-log(uniform) / (weight * weight)).alias("wait"), term_hash.alias("lot")
        )

    signature = F.slice(
        sort_array(zip_with("terms", "weights", hash_weighted_term)),
        1,
        _SIGNATURE_TERMS,
    )["lot"]
    hashed = vectors.withColumn("pass", explode(lit(list(passes)))).withColumn(
        "signature", signature
    )
    indexed = add_row_index(
        hashed, ["pass", "signature", xxhash64("pass", "id")], "place"
    )
    blocks = indexed.select(
        *vectors.columns,
        xxhash64("pass", floor(col("place") / block_rows)).alias("cell"),
    )
    return group_by_tile(blocks, "cell").applyInArrow(
        lambda block: match_tile(block, block, _shared_term_products, k),
        match_schema(blocks, blocks),
    )


def _match_brute_force(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int
) -> DataFrame:
    single_cell_inputs = [df.withColumn("cell", lit(0)) for df in (queries, vectors)]
    return match_in_cells(*single_cell_inputs, _shared_term_products, k, block_rows)


def _merge_matches(k: int, *matches: DataFrame) -> DataFrame:
    pairs = [df.select("id", "match", "score") for df in matches]
    return keep_top_k_matches(
        reduce(DataFrame.union, pairs)
        .groupBy("id", "match")
        .agg(F.max("score").alias("score")),
        k,
    )


def _match_by_terms(
    queries: DataFrame,
    search_terms: Column,
    vectors: DataFrame,
    n_cells: int,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Match queries to documents containing their `search_terms`. Rare terms share a cell; hot terms are tiled."""

    def assign_cells(df: DataFrame, terms: DataFrame) -> DataFrame:
        cells = terms.select(
            "id", pmod(xxhash64("term"), lit(n_cells)).alias("cell")
        ).distinct()
        return materialize(df.join(cells, "id"))

    query_terms = queries.select("id", explode(search_terms).alias("term"))
    postings = vectors.select("id", explode("terms").alias("term"))
    postings = lookup_join(
        postings, query_terms.select("term").distinct(), ["term"], "left_semi"
    )
    return match_in_cells(
        assign_cells(queries, query_terms),
        assign_cells(vectors, postings),
        _shared_term_products,
        k,
        block_rows,
    )


def _iter_expanding_matches(
    vectors: DataFrame, n_blocks: int, k: int, block_rows: int
) -> Iterator[DataFrame]:
    """Yield matches from the LSH passes, then from each document's terms in descending weight order."""
    for first_pass in range(
        0, _PASSES_PER_CHECK * n_blocks.bit_length(), _PASSES_PER_CHECK
    ):
        yield _match_sorted_blocks(
            vectors, range(first_pass, first_pass + _PASSES_PER_CHECK), k, block_rows
        )
    terms_by_weight = sort_array(arrays_zip("weights", "terms"), asc=False)["terms"]
    for exponent in range(
        vectors.agg(F.max(array_size("terms"))).first()[0].bit_length()
    ):
        search_terms = F.slice(terms_by_weight, 2**exponent, 2**exponent)
        yield _match_by_terms(
            vectors, search_terms, vectors, _CELLS_PER_BLOCK * n_blocks, k, block_rows
        )


def _search_to_quality(
    vectors: DataFrame, k: int, quality: float, block_rows: int
) -> DataFrame:
    """Expand the search until a sample's total score reaches `quality` times that of an exact search.

    Documents left with fewer than `k` matches are then searched on all their terms.
    """
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))
    sample = materialize(
        sample_n_rows(vectors, "id", CALIBRATION_SAMPLE_SIZE).drop("draw")
    )
    baseline = (
        keep_top_k_matches(_match_brute_force(sample, vectors, k, block_rows), k)
        .groupBy("id")
        .agg(F.sum("score").alias("best"))
    )
    baseline, merged = materialize(baseline), []
    for matches in _iter_expanding_matches(vectors, n_blocks, k, block_rows):
        merged = [materialize(_merge_matches(k, *merged, matches))]
        sample_scores = (
            baseline.join(merged[0], "id", "left")
            .groupBy("id", "best")
            .agg(F.sum("score").alias("reached"))
        )
        margin = coalesce("reached", lit(0.0)) - quality * col("best")
        if (sample_scores.agg(F.sum(margin)).first()[0] or 0.0) >= 0:
            break
    incomplete = materialize(
        vectors.join(merged[0].filter(col("rank") == k), "id", "left_anti")
    )
    return _merge_matches(
        k,
        *merged,
        _match_by_terms(incomplete, col("terms"), vectors, n_blocks, k, block_rows),
    )


def _candidates_by_text(matches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Collect each `text`'s representatives and their matches into a short `options` list, highest score first."""
    match_lookup = representatives.select("id", "owner", "text").toDF(
        "match", "owner", "other_text"
    )
    neighbours = lookup_join(
        matches.join(representatives.select("id", "text"), "id"),
        match_lookup,
        ["match"],
    )
    neighbours = neighbours.filter(col("other_text") != col("text")).select(
        "text", "match", "owner", "score"
    )
    self_score = least(
        aggregate("weights", lit(0.0), lambda acc, weight: acc + weight * weight),
        lit(1.0),
    )
    grouped = neighbours.union(
        representatives.select("text", "id", "owner", self_score)
    ).groupBy("text")
    candidate = struct((-col("score")).alias("behind"), "match", "owner", "score")
    return grouped.agg(sort_array(collect_set(candidate)).alias("options"))


def find_similar_documents(
    documents: DataFrame,
    k: int = 5,
    quality: float = 0.95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find up to `k` similar documents from other owners for each materialized `(id, owner, terms)` document.

    Returns `(id, rank, match, score)` with exact cosine similarities, which sum to about `quality` of the
    optimum or more. For duplicate texts, only 2k representatives are searched, at most `k` per owner, so enough
    remain whichever owner is excluded. Every duplicate then selects from those representatives and their matches.
    """
    fingerprint = struct(md5(to_json("terms")), xxhash64("weights"))
    vectors = materialize(
        comparable_vectors(documents, ["id"]).withColumn("text", fingerprint)
    )
    vectors = vectors.filter(array_size("terms") > 0)
    per_owner = top_k(vectors, ["text", "owner"], ["id"], k).drop("rank")
    representatives = materialize(
        top_k(per_owner, ["text"], ["id"], 2 * k).drop("rank")
    )
    candidates = _candidates_by_text(
        _search_to_quality(representatives.drop("text"), k, quality, block_rows),
        representatives,
    )

    top_matches = F.slice(
        F.filter("options", lambda candidate: candidate["owner"] != col("owner")), 1, k
    )
    ranked = lookup_join(vectors, candidates, ["text"]).select(
        "id", posexplode(top_matches).alias("index", "option")
    )
    return ranked.select(
        "id", (col("index") + 1).alias("rank"), "option.match", "option.score"
    )
