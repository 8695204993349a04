"""Top-k similarity search, partitioned into tiles of bounded size.

Queries are compared only with candidates in the same `cell`. To handle skew, Spark splits a cell's
queries and candidates into parts, and a task scores one pair of parts (a tile) with NumPy. Each tile
emits only the top `k` matches per query, so the full cross join is never materialized.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wokflow.operators.joins import broadcast_if_small, lookup_join
from wokflow.operators.ranking import top_k

TILE_ROWS = 16_384

# A tile's queries are scored in batches to limit the score matrix to this many entries.
_SCORES_PER_BATCH = 1 << 21
_SEARCHES_PER_BATCH = 1 << 13
_MIN_QUERIES_PER_TILE = 256


class TileScores(NamedTuple):
    """Functions that score a tile's queries against its candidates.

    `of_queries` scores a slice of the queries against all candidates, with -inf for pairs that must not
    match. Those scores may be off by up to `error`, provided `of_pairs` returns exact scores for selected pairs.
    A scorer that can prune pairs provides `search`, which takes a slice and k and returns what `top_k_pairs` would.
    """

    of_queries: Callable[[slice], np.ndarray]
    of_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    error: float = 0.0
    search: Callable[[slice, int], list[np.ndarray]] | None = None


Scorer = Callable[[pa.Table, pa.Table], TileScores]


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and elements."""
    combined = lists.combine_chunks()
    return pc.list_parent_indices(combined).to_numpy(), combined.flatten()


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def top_k_candidates(
    scores: np.ndarray, k: int, max_error: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices for a shortlist of finite scores guaranteed to include each row's top `k`."""
    # The k-th largest of the column group maxima is a cheap lower bound for the k-th largest score.
    n_rows, n_columns = scores.shape
    n_groups = min(n_columns, max(128, 8 * k))
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    lower_bound = np.sort(maxima, axis=1)[:, [max(0, n_groups - k)]] - 2 * max_error
    return np.divmod(
        np.flatnonzero(scores >= np.maximum(lower_bound, np.finfo(scores.dtype).min)),
        n_columns,
    )


def top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the top `k` scored pairs per row in rank order, breaking ties by lowest column index."""
    order = np.lexsort((columns, -scores, rows))
    top_indices = order[
        np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return [rows[top_indices], columns[top_indices], scores[top_indices]]


def _scan(scores: TileScores, queries: slice, k: int) -> list[np.ndarray]:
    approx_scores = scores.of_queries(queries)
    rows, columns = top_k_candidates(approx_scores, k, scores.error)
    exact_scores = (
        scores.of_pairs(rows + queries.start, columns)
        if scores.of_pairs
        else approx_scores[rows, columns]
    )
    return top_k_per_row(rows + queries.start, columns, exact_scores, k)


def top_k_pairs(
    queries: pa.Table, candidates: pa.Table, scorer: Scorer, k: int
) -> list[np.ndarray]:
    """Return the query row, candidate row and score of each query's top `k` pairs, in order; earlier rows win ties."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        scores = scorer(queries, candidates)
        step = (
            _SEARCHES_PER_BATCH
            if scores.search
            else max(1, _SCORES_PER_BATCH // len(candidates))
        )
        search = scores.search or partial(_scan, scores)
        results += [
            search(slice(start, min(start + step, len(queries))), k)
            for start in range(0, len(queries), step)
        ]
    return list(map(np.concatenate, zip(*results)))


def match_tile(
    queries: pa.Table, candidates: pa.Table, scorer: Scorer, k: int
) -> pa.Table:
    """Return the top `k` candidates per query within one tile, breaking ties by lowest id."""
    candidates = candidates.sort_by("id")
    rows, columns, scores = top_k_pairs(queries, candidates, scorer, k)
    matched = queries.select(["cell", "id"]).take(rows)
    return matched.append_column("match", candidates["id"].take(columns)).append_column(
        "score", pa.array(scores)
    )


def match_schema(queries: DataFrame, candidates: DataFrame) -> str:
    query_types = dict(queries.dtypes)
    candidate_types = dict(candidates.dtypes)
    return f"cell {query_types['cell']}, id {query_types['id']}, match {candidate_types['id']}, score double"


def group_by_tile(df: DataFrame, *tile_keys: str) -> GroupedData:
    """Group by tile over many partitions that AQE will not coalesce: tiles are cheap to shuffle but slow to score."""
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    return (
        df.toDF(*df.columns).repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
    )


def match_in_cells(
    queries: DataFrame, candidates: DataFrame, scorer: Scorer, k: int, tile_rows: int
) -> DataFrame:
    """Return `(cell, id, match, score)` rows that include each query's top `k` candidates within its cell.

    Both inputs need `cell`, `id` and any columns the scorer reads. Each is read twice, once to size the tiles.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    tagged = queries.select("cell", lit(True).alias("asks")).union(
        candidates.select("cell", lit(False))
    )
    n_queries = count_if("asks")
    n_candidates = count_if(~col("asks"))
    queries_per_tile = least(
        lit(tile_rows), greatest(n_queries / cores, lit(_MIN_QUERIES_PER_TILE))
    )
    part_counts = tagged.groupBy("cell").agg(
        ceil(n_queries / queries_per_tile).alias("query_parts"),
        ceil(n_candidates / tile_rows).alias("candidate_parts"),
    )
    part_counts = broadcast_if_small(
        part_counts.filter((col("query_parts") > 0) & (col("candidate_parts") > 0))
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salted = lookup_join(df, part_counts, ["cell"]).select(
            *df.columns,
            pmod(xxhash64("id"), col(f"{side}_parts")).alias(f"{side}_part"),
            explode(sequence(lit(0), col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
        )
        return group_by_tile(salted, "cell", "query_part", "candidate_part")

    tiles = assign_tiles(queries, "query", "candidate").cogroup(
        assign_tiles(candidates, "candidate", "query")
    )
    return tiles.applyInArrow(
        lambda left, right: match_tile(left, right, scorer, k),
        match_schema(queries, candidates),
    )


def score_order() -> list[Column]:
    return [desc("score"), asc("match")]


def keep_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` matches across all its tiles as `(id, rank, match, score)`."""
    return top_k(matches, ["id"], score_order(), k).select(
        "id", "rank", "match", "score"
    )
