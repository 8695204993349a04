"""Detect near-duplicate documents using SetSketch LSH banding, a joint likelihood estimate and exact verification.

Identical texts are first deduplicated into one node. Nodes whose sketches match on a full band share a
bucket. Each is compared with its bucket's most central node, the pivot, which resolves a near-duplicate
cluster of any size in linear time. Only nodes outside the pivot's connected component are then compared
with the rest of their bucket, so no bucket is capped and no candidate is skipped.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
    xxhash64,
)

from wokflow.llm import set_sketch
from wokflow.llm.batches import (
    Batches,
    Words,
    select_text_as_bytes,
    binary_array,
    rebatch,
    sorted_distinct,
    window_hashes,
)
from wokflow.llm.components import connected_components
from wokflow.llm.id_filter import FILTER_BYTES, IdFilter
from wokflow.llm.pair_tiles import BLOCK_SHINGLES, SimilarityConfig, link_within_groups
from wokflow.llm.text import document_id, text_or_empty
from wokflow.operators.joins import broadcast_if_small, lookup_join
from wokflow.session import materialize_parquet

# Small batches fit in the CPU cache. Building a sketch costs as much as processing `_SKETCH_BYTES` of text.
_BATCH_BYTES = 1 << 20
_SKETCH_BYTES = 4096

# The low bits of a bucket id store its band index.
_BAND_BITS = 8


def _text_key() -> Column:
    """Build a join key from the document id and a 128-bit digest of its text."""
    digest = unhex(substring(sha2(text_or_empty(), 256), 1, 32))
    return struct(document_id().alias("doc_id"), digest.alias("digest"))


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    word_hashes = words.hashes()
    offsets = words.bounds.tolist()
    shingle_hashes = window_hashes(word_hashes, width)
    return [
        (
            sorted_distinct(shingle_hashes[start : stop - width + 1])
            if stop - start >= width
            else window_hashes(word_hashes[start:stop], width)[:1]
        )
        for start, stop in zip(offsets, offsets[1:])
    ]


def sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, the text `digest`, `n_shingles` and the shingles' SetSketch `registers` for each row."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch(batches, _BATCH_BYTES, _SKETCH_BYTES):
            shingle_sets = _shingle_sets(batch["text"], similarity.shingle_words)
            sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
            registers = set_sketch.build_sketches(
                np.concatenate(shingle_sets), sizes, similarity.registers
            )
            columns = [
                batch["doc_id"],
                batch["digest"],
                sizes,
                binary_array(registers, np.arange(len(batch) + 1)),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "digest", "n_shingles", "registers"]
            )

    texts = select_text_as_bytes(docs).withColumn("digest", _text_key()["digest"])
    return texts.mapInArrow(
        sketch_batches, "doc_id long, digest binary, n_shingles long, registers binary"
    )


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct text with at least one word, keeping its smallest `doc_id`."""
    grouped = sketches.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "registers"
    )
    return materialize_parquet(
        grouped.agg(F.min("doc_id").alias("doc_id")).withColumn(
            "node", monotonically_increasing_id()
        )
    )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(bucket, size, node, pivot)` for multi-node buckets. The pivot is the node with the most LSH collisions."""
    if similarity.bands > 1 << _BAND_BITS:
        raise ValueError(f"at most {1 << _BAND_BITS} bands are possible")
    band = col("band")
    width = similarity.band_registers
    bucket = shiftleft(
        xxhash64(substring("registers", band * width + 1, width)), _BAND_BITS
    ).bitwiseOR(band)
    bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    entries = bands.select(bucket.alias("bucket"), "node")
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    collisions = entries.join(
        broadcast_if_small(materialize_parquet(bucket_sizes)), "bucket"
    )
    collisions = materialize_parquet(
        collisions.withColumn("mates", F.sum("size").over(Window.partitionBy("node")))
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(struct("mates", "node"))["node"].alias("pivot")
    )
    return materialize_parquet(
        lookup_join(collisions.drop("mates"), pivots, ["bucket"])
    )


def _fetch_rows(
    docs: DataFrame, lookup_keys: DataFrame, filter_bytes: int
) -> DataFrame:
    """Join one `row` of `docs` to each materialized `(doc_id, digest)` key. Only possible matches are shuffled."""
    rows = (
        IdFilter.of(lookup_keys, filter_bytes)
        .hits(docs)
        .select(struct("*").alias("row"), _text_key().alias("key"))
    )
    return lookup_keys.withColumn("key", struct("doc_id", "digest")).join(
        rows.dropDuplicates(["key"]), "key"
    )


def _fetch_candidates(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame, filter_bytes: int
) -> DataFrame:
    """Return the nodes that share a bucket, with their sketches and texts."""
    candidates = materialize_parquet(
        nodes.join(buckets.select("node").distinct(), "node", "left_semi")
    )
    candidate_rows = _fetch_rows(select_text_as_bytes(docs), candidates, filter_bytes)
    return materialize_parquet(
        candidate_rows.select("node", "n_shingles", "registers", "row.text")
    )


def _build_pivot_groups(buckets: DataFrame) -> DataFrame:
    """Build one group per pivot from the nodes in all its buckets, with the pivot as the probe."""
    members = buckets.select(col("pivot").alias("group"), "node").distinct()
    return members.withColumns(
        {"label": col("node"), "probe": col("node") == col("group"), "band": lit(0)}
    )


def _build_residual_groups(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Build one group per bucket, excluding its pivot. Nodes outside the pivot's component are the probes."""
    non_pivots = buckets.filter((col("size") > 2) & (col("node") != col("pivot")))
    with_roots = non_pivots.join(roots, "node", "left").join(
        roots.toDF("pivot", "pivot_root"), "pivot", "left"
    )
    label = coalesce("root", "node")
    return with_roots.select(
        col("bucket").alias("group"),
        "node",
        label.alias("label"),
        (label != coalesce("pivot_root", "pivot")).alias("probe"),
        col("bucket").bitwiseAND((1 << _BAND_BITS) - 1).alias("band"),
    )


def _find_component_roots(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    filter_bytes: int,
) -> DataFrame:
    """Return `(node, root)` for every node linked directly or transitively to a node with a smaller id."""
    buckets = _find_candidate_buckets(nodes, similarity)
    candidates = _fetch_candidates(docs, nodes, buckets, filter_bytes)

    def find_links(members: DataFrame) -> DataFrame:
        with_sketches = members.join(candidates.drop("text"), "node", "left")
        return link_within_groups(
            with_sketches, candidates.select("node", "text"), similarity, block_shingles
        )

    roots = connected_components(find_links(_build_pivot_groups(buckets)))
    residual_groups = materialize_parquet(
        _build_residual_groups(buckets, broadcast_if_small(roots))
    )
    unresolved_groups = lookup_join(
        residual_groups,
        residual_groups.filter("probe").select("group").distinct(),
        ["group"],
        "left_semi",
    )
    return connected_components(roots.union(find_links(unresolved_groups)))


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    filter_bytes: int,
) -> DataFrame:
    sketches = materialize_parquet(sketch_documents(docs, similarity))
    nodes = _deduplicate_texts(sketches)
    with_roots = nodes.join(
        _find_component_roots(docs, nodes, similarity, block_shingles, filter_bytes),
        "node",
        "left",
    )
    with_roots = with_roots.select(
        "digest", "doc_id", coalesce("root", "node").alias("root")
    )
    components = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        ["root"],
    )
    assignments = lookup_join(
        sketches.drop("registers"),
        components.select("digest", "component_id"),
        ["digest"],
        "left",
    )
    assignments = assignments.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    return assignments.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return `(doc_id, n_shingles, component_id, kept)` for each row.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased word shingle sets is at
    least `similarity.percent`. `component_id` is the smallest id in the connected component, and the
    document with that id is kept. `block_shingles` limits memory per task, and `filter_bytes` limits the
    broadcast filter that avoids shuffling most texts. Neither affects the result.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words have no shingles and
    are never linked; long texts are not truncated. Links depend on text, so duplicate rows get the same result.
    A row with a null id is kept only if every id in its component is null. Empty input returns no rows.
    """
    assignments = _assign_components(docs, similarity, block_shingles, filter_bytes)
    return assignments.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, unchanged and deduplicated by id and text."""
    assignments = _assign_components(docs, similarity, BLOCK_SHINGLES, filter_bytes)
    decisions = materialize_parquet(
        assignments.groupBy("doc_id", "digest", "kept").count()
    )
    # Drop rows map-side, then restore the filter's few false positives.
    duplicate_filter = IdFilter.of(
        decisions.filter(~col("kept") | (col("count") > 1)), filter_bytes
    )
    keys_to_restore = materialize_parquet(
        duplicate_filter.hits(decisions.filter("kept"))
    )
    return duplicate_filter.misses(docs).union(
        _fetch_rows(docs, keys_to_restore, filter_bytes).select("row.*")
    )
