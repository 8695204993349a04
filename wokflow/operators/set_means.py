"""Sparse k-means over keyword sets, with one dimension per keyword regardless of vocabulary size.

MLlib would send dense centroids (clusters x keywords) through the driver in every iteration. Here the
centroids are a sparse table that is joined to the points. Several values of k are fitted together: each
fit has its own range of `slots`, one per cluster, and every point is assigned one slot per fit.

All points start in one cluster. An empty cluster is filled by splitting off the points with the keyword
that contributes the most error. With no randomness and integer counts, results are deterministic.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    struct,
    when,
    zip_with,
)

from wokflow.functions.arrays import as_structs, constant_array
from wokflow.operators.joins import lookup_and_aggregate
from wokflow.operators.ranking import top_k
from wokflow.operators.tiles import as_matrix
from wokflow.session import materialize_parquet

# A point is reassigned only if its distance improves by more than rounding error.
_MIN_GAIN = 1e-12


class SetClusters(NamedTuple):
    """`points` with their `clusters`, one per k, and each fit's within-cluster sum of squared errors."""

    points: DataFrame
    errors: list[float]
    unclustered_error: float


class _ClusterStats(NamedTuple):
    """Per-slot point count, total keyword count and sum of squared keyword counts."""

    sizes: np.ndarray
    ones: np.ndarray
    squares: np.ndarray

    def errors(self) -> np.ndarray:
        return self.ones - self.squares / np.maximum(self.sizes, 1)


def _count_keywords(points: DataFrame) -> DataFrame:
    """Compute weighted point counts per keyword and slot. The null keyword holds the slot's total."""
    keyword = explode(array_append("point", lit(None).cast("string")))
    exploded = points.withColumn("keyword", keyword).withColumn(
        "slot", explode("slots")
    )
    return exploded.groupBy("keyword", "slot").agg(F.sum("weight").alias("count"))


def _compute_cluster_stats(counts: DataFrame, n_slots: int) -> _ClusterStats:
    count = (
        when(col("keyword").isNotNull(), col("count"))
        .otherwise(0)
        .cast("decimal(18,0)")
    )
    stats = np.zeros((3, n_slots))
    for slot, *values in (
        counts.groupBy("slot")
        .agg(F.max("count"), F.sum(count), F.sum(count * count))
        .collect()
    ):
        stats[:, slot] = values
    return _ClusterStats(*stats)


def _choose_splits(
    counts: DataFrame, stats: _ClusterStats, fit_ids: np.ndarray
) -> list[tuple[int, str, int]]:
    """Choose `(source slot, keyword, target slot)` splits to fill empty slots, largest error contribution first."""
    empty_slots = [
        np.flatnonzero((stats.sizes == 0) & (fit_ids == fit)).tolist()
        for fit in range(fit_ids[-1] + 1)
    ]
    if not any(empty_slots):
        return []
    size = constant_array(stats.sizes.tolist(), "double")[col("slot")]
    count = col("count")
    candidates = counts.filter(count < size).withColumn(
        "fit", constant_array(fit_ids.tolist(), "int")[col("slot")]
    )
    best = top_k(
        candidates,
        ["fit"],
        [desc(count * (size - count) / size), "keyword", "slot"],
        max(map(len, empty_slots)),
    )
    selected = (
        row
        for row in sorted(best.collect(), key=lambda row: row.rank)
        if row.rank <= len(empty_slots[row.fit])
    )
    return [
        (row.slot, row.keyword, empty_slots[row.fit][row.rank - 1]) for row in selected
    ]


def _assign_slots(
    batch: pa.RecordBatch, stats: _ClusterStats, splits: list, fit_ids: np.ndarray
) -> np.ndarray:
    """Assign each point to its nearest centroid in each fit; `splits` take precedence."""
    rows = np.arange(len(batch))
    old_slots = as_matrix(batch["slots"])
    sizes = np.maximum(stats.sizes, 1)
    shared = batch["shared"].flatten()
    flat_idx = (
        pc.list_parent_indices(batch["shared"]).to_numpy() * len(fit_ids)
        + shared.field("slot").to_numpy()
    )
    overlaps = np.bincount(
        flat_idx, shared.field("count").to_numpy(), len(batch) * len(fit_ids)
    ).reshape(len(batch), -1)
    # Squared distance minus the point's own keyword count, which is the same for all centroids.
    distances = (
        np.where(stats.sizes > 0, stats.squares / sizes**2, np.inf)
        - 2 * overlaps / sizes
    )

    new_slots = old_slots.copy()
    for fit in range(old_slots.shape[1]):
        start, stop = np.searchsorted(fit_ids, [fit, fit + 1])
        nearest = start + distances[:, start:stop].argmin(axis=1)
        is_closer = (
            distances[rows, nearest] < distances[rows, old_slots[:, fit]] - _MIN_GAIN
        )
        new_slots[is_closer, fit] = nearest[is_closer]
    parent_rows = pc.list_parent_indices(batch["point"])
    keywords = batch["point"].flatten()
    for source, keyword, target in reversed(splits):
        matching_rows = parent_rows.filter(pc.equal(keywords, keyword)).to_numpy()
        new_slots[
            matching_rows[old_slots[matching_rows, fit_ids[source]] == source],
            fit_ids[source],
        ] = target
    return new_slots


def _reassign_points(
    points: DataFrame, counts: DataFrame, stats: _ClusterStats, fit_ids: np.ndarray
) -> DataFrame:
    splits = _choose_splits(counts, stats, fit_ids)

    def reassign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slots = _assign_slots(batch, stats, splits, fit_ids)
            slot_lists = pa.FixedSizeListArray.from_arrays(
                slots.ravel(), slots.shape[1]
            ).cast(pa.list_(pa.int32()))
            yield batch.select(["point", "weight"]).append_column("slots", slot_lists)

    centroids = counts.groupBy("keyword").agg(
        collect_list(struct("slot", "count")).alias("entries")
    )
    with_keywords = points.withColumn("keywords", as_structs("point", "keyword"))
    joined = lookup_and_aggregate(
        with_keywords,
        ["point"],
        "keywords",
        centroids,
        "keyword",
        shared=flatten(collect_list("entries")),
    )
    return materialize_parquet(
        joined.mapInArrow(
            reassign_batches, "point array<string>, weight bigint, slots array<int>"
        )
    )


def cluster_sets(
    points: DataFrame, k_values: Sequence[int], max_iterations: int
) -> SetClusters:
    """Cluster materialized, distinct `(point, weight)` rows for each k in `k_values`; no k may exceed the row count.

    Raises RuntimeError unless every fit converges, with every point at its nearest centroid and no empty cluster.
    """
    fit_ids = np.repeat(np.arange(len(k_values)), k_values)
    slot_offsets = np.searchsorted(fit_ids, np.arange(len(k_values))).tolist()
    points = points.withColumn("slots", lit(slot_offsets))
    history = []
    for _ in range(max_iterations):
        counts = _count_keywords(points)
        history.append(stats := _compute_cluster_stats(counts, len(fit_ids)))
        if len(history) > 1 and np.array_equal(stats, history[-2]):
            clusters = zip_with(
                "slots", lit(slot_offsets), lambda slot, offset: slot - offset
            ).alias("clusters")
            errors = np.add.reduceat(stats.errors(), slot_offsets).tolist()
            return SetClusters(
                points.select("point", clusters), errors, float(history[0].errors()[0])
            )
        points = _reassign_points(points, counts, stats, fit_ids)
    raise RuntimeError(f"k-means did not settle in {max_iterations} iterations")
