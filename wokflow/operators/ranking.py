"""Select, rank and index rows without sending all rows of a hot key to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc_nulls_last,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    shiftright,
)

from wokflow.functions.arrays import constant_array
from wokflow.operators.joins import broadcast_if_small
from wokflow.session import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row position in the low 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `k` rows per key, ranked from 1.

    Spark applies the limit before the shuffle as well, so each task shuffles at most `k` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def newest(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `recency_columns` descending with nulls last."""
    return top_k(
        df, keys, [desc_nulls_last(name) for name in recency_columns], 1, rank="_age"
    ).drop("_age")


def top_rows(df: DataFrame, order: Order, n: int, rank: str = "rank") -> DataFrame:
    """Return the top `n` rows overall, ranked from 1. Each task keeps its local top `n`, avoiding a full sort."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def sample_n_rows(df: DataFrame, key: str, n: int, seed: int = 1) -> DataFrame:
    """Sample `n` rows without replacement, numbered by `draw`. Deterministic for any partitioning or row order."""
    key_hash = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return top_rows(
        df.withColumn("_lot", key_hash), ["_lot", key], n, rank="draw"
    ).drop("_lot")


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Sort and materialize `df`, giving each row a stable partition ID (`_range`) and position in it (`_place`)."""
    ordered = df.orderBy(*order) if order else df
    materialized = materialize(
        ordered.withColumn("_place", monotonically_increasing_id())
    )
    local_position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    return materialized.withColumns(
        {
            "_range": shiftright("_place", _POSITION_BITS).cast("int"),
            "_place": local_position,
        }
    )


def add_row_index(df: DataFrame, order: Order, index_column: str) -> DataFrame:
    """Add a consecutive 0-based row index, following `order` if one is given.

    A global window would move all rows to a single task, so this collects only one row count per partition.
    """
    partitioned = _range_partition_and_sort(df, order)
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    offset = constant_array(offsets, "bigint")[col("_range")]
    return partitioned.withColumn(index_column, offset + col("_place")).drop(
        "_range", "_place"
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: Order, rank: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each non-null key.

    A hot key's rows stay spread across range partitions; the window sees only one count per key and partition.
    """
    partitioned = _range_partition_and_sort(df, [*keys, *order])
    group_keys = [*keys, "_range"]
    group_stats = partitioned.groupBy(*group_keys).agg(
        count("*").alias("_size"), F.max("_place").alias("_last")
    )
    last_rank = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    with_offsets = partitioned.join(
        broadcast_if_small(
            group_stats.select(*group_keys, (last_rank - col("_last")).alias("_shift"))
        ),
        group_keys,
    )
    return with_offsets.select(*df.columns, (col("_place") + col("_shift")).alias(rank))


def running_max(
    df: DataFrame, keys: Sequence[str], order: Order, column: str
) -> DataFrame:
    """Replace `column` with its running maximum within each non-null key, including the current row.

    A hot key's rows stay spread across range partitions; each partition carries over the maximum of earlier ones.
    """
    partitioned = _range_partition_and_sort(df, [*keys, *order])
    group_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = partitioned.groupBy(*group_keys).agg(
        F.max(F.max(column)).over(preceding_window).alias("_carried")
    )
    with_local_max = partitioned.withColumn(
        column, F.max(column).over(Window.partitionBy(*group_keys).orderBy("_place"))
    )
    # Only a partition's first key can appear in earlier partitions, so at most one row per partition is broadcast.
    joined = with_local_max.join(
        broadcast(preceding_max.filter(col("_carried").isNotNull())), group_keys, "left"
    )
    return joined.withColumn(column, greatest(column, "_carried")).select(*df.columns)
