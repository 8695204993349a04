"""Join helpers for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    inline,
    octet_length,
    struct,
    to_json,
)

from wokflow.functions.arrays import or_empty
from wokflow.operators.sizing import estimated_bytes
from wokflow.session import materialize

MAX_BROADCAST_BYTES = 64 << 20

# Spark automatically broadcasts tables whose estimated size is this small.
_SMALL_TABLE_BYTES = 8 << 20


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table with few rows per key.

    No broadcast is forced: Spark broadcasts `lookup` if it is small enough, and otherwise splits the
    skewed partitions of `df`.
    """
    # Skew join optimization requires both sides to come directly from a shuffle. An aggregated table joined on
    # its own grouping key would not be reshuffled, so wrap the key in a struct to force the shuffle.
    join_key = struct(*keys)
    keyed_lookup = (
        lookup.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    )
    joined = df.join(
        keyed_lookup, join_key == col("_key"), "left" if how == "inner" else how
    )
    # Spark may broadcast either side of an inner join, and it badly underestimates the size of exploded arrays.
    # Use a left join instead, with a filter that the optimizer does not rewrite into an inner join.
    return (
        joined.filter(join_key.eqNullSafe(col("_key"))) if how == "inner" else joined
    ).drop("_key")


def broadcast_stored_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if `df` fits in `max_bytes`. Measuring scans `df`, so it should be cheap to read."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct(*df.columns))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize an aggregate of a large dataset and add a broadcast hint if it fits in `max_bytes`.

    Spark estimates such a table to be as large as its source, and would only learn the actual size
    after shuffling the other side of the join.
    """
    if estimated_bytes(df) <= _SMALL_TABLE_BYTES:
        return df
    return broadcast_stored_if_small(materialize(df), max_bytes)


def lookup_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    array_column: str,
    lookup: DataFrame,
    on: str,
    **aggregations: Column,
) -> DataFrame:
    """Join each element of `array_column` to `lookup`, and replace that column with `aggregations` of the result.

    `array_column` holds structs with the join key `on`, `aggregations` can use their fields and the
    lookup columns, and `keys` uniquely identify a row. A null or empty array is treated as one null element.
    The row's other columns are attached to its first element, so `df` is computed and shuffled only once.
    """
    # `arrays_zip` pads `_row` with nulls, which `collect_list` skips. Selecting the row alongside the exploded
    # elements, or picking it with `first`, would copy it once per element.
    passthrough_columns = [name for name in df.columns if name != array_column]
    zipped = arrays_zip(
        or_empty(array_column).alias("_item"),
        array(struct(*passthrough_columns)).alias("_row"),
    )
    joined = lookup_join(
        df.select(*keys, inline(zipped)).select(*keys, "_item.*", "_row"),
        lookup,
        [on],
        "left",
    )
    aggregated = joined.groupBy(*keys).agg(
        collect_list("_row")[0].alias("_row"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return aggregated.select(
        *[name if name in keys else f"_row.{name}" for name in passthrough_columns],
        *aggregations,
    )
