"""Helpers for idempotent appends: a rerun adds no duplicate rows, even after a crash."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wokflow.session import materialize, empty_dataframe
from wokflow.sources import files


def filter_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` are not in the table at `path`. Keys must be non-null."""
    if not files.exists(df.sparkSession, path):
        return df
    existing = df.sparkSession.read.schema(df.schema).parquet(path)
    return df.join(existing.select(*keys), list(keys), "left_anti").select(*df.columns)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose `keys` are not already in the table; see `filter_new_rows`.

    Rows are checked against the target table itself, so there is no separate state to keep
    in sync. Concurrent writers are not supported.
    """
    append(materialize(filter_new_rows(df, path, keys)), path)


def append(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Append an already materialized `df`, skipping the write if it is empty."""
    if not df.isEmpty():
        append_rows(df, path, file_format, partition_by)


def append_rows(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Append `df`, evaluating it only once."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    # A unique attempt id prevents this write from committing task output left by a killed write.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.save(path, format=file_format, mode="append", partitionBy=list(partition_by))


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if no append has created it yet."""
    if not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
