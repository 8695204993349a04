"""Streaming sinks with exactly-once semantics (except Kafka). Checkpoints are stored next to the output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wokflow.sources.appends import read_or_empty
from wokflow.sources.topics import kafka_writer
from wokflow.sources.versions import MergedTable

# Set to an interval such as "10 seconds" to run indefinitely. If unset, queries process available data and stop.
TRIGGER_INTERVAL_KEY = "spark.wokflow.stream.interval"

Transform = Callable[[DataFrame], DataFrame]


def _run_query(stream_df: DataFrame, writer: DataStreamWriter, path: str) -> None:
    interval = stream_df.sparkSession.conf.get(TRIGGER_INTERVAL_KEY, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{path}.checkpoint")
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_to_files(
    stream_df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Append using Spark's file sink, whose metadata log hides uncommitted files from readers."""
    writer = (
        stream_df.writeStream.format(file_format)
        .options(path=path, **options)
        .partitionBy(*partition_by)
    )
    _run_query(stream_df, writer, path)


def write_to_table(stream_df: DataFrame, path: str, **options: str) -> DataFrame:
    """Append the stream to a Parquet table and return the full table."""
    write_to_files(stream_df, path, **options)
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], path: str
) -> None:
    """Call `process_batch` with each cached micro-batch and its ID.

    The callback must be idempotent, since the last batch may be replayed after a restart.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    _run_query(
        stream_df, stream_df.writeStream.foreachBatch(process_cached_batch), path
    )


def write_to_batch_dirs(
    stream_df: DataFrame, transform: Transform, path: str, schema: str
) -> DataFrame:
    """Apply a batch-only `transform` to each micro-batch, write the result, and return all output so far.

    Each batch overwrites its own directory, so a replay after a restart does not create duplicates.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transform(batch_df).write.parquet(f"{path}/batch-{batch_id}", mode="overwrite")

    for_each_batch(stream_df, write_batch, path)
    return read_or_empty(stream_df.sparkSession, path, schema)


def upsert_to_table(
    stream_df: DataFrame, table: MergedTable, transform: Transform = lambda df: df
) -> DataFrame:
    """Upsert each micro-batch after applying an optional batch-only `transform`, and return the table."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(transform(batch_df), batch_id)
    )
    _run_query(stream_df, writer, table.path)
    return table.read()


def write_to_kafka(records: DataFrame, bootstrap_servers: str, path: str) -> None:
    """Write records to their Kafka topics. Delivery is at-least-once: a batch may be resent after a restart."""
    _run_query(records, kafka_writer(records, bootstrap_servers), path)
