"""Job input locations and their batch and streaming readers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wokflow.sources import files
from wokflow.sources.database import Database
from wokflow.sources.exports import read_export
from wokflow.sources.photo_files import read_photo_files
from wokflow.sources.rating_files import (
    LATE_FILE_OPTIONS,
    read_rating_files,
    stream_rating_files,
)
from wokflow.sources.schemas import SCHEMAS
from wokflow.sources.text_files import read_dictionary, read_word_list
from wokflow.sources.topics import stream_kafka

# Approximate micro-batch size per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 512 << 20

DATABASE_PREFIX = "database:"


def _location_field(help_text: str):
    return field(default=None, metadata={"help": help_text})


@dataclass(frozen=True)
class Inputs:
    """Input locations for a job. Tables default to `<folder>/<table>.parquet`.

    `tables` overrides the location per table, with either a Parquet path or `database:<name>` for a
    table in the relational database configured on the Spark session.
    """

    folder: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    export_csv: str | None = _location_field(
        "the recipe export as headed CSV, instead of the table recipes_csv"
    )
    dictionary: str | None = _location_field(
        "the segmentation dictionary as text, instead of that part of word_lists"
    )
    stop_list: str | None = _location_field(
        "the stop words as text, instead of that part of word_lists"
    )
    rating_files: str | None = _location_field(
        "a folder of daily rating CSV files, instead of the table rating_log"
    )
    photo_files: str | None = _location_field(
        "a folder of <user id>/<name> images, instead of the table photo_messages"
    )
    kafka_servers: str | None = _location_field(
        "Kafka brokers for streams to consume, instead of the table topic_records"
    )
    backup: str | None = _location_field("a JSON backup of the recipe store to restore")
    keywords_csv: str | None = _location_field(
        "keywords written by an earlier run, so that they are not computed again"
    )
    catalog: str | None = _location_field(
        "a search catalogue written by an earlier run, or database: for its flat tables"
    )
    styles: str | None = _location_field(
        "the table that stream_current_profiles keeps, instead of the table user_profiles"
    )
    rating_model: str | None = _location_field(
        "a rating model saved by an earlier run, so that it is not trained again"
    )
    word_model: str | None = _location_field(
        "word vectors saved by an earlier run, so that they are not trained again"
    )

    @classmethod
    def of(cls, inputs: "str | Inputs") -> "Inputs":
        return inputs if isinstance(inputs, cls) else cls(folder=str(inputs))

    def require(self, field_name: str) -> str:
        if getattr(self, field_name) is None:
            raise ValueError(f"this job needs the input {field_name}")
        return getattr(self, field_name)

    def path(self, table: str) -> str:
        if table in self.tables:
            return self.tables[table]
        if self.folder is None:
            raise ValueError(f"no location was given for the table {table}")
        return f"{self.folder}/{table}.parquet"


Source = str | Inputs


def read_table(spark: SparkSession, inputs: Source, table: str) -> DataFrame:
    inputs = Inputs.of(inputs)
    if table == "recipes_csv" and inputs.export_csv:
        return read_export(spark, inputs.export_csv)
    if table == "rating_log" and inputs.rating_files:
        return read_rating_files(spark, inputs.rating_files)
    if table == "photo_messages" and inputs.photo_files:
        return read_photo_files(spark, inputs.photo_files)
    path = inputs.path(table)
    if path.startswith(DATABASE_PREFIX):
        return Database.from_settings(spark).read(
            spark, path.removeprefix(DATABASE_PREFIX)
        )
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def stream_table(spark: SparkSession, inputs: Source, table: str) -> DataFrame:
    """Read a table as a stream of its existing rows followed by any newly appended rows."""
    inputs = Inputs.of(inputs)
    if table == "topic_records" and inputs.kafka_servers:
        return stream_kafka(spark, inputs.kafka_servers)
    if table == "rating_log" and inputs.rating_files:
        return stream_rating_files(spark, inputs.rating_files)
    path = inputs.path(table)
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **LATE_FILE_OPTIONS, maxBytesPerTrigger=str(batch_bytes)
    )
    return reader.parquet(path)


def read_dictionary_words(spark: SparkSession, inputs: Source) -> DataFrame:
    """Read the segmentation dictionary as `(word, freq)` rows."""
    if path := Inputs.of(inputs).dictionary:
        return read_dictionary(spark, path)
    return (
        read_table(spark, inputs, "word_lists")
        .filter(col("list_name") == "dictionary")
        .select("word", "freq")
    )


def read_stop_words(spark: SparkSession, inputs: Source) -> DataFrame:
    """Read the stop words into a single `word` column."""
    if path := Inputs.of(inputs).stop_list:
        return read_word_list(spark, path)
    return (
        read_table(spark, inputs, "word_lists")
        .filter(col("list_name") == "stop")
        .select("word")
    )


def write_table(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite `<folder>/<table>.parquet` and return a DataFrame backed by the written files."""
    path = Inputs(folder).path(table)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
