"""Storage for recipe documents and their images: the per-site collection, JSON backups and the image table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from wokflow.operators.crawl import IMAGE_KEY, match_earliest_fetches
from wokflow.operators.ranking import add_row_index
from wokflow.session import materialize
from wokflow.sources import files
from wokflow.sources.appends import append, append_rows, filter_new_rows, read_or_empty

# Folder names are limited to 255 bytes, including the "folder=" prefix. Spark escapes these characters to 3 bytes each.
_MAX_FOLDER_NAME_BYTES = 255 - len("folder=")
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]"""

# If a batch touches more backup folders than this, skip partition pruning and scan them all.
_MAX_LISTED_FOLDERS = 10_000


def _with_fingerprint(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "fingerprint", sha2(to_json(struct(*documents.columns)), 256)
    )


def append_to_collection(documents: DataFrame, path: str) -> None:
    """Append new documents to the collection with increasing `doc_id`s; an edited recipe counts as new."""
    new_docs = add_row_index(
        filter_new_rows(_with_fingerprint(documents), path, ["fingerprint"]),
        [],
        "doc_id",
    )
    max_id = (
        read_or_empty(documents.sparkSession, path, "doc_id bigint")
        .agg(F.max("doc_id"))
        .scalar()
    )
    append(
        new_docs.withColumn("doc_id", coalesce(max_id, lit(0)) + 1 + col("doc_id")),
        path,
    )


def _safe_folder_name(name: Column) -> Column:
    """Return `name` if it fits the file system's length limit; otherwise truncate it and append its hash."""
    fits_limit = (
        octet_length(name) + 2 * regexp_count(name, lit(_ESCAPED_CHARS_PATTERN))
        <= _MAX_FOLDER_NAME_BYTES
    )
    return when(fits_limit, name).otherwise(
        concat(left(name, lit(40)), lit("-"), sha2(name, 256))
    )


def append_to_backup(documents: DataFrame, path: str, folder: Column) -> None:
    """Append documents not already in the JSON backup, partitioned by `folder`.

    A sidecar fingerprint index avoids parsing the whole backup. The index is written last, so unindexed
    documents are also checked against their partitions, in case an interrupted run already wrote them.
    """
    spark = documents.sparkSession
    index_path = f"{path}.fingerprints"
    incoming = _with_fingerprint(documents).withColumn(
        "folder", _safe_folder_name(folder)
    )
    new_docs = unindexed = materialize(
        filter_new_rows(incoming, index_path, ["fingerprint"])
    )
    if files.exists(spark, path):
        folders = [
            row.folder
            for row in unindexed.select("folder")
            .distinct()
            .limit(_MAX_LISTED_FOLDERS + 1)
            .collect()
        ]
        existing = spark.read.json(path, "fingerprint string, folder string")
        if len(folders) <= _MAX_LISTED_FOLDERS:
            existing = existing.filter(
                coalesce("folder", lit("")).isin([name or "" for name in folders])
            )
        new_docs = materialize(unindexed.join(existing, "fingerprint", "left_anti"))
    append(new_docs, path, "json", ["folder"])
    append(unindexed.select("fingerprint"), index_path)


def write_backup(documents: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the JSON backup. Rebalancing splits skewed partitions across tasks and gives small ones one file."""
    documents.hint("rebalance", partition_column).write.partitionBy(
        partition_column
    ).json(path, mode="overwrite")


def restore_backup(
    spark: SparkSession, path: str, schema: str | StructType, arrays: bool = False
) -> DataFrame:
    """Read a backup stored as JSON Lines or, with `arrays`, as one JSON array per file.

    Corrupt files raise an error, so a restore never silently drops documents.
    """
    return spark.read.json(path, schema=schema, multiLine=arrays, mode="FAILFAST")


def store_images(requested: DataFrame, fetches: DataFrame, path: str) -> None:
    """Append the `requested` images with a new `(site, folder, file_name)` key; existing images are never replaced.

    New images are selected by key first, so only their bytes are transferred, and only once.
    """
    images = fetches.filter((col("kind") == "image") & col("image_bytes").isNotNull())
    new_images = materialize(
        match_earliest_fetches(filter_new_rows(requested, path, IMAGE_KEY), images)
    )
    if not new_images.isEmpty():
        append_rows(
            new_images.join(images.select("fetch_id", "image_bytes"), "fetch_id"), path
        )


def read_images(spark: SparkSession, path: str) -> DataFrame:
    schema = "site string, folder string, file_name string, fetch_id bigint, image_bytes binary"
    return read_or_empty(spark, path, schema)


def fetch_images(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Return the stored images matching a DataFrame of `(site, folder, file_name)` keys."""
    return read_images(spark, path).join(
        keys.select(*IMAGE_KEY).distinct(), IMAGE_KEY, "left_semi"
    )


def list_images(spark: SparkSession, path: str) -> DataFrame:
    """Return the key, fetch id, size and checksum of every stored image."""
    size = octet_length("image_bytes").cast("bigint")
    checksum = sha2("image_bytes", 256)
    return read_images(spark, path).select(
        *IMAGE_KEY, "fetch_id", size.alias("n_bytes"), checksum.alias("sha256")
    )
