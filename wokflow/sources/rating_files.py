"""Read and write the rating log as CSV with headers, one file or folder per day."""

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from wokflow.sources import files
from wokflow.sources.csv_files import (
    cast_to_schema,
    read_csv,
    read_options,
    text_schema,
    write_csv,
)
from wokflow.sources.schemas import SCHEMAS

RATING_COLUMNS = ["user_id", "recipe_id", "rating", "ts"]

# By default a file stream skips files that are a week older than the newest one it has seen.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}

# Each rating is a single line, which keeps files splittable. Set this to "true" if another tool's files
# have line breaks inside quoted user ids.
MULTILINE_SETTING = "spark.wokflow.ratings.multiline"

_FILENAME_DATE_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}")


def write_rating_files(
    ratings: DataFrame, folder: str, mode: str = "overwrite"
) -> None:
    """Write ratings partitioned by `log_date`, the date of `ts`; null timestamps go to the default partition."""
    df = ratings.select(*RATING_COLUMNS, to_date("ts").alias("log_date"))
    write_csv(
        df.hint("rebalance", "log_date"),
        folder,
        partition_by=["log_date"],
        mode=mode,
        multiline=False,
    )


def _is_multiline(spark: SparkSession) -> bool:
    return spark.conf.get(MULTILINE_SETTING, "false") == "true"


def read_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ratings under `folder`. Unparseable fields become null instead of failing the read."""
    return read_csv(
        spark,
        folder,
        SCHEMAS["rating_log"],
        _is_multiline(spark),
        recursiveFileLookup="true",
    )


def stream_rating_files(
    spark: SparkSession, folder: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Read `folder` as a file stream, so that a checkpoint can track processed files.

    If `run_date` is given, the previous day's file must exist. Files dated on or after `run_date`
    that may still be incomplete are deferred to later runs.
    """
    path = folder if run_date is None else _completed_days_glob(spark, folder, run_date)
    options = read_options(_is_multiline(spark)) | LATE_FILE_OPTIONS
    schema = StructType.fromDDL(SCHEMAS["rating_log"])
    reader = spark.readStream.options(**options, recursiveFileLookup="true")
    return cast_to_schema(reader.csv(path, text_schema(schema)), schema)


def _completed_days_glob(
    spark: SparkSession, folder: str, run_date: datetime.date
) -> str:
    yesterday = (run_date - datetime.timedelta(days=1)).isoformat()
    names = files.list_names(spark, folder)
    file_dates = {
        name: min(_FILENAME_DATE_PATTERN.findall(name), default="")
        for name in names
        if name[0] not in "._"
    }
    if yesterday not in file_dates.values():
        raise FileNotFoundError(f"{folder} holds no rating file for {yesterday}")
    if "_spark_metadata" in names:
        # A streaming sink wrote this folder. Its metadata log lists only committed files, and a glob would bypass it.
        return folder
    return f"{folder}/{{{','.join(name for name, day in file_dates.items() if day <= yesterday)}}}"
