"""Read uploaded photos from a folder of image files, laid out as `<user id>/<any name>`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, xxhash64

from wokflow.functions.times import to_utc_ntz


def read_photo_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read images as `photo_messages` rows. `photo_id` hashes the relative path, so it is stable if `folder` moves."""
    relative_path = substring_index("path", "/", -2)
    return spark.read.load(f"{folder}/*/*", format="binaryFile").select(
        xxhash64(relative_path).alias("photo_id"),
        substring_index(relative_path, "/", 1).alias("user_id"),
        to_utc_ntz("modificationTime").alias("ts"),
        col("content").alias("image_bytes"),
        lit(None).cast("string").alias("detector_output"),
    )
