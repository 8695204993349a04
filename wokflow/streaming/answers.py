"""Streaming recipe recommendations for search requests and photo messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from wokflow.functions.messages import parse_detector_log
from wokflow.operators import photos, records, search
from wokflow.session import materialize
from wokflow.streaming.sinks import write_to_batch_dirs

RECORD_SCHEMA = "topic string, msg_key binary, msg_value binary"
PHOTO_REPLY_SCHEMA = (
    "photo_id bigint, user_id string, ingredient string, recipe_ids array<bigint>"
)


class Recommender:
    """Recommends recipes from precomputed shortlists to avoid rescanning the catalog in each micro-batch."""

    def __init__(self, catalog: DataFrame, codes: DataFrame, profiles: DataFrame):
        self._profiles = materialize(profiles.select("user_id", "styles"))
        self._shortlists = materialize(
            search.shortlists(catalog, self._profiles.select(explode("styles")))
        )
        self._codes = codes

    def answer(self, requests: DataFrame) -> DataFrame:
        # Semi-join on the batch's users so Spark can filter the large profiles table instead of shuffling it.
        batch_profiles = self._profiles.join(
            requests.select("user_id").distinct(), "user_id", "left_semi"
        )
        return search.answer_requests(
            requests, self._shortlists, self._codes, batch_profiles
        )


def publish_search_results(
    topic_records: DataFrame, recommender: Recommender, path: str
) -> DataFrame:
    """Publish one result record per search with matching recipes, and return all records published so far."""

    def build_results(batch_df: DataFrame) -> DataFrame:
        return records.result_records(recommender.answer(batch_df))

    return write_to_batch_dirs(
        records.search_requests(topic_records), build_results, path, RECORD_SCHEMA
    )


def write_photo_replies(
    messages: DataFrame, recommender: Recommender, path: str
) -> DataFrame:
    """Write one reply per photo, and return all replies written so far.

    A photo can be redelivered arbitrarily late, so deduplication uses no watermark and its state never expires.
    """
    detections = messages.select(
        "photo_id", "user_id", parse_detector_log("detector_output").alias("detections")
    )
    requests = (
        photos.best_detections(detections)
        .select("photo_id", "user_id", "ingredient")
        .dropDuplicates(["photo_id"])
    )

    def build_replies(batch_df: DataFrame) -> DataFrame:
        return (
            recommender.answer(batch_df)
            .withColumn("recipe_ids", col("recipes.recipe_id"))
            .drop("recipes")
        )

    return write_to_batch_dirs(requests, build_replies, path, PHOTO_REPLY_SCHEMA)
