"""Streaming jobs. Rerun with the same `out_dir`, each resumes from its checkpoint and returns its full result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from wokflow.operators import records, search
from wokflow.plans.shared import load_catalog, load_segmenter, load_styles
from wokflow.session import output_folder
from wokflow.sources.tables import Inputs, Source, read_table, stream_table
from wokflow.streaming import answers, upserts
from wokflow.streaming.live_answers import LiveSearchStream
from wokflow.streaming.ratings import log_feedback
from wokflow.streaming.sinks import write_to_kafka, write_to_table

# Outbox paths, relative to `out_dir`, where the publishing jobs stage Kafka records.
OUTBOXES = {
    "events": "event_outbox",
    "results": "result_outbox/batch-*",
    "live": "live_outbox/batch-*",
}

_PUBLISHED_RESULT_SCHEMA = (
    "request_id bigint, form_event_id bigint, recipes array<struct<"
    "recipe_id bigint, recipe_name string, subcategory_id bigint, image_url string, preferred boolean>>"
)


def _path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{output_folder(spark, out_dir)}/{name}"


def _load_recommender(spark: SparkSession, inputs: Source) -> answers.Recommender:
    codes = read_table(spark, inputs, "ingredient_codes")
    return answers.Recommender(
        load_catalog(spark, inputs), codes, load_styles(spark, inputs)
    )


def _decode_published(published: DataFrame) -> DataFrame:
    message = from_json(col("msg_value").cast("string"), _PUBLISHED_RESULT_SCHEMA)
    return published.select(
        col("msg_key").cast("string").alias("user_id"), inline(array(message))
    )


def stream_publish_events(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the bot's ingredient search and feedback events to the outbox as topic records, keyed by user."""
    events = stream_table(spark, inputs, "bot_events")
    codes = read_table(spark, inputs, "ingredient_codes")
    published = write_to_table(
        records.event_records(events, codes), _path(spark, out_dir, "event_outbox")
    )
    key = col("msg_key").cast("string")
    value = col("msg_value").cast("string")
    return published.select(
        "event_id", "topic", key.alias("key_text"), value.alias("value_text"), "ts"
    )


def stream_read_topics(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Consume every topic from its earliest offset into a table of decoded messages."""
    messages = records.decode_records(stream_table(spark, inputs, "topic_records"))
    return write_to_table(messages, _path(spark, out_dir, "messages"))


def stream_recommend(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish one JSON record of five personalised recipes for each request on the search topic."""
    topic_records = stream_table(spark, inputs, "topic_records")
    path = _path(spark, out_dir, "result_outbox")
    published = answers.publish_search_results(
        topic_records, _load_recommender(spark, inputs), path
    )
    results = search.answer_rows(_decode_published(published)).withColumnRenamed(
        "request_id", "record_id"
    )
    return results.select("record_id", "rank", "user_id", *search.ANSWER_COLUMNS)


def stream_live_answers(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Answer each of the bot's ingredient searches using the recipes and questionnaires received before it."""
    codes = read_table(spark, inputs, "ingredient_codes")
    folder = output_folder(spark, out_dir)
    stream = LiveSearchStream(
        lambda: read_table(spark, inputs, "recipes_keyed"), codes, folder
    )
    published = stream.run(
        stream_table(spark, inputs, "bot_events"),
        read_table(spark, inputs, "user_profiles"),
    )
    results = _decode_published(published).select(
        "request_id", "user_id", "form_event_id", "recipes.recipe_id"
    )
    return results.toDF("event_id", "user_id", "form_event_id", "recipe_ids")


def stream_decode_results(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Decode the result topic into recipe rows with their user ids, dropping malformed records."""
    results = records.result_rows(stream_table(spark, inputs, "topic_records")).select(
        "record_id",
        "rank",
        "user_id",
        "request_id",
        "recipe_id",
        "recipe_name",
        "subcategory_id",
        "image_url",
    )
    return write_to_table(results, _path(spark, out_dir, "results"))


def stream_feedback_ratings(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Write ratings from the feedback topic to the daily rating files."""
    ratings = log_feedback(
        stream_table(spark, inputs, "topic_records"),
        _path(spark, out_dir, "feedback_ratings"),
    )
    return ratings.select(
        "record_id", "user_id", "recipe_id", "rating", "ts", "log_date"
    )


def stream_photo_recommend(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Reply to each incoming food photo exactly once, with recipes or an empty list."""
    messages = stream_table(spark, inputs, "photo_messages")
    return answers.write_photo_replies(
        messages,
        _load_recommender(spark, inputs),
        _path(spark, out_dir, "photo_replies"),
    )


def stream_current_ratings(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating for each user and recipe."""
    ratings = stream_table(spark, inputs, "rating_log")
    return upserts.upsert_ratings(ratings, _path(spark, out_dir, "current_ratings"))


def stream_current_profiles(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert each user's preferred styles as questionnaires are submitted."""
    events = stream_table(spark, inputs, "bot_events")
    profiles = read_table(spark, inputs, "user_profiles")
    return upserts.upsert_styles(
        events, profiles, _path(spark, out_dir, "current_styles")
    ).drop("ts")


def stream_catalog_upsert(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly stored documents into the search catalogue without a full rebuild."""
    documents = stream_table(spark, inputs, "recipes_keyed")
    codes = read_table(spark, inputs, "ingredient_codes")
    return upserts.upsert_catalog(
        documents, codes, _path(spark, out_dir, "current_catalog")
    ).select(
        "recipe_id",
        "last_doc_id",
        "n_documents",
        "recipe_name",
        "image_url",
        "total",
        "food_codes",
        "subcategory_ids",
    )


def stream_page_recipes(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Extract recipes from pages as they are crawled, keeping the latest version of each page."""
    fetches = stream_table(spark, inputs, "crawl_pages")
    return upserts.upsert_page_recipes(fetches, _path(spark, out_dir, "current_pages"))


def stream_term_frequencies(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update term counts and IDF weights as recipes arrive."""
    recipes = stream_table(spark, inputs, "recipes_csv")
    path = _path(spark, out_dir, "term_counts")
    return upserts.upsert_term_counts(recipes, load_segmenter(spark, inputs), path)


def stream_daily_searches(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Count searches per food and day; late records count towards their event date."""
    topic_records = stream_table(spark, inputs, "topic_records")
    codes = read_table(spark, inputs, "ingredient_codes")
    return upserts.upsert_search_counts(
        topic_records, codes, _path(spark, out_dir, "daily_searches")
    )


def relay_outbox(
    spark: SparkSession, inputs: Source, out_dir: str, outbox: str = "events"
) -> DataFrame:
    """Relay an outbox in `out_dir` to Kafka with at-least-once delivery and return record counts by topic."""
    servers = Inputs.of(inputs).require("kafka_servers")
    path = f"{out_dir}/{OUTBOXES[outbox]}"
    # Missing files are safe to ignore: a replayed batch replaces its files, and the new ones are sent instead.
    pending = (
        spark.readStream.schema(answers.RECORD_SCHEMA)
        .option("ignoreMissingFiles", "true")
        .parquet(path)
    )
    write_to_kafka(pending, servers, f"{out_dir}/{outbox}_relay")
    return (
        spark.read.schema(answers.RECORD_SCHEMA).parquet(path).groupBy("topic").count()
    )
