"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, input order or restarts."""

import json
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.plain.corpora import Corpora, document_frequencies, idf
from tests.plain.crawl import Crawl
from tests.support.compare import assert_same_rows, select_columns, collect_rows
from tests.support.tables import Tables, march_timestamp
from wokflow.plans import ratings_sql, search_sql, streams, streams_sql
from wokflow.sources.tables import Inputs, stream_table
from wokflow.sources.versions import MergedTable
from wokflow.streaming import sinks, upserts

RECIPE_FIELDS = {
    "recipe_id": int,
    "recipe_name": str,
    "subcategory_id": int,
    "image_url": str,
}


def _has_fields(value, schema: dict) -> bool:
    def matches_type(field, dtype: type) -> bool:
        return (
            field is None
            or type(field) is dtype
            and (dtype is not int or -(2**63) <= field < 2**63)
        )

    return isinstance(value, dict) and all(
        matches_type(value.get(name), dtype) for name, dtype in schema.items()
    )


def _decoded_results(tables: Tables) -> list[dict]:
    rows = []
    for record in tables.sql(
        f"FROM ({streams_sql.DECODED_RECORDS}) WHERE topic = 'results' AND message IS NOT NULL"
    ):
        try:
            message = json.loads(record["message"])
        except ValueError:
            continue
        if not _has_fields(message, {"request_id": int, "recipes": list}):
            continue
        recipes = message.get("recipes") or []
        if all(_has_fields(recipe, RECIPE_FIELDS) for recipe in recipes):
            for rank, recipe in enumerate(recipes, 1):
                ids = {
                    "record_id": record["record_id"],
                    "user_id": record["user_id"],
                    "rank": rank,
                }
                fields = {name: recipe.get(name) for name in RECIPE_FIELDS}
                rows.append({**ids, "request_id": message.get("request_id"), **fields})
    return rows


def _page_recipes(tables: Tables) -> list[dict]:
    pages = [
        page | page["fields"]
        for page in Crawl(tables.rows("crawl_pages")).recipe_pages
        if not page["missing"]
    ]
    for page in pages:
        page["n_ingredients"] = len(
            page["ingredient_names" if page["site"] == "keyed" else "ingredients"]
        )
    return select_columns(
        pages,
        "site",
        "url",
        "fetch_id",
        "description",
        "author_id",
        "n_ingredients",
        "steps",
        "image_url",
    )


def _term_counts(tables: Tables) -> list[dict]:
    documents = Corpora(tables).keywords
    term_counts = Counter(term for terms in documents.values() for term in terms)
    return [
        {
            "term": term,
            "n_occurrences": term_counts[term],
            "n_documents": count,
            "idf": idf(count, len(documents)),
        }
        for term, count in document_frequencies(documents).items()
    ]


# Maps each job to its source table and the SQL query or function that computes its expected final result.
STREAMS = {
    streams.stream_read_topics: ("topic_records", streams_sql.DECODED_RECORDS),
    streams.stream_publish_events: ("bot_events", streams_sql.PUBLISHED_EVENTS),
    streams.stream_recommend: ("topic_records", streams_sql.SEARCH_ANSWERS),
    streams.stream_decode_results: ("topic_records", _decoded_results),
    streams.stream_feedback_ratings: ("topic_records", streams_sql.FEEDBACK_RATINGS),
    streams.stream_photo_recommend: ("photo_messages", search_sql.PHOTO_REPLIES),
    streams.stream_current_ratings: ("rating_log", ratings_sql.LATEST_RATINGS),
    streams.stream_current_profiles: ("bot_events", streams_sql.CURRENT_STYLES),
    streams.stream_catalog_upsert: ("recipes_keyed", streams_sql.CURRENT_CATALOG),
    streams.stream_page_recipes: ("crawl_pages", _page_recipes),
    streams.stream_term_frequencies: ("recipes_csv", _term_counts),
    streams.stream_daily_searches: ("topic_records", streams_sql.DAILY_SEARCHES),
}


def _delete_last_commit(out_dir: str) -> None:
    """Simulate a crash after a micro-batch writes its output but before it is committed to the checkpoint."""
    (commits_dir,) = Path(out_dir).glob("*.checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def _sums(rows):
    return rows.groupBy("key").agg(F.sum("count").alias("count"))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, tables, scratch, out_dir, job
):
    table, expected = STREAMS[job]
    rows = tables.rows(table)
    random.Random(1).shuffle(rows)
    inputs = Inputs(tables.folder, tables={table: Inputs(scratch.folder).path(table)})

    scratch.add(table, rows[::2])
    assert not job(spark, inputs, out_dir).isEmpty()
    _delete_last_commit(out_dir)
    scratch.add(table, rows[1::2])
    assert_same_rows(
        job(spark, inputs, out_dir),
        expected(tables) if callable(expected) else tables.sql(expected),
    )


def test_table_is_readable_while_stream_runs_with_trigger_interval(
    spark, scratch, out_dir
):
    table = upserts.get_rating_table(spark, f"{out_dir}/current_ratings")
    scratch.add("rating_log", [])
    spark.conf.set(sinks.TRIGGER_INTERVAL_KEY, "100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_current_ratings, spark, scratch.folder, out_dir
        )
        try:
            for day in (1, 2):
                rating = {
                    "user_id": "U1",
                    "recipe_id": 1,
                    "rating": day,
                    "ts": march_timestamp(day),
                }
                scratch.add("rating_log", [rating])
                deadline = time.monotonic() + 60
                while collect_rows(table.read()) != [rating]:
                    assert time.monotonic() < deadline and not future.done()
        finally:
            spark.conf.unset(sinks.TRIGGER_INTERVAL_KEY)
            for query in spark.streams.active:
                query.stop()


def test_failed_batch_is_reprocessed_on_restart(spark, scratch, out_dir):
    scratch.add("rating_log", [{"rating": 1}, {"rating": 2}])

    def run_stream(expr):
        stream_df = stream_table(spark, scratch.folder, "rating_log")
        return sinks.write_to_batch_dirs(
            stream_df, lambda df: df.select(expr.alias("value")), out_dir, "value int"
        )

    with pytest.raises(StreamingQueryException):
        run_stream(
            when(col("rating") == 2, raise_error("made-up failure")).otherwise(
                col("rating")
            )
        )
    assert_same_rows(run_stream(col("rating")), [{"value": 1}, {"value": 2}])


def test_upsert_table_is_idempotent_and_compacts_across_batches(spark, out_dir):
    table = MergedTable(spark, out_dir, "key int, count bigint", _sums, fold_every=2)
    assert collect_rows(table.read()) == []
    for batch_id in range(7):
        for _ in ("delivered", "replayed"):
            table.upsert(spark.range(1).selectExpr("1 AS key", "1 AS count"), batch_id)
        assert collect_rows(table.read()) == [{"key": 1, "count": batch_id + 1}]
    assert len(list(Path(out_dir).iterdir())) <= 4
    with pytest.raises(ValueError, match="lost its checkpoint"):
        table.upsert(table.read(), 0)
