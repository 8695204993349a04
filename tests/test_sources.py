"""Tests for file formats, JDBC reads and writes, and crash-safe appends."""

import csv
import itertools
import json
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.compare import assert_same_rows
from wokflow.plans import store
from wokflow.sources.appends import append_new_rows
from wokflow.sources.csv_files import read_csv, write_csv
from wokflow.sources.database import Database
from wokflow.sources.documents import restore_backup
from wokflow.sources.rating_files import read_rating_files, write_rating_files
from wokflow.sources.schemas import SCHEMAS
from wokflow.sources.tables import Inputs, read_table
from wokflow.sources.text_files import read_dictionary, write_verified_corpus


@pytest.fixture
def database(spark):
    """Yield an embedded in-memory Derby database, configured through the Spark session."""
    spark.conf.set(
        "spark.wokflow.database.url",
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true",
    )
    yield Database.from_settings(spark)
    spark.conf.unset("spark.wokflow.database.url")


def test_csv_round_trip_preserves_edge_case_strings(spark, out_dir):
    rows = [
        {"first": text, "items": [text, None], "last": text}
        for text in [*EDGE_CASE_STRINGS, None]
    ]
    df = spark.createDataFrame(
        rows + [dict.fromkeys(rows[0])],
        "first string, items array<string>, last string",
    )
    write_csv(df, out_dir)
    assert_same_rows(read_csv(spark, out_dir, df.schema), df)


def test_read_csv_handles_bom_and_infers_schema(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        'id,name\r\n1,"湯\r\n麵"\r\n2,NA\r\n'.encode("utf-8-sig")
    )
    assert read_csv(spark, str(tmp_path / "export.csv")).select(
        "id", "name"
    ).collect() == [(1, "湯\r\n麵"), (2, "NA")]


def test_read_csv_preserves_rows_and_whitespace_with_mixed_line_endings(
    spark, tmp_path
):
    (tmp_path / "mixed.csv").write_bytes(
        b'id,name\r\n1,a \n2,b \r\n\r\n3,"c\r\nd"\r\n4,\r\n5,""\r\n6,e\n'
    )
    expected = [(1, "a "), (2, "b "), (3, "c\r\nd"), (4, None), (5, ""), (6, "e")]
    assert all(
        read_csv(spark, str(path)).collect() == expected
        for path in (tmp_path / "mixed.csv", tmp_path)
    )


def test_duplicate_export_rows_get_distinct_generated_ids(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "recipe_id,recipe_name,description,ingredients,steps,likes_text,views_text\n"
        + "1,,,,,,\n" * 2
    )
    assert (
        read_table(spark, Inputs(export_csv=str(path)), "recipes_csv")
        .distinct()
        .count()
        == 2
    )


def test_read_dictionary_accepts_optional_frequency_and_tag(spark, tmp_path):
    (tmp_path / "words.txt").write_text(
        "番茄 12 n\r\n\r\n起司\r\n雞蛋 3\r\n", encoding="utf-8-sig"
    )
    assert dict(read_dictionary(spark, str(tmp_path / "words.txt")).collect()) == {
        "番茄": 12,
        "起司": 1,
        "雞蛋": 3,
    }


def test_write_verified_corpus_raises_on_round_trip_mismatch(spark, out_dir):
    with pytest.raises(ValueError, match="does not read back"):
        write_verified_corpus(
            spark.createDataFrame([(["two words"],)], ["tokens"]), out_dir
        )


def test_rating_files_round_trip(spark, tables, out_dir):
    write_rating_files(read_table(spark, tables.folder, "rating_log"), out_dir)
    assert_same_rows(read_rating_files(spark, out_dir), tables.rows("rating_log"))


def test_large_rating_file_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "day.csv"
    path.write_text(
        "user_id,recipe_id,rating,ts\n" + '"U,1",7,5,2024-03-02 12:00:00\n' * 400_000
    )
    ratings_df = read_rating_files(spark, str(path))
    assert ratings_df.select(spark_partition_id()).distinct().count() > 1
    assert ratings_df.groupBy("user_id", "rating").count().collect() == [
        ("U,1", 5, 400_000)
    ]


def test_backup_is_idempotent_and_restorable(spark, tables, out_dir):
    for _ in range(2):
        store.backup_recipes_json(spark, tables.folder, out_dir)
    restored_df = store.restore_recipes_json(
        spark, Inputs(backup=f"{out_dir}/store_backup")
    )
    assert_same_rows(restored_df, tables.rows("recipes_keyed"))


def test_restore_backup_reads_json_arrays_and_rejects_truncated_files(
    spark, tables, tmp_path
):
    documents = tables.rows("recipes_keyed")
    path = tmp_path / "backup.json"
    path.write_text(json.dumps(documents, indent=2))
    assert_same_rows(
        restore_backup(spark, str(path), SCHEMAS["recipes_keyed"], arrays=True),
        documents,
    )

    # Simulate a truncated backup file.
    path.write_text(json.dumps(documents)[:-20])
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        restore_backup(
            spark, str(path), SCHEMAS["recipes_keyed"], arrays=True
        ).collect()


def test_append_after_interrupted_write_adds_each_row_once(spark, out_dir):
    append_new_rows(spark.range(3), out_dir, ["id"])
    # Simulate output left by a committed task whose job never committed.
    spark.range(3, 5).write.parquet(
        str(Path(out_dir, "_temporary", "0", "task_0001_m_000000"))
    )
    append_new_rows(spark.range(6), out_dir, ["id"])
    assert_same_rows(spark.read.parquet(out_dir), spark.range(6))


def test_database_read_deduplicates_rows_from_task_retries(spark, database):
    df = spark.createDataFrame([(1,), (1,), (2,)], "value int")
    database.append(df, "numbers")
    written_df = spark.read.jdbc(database.url, "numbers")
    spark.createDataFrame(written_df.collect(), written_df.schema).write.jdbc(
        database.url, "numbers", "append"
    )
    assert_same_rows(database.read(spark, "numbers"), df)
