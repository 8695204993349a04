"""Tests for cluster execution: efficient query plans, skew handling, shared storage and task retries."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from tests.support.compare import assert_same_rows
from wokflow.operators.joins import broadcast_if_small, lookup_join
from wokflow.operators.ranking import (
    add_row_index,
    rank_within_groups,
    running_max,
    sample_n_rows,
)
from wokflow.plans import search
from wokflow.session import materialize, shared_folder
from wokflow.sources.appends import append_new_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew thresholds."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _make_skewed_df(spark) -> DataFrame:
    return spark.range(0, 300_000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 5000)")
    )


def _fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_lookup_join_on_aggregated_table_uses_skew_join(spark, as_if_large, plan_of):
    lookup_df = spark.range(10_000).groupBy((col("id") % 5_000).alias("key")).count()
    totals_df = (
        lookup_join(_make_skewed_df(spark), lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count").alias("total"), F.max("id"))
    )
    assert sum(row.total for row in totals_df.collect()) == 600_000
    assert "skew=true" in plan_of(totals_df)


def test_lookup_join_does_not_broadcast_underestimated_left_side(spark, plan_of):
    df = spark.range(1).select(explode(sequence("id", lit(1_000_000))).alias("key"))
    joined_df = lookup_join(df, spark.range(100_000).toDF("key"), ["key"])
    assert "BuildRight" in plan_of(joined_df) and "BuildLeft" not in plan_of(joined_df)


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert lookup_join(df, lookup_df, ["key"]).collect() == [(1, "one")]
    assert dict(lookup_join(df, lookup_df, ["key"], "left").collect()) == {
        1: "one",
        2: None,
        None: None,
    }


@pytest.mark.parametrize(
    "max_bytes, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_aggregate_is_broadcast_only_if_measured_size_is_within_limit(
    spark, plan_of, max_bytes, join
):
    df = spark.range(5_000_000).withColumn("key", col("id") % 100)
    assert join in plan_of(
        lookup_join(
            df, broadcast_if_small(df.groupBy("key").count(), max_bytes), ["key"]
        )
    )


def test_search_results_are_unchanged_with_auto_broadcast_disabled(
    spark, tables, request
):
    expected_df = materialize(search.recommend_by_ingredient(spark, tables.folder))
    request.getfixturevalue("as_if_large")
    assert_same_rows(search.recommend_by_ingredient(spark, tables.folder), expected_df)


def test_ranking_splits_skewed_key_across_partitions(spark, as_if_large):
    ranked_df = rank_within_groups(_make_skewed_df(spark), ["key"], [desc("id")])
    expected = row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    assert (
        ranked_df.withColumn("expected", expected).filter("rank = expected").count()
        == 300_000
    )
    partition_counts_df = (
        ranked_df.filter("key = 0 OR rank < 0").groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 50_000


def test_running_max_propagates_across_range_partitions_of_skewed_key(
    spark, as_if_large
):
    df = _make_skewed_df(spark).withColumn(
        "value", expr("if(id % 7 = 0, hash(id), NULL)")
    )
    expected = F.max("given").over(Window.partitionBy("key").orderBy("id"))
    actual_df = running_max(
        df.withColumn("given", col("value")), ["key"], ["id"], "value"
    )
    assert (
        actual_df.withColumn("expected", expected).filter("value <=> expected").count()
        == 300_000
    )


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    sample_df = sample_n_rows(spark.range(5_000), "id", 2_000)
    assert sample_df.count() == 2_000
    assert_same_rows(
        sample_n_rows(spark.range(5_000).repartition(7), "id", 2_000), sample_df
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, out_dir):
    df = spark.range(0, 1_000, 1, 2)
    assert_same_rows(
        add_row_index(_fail_first_attempt(df), ["id"], "place"),
        df.withColumn("place", col("id")),
    )
    append_new_rows(_fail_first_attempt(df), out_dir, ["id"])
    assert_same_rows(spark.read.parquet(out_dir), df)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.rglob("part-*")) - existing_files
        and materialized_df.count() == 3
    )
    assert shared_folder(spark) == shared_folder(spark)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
