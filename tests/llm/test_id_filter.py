"""Test that IdFilter has no false negatives and, given enough capacity, few false positives."""

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import documents, collect_sorted_tuples
from wokflow.llm.id_filter import FILTER_BYTES, IdFilter


@pytest.mark.parametrize(
    ("max_bytes", "most_strays"), [(FILTER_BYTES, 200), (4096, 25_000)]
)
def test_has_no_false_negatives_and_respects_size_limit(spark, max_bytes, most_strays):
    ids_df = spark.range(100_000).toDF("doc_id")
    is_member = col("doc_id") % 10 == 0
    id_filter = IdFilter.of(ids_df.filter(is_member), max_bytes)
    hit_counts = dict(id_filter.hits(ids_df).groupBy(is_member).count().collect())
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < most_strays
    assert id_filter.misses(ids_df).count() == 90_000 - hit_counts[False]
    assert sum(len(block.bitmap) for block in id_filter.blocks.collect()) <= max_bytes


def test_preserves_edge_case_rows_and_empty_filter_has_no_hits(spark):
    rows = [(None, "no id"), (-(2**63), None), (7, "twice"), (7, "twice"), (8, "other")]
    docs = documents(spark, rows)
    id_filter = IdFilter.of(documents(spark, rows[:3]))
    empty_filter = IdFilter.of(documents(spark, []))
    assert (
        collect_sorted_tuples(id_filter.hits(docs), "doc_id", "text") == rows[:4]
        and id_filter.hits(docs).columns == docs.columns
    )
    assert collect_sorted_tuples(id_filter.misses(docs), "doc_id", "text") == rows[4:]
    assert (
        empty_filter.hits(docs).isEmpty()
        and collect_sorted_tuples(empty_filter.misses(docs), "doc_id", "text") == rows
    )
