"""Test source targets against an iterative redistribution reference, and check that the mixes meet them."""

import random
from collections import Counter

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    documents,
    collect_sorted_tuples,
    words,
)
from tests.support.compare import group_rows
from wokflow.llm import jobs
from wokflow.llm.mixing import cyclic_weights, fixed_weights, mix_sources, plan_mix


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_job_meets_redistributed_targets(spark, corpus, texts):
    mixed = collect_by_doc_id(jobs.source_mix(spark, corpus))
    assert {doc_id: row["size"] for doc_id, row in mixed.items()} == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    rows_by_source = group_rows(mixed.values(), "source")
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)


def test_skewed_mixes_are_within_tolerance_nested_and_independent_of_partitioning(
    spark,
):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 4), "hot" if doc_id % 10 else "cold")
        for doc_id in range(20_000)
    ]
    weight_fn = fixed_weights({"hot": 4, "cold": 1})
    shares = [0.1, 0.35, 1.2]
    plan = group_rows(plan_mix(documents(spark, rows), weight_fn, shares), "share")
    for mix in plan.values():
        for source_rows in group_rows(mix, "source").values():
            assert (
                abs(
                    sum(row["size"] * row["copies"] for row in source_rows)
                    - source_rows[0]["target"]
                )
                <= 2
            )
    small, medium, large = (
        Counter({row["doc_id"]: row["copies"] for row in plan[share]})
        for share in shares
    )
    assert small < medium < large
    remixed_df = mix_sources(
        documents(spark, reversed(rows), partitions=7), weight_fn, 1.2
    )
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(remixed_df, "doc_id"))
        == large
    )


def test_includes_null_source_and_excludes_unweighted_source(spark):
    rows = [
        (None, "a b", None),
        (1, "c d", None),
        (1, "c d", None),
        (2, "e f g h i j", "left out"),
        (3, None, "empty"),
    ]
    mixed_df = mix_sources(
        documents(spark, rows), fixed_weights({None: 1, "empty": 5}), share=3
    )
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    assert (
        collect_sorted_tuples(mixed_df, "doc_id", "text")
        == [(None, "a b")] * 2 + [(1, "c d")] * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), cyclic_weights([1]), [1]).collect() == []
