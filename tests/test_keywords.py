"""Tests for description tokenization, TF-IDF, keyword extraction and keyword clustering."""

import numpy as np
import pytest

from tests.plain import text
from tests.plain.corpora import top_keywords
from tests.support.compare import group_rows, select_columns
from wokflow.operators import clustering


@pytest.fixture(scope="module")
def expected_keywords(corpora) -> list[dict]:
    keywords_by_id = top_keywords(corpora.keywords)
    rows = select_columns(
        corpora.described.values(), "row_id", "recipe_id", "recipe_name"
    )
    return [{**row, "keywords": keywords_by_id[row["row_id"]]} for row in rows]


def _to_feature_matrix(rows: list[dict]) -> np.ndarray:
    word_to_index = {
        word: i
        for i, word in enumerate({word for row in rows for word in row["keywords"]})
    }
    features = np.zeros((len(rows), len(word_to_index)))
    for vector, row in zip(features, rows):
        vector[[word_to_index[word] for word in row["keywords"]]] = 1
    return features


def test_cluster_keywords_recovers_synthetic_groups(spark):
    rows = [
        (group, [f"{group}a", f"{group}b", f"{group}-{i}"])
        for group in range(4)
        for i in range(30)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows + [(4, [])] * 60)]
    documents_df = spark.createDataFrame(
        rows, "id int, planted int, keywords array<string>"
    )
    clusters = group_rows(clustering.cluster_keywords(documents_df, k=5), "cluster")
    actual = sorted(
        sorted({row["planted"] for row in members}) for members in clusters.values()
    )
    assert actual == [[0], [1], [2], [3], [4]]


def test_elbow_skips_k_above_distinct_point_count(spark):
    df = spark.createDataFrame(
        enumerate([["a", "b"], ["b", "a"], ["c"], []]), "id int, keywords array<string>"
    )
    assert {
        row.k: row.sse for row in clustering.keyword_elbow(df, sizes=[3, 4]).collect()
    } == {3: 0}


def test_large_vocabulary_has_no_feature_collisions(spark):
    # Two groups of 15,000 documents, with ten unique keywords per document. A collision would lower the squared errors.
    keywords_expr = "transform(sequence(1, 10), n -> concat(id, '-', n))"
    df = spark.range(30_000).selectExpr(
        f"array_append({keywords_expr}, concat('group', id % 2)) AS keywords"
    )
    (row,) = clustering.keyword_elbow(df, sizes=[2]).collect()
    assert (row.total_ss, row.sse) == (300_000 - 10 + 15_000, 300_000 - 20)


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(clustering, "_ATTEMPTS", 1)
    df = spark.range(50).selectExpr(
        "id", "array(string(id)) AS keywords", "sqrt(id) AS measure"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        clustering.cluster_keywords(df, k=3)
    with pytest.raises(RuntimeError, match="did not settle"):
        clustering.cluster_measures(df, "id", ["measure"], k=20)
