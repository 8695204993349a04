"""Tests for vector and text nearest-neighbour search against a brute-force baseline."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.plain.corpora import compute_tfidf_vectors
from tests.plain.geometry import pairwise_cosine_similarities, top_k_matches
from tests.support.compare import group_ranked_rows, collect_rows
from wokflow.operators.similar_texts import find_similar_documents
from wokflow.sources.tables import read_table

MATCH_COLUMNS = ["id", "rank", "match", "score"]


@pytest.fixture(scope="module")
def cosines(tables) -> dict:
    return pairwise_cosine_similarities(
        {row["vec_id"]: row["embedding"] for row in tables.rows("embeddings")}
    )


def _random_vectors(count: int, dimensions: int, seed: int) -> dict:
    return dict(
        enumerate(
            np.random.default_rng(seed)
            .normal(size=(count, dimensions))
            .astype("float32")
            .tolist()
        )
    )


def _make_vector_df(spark, vectors: dict):
    return spark.createDataFrame(vectors.items(), "id bigint, vector array<float>")


def _text_cosine_similarities(documents: dict, owners: dict) -> dict:
    vectors = compute_tfidf_vectors(documents)
    postings = defaultdict(list)
    for key, weights in vectors.items():
        for term in weights:
            postings[term].append(key)
    scores = {key: Counter() for key in vectors}
    for key, weights in vectors.items():
        for term, weight in weights.items():
            scores[key].update(
                {
                    other: weight * vectors[other][term]
                    for other in postings[term]
                    if owners[other] != owners[key]
                }
            )
    return scores


def _assert_scores_and_ranking(matches: list[dict], scores: dict, k: int) -> None:
    rankings = group_ranked_rows(matches, "id")
    assert {key: len(rankings.get(key, [])) for key in scores} == {
        key: min(k, len(scores[key])) for key in scores
    }
    for key, rows in rankings.items():
        assert len({row["match"] for row in rows}) == len(rows)
        assert [row["score"] for row in rows] == pytest.approx(
            [dict(scores[key])[row["match"]] for row in rows]
        )
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["match"]))


def _total(matches: list[dict]) -> float:
    return sum(row["score"] for row in matches)


def test_top_weighted_terms_recover_matches_missed_by_blocking_passes(spark):
    rng = np.random.default_rng(7)
    documents = {key: list(map(str, rng.integers(40, size=3))) for key in range(90)}
    df = spark.createDataFrame(
        zip(documents, documents, documents.values()), ["id", "owner", "terms"]
    )
    expected = top_k_matches(
        _text_cosine_similarities(documents, dict(zip(documents, documents))), 30
    )
    assert _total(
        collect_rows(find_similar_documents(df, k=30, quality=1, block_rows=13))
    ) == pytest.approx(_total(expected))


def test_finds_similar_descriptions_with_small_blocks(spark, corpora):
    owners = {key: corpora.export[key]["recipe_id"] for key in corpora.keywords}
    rows = zip(owners, owners.values(), corpora.keywords.values())
    matches = collect_rows(
        find_similar_documents(
            spark.createDataFrame(rows, ["id", "owner", "terms"]), block_rows=32
        )
    )
    scores = _text_cosine_similarities(corpora.keywords, owners)
    _assert_scores_and_ranking(matches, scores, 5)
    assert _total(matches) >= 0.9 * _total(top_k_matches(scores, 5))


def test_finds_similar_documents_across_blocks_with_many_duplicates(spark):
    rng = np.random.default_rng(5)
    documents = {
        key: [f"{key % 40}-{term}" for term in rng.integers(12, size=6)] + ["salt"]
        for key in range(1_200)
    }
    documents.update(dict.fromkeys(range(0, 1_200, 3), ["stock", "text"]))
    documents.update({-1: ["rare", "alone"], -2: ["rare"], -3: ["unique"], -4: []})
    owners = {key: 0 if key % 6 == 0 else key for key in documents}
    df = spark.createDataFrame(
        zip(documents, owners.values(), documents.values()), ["id", "owner", "terms"]
    )
    matches = collect_rows(find_similar_documents(df, block_rows=32))
    scores = _text_cosine_similarities(documents, owners)
    _assert_scores_and_ranking(matches, scores, 5)
    assert _total(matches) >= 0.9 * _total(top_k_matches(scores, 5))
