"""Tests for token corpora and word embedding training."""

from collections import Counter

import numpy as np
import pytest

from tests.plain.geometry import pairwise_cosine_similarities, top_k_matches
from tests.support.compare import assert_same_rows
from wokflow.operators.word_vectors import SkipGram


def _count_tokens(sentences: dict) -> Counter:
    return Counter(token for tokens in sentences.values() for token in tokens)


def _cooccurrence_mask(words: list[str], sentences: dict) -> np.ndarray:
    """Return a mask of word pairs that co-occur in at least three sentences with a lift of at least 2."""
    occurrences = np.array(
        [[word in tokens for word in words] for tokens in map(set, sentences.values())],
        float,
    )
    pair_counts = occurrences.T @ occurrences
    word_counts = occurrences.sum(axis=0)
    return (
        (pair_counts >= 3)
        & (pair_counts >= 2 * np.outer(word_counts, word_counts) / len(sentences))
        & ~np.eye(len(words), dtype=bool)
    )


@pytest.mark.parametrize(
    "shard_pairs", [1_000_000, 24], ids=["few shards", "many shards"]
)
def test_skip_gram_learns_synthetic_topics(spark, shard_pairs):
    rng = np.random.default_rng(1)
    sentences = [
        [f"{i % 5}-{word}" for word in rng.integers(6, size=4)] + ["salt"] * 2
        for i in range(1_000)
    ]
    sentences += [["alone"]] * 10 + [["rare", "salt"]] * 9 + [[]]
    vectors_df = SkipGram(shard_pairs=shard_pairs).fit(
        spark.createDataFrame(zip(sentences), "tokens array<string>")
    )
    vectors = {row.word: row.vector for row in vectors_df.collect()}
    assert "rare" not in vectors and any(vectors.pop("alone"))
    neighbours = top_k_matches(pairwise_cosine_similarities(vectors), 5)
    assert all(
        row["id"][0] == row["match"][0] for row in neighbours if row["id"] != "salt"
    )


def test_negatives_are_resampled_from_full_vocabulary_each_round(spark):
    vocab_df = spark.range(20_000).selectExpr(
        "string(id) AS word", "1 / 20000 AS noise_share"
    )
    samples = [
        {row.word for row in SkipGram().draw_negatives(vocab_df, 2, i, 34).collect()}
        for i in range(6)
    ]
    assert (
        len(samples[0] & samples[1]) < 0.5 * len(samples[0])
        and len(set().union(*samples)) > 0.95 * 20_000
    )


def test_vectors_are_independent_of_partitioning(spark, corpora):
    corpus_df = spark.createDataFrame(
        zip(corpora.ingredients.values()), "tokens array<string>"
    )
    assert_same_rows(
        SkipGram().fit(corpus_df.coalesce(1)), SkipGram().fit(corpus_df.repartition(5))
    )
