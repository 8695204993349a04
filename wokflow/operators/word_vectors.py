"""Skip-gram word vectors with negative sampling (Mikolov et al., 2013), trained on co-occurrence counts.

Skip-gram depends on a corpus only through its word co-occurrence counts. The corpus is therefore read
once, to count pairs, and training passes run over those counts, which grow far more slowly than the text.
MLlib's Word2Vec would rescan all text and collect the whole model to the driver in every pass.

Every word has a centre vector and a context vector. As in alternating least squares, one set is held
fixed while the other is fitted. That makes words independent of each other, so Spark partitions them
into shards, and the model remains a DataFrame throughout. A word's final vector is the sum of the
two (Levy, Goldberg and Dagan, 2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    stack,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wokflow.functions.arrays import mean_vector
from wokflow.operators.joins import broadcast_if_small, lookup_join
from wokflow.operators.sizing import choose_fit_partition_count
from wokflow.operators.tiles import as_matrix
from wokflow.session import materialize

NEGATIVES_PER_PAIR = 5

# Each set of vectors runs all its passes in half of these rounds. The learning rate decays linearly to zero.
_ALTERNATIONS = 6
_INITIAL_LEARNING_RATE = 0.06

# In every pass, each shard samples about this many negatives of its own from the whole vocabulary.
_NOISE_WORDS_PER_PASS = 128

_MODEL_SCHEMA = "word string, fixed array<float>, moving array<float>"


def _positive_pair_probability(dot_products: np.ndarray) -> np.ndarray:
    """Return the predicted probability that each pair comes from the corpus rather than the noise distribution."""
    return 1 / (1 + NEGATIVES_PER_PAIR * np.exp(-dot_products))


def _fit_shard(
    pairs: pa.Table, words: pa.Table, learning_rates: np.ndarray, seed: list[int]
) -> pa.Table:
    """Run one pass per learning rate, moving each centre word towards its contexts and away from negative samples."""
    if len(pairs) == 0:
        return words.select(["word", "fixed", "moving"]).slice(0, 0)
    pairs, words = pairs.sort_by(
        [(name, "ascending") for name in pairs.column_names]
    ), words.sort_by("word")
    centres, contexts = (
        pc.index_in(pairs[column], words["word"]).to_numpy()
        for column in ("word", "context")
    )
    centres, starts, sizes = np.unique(centres, return_index=True, return_counts=True)
    fixed = as_matrix(words["fixed"])
    trainable = as_matrix(words["moving"])[centres].T
    context_vectors = fixed[contexts].T.copy()
    weights = pairs["weight"].to_numpy().astype(np.float32)
    noise_weights = np.add.reduceat(weights, starts) * NEGATIVES_PER_PAIR
    negatives = np.random.default_rng(seed).permutation(
        fixed[words["is_noise"].to_numpy()]
    )

    for learning_rate, noise in zip(
        learning_rates, np.array_split(negatives, len(learning_rates))
    ):
        errors = 1 - _positive_pair_probability(
            np.einsum("dp,dp->p", trainable.repeat(sizes, axis=1), context_vectors)
        )
        positive_grad = np.add.reduceat(
            context_vectors * (weights * errors), starts, axis=1
        )
        gradient = positive_grad - noise_weights / len(noise) * (
            noise.T @ _positive_pair_probability(noise @ trainable)
        )
        # Normalize the gradient so that rare words learn as fast as frequent ones.
        trainable = trainable + learning_rate * gradient / np.maximum(
            np.linalg.norm(gradient, axis=0), 1e-20
        )

    fitted = pa.array(list(trainable.T.copy()), pa.list_(pa.float32()))
    return words.select(["word", "fixed"]).take(centres).append_column("moving", fitted)


def _fit_shards(
    pairs: DataFrame,
    replicas: DataFrame,
    n_shards: int,
    learning_rates: np.ndarray,
    seed: list[int],
) -> DataFrame:
    """Fit the `moving` vector of every centre word, using each shard's `replicas` of the vectors it needs."""

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).repartitionById(n_shards, "shard").groupBy("shard")

    shards = group_by_shard(pairs).cogroup(group_by_shard(replicas))
    return shards.applyInArrow(
        lambda shard_pairs, shard_words: _fit_shard(
            shard_pairs, shard_words, learning_rates, seed
        ),
        _MODEL_SCHEMA,
    )


@dataclass(frozen=True)
class SkipGram:
    """Skip-gram trainer. A task holds about `shard_pairs` pairs; a word has at most one pair per context word."""

    dimensions: int = 20
    window: int = 3
    min_count: int = 10
    passes: int = 100
    seed: int = 1
    shard_pairs: int = 1_000_000

    def fit(self, corpus: DataFrame) -> DataFrame:
        """Train on the `tokens` of `corpus`; return `(word, occurrences, vector)` for words that meet `min_count`."""
        counts = materialize(self._count(corpus))
        in_vocab = col("context").isNull() & (col("weight") >= self.min_count)
        noise_weight = when(in_vocab, col("weight") ** 0.75)
        n_words, n_counts, total_weight = counts.agg(
            count_if(in_vocab), count("*"), F.sum(noise_weight)
        ).first()
        n_shards = choose_fit_partition_count(
            min(2 * n_counts, n_words**2), smallest=2_000, largest=self.shard_pairs
        )
        noise_share = (noise_weight / lit(total_weight)).alias("noise_share")
        vocab = materialize(
            counts.filter(in_vocab).select(
                "word", col("weight").alias("occurrences"), noise_share
            )
        )
        pairs = materialize(
            self._deal(
                counts.dropna(), broadcast_if_small(vocab.select("word")), n_shards
            )
        )
        shard_words = pairs.select(
            "shard", explode(array("word", "context")).alias("word")
        ).distinct()
        shard_words = materialize(shard_words.withColumn("is_noise", lit(False)))

        model = vocab.select(
            "word", self._random_vector("fixed"), self._random_vector("moving")
        )
        learning_rates = np.linspace(
            _INITIAL_LEARNING_RATE, 0, 2 * self.passes, endpoint=False, dtype=np.float32
        )
        for round_idx, rates in enumerate(
            np.array_split(learning_rates, _ALTERNATIONS)
        ):
            replicas = shard_words.union(
                self.draw_negatives(vocab, n_shards, round_idx, len(rates))
            ).join(model, "word")
            model = _fit_shards(
                pairs, replicas, n_shards, rates, [self.seed, round_idx]
            )
            model = model.withColumns({"fixed": col("moving"), "moving": col("fixed")})
        vectors = model.select(
            "word", zip_with("fixed", "moving", lambda x, y: x + y).alias("vector")
        )
        return vocab.drop("noise_share").join(vectors, "word")

    def draw_negatives(
        self, vocab: DataFrame, n_shards: int, round_idx: int, n_passes: int
    ) -> DataFrame:
        """Sample `(shard, word, is_noise)` negatives in proportion to `noise_share`, resampling for each round."""
        expected_draws = col("noise_share") * (
            n_shards * n_passes * _NOISE_WORDS_PER_PASS
        )
        n_draws = floor(expected_draws + self._uniform(lit("noise"), lit(round_idx)))
        draws = vocab.filter(n_draws > 0).withColumn(
            "draw", explode(sequence(lit(1), n_draws))
        )
        shard = pmod(
            xxhash64("word", lit(round_idx)) % n_shards + col("draw"), lit(n_shards)
        ).cast("int")
        return draws.select(shard.alias("shard"), "word", lit(True).alias("is_noise"))

    def _count(self, corpus: DataFrame) -> DataFrame:
        """Count unordered word pairs, weighted by proximity. Rows with a null `context` hold unigram counts."""
        offsets = range(1, self.window + 1)
        word = col("tokens")
        shifted = [
            F.slice("tokens", offset + 1, array_size("tokens")).alias(f"after_{offset}")
            for offset in offsets
        ]
        windows = corpus.select(inline(arrays_zip("tokens", *shifted)))
        entries = [word, lit(None), lit(1)]
        for offset in offsets:
            context = col(f"after_{offset}")
            entries += [
                least(word, context),
                greatest(word, context),
                when(context.isNotNull(), self.window + 1 - offset),
            ]
        pairs = windows.select(
            stack(lit(self.window + 1), *entries).alias("word", "context", "weight")
        )
        return (
            pairs.dropna(subset="weight")
            .groupBy("word", "context")
            .agg(F.sum("weight").alias("weight"))
        )

    def _deal(self, counts: DataFrame, vocab: DataFrame, n_shards: int) -> DataFrame:
        """Return in-vocabulary pairs in both directions, each assigned to the `shard` of its centre word.

        A zero-weight self-pair keeps a word in the model even if it has no in-vocabulary context.
        """
        reversed_pairs = counts.select(
            col("context").alias("word"), col("word").alias("context"), "weight"
        )
        self_pairs = vocab.select(
            "word", col("word").alias("context"), lit(0).alias("weight")
        )
        pairs = lookup_join(
            counts.union(reversed_pairs).union(self_pairs), vocab, ["word"], "left_semi"
        )
        pairs = lookup_join(
            pairs, vocab.select(col("word").alias("context")), ["context"], "left_semi"
        )
        shard = pmod(xxhash64("word"), lit(n_shards)).cast("int")
        return pairs.select(shard.alias("shard"), "word", "context", "weight")

    def _uniform(self, *salts: Column) -> Column:
        """Return a deterministic uniform value from 0 to 1 by hashing the word, the seed and `salts`."""
        return xxhash64("word", lit(self.seed), *salts) / 2.0**64 + 0.5

    def _random_vector(self, name: str) -> Column:
        dims = sequence(lit(1), lit(self.dimensions))
        return transform(
            dims, lambda dim: ((self._uniform(lit(name), dim) - 0.5) / 4).cast("float")
        ).alias(name)


def sentence_vectors(
    corpus: DataFrame, key: str, model: DataFrame, dimensions: int
) -> DataFrame:
    """Return each sentence's mean word vector as `point`, omitting sentences with no word in `model`."""
    words = corpus.select(key, explode("tokens").alias("word"))
    vectors = lookup_join(words, model.select("word", "vector"), ["word"]).groupBy(key)
    return vectors.agg(mean_vector("vector", dimensions).alias("point"))
