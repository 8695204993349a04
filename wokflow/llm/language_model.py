"""A hidden Markov language model, trained with full-batch Baum-Welch, that computes exact document likelihoods.

Each word has a smoothed unigram probability, stored in a table that grows with the corpus. A hidden state
multiplies that probability by a learned lift. Frequent words have their own lifts, while the rest share
lifts by suffix class, which bounds the size of the parameters sent to each task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from wokflow.llm.batches import (
    Batches,
    select_text_as_bytes,
    bounded_ranges,
    get_data_and_offsets,
    sizes_to_offsets,
    positions_within_runs,
    rebatch,
    mix64,
)
from wokflow.llm.hmm import ExpectedCounts, Hmm, Sequences
from wokflow.llm.lexicon import Tokens, count_tokens, frequent_tokens, sum_over_tokens
from wokflow.session import materialize, materialize_parquet

# Additive smoothing pseudocount, applied to every word and to one extra entry for out-of-vocabulary words.
SMOOTHING = 0.1

_SUFFIX_BYTES = 3
_NUM_SUFFIX_CLASSES = 2048

# To bound memory, training splits long texts into consecutive chunks and limits the tokens per block.
_SEQUENCE_TOKENS = 256
_BLOCK_TOKENS = 1 << 18
_BATCH_BYTES = 6 << 20

# Start with a high self-transition probability so that states learn passage-level patterns first.
_INITIAL_SELF_TRANSITION_PROB = 0.9


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append an empty string as the end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


@dataclass(frozen=True)
class Alphabet:
    """The emission symbols: one per entry in `words`, followed by one per suffix class."""

    words: pa.Array

    def __len__(self) -> int:
        return len(self.words) + _NUM_SUFFIX_CLASSES

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        data, offsets = get_data_and_offsets(tokens)
        data = np.append(data, np.uint8(0))
        suffixes = np.zeros(len(tokens), np.uint64)
        for i in range(1, _SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << np.uint64(8)
                | data[np.where(np.diff(offsets) >= i, offsets[1:] - i, -1)]
            )
        suffix_symbols = len(self.words) + (
            mix64(suffixes) % np.uint64(_NUM_SUFFIX_CLASSES)
        ).astype(np.int32)
        return (
            pc.coalesce(pc.index_in(tokens, self.words), suffix_symbols)
            .to_numpy()
            .astype(np.uint16)
        )

    def encode(self, tokens: Tokens) -> np.ndarray:
        return self.symbols(tokens.distinct)[tokens.codes]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `lexicon` holds token counts, and `hmm` emissions are lifts over the unigram probabilities."""

    lexicon: DataFrame
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    hmm: Hmm

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, n_tokens, n_known, base_score, score)`. Counts include the end-of-text token.

        `score` is the log10 probability of the full text, marginalized over all state paths, and `base_score`
        is its log10 probability under the unigram model. `n_known` counts the tokens seen in training.

        Null or empty texts contain only the end-of-text token, and long texts are scored without chunking.
        The result has one row per distinct id and text, including null ids. Empty input produces no rows.
        """
        alphabet, hmm = self.alphabet, self.hmm

        def compute_log_lift(tokens: Tokens) -> np.ndarray:
            sequences, ranks = Sequences.interleave(
                alphabet.encode(tokens), np.diff(tokens.bounds)
            )
            return hmm.log10_likelihoods(sequences)[ranks]

        token_cols = {
            "n_known": lit(1).cast("long"),
            "gain": log10(1 + col("occurrences") / SMOOTHING),
        }
        metrics = {
            "n_tokens": lambda tokens: np.diff(tokens.bounds),
            "lift": compute_log_lift,
        }
        sums = sum_over_tokens(
            select_text_as_bytes(docs),
            split_words,
            self.lexicon.withColumns(token_cols),
            [*token_cols],
            metrics,
        )
        oov_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        base_score = col("gain") + col("n_tokens") * oov_log_prob
        scores = {
            "n_tokens": col("n_tokens").cast("long"),
            "base_score": base_score,
            "score": base_score + col("lift"),
        }
        return sums.withColumns(scores).select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        )


def _symbol_probabilities(lexicon: DataFrame, alphabet: Alphabet) -> np.ndarray:
    """Return each symbol's probability mass under the smoothed unigram distribution."""

    def map_to_symbols(batches: Batches) -> Batches:
        for batch in batches:
            symbols = alphabet.symbols(batch["token"]).astype(np.int32)
            yield pa.record_batch(
                {"symbol": symbols, "mass": batch["occurrences"].to_numpy() + SMOOTHING}
            )

    sums = (
        lexicon.mapInArrow(map_to_symbols, "symbol int, mass double")
        .groupBy("symbol")
        .sum("mass")
        .toArrow()
    )
    masses = np.full(len(alphabet), SMOOTHING / len(alphabet))
    masses[sums[0].to_numpy()] += sums[1].to_numpy()
    return masses / masses.sum()


def _encode_corpus(texts: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Materialize the corpus as blocks of interleaved symbols so that training iterations do not reread the text."""

    def encode(batches: Batches) -> Batches:
        for batch in rebatch(batches, _BATCH_BYTES):
            tokens = Tokens.of(split_words(batch["text"]))
            symbols = alphabet.encode(tokens)
            lengths = np.diff(tokens.bounds)
            n_chunks = -(-lengths // _SEQUENCE_TOKENS)
            chunk_sizes = np.minimum(
                np.repeat(lengths, n_chunks)
                - _SEQUENCE_TOKENS * positions_within_runs(n_chunks),
                _SEQUENCE_TOKENS,
            )
            offsets = sizes_to_offsets(chunk_sizes)
            for start, end in bounded_ranges(chunk_sizes, _BLOCK_TOKENS):
                block, _ = Sequences.interleave(
                    symbols[offsets[start] : offsets[end]], chunk_sizes[start:end]
                )
                yield pa.record_batch(
                    {
                        "symbols": [block.symbols.tobytes()],
                        "widths": [block.widths.tobytes()],
                    }
                )

    return materialize(texts.mapInArrow(encode, "symbols binary, widths binary"))


def _expected_counts(corpus: DataFrame, hmm: Hmm) -> ExpectedCounts:
    """Run one E-step over all blocks. Each task accumulates partial counts, which Spark sums element-wise."""
    n_states, n_symbols = hmm.emissions.shape
    shape = (n_states, 1 + n_states + n_symbols)
    state_cols = [f"state_{state}" for state in range(n_states)]
    hmm = Hmm(*[param.astype(np.float32) for param in hmm])

    def accumulate_counts(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            for symbols, widths in zip(batch["symbols"], batch["widths"]):
                block = Sequences(
                    np.frombuffer(symbols.as_buffer(), np.uint16),
                    np.frombuffer(widths.as_buffer(), int),
                )
                total += np.column_stack(hmm.expected_counts(block))
        nonzero_indices = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *total[:, nonzero_indices]], names=["column", *state_cols]
        )

    schema = ", ".join(["column long", *[f"{name} double" for name in state_cols]])
    nonzero_indices, *sums = (
        corpus.mapInArrow(accumulate_counts, schema)
        .groupBy("column")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    total = np.zeros(shape)
    total[:, nonzero_indices.to_numpy()] = [column.to_numpy() for column in sums]
    return ExpectedCounts(
        total[:, 0], total[:, 1 : 1 + n_states], total[:, 1 + n_states :]
    )


def _maximisation_step(counts: ExpectedCounts, symbol_probs: np.ndarray) -> Hmm:
    """Run the M-step, smoothing starts, transitions and each symbol with one pseudocount spread across the states."""
    n_states = len(counts.starts)
    starts = counts.starts + 1 / n_states
    transitions = counts.transitions + 1 / n_states
    occupancy = counts.emissions.sum(axis=1, keepdims=True) + 1
    state_given_symbol = counts.emissions + occupancy / occupancy.sum()
    state_given_symbol /= state_given_symbol.sum(axis=0)
    lifts = state_given_symbol / (state_given_symbol @ symbol_probs)[:, None]
    return Hmm(
        starts / starts.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        lifts,
    )


def train_language_model(
    docs: DataFrame,
    n_states: int = 12,
    n_iterations: int = 6,
    max_word_symbols: int = 8192,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in `docs` and run `n_iterations` of Baum-Welch over the full corpus.

    At most `max_word_symbols` words get a dedicated symbol. All rows are used, including duplicates, and a null
    text contains only the end-of-text token. If `docs` is empty, the model assigns every text probability 1.
    """
    if max_word_symbols + _NUM_SUFFIX_CLASSES > 1 << 16:
        raise ValueError("symbols must fit in 16 bits")
    texts = select_text_as_bytes(docs).select("text")
    lexicon = materialize_parquet(count_tokens(texts, split_words))
    n_tokens, n_distinct = lexicon.agg(F.sum("occurrences"), count("*")).first()
    # Exclude words seen only once: a single occurrence does not predict which states will emit the word.
    words = frequent_tokens(
        lexicon.filter(col("occurrences") > 1), max_word_symbols
    ).toArrow()["token"]
    alphabet = Alphabet(words.combine_chunks().sort())
    symbol_probs = _symbol_probabilities(lexicon, alphabet)
    corpus = _encode_corpus(texts, alphabet)

    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    lifts = np.random.default_rng(seed).lognormal(size=(n_states, len(alphabet)))
    hmm = Hmm(
        np.full(n_states, 1 / n_states),
        transitions,
        lifts / (lifts @ symbol_probs)[:, None],
    )
    for _ in range(n_iterations):
        hmm = _maximisation_step(_expected_counts(corpus, hmm), symbol_probs)
    return LanguageModel(lexicon, n_tokens or 0, n_distinct, alphabet, hmm)
