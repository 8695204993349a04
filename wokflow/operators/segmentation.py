"""Segment unspaced Chinese text into its most probable sequence of dictionary words.

A position that no dictionary word spans is a boundary in every segmentation. Such positions are frequent,
so a batch of texts splits into many short, independent chunks, which NumPy segments all at once.
"""

from collections.abc import Sequence
from decimal import Context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    regexp_extract_all,
    struct,
)

from wokflow.functions.arrays import as_structs
from wokflow.operators.joins import lookup_and_aggregate
from wokflow.session import materialize

# Word lists of up to this many characters in total (about two million words) are broadcast.
MAX_BROADCAST_CHARACTERS = 5_000_000

_BATCH_BYTES = 4 << 20

# A cost is a negative log-probability, stored in fixed point (20 decimals) as a coarse and a fine integer. Sums
# are then exact, so equally probable segmentations tie instead of being decided by floating-point error.
_COARSE, _FINE = 2**30, 2**36


def _word_costs(frequencies: np.ndarray, total_freq: int) -> np.ndarray:
    ctx, (unique_freqs, inverse) = Context(prec=30), np.unique(
        frequencies, return_inverse=True
    )
    costs = (
        ctx.ln(ctx.divide(total_freq, frequency)) for frequency in unique_freqs.tolist()
    )
    fixed_point = [
        divmod(round(ctx.multiply(cost, _COARSE * _FINE)), _FINE) for cost in costs
    ]
    return np.array(fixed_point, np.int64).reshape(-1, 2)[inverse]


def _slice_strings(text: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the strings between consecutive byte `offsets` without copying the text."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.copy()), pa.py_buffer(text)
    )


def _min_cost_boundaries(
    size: int, starts: np.ndarray, lengths: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost segmentation as a boundary mask over positions 0 to `size`; longer pieces win ties."""
    span_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    is_boundary = span_deltas.cumsum() == 0
    boundaries = np.flatnonzero(is_boundary)
    remaining = boundaries[is_boundary.cumsum()[starts]] - starts

    # Dynamic programming: work backwards through each chunk to find the minimum cost of every suffix.
    min_costs = np.zeros((size, 2), np.int64)
    best_lengths = np.ones(size, np.int64)
    sort_keys = remaining * (lengths.max() + 1) + lengths
    order = np.argsort(
        sort_keys.astype(np.min_scalar_type(sort_keys.max())), kind="stable"
    )
    for group in np.split(order, np.flatnonzero(np.diff(sort_keys[order])) + 1):
        positions = starts[group]
        length = lengths[group[0]]
        suffix_len = remaining[group[0]]
        totals = costs.take(group, axis=0) + (
            min_costs.take(positions + length, axis=0) if length < suffix_len else 0
        )
        if length > 1:
            # Rounding adds at most one fine unit per remaining character.
            no_worse = (totals - min_costs.take(positions, axis=0)) @ [
                float(_FINE),
                1.0,
            ] <= suffix_len
            positions = positions[no_worse]
            totals = totals[no_worse]
        min_costs[positions], best_lengths[positions] = totals, length

    positions = boundaries[:-1]
    while len(positions):
        positions = positions + best_lengths[positions]
        positions = positions[~is_boundary[positions]]
        is_boundary[positions] = True
    return is_boundary


def _index_dictionary(
    entries: pa.Table, total_freq: int | None = None
) -> tuple[dict, list[str]]:
    """Split `(word, freq)` entries into words and costs indexed by length, and stop words (null frequency)."""
    words, frequencies = (
        entries.drop_null().group_by("word").aggregate([("freq", "max")]).columns
    )
    total_freq = total_freq or sum(frequencies.to_pylist()) or 1
    lengths = pc.utf8_length(words).to_numpy()
    costs = _word_costs(frequencies.to_numpy(), total_freq)
    # The last cost in each array is for out-of-vocabulary characters.
    by_length = {
        length: (
            words.filter(lengths == length),
            np.vstack([costs[lengths == length], _word_costs([1], total_freq)]),
        )
        for length in {1, *np.unique(lengths).tolist()}
    }
    return by_length, entries["word"].filter(entries["freq"].is_null()).to_pylist()


def _candidate_pieces(
    text: bytes, offsets: np.ndarray, by_length: dict
) -> list[np.ndarray]:
    """Return the start, length and cost of every character and every dictionary match."""
    candidates = []
    for length, (words, costs) in by_length.items():
        strides = [
            np.arange(start, len(offsets), length)
            for start in range(min(length, len(offsets)))
        ]
        substrings = pa.chunked_array(
            [_slice_strings(text, offsets[positions]) for positions in strides]
        )
        word_indices = (
            pc.index_in(substrings, words.cast(pa.large_string()))
            .fill_null(-1)
            .to_numpy()
        )
        is_candidate = (word_indices >= 0) | (length == 1)
        starts = np.concatenate([positions[:-1] for positions in strides])[is_candidate]
        candidates.append(
            (
                starts,
                np.full(len(starts), length),
                costs.take(word_indices[is_candidate], axis=0),
            )
        )
    return list(map(np.concatenate, zip(*candidates)))


def _segment_texts(
    texts: pa.Array, by_length: dict, stop_words: list[str], with_pieces: bool
) -> pa.Array:
    """Segment each text into a struct of `tokens` and, optionally, `pieces`."""
    excluded_by_field = ({"pieces": [" "]} if with_pieces else {}) | {
        "tokens": [" ", *stop_words]
    }

    def segment_batch(batch: Sequence[bytes]) -> pa.Array:
        text = b"".join(batch)
        text_offsets = np.cumsum([0, *map(len, batch)])
        offsets = np.append(
            np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text)
        )
        offsets = offsets[
            _min_cost_boundaries(
                len(offsets) - 1, *_candidate_pieces(text, offsets, by_length)
            )
        ]
        pieces = _slice_strings(text, offsets).cast(pa.string())
        arrays = []
        for excluded in excluded_by_field.values():
            mask = ~pc.is_in(pieces, pa.array(excluded)).to_numpy(zero_copy_only=False)
            arrays.append(
                pa.ListArray.from_arrays(
                    offsets[:-1][mask].searchsorted(text_offsets), pieces.filter(mask)
                )
            )
        return pa.StructArray.from_arrays(arrays, list(excluded_by_field))

    padded_texts = np.array(
        [f"{text or ''} ".encode() for text in texts.to_pylist()], object
    )
    batch_ids = np.cumsum(list(map(len, padded_texts))) // _BATCH_BYTES
    return pa.concat_arrays(
        map(
            segment_batch,
            np.split(padded_texts, np.flatnonzero(np.diff(batch_ids)) + 1),
        )
    )


class Segmenter:
    """Segments texts with a `(word, freq)` dictionary and removes the words in a `(word)` stop list.

    A word's probability is its maximum listed frequency divided by the sum of those maxima; an
    out-of-vocabulary character has frequency 1. Word lists within the size limit are broadcast to avoid
    a shuffle. Larger ones are joined to each text's substrings instead, with the same result.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        stop_words: DataFrame,
        max_broadcast: int = MAX_BROADCAST_CHARACTERS,
    ):
        entries = dictionary.filter(col("freq") > 0).unionByName(
            stop_words, allowMissingColumns=True
        )
        entries = entries.filter(col("word").rlike(r"\A[^ ]+\z")).select("word", "freq")
        n_chars, self._lengths = entries.agg(
            F.sum(F.length("word")), collect_set(F.length("word"))
        ).first()
        self._broadcast = self._entries = self._total = None
        if (n_chars or 0) <= max_broadcast:
            self._broadcast = entries.sparkSession.sparkContext.broadcast(
                _index_dictionary(entries.toArrow())
            )
        else:
            deduplicated = entries.groupBy("word", col("freq").isNull()).agg(
                F.max("freq").alias("freq")
            )
            self._entries = materialize(deduplicated.select("word", "freq"))
            self._total = int(
                self._entries.agg(F.sum(col("freq").cast("decimal(38,0)"))).first()[0]
                or 1
            )

    def segment(
        self,
        df: DataFrame,
        keys: Sequence[str],
        text: Column,
        with_pieces: bool = False,
    ) -> DataFrame:
        """Add a `tokens` column for `text` and, optionally, a `pieces` column that retains stop words.

        Words never span a space. `keys` must uniquely identify a row.
        """
        broadcast = self._broadcast
        total_freq = self._total

        def segment_broadcast(texts: pa.Array) -> pa.Array:
            return _segment_texts(texts, *broadcast.value, with_pieces)

        def segment_joined(texts: pa.Array, entries: pa.Array) -> pa.Array:
            return _segment_texts(
                texts,
                *_index_dictionary(
                    pa.Table.from_struct_array(entries.flatten()), total_freq
                ),
                with_pieces,
            )

        source = df.withColumn("_text", text)
        segment_fn = segment_broadcast
        input_cols = ["_text"]
        if broadcast is None:
            source = self._with_entries(source, keys)
            segment_fn = segment_joined
            input_cols = ["_text", "_entries"]
        result_type = (
            "pieces array<string>, " if with_pieces else ""
        ) + "tokens array<string>"
        # Marked non-deterministic only so that Spark does not inline the UDF into filters and evaluate it twice.
        segmented = source.withColumn(
            "_words",
            arrow_udf(segment_fn, result_type).asNondeterministic()(*input_cols),
        )
        return segmented.select(*df.columns, "_words.*")

    def _with_entries(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add an `_entries` column with the dictionary and stop-word entries that occur in each row's text."""
        substrings = [
            regexp_extract_all("_text", lit(f"(?=([^ ]{{{size}}}))"))
            for size in self._lengths
        ]
        df = df.withColumn(
            "_candidates", as_structs(array_distinct(concat(*substrings)), "word")
        )
        entries = self._entries.select("word", struct("word", "freq").alias("entry"))
        return lookup_and_aggregate(
            df, keys, "_candidates", entries, "word", _entries=collect_list("entry")
        )
