"""Vectorized operations on Arrow text batches: rebatching by size, word tokenization and sliding-window hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wokflow.llm.text import document_id, text_or_empty

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def select_text_as_bytes(docs: DataFrame) -> DataFrame:
    """Select `(doc_id, text)` with the text as non-null UTF-8 bytes."""
    return docs.select(
        document_id().alias("doc_id"), text_or_empty().cast("binary").alias("text")
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run, given the sizes of consecutive runs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most `limit`. An oversized item gets its own range."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def rebatch(
    batches: Batches, max_bytes: int, row_overhead: int = 32
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of at most `max_bytes`.

    Each row counts as its `text` size plus `row_overhead` bytes. Rows are never split, even if oversized.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + row_overhead
        )
        for start, stop in bounded_ranges(sizes, max_bytes // 8):
            slice_bytes = sizes[start:stop].sum()
            if buffer and buffered_bytes + slice_bytes > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes += slice_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def iter_rows(batches: Batches, at_once: int) -> Iterator[dict]:
    """Yield each row as a dict, converting at most `at_once` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch[start : start + at_once].to_pylist()


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary or string array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at `offsets`, given in rows rather than bytes."""
    data = np.ascontiguousarray(data)
    row_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    byte_offsets = (
        pa.array(np.asarray(offsets, np.int64) * row_bytes)
        .cast(pa.int32())
        .buffers()[1]
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(data.ravel().view(np.uint8))],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


class Words(NamedTuple):
    """The words of a batch of texts, in flat arrays. Text `i` has the words from `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts` on ASCII whitespace."""
        data, offsets = get_data_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, processed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + GOLDEN_RATIO_64 * lengths.view(np.uint64))
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_tail_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_tail_blocks)
            offsets = 8 * (positions_within_runs(n_tail_blocks) + 1)
            tail_blocks = (
                blocks[self.starts[word_idx] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(tail_blocks - GOLDEN_RATIO_64 * offsets.view(np.uint64)),
                sizes_to_offsets(n_tail_blocks)[:-1],
            )
        return hashes

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values at each position. Callers must skip windows that run past the end."""
    rolling_hashes = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes[:-step] += hashes[step:]
    return mix64(rolling_hashes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `numpy.unique` on large arrays."""
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )
