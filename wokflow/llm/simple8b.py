"""Simple-8b codec: packs as many integers as possible into each 64-bit word (Anh and Moffat, 2010).

The top four bits of a word are a selector that defines the layout of its 60-bit payload. Values are encoded in
word-aligned blocks, so any range of blocks can be decoded independently of the preceding ones.
"""

import numpy as np

from wokflow.llm.batches import sizes_to_offsets

# Values per word and bits per value, indexed by selector. The first two selectors encode runs of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = np.uint64(60)
_PAYLOAD_MASK = np.uint64((1 << 60) - 1)


def _best_selectors(values: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    remaining = np.repeat(block_offsets[1:], np.diff(block_offsets)) - np.arange(
        len(values)
    )
    remaining = np.minimum(remaining, SELECTOR_COUNTS[0]).astype(np.uint8)
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    rolling_or, window_size = values.copy(), 1
    for count, bits in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_BIT_WIDTHS[-2::-1].tolist()
    ):
        # Each count is at most twice the previous one, so two overlapping windows cover the new window.
        step, window_size = count - window_size, count
        rolling_or[:-step] |= rolling_or[step:]
        fits = (rolling_or < 1 << bits) & (remaining >= count)
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value. Greedy packing is sequential, so it is vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (active := cursors < ends).any():
        cursors, ends = cursors[active], ends[active]
        is_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
    return np.flatnonzero(is_start)


def encode(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned `values` in blocks split at `block_offsets`. Return the words and the blocks' word offsets.

    A value wider than 60 bits is preceded by an escape word that holds its high bits. An escape word has
    selector 0 and a nonzero payload, which distinguishes it from a run of zeros.
    """
    selectors = _best_selectors(values, block_offsets)
    starts = _word_starts(selectors, block_offsets)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS)) * SELECTOR_BIT_WIDTHS
    ):
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= values[slot:][value_starts].astype(np.uint64) << np.uint64(
                slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_idx] |= payload & _PAYLOAD_MASK
    high_bits = values[starts].astype(np.uint64) >> _PAYLOAD_BITS
    escape_idx = np.flatnonzero(high_bits)
    word_offsets = np.searchsorted(starts, block_offsets)
    return np.insert(
        words, escape_idx, high_bits[escape_idx]
    ), word_offsets + np.searchsorted(escape_idx, word_offsets)


def decode(words: np.ndarray, dtype: np.dtype | str = "<u8") -> np.ndarray:
    """Decode any range of complete blocks. Words are self-describing, so decoding is vectorized across them."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    escape_idx = np.flatnonzero((selectors == 0) & (words != 0))
    counts = SELECTOR_COUNTS[selectors]
    counts[escape_idx] = 0
    starts = sizes_to_offsets(counts)
    values = np.zeros(starts[-1], dtype)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS)) * SELECTOR_BIT_WIDTHS
    ):
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = starts[word_idx]
        payload = words[word_idx]
        bits = int(SELECTOR_BIT_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            values[slot:][value_starts] = payload & np.uint64((1 << bits) - 1)
            payload >>= np.uint64(bits)
    values[starts[escape_idx]] |= (words[escape_idx] << _PAYLOAD_BITS).astype(dtype)
    return values
