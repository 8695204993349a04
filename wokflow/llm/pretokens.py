"""Split texts at boundaries that no token can span, so that each distinct pre-token is tokenized only once.

A pre-token starts at a space or line feed that follows a visible character and ends at the next such boundary.
Both supported tokenizer types produce the same tokens for a whole text as for its individual pre-tokens.
Each validates this property when its model file is loaded.
"""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wokflow.llm.batches import binary_array, get_data_and_offsets, sizes_to_offsets

# Non-ASCII whitespace, plus the SentencePiece space marker.
_MULTIBYTE_SPACES = (
    "\u0085\u00a0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u2581\u3000"
)
_MULTIBYTE_SPACE_SUFFIXES = np.array(
    [int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES], np.uint16
)

# Maximum number of pre-tokens concatenated into one tokenizer call.
_PRETOKENS_PER_CALL = 256

# Cache limits on entry count and pre-token length. A full cache of typical words takes about 30 MB.
_MAX_CACHED_PRETOKENS = 750_000
_MAX_CACHED_PRETOKEN_BYTES = 24


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_split_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the `positions` where UTF-8 `data` has a space or line feed after a visible character."""
    prev_byte = data.take(positions - 1, mode="clip")
    suffix = data.take(positions - 2, mode="clip").astype(np.uint16) << 8 | prev_byte
    follows_visible = (prev_byte > 0x20) & ~np.isin(
        suffix, _MULTIBYTE_SPACE_SUFFIXES, kind="sort"
    )
    return follows_visible & ((data[positions] == 0x20) | (data[positions] == 0x0A))


def split_pretokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into binary pre-tokens that concatenate back to the original text."""
    data, offsets = get_data_and_offsets(texts)
    is_boundary = np.append((data == 0x20) | (data == 0x0A), True)
    positions = np.flatnonzero(is_boundary[:-1])
    is_boundary[positions[~_is_split_boundary(data, positions)]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32),
        binary_array(data, boundaries),
    )


class ByteLevelEncoder:
    """Byte-level BPE encoder backed by the `tokenizers` library, with an LRU cache of encoded pre-tokens."""

    def __init__(self, content: bytes, remembered: int = _MAX_CACHED_PRETOKENS):
        """Load a serialized tokenizer. Raises ValueError if its tokens could span pre-tokens."""
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        spans_pretokens = any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens.values()
        )
        if (
            not is_supported
            or spans_pretokens
            or tokenizer.normalizer
            or tokenizer.truncation
            or tokenizer.padding
        ):
            raise ValueError(
                "the tokenizer is not a byte-level BPE that leaves its input unchanged"
            )

        # Vocabulary entries use one character per byte, except for added tokens.
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens], np.int32)
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._known = pa.RecordBatch.from_pylist(
            [], pa.schema({"pretoken": pa.binary(), "ids": pa.list_(pa.uint32())})
        )
        self._remembered = remembered

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset into them."""
        pretokens = split_pretokens(texts)
        dict_encoded = pretokens.values.dictionary_encode()
        ids = self._recall_or_encode(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            pretokens.offsets.to_numpy()
        ].astype(np.int64)

    def _recall_or_encode(self, distinct_pretokens: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._known["pretoken"], distinct_pretokens)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_pretokens)), cache_hits)
        ids = pa.concat_arrays(
            [
                self._known["ids"].filter(positions.is_valid()),
                self._encode_each(distinct_pretokens.take(cache_misses)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))
        is_cacheable = pc.less_equal(
            pc.binary_length(distinct_pretokens), _MAX_CACHED_PRETOKEN_BYTES
        )
        recent_entries = pa.record_batch(
            [distinct_pretokens, ids], self._known.schema
        ).filter(is_cacheable)
        self._known = pa.concat_batches(
            [recent_entries, self._known.filter(positions.is_null())]
        )[: self._remembered]
        return ids

    def _encode_each(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token, concatenating them at safe split boundaries because fewer, longer calls are faster."""
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        data, offsets = get_data_and_offsets(pretokens)
        is_chunk_start = ~_is_split_boundary(data, offsets[:-1])
        is_chunk_start[::_PRETOKENS_PER_CALL] = True
        ids = [np.empty(0, np.uint32)]
        for chunk in (
            binary_array(data, np.append(offsets[:-1][is_chunk_start], len(data)))
            .cast(pa.string())
            .to_pylist()
        ):
            encoding = self._tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )[0]
            ids.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(ids)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


class PieceCounter:
    """Token counter for a SentencePiece model that adds a prefix space and applies no other normalization."""

    @staticmethod
    def read(path: str) -> bytes:
        """Read the model bytes to send to the executors. Raises ValueError if its pieces could span pre-tokens."""
        content = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=content)
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        preserves_input = model.normalize(" \ufb01  \uff21\n ") == "▁▁\ufb01▁▁\uff21\n▁"
        spans_pretokens = any(
            re.search("[^▁]▁|\n", piece) for piece in pieces if len(piece) > 1
        )
        if (
            not preserves_input
            or spans_pretokens
            or model.unk_id() in model.encode("\n")
        ):
            raise ValueError(
                f"{path} normalises its input or has pieces that span words"
            )
        return content

    @staticmethod
    def split(texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens, adding the model's prefix space to the first."""
        texts = texts.cast(pa.binary())
        prefixed = pc.binary_join_element_wise(b"", texts, b" ")
        return split_pretokens(pc.if_else(pc.equal(texts, b""), texts, prefixed))

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of pieces in each pre-token."""
        # A line feed never merges into a piece, so prepending one isolates the pre-token from the model's prefix space.
        prefixed = pc.binary_join_element_wise(
            "", pretokens.cast(pa.string()), "\n"
        ).to_pylist()
        encoded = self._model.encode(["\n", *prefixed], num_threads=1)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return counts[1:] - counts[0]
