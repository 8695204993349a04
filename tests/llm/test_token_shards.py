"""Test the Simple-8b codec and compare token shards with the reference tokenizer's output."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    generate_text,
    collect_sorted_tuples,
)
from wokflow.llm import jobs, simple8b
from wokflow.llm.batches import sizes_to_offsets
from wokflow.llm.pretokens import ByteLevelEncoder, tokenizer_file
from wokflow.llm.token_shards import read_token_shards, write_token_shards

TOKENIZER_PATH = tokenizer_file(jobs.SHARD_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = ByteLevelEncoder(Path(TOKENIZER_PATH).read_bytes(), remembered=20)

RUNS = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=70)
)
BLOCKS = st.lists(
    st.lists(RUNS | st.just([0] * 250), max_size=4).map(lambda runs: sum(runs, [])),
    max_size=5,
)


def encode_text(text: str) -> list[int]:
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(BLOCKS)
def test_blocks_decode_independently(blocks):
    words, offsets = simple8b.encode(
        np.array(sum(blocks, []), np.uint64),
        sizes_to_offsets([len(block) for block in blocks]),
    )
    assert [
        simple8b.decode(words[start:end]).tolist()
        for start, end in zip(offsets, offsets[1:])
    ] == blocks


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    values = np.full(
        simple8b.SELECTOR_COUNTS[selector],
        2 ** int(simple8b.SELECTOR_BIT_WIDTHS[selector]) - 1,
        np.uint64,
    )
    words, _ = simple8b.encode(values, np.array([0, len(values)]))
    assert (words >> 60).tolist() == [selector]


def test_escapes_values_wider_than_60_bits():
    words, offsets = simple8b.encode(
        np.array([2**64 - 1, 5], np.uint64), np.array([0, 1, 2])
    )
    assert words.tolist() == [15, 2**64 - 1, 15 << 60 | 5] and offsets.tolist() == [
        0,
        2,
        3,
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\t\r 　 \x1c'sé1.a漢", "  ", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_pretoken_encoding_matches_full_text_encoding(batch):
    ids, offsets = ENCODER.encode(pa.array(batch, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_text(text) for text in batch
    ]


def test_job_output_matches_reference_tokenizer(spark, corpus, texts):
    expected, start = {}, 0
    for doc_id in sorted(texts):
        ids = np.array([*encode_text(texts[doc_id]), 0], "<u4")
        expected[doc_id] = {
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        start += len(ids)
    assert collect_by_doc_id(jobs.token_shards(spark, corpus)) == expected


def test_sorts_null_ids_first_and_preserves_duplicates(spark, out_dir):
    write_token_shards(
        documents(spark, [(7, "a b"), (None, "c"), (7, "a b"), (0, None)]),
        out_dir,
        TOKENIZER_PATH,
        end_id=50256,
    )
    stored_rows = collect_sorted_tuples(
        read_token_shards(spark, out_dir), "start", "doc_id", "ids"
    )
    assert [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in stored_rows
    ] == [
        (0, None, [66, 50256]),
        (2, 0, [50256]),
        (3, 7, [64, 275, 50256]),
        (6, 7, [64, 275, 50256]),
    ]


def test_rolls_over_full_shard_and_detects_truncation(spark, out_dir):
    text = generate_text(130_000, 3)
    manifest = write_token_shards(
        documents(spark, [(1, text), (1, text)]),
        out_dir,
        TOKENIZER_PATH,
        shard_bytes=1000,
    ).collect()
    n_tokens = len(encode_text(text)) + 1
    assert len(manifest) == 2 and all(
        shard.n_bytes < 3 * shard.n_tokens for shard in manifest
    )
    assert collect_sorted_tuples(
        read_token_shards(spark, out_dir), "start", "n_tokens"
    ) == [(0, n_tokens), (n_tokens, n_tokens)]

    shard = Path(out_dir, manifest[0].file)
    shard.write_bytes(shard.read_bytes()[:-5])
    with pytest.raises(Exception, match="cut off"):
        read_token_shards(spark, out_dir).collect()


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, out_dir):
    assert (
        write_token_shards(documents(spark, []), out_dir, TOKENIZER_PATH).count() == 0
    )
    assert read_token_shards(spark, out_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), out_dir, TOKENIZER_PATH)


def test_rejects_tokenizer_that_modifies_input(spark, out_dir):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_shards(
            documents(spark, []), out_dir, tokenizer_file("word_bpe_49k.json")
        )
