"""Test token counts against SentencePiece encoding of the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    generate_text,
    collect_sorted_tuples,
)
from wokflow.llm import jobs
from wokflow.llm.lexicon import Tokens
from wokflow.llm.pretokens import PieceCounter, tokenizer_file
from wokflow.llm.token_counts import count_document_tokens

TOKENIZER_PATH = tokenizer_file(jobs.COUNT_TOKENIZER)
MODEL = SentencePieceProcessor(model_file=TOKENIZER_PATH)
COUNTER = PieceCounter(PieceCounter.read(TOKENIZER_PATH))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\t\r ▁\x00;)é1.a漢😀", "   ", "the", "<s>"])
        ).map("".join)
    )
)
def test_pretoken_counts_sum_to_full_text_count(batch):
    tokens = Tokens.of(PieceCounter.split(pa.array(batch, pa.string())))
    assert tokens.sum_by_text(COUNTER.count(tokens.distinct)).tolist() == [
        len(MODEL.encode(text)) for text in batch
    ]


def test_job_counts_match_sentencepiece(spark, corpus, texts):
    counts = {doc_id: len(MODEL.encode(text)) for doc_id, text in texts.items()}
    assert collect_by_doc_id(jobs.token_counts(spark, corpus)) == {
        doc_id: {
            "n_bytes": len(texts[doc_id].encode()),
            "n_tokens": count,
            "over_limit": count > 4096,
        }
        for doc_id, count in counts.items()
    }


@pytest.mark.parametrize("broadcast_tokens", [0, 3])
def test_edge_case_counts_are_independent_of_broadcast_limit(spark, broadcast_tokens):
    distinct_rows = [
        (None, "no id"),
        (None, "none either"),
        (1, "a a a b " + generate_text(50, 1)),
        (1, "other text"),
        (2, None),
    ]
    counts_df = count_document_tokens(
        documents(spark, distinct_rows + distinct_rows[2:] * 2),
        TOKENIZER_PATH,
        broadcast_tokens,
    )
    expected = [
        (doc_id, len(text or ""), len(MODEL.encode(text or "")))
        for doc_id, text in distinct_rows
    ]
    assert sorted(
        collect_sorted_tuples(counts_df, *counts_df.columns), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert count_document_tokens(documents(spark, []), TOKENIZER_PATH).collect() == []
