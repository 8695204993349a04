"""Count SentencePiece tokens per document without encoding the full documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from wokflow.llm.batches import Batches
from wokflow.llm.lexicon import count_tokens, sum_over_tokens
from wokflow.llm.pretokens import PieceCounter
from wokflow.llm.text import document_id, text_or_empty
from wokflow.session import materialize_parquet

# At most 46 MB. Case and punctuation give pre-tokens a higher cardinality than words, so more are broadcast.
MAX_BROADCAST_PRETOKENS = 1 << 20


def count_document_tokens(
    docs: DataFrame, model_path: str, broadcast_tokens: int = MAX_BROADCAST_PRETOKENS
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` with the exact token count of each full text, excluding BOS and EOS.

    Each distinct pre-token in the corpus is encoded once. The resulting token counts are joined to per-document
    pre-token frequencies and summed, so a document's token ids are never materialized.

    Null or empty texts have zero tokens, and long texts are never truncated. The output has one row per distinct
    id and text, including null ids, so duplicate rows are counted once. Empty input returns no rows.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        PieceCounter.read(model_path)
    )
    texts = docs.select(
        document_id().alias("doc_id"), make_valid_utf8(text_or_empty()).alias("text")
    )

    def count_pieces(batches: Batches) -> Batches:
        counter = PieceCounter(model_broadcast.value)
        for batch in batches:
            yield batch.append_column(
                "n_tokens", pa.array(counter.count(batch["token"]))
            )

    pretokens = count_tokens(texts, PieceCounter.split)
    lexicon = materialize_parquet(
        pretokens.mapInArrow(
            count_pieces, "token binary, occurrences long, n_tokens long"
        )
    )
    totals = sum_over_tokens(
        texts,
        PieceCounter.split,
        lexicon,
        ["n_tokens"],
        broadcast_tokens=broadcast_tokens,
    )
    return totals.select("doc_id", "n_bytes", "n_tokens")
