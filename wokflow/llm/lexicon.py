"""Join per-document token frequencies to a lexicon with one row per distinct token in the corpus.

The lexicon grows with the corpus, and the join key is skewed because a few tokens occur in nearly every
document. The join is therefore split: a bounded number of frequent tokens is broadcast, and only the rest
are shuffled. Both paths are exact, so the broadcast limit affects only the query plan.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, log2, octet_length

from wokflow.llm.batches import Batches, rebatch

TokenizeFn = Callable[[pa.Array], pa.ListArray]

# Together these limit the broadcast to about 15 MB.
MAX_BROADCAST_TOKENS = 1 << 18
_BROADCAST_TOKEN_BYTES = 32

_BATCH_BYTES = 8 << 20

# Each task accumulates counts across batches and flushes once it exceeds this many distinct tokens.
_MAX_BUFFERED_TOKENS = 1 << 19


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch. `codes` index into `distinct`; text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Tokens":
        encoded = token_lists.values.cast(pa.binary()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy().astype(np.int64),
        )

    def find_in(self, tokens: pa.Array) -> np.ndarray:
        """Return each distinct token's index in `tokens`, or `len(tokens)` if it is missing."""
        # Build the hash table on the smaller side. The extra slot is a sentinel for tokens not in this batch.
        indices = np.full(len(self.distinct) + 1, len(tokens))
        indices[pc.index_in(tokens, self.distinct).fill_null(-1).to_numpy()] = (
            np.arange(len(tokens))
        )
        return indices[:-1]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each text's tokens, given one value per distinct token."""
        totals = np.zeros(len(self.bounds) - 1, values.dtype)
        non_empty = np.diff(self.bounds) > 0
        totals[non_empty] = np.add.reduceat(
            values[self.codes], self.bounds[:-1][non_empty]
        )
        return totals


def count_tokens(texts: DataFrame, tokenize: TokenizeFn) -> DataFrame:
    """Return `(token, occurrences)` for each distinct token in the `text` column."""

    def count_partition(batches: Batches) -> Batches:
        buffered = pa.array([], pa.binary())
        counts = np.empty(0, np.int64)
        for batch in rebatch(batches, _BATCH_BYTES):
            # Put the buffered tokens first so that their dictionary codes stay the same.
            encoded = pa.concat_arrays(
                [buffered, tokenize(batch["text"]).values.cast(pa.binary())]
            ).dictionary_encode()
            updated_counts = np.bincount(
                encoded.indices[len(buffered) :], minlength=len(encoded.dictionary)
            )
            updated_counts[: len(buffered)] += counts
            buffered = encoded.dictionary
            counts = updated_counts
            if len(buffered) > _MAX_BUFFERED_TOKENS:
                yield pa.record_batch({"token": buffered, "occurrences": counts})
                buffered, counts = buffered[:0], counts[:0]
        yield pa.record_batch({"token": buffered, "occurrences": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token binary, occurrences long"
    )
    # Each task has already pre-aggregated its rows; repartition first to skip a redundant map-side aggregation.
    return (
        partial_counts.repartition("token")
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def frequent_tokens(lexicon: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent tokens in `lexicon`, using a count histogram to set the cutoff."""
    short_tokens = lexicon.filter(octet_length("token") <= _BROADCAST_TOKEN_BYTES)
    bucket = floor(8 * log2("occurrences"))
    histogram = sorted(short_tokens.groupBy(bucket).count().collect(), reverse=True)
    cutoff_index = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, "right"
    )
    return short_tokens.filter(
        bucket > (histogram[cutoff_index][0] if cutoff_index < len(histogram) else -1)
    )


def sum_over_tokens(
    texts: DataFrame,
    tokenize: TokenizeFn,
    lexicon: DataFrame,
    value_cols: Sequence[str],
    metrics: Mapping[str, Callable[[Tokens], np.ndarray]] | None = None,
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Sum the `value_cols` of `lexicon` over the tokens of each distinct `(doc_id, text)`, ignoring unknown tokens.

    `lexicon` must be materialized and have `token` and `occurrences` columns. The result also includes `n_bytes`
    and one double column per function in `metrics`. Each function receives a batch's tokens in order.
    """
    metrics = dict(metrics or {})
    frequent = (
        frequent_tokens(lexicon, broadcast_tokens)
        .select("token", *value_cols)
        .toArrow()
        .combine_chunks()
    )
    frequent = texts.sparkSession.sparkContext.broadcast(frequent)
    column_types = {
        name: lexicon.schema[name].dataType.simpleString() for name in value_cols
    }
    column_types |= {"n_bytes": "bigint"} | dict.fromkeys(metrics, "double")

    def aggregate_batch(batch: pa.RecordBatch) -> Batches:
        """For each text, yield one row of partial totals and one row per distinct token that was not broadcast."""
        tokens = Tokens.of(tokenize(batch["text"]))
        lookup_indices = tokens.find_in(frequent.value["token"])
        totals = [
            tokens.sum_by_text(
                np.append(frequent.value[name].to_numpy(), 0)[lookup_indices]
            )
            for name in value_cols
        ]
        totals.append(pc.binary_length(batch["text"]).cast(pa.int64()))
        totals += [metric(tokens).astype(np.float64) for metric in metrics.values()]
        totals = pa.StructArray.from_arrays(totals, list(column_types))

        rare_positions = np.flatnonzero(
            (lookup_indices == len(frequent.value))[tokens.codes]
        )
        text_indices = np.repeat(
            np.arange(len(batch)),
            np.diff(np.searchsorted(rare_positions, tokens.bounds)),
        )
        pairs, frequencies = np.unique(
            text_indices << 32 | tokens.codes[rare_positions], return_counts=True
        )
        keys = batch.select(["doc_id", "variant"])
        names = ["doc_id", "variant", "token", "frequency", "totals"]
        placeholder_cols = [
            pa.nulls(len(batch), pa.binary()),
            np.zeros(len(batch), np.int64),
        ]
        yield pa.record_batch([*keys.columns, *placeholder_cols, totals], names=names)
        rare_token_cols = [
            tokens.distinct.take(pairs & 0xFFFFFFFF),
            frequencies,
            pa.nulls(len(pairs), totals.type),
        ]
        yield pa.record_batch(
            [*keys.take(pairs >> 32).columns, *rare_token_cols], names=names
        )

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch(batches, _BATCH_BYTES):
            yield from aggregate_batch(batch)

    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    schema = f"doc_id long, variant int, token binary, frequency long, totals struct<{fields}>"
    partials = texts.select(
        "doc_id", F.hash("text").alias("variant"), "text"
    ).mapInArrow(process_partition, schema)
    # Totals rows have a null token, so salt the join key to avoid skew. Any value is safe as their frequency is zero.
    salt = F.hash("doc_id", "variant").cast("string").cast("binary")
    joined = partials.withColumn("token", coalesce("token", salt)).join(
        lexicon, "token", "left"
    )

    def aggregate_column(name: str) -> Column:
        partial_total = col(f"totals.{name}")
        summed = F.sum(
            coalesce(partial_total, col("frequency") * col(name))
            if name in value_cols
            else partial_total
        )
        # The sum includes duplicate input rows, so divide by the number of copies.
        return (summed / count("totals")).cast(column_types[name]).alias(name)

    return (
        joined.groupBy("doc_id", "variant")
        .agg(*map(aggregate_column, column_types))
        .drop("variant")
    )
