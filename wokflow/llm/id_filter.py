"""A Bloom filter over document ids, used to join a subset of documents without shuffling every document's text."""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from wokflow.llm.text import document_id

# A filter of this size has an 8% false positive rate at 100 million ids.
FILTER_BYTES = 64 << 20

# Each id sets a few bits in one block (a Spark bitmap). Below the size limit, the false positive rate is 0.07%.
_BLOCK_BITS = 1 << 15
_NUM_HASHES = 3
_BITS_PER_ID = 32


def _block_index(n_blocks: int) -> Column:
    return pmod(xxhash64(document_id()), lit(n_blocks)).alias("block")


def _bit_positions() -> list[Column]:
    return [
        pmod(xxhash64(document_id(), lit(salt)), lit(_BLOCK_BITS))
        for salt in range(_NUM_HASHES)
    ]


def _is_bit_set(bit: Column) -> Column:
    byte = conv(
        F.hex(substring("bitmap", shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return bit_get(byte, (bit % 8).cast("int")).eqNullSafe(1)


@dataclass(frozen=True)
class IdFilter:
    """Splits any table with a `doc_id` into `hits` and `misses` without shuffling it. Null is a regular id."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int = FILTER_BYTES) -> "IdFilter":
        """Build a filter from the ids of a cheap-to-scan table. Once capped at `max_bytes`, false positives increase."""
        n_blocks = max(
            1,
            min(
                math.ceil(df.count() * _BITS_PER_ID / _BLOCK_BITS),
                8 * max_bytes // _BLOCK_BITS,
            ),
        )
        bits = df.select(
            _block_index(n_blocks), explode(array(*_bit_positions())).alias("bit")
        )
        # Repartition first so that each task does not shuffle a nearly empty bitmap for every block.
        blocks = (
            bits.repartition("block")
            .groupBy("block")
            .agg(bitmap_construct_agg("bit").alias("bitmap"))
        )
        return cls(broadcast(blocks), n_blocks)

    def hits(self, df: DataFrame) -> DataFrame:
        """Return all rows whose id is in the filter, plus any false positives."""
        return self._select(df, True)

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is definitely not in the filter (the complement of `hits`)."""
        return self._select(df, False)

    def _select(self, df: DataFrame, is_hit: bool) -> DataFrame:
        with_block = df.select(
            struct("*").alias("row"), "doc_id", _block_index(self.n_blocks)
        )
        all_bits_set = reduce(operator.and_, map(_is_bit_set, _bit_positions()))
        return (
            with_block.join(self.blocks, "block", "left")
            .filter(all_bits_set == is_hit)
            .select("row.*")
        )
