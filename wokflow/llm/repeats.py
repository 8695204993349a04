"""Remove duplicate passages across a corpus, using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so every window contains a full block that starts in its
first half. These fixed blocks are indexed, and the index is probed with the rolling block at every word position.
Each match (an anchor) is expanded into all candidate windows that could contain it. Only candidates are compared
across the corpus, and those with an earlier occurrence are merged into maximal spans. Candidates are grouped by
fingerprint rather than compared pairwise, so a passage shared by n documents costs O(n) instead of O(n^2).

Documents are processed in compressed chunks. Each chunk deduplicates its blocks and windows before the shuffle,
which prevents skew from very frequent passages, and batches its lookups into packets by shard.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from wokflow.functions.arrays import collect_in_order
from wokflow.llm.batches import (
    Batches,
    Words,
    select_text_as_bytes,
    binary_array,
    sizes_to_offsets,
    positions_within_runs,
    iter_rows,
    rebatch,
    mix64,
    sorted_distinct,
    window_hashes,
)
from wokflow.session import materialize

WINDOW_WORDS = 20
CHUNK_BYTES = 4 << 20

# Limits a shard's window records to about 50 MB, even if all of its text is duplicated.
_TEXT_BYTES_PER_SHARD = 16 << 20

_BLOCK, _PROBE = 0, 1
_PACKET_SCHEMA = "shard long, kind long, payload binary"
_REPLY_SCHEMA = "chunk long, shard long, payload binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, text binary"

# Window record: a 96-bit fingerprint (excluding the bits that select the shard) and its lowest doc_id in the chunk.
_WINDOW_DTYPE = np.dtype([("key", "<u8"), ("check", "<u4"), ("doc_id", "<i8")])
_LOW_BITS_MASK = np.uint64(0xFFFFFFFF)
_HIGH_BITS_SHIFT = np.uint64(32)


class _Chunk:
    """A batch of complete documents sorted by `doc_id`, with their words flattened into one sequence."""

    @staticmethod
    def pack(batch: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch.sort_by("doc_id"))
        return sink.getvalue().to_pybytes()

    def __init__(self, packed: bytes, window_words: int, n_shards: int):
        self.rows = pa.ipc.open_stream(
            packed, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        self.window = window_words
        self.block = (window_words + 1) // 2
        self.n_shards = n_shards
        self.words = Words.of(self.rows["text"])
        self.remaining = self.words.remaining()
        self.block_hashes = window_hashes(self.words.hashes(), self.block)

    def address(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to an address: the shard id in the high 32 bits, followed by the hash's low 32 bits."""
        return (hashes >> _HIGH_BITS_SHIFT) * np.uint64(
            self.n_shards
        ) & ~_LOW_BITS_MASK | hashes & _LOW_BITS_MASK

    def fingerprints(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the keys and addresses of the windows at `starts` from their first and last block hashes."""
        head = self.block_hashes[starts]
        tail = self.block_hashes[starts + self.window - self.block]
        key = mix64(head) + tail
        return key, self.address(mix64(key ^ head))

    def packets(self, kind: int, addresses: np.ndarray, records: np.ndarray) -> dict:
        """Group `records` into one payload per shard. They must already be sorted by `addresses`."""
        shards = (addresses >> _HIGH_BITS_SHIFT).view(np.int64)
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        payloads = binary_array(records, np.append(starts, len(records)))
        return {
            "shard": shards[starts],
            "kind": np.full(len(starts), kind),
            "payload": payloads,
        }


def _coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask covering `width` positions from each start. `starts` must be distinct and at least `-width`."""
    deltas = np.zeros(size + 2 * width, np.int32)
    deltas[starts + width] += 1
    deltas[starts + 2 * width] -= 1
    return np.cumsum(deltas, dtype=np.int32)[width : size + width] > 0


def _emit_index_and_probe_blocks(chunk: _Chunk) -> Iterator[dict]:
    """Yield index packets for the chunk's distinct fixed blocks, and probe packets for all other block positions."""
    addresses = chunk.address(chunk.block_hashes)
    is_full_block = chunk.remaining >= chunk.block
    is_fixed = positions_within_runs(np.diff(chunk.words.bounds)) % chunk.block == 0
    fixed = np.sort(addresses[is_full_block & is_fixed])
    probes = np.concatenate(
        [addresses[is_full_block & ~is_fixed], fixed[1:][fixed[1:] == fixed[:-1]]]
    )
    for kind, distinct in (
        (_BLOCK, sorted_distinct(fixed)),
        (_PROBE, sorted_distinct(probes)),
    ):
        yield chunk.packets(kind, distinct, distinct.astype("<u4"))


def _probe_index(
    shard: int, packets: Iterator[dict]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a shard's anchors (fixed blocks that also occur elsewhere) by chunk. Only the index is held in memory."""
    blocks, first_probe = [], []
    for packet in packets:
        if packet["kind"] == _PROBE:
            first_probe.append(packet)
            break
        blocks.append((packet["chunk"], np.frombuffer(packet["payload"], "<u4")))
    if not blocks:
        return
    index, counts = np.unique(
        np.concatenate([hashes for _, hashes in blocks]), return_counts=True
    )
    is_anchor = counts > 1
    shard_prefix = np.uint64(shard) << _HIGH_BITS_SHIFT
    for packet in chain(first_probe, packets):
        probes = np.frombuffer(packet["payload"], "<u4")
        positions = np.searchsorted(index[:-1], probes)
        hits = positions[index[positions] == probes]
        is_anchor[hits] = True
        yield packet["chunk"], index[hits] | shard_prefix
    for chunk_id, hashes in blocks:
        yield chunk_id, hashes[is_anchor[np.searchsorted(index, hashes)]] | shard_prefix


def _first_occurrence_indices(keys: np.ndarray, addresses: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct window, ordered by address."""
    order = np.lexsort((keys, addresses))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(keys[order]) != 0) | (np.diff(addresses[order]) != 0)
    return order[is_first]


def _candidate_window_starts(chunk: _Chunk, anchors: bytes) -> np.ndarray:
    """Return the starts of windows with an anchor starting in their first half, a superset of duplicate windows."""
    hits = np.flatnonzero(
        pc.is_in(
            chunk.address(chunk.block_hashes),
            pa.array(np.frombuffer(anchors, np.uint64)),
        )
    )
    has_anchor = _coverage_mask(
        hits - chunk.block + 1, chunk.block, len(chunk.remaining)
    )
    return np.flatnonzero(has_anchor & (chunk.remaining >= chunk.window))


def _emit_candidate_windows(chunk: _Chunk, anchors: bytes) -> Iterator[dict]:
    """Yield packets of distinct candidate windows, each with the lowest `doc_id` that contains it in this chunk."""
    starts = _candidate_window_starts(chunk, anchors)
    keys, addresses = chunk.fingerprints(starts)
    first = _first_occurrence_indices(keys, addresses)
    doc_ids = chunk.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    doc_idx = np.searchsorted(chunk.words.bounds, starts, "right") - 1
    windows = np.rec.fromarrays(
        [keys[first], addresses[first] & _LOW_BITS_MASK, doc_ids[doc_idx[first]]],
        _WINDOW_DTYPE,
    )
    yield chunk.packets(_BLOCK, addresses[first], windows)


def _flag_cross_chunk_duplicates(
    _: int, packets: Iterator[dict]
) -> Iterator[tuple[int, np.ndarray]]:
    """Return a mask for each chunk that flags its candidate windows with an earlier occurrence in another chunk."""
    chunk_ids, parts = zip(
        *(
            (packet["chunk"], np.frombuffer(packet["payload"], _WINDOW_DTYPE))
            for packet in packets
        )
    )
    windows = np.concatenate(parts)
    doc_order = np.argsort(windows["doc_id"], kind="stable")
    is_duplicate = np.ones(len(windows), bool)
    is_duplicate[
        doc_order[
            _first_occurrence_indices(
                windows["key"][doc_order], windows["check"][doc_order]
            )
        ]
    ] = False
    return zip(
        chunk_ids,
        np.split(is_duplicate, sizes_to_offsets([len(part) for part in parts])[1:-1]),
    )


def _remove_chunk_repeats(
    chunk: _Chunk, anchors: bytes, seen_before: bytes
) -> Iterator[dict]:
    """Merge windows that occur earlier, in this chunk or another, into maximal spans and remove them from the text."""
    starts = _candidate_window_starts(chunk, anchors)
    words = chunk.words
    is_duplicate = np.ones(len(starts), bool)
    first = _first_occurrence_indices(*chunk.fingerprints(starts))
    is_duplicate[first] = np.frombuffer(seen_before, bool)
    removed = _coverage_mask(starts[is_duplicate], chunk.window, len(chunk.remaining))
    span_continues = removed & np.roll(removed, -1) & (chunk.remaining > 1)
    begins = np.flatnonzero(removed & ~np.roll(span_continues, 1))
    ends = np.flatnonzero(removed & ~span_continues) + 1
    doc_idx = np.searchsorted(words.bounds, begins, "right") - 1
    spans = pa.StructArray.from_arrays(
        [begins - words.bounds[doc_idx], ends - words.bounds[doc_idx]], ["start", "end"]
    )
    span_bounds = np.searchsorted(begins, words.bounds)

    # `words.data` has a separator space after each text. Each span is removed together with its trailing whitespace.
    text_bytes = pc.binary_length(chunk.rows["text"]).to_numpy()
    separator_offsets = sizes_to_offsets(text_bytes + 1)[1:] - 1
    byte_starts = words.starts[begins]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], separator_offsets[doc_idx]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separator_offsets] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    yield {
        "doc_id": chunk.rows["doc_id"],
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(sizes_to_offsets(ends - begins)[span_bounds]),
        "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
        "text": binary_array(
            words.data[keep_mask],
            sizes_to_offsets(text_bytes)
            - sizes_to_offsets(byte_ends - byte_starts)[span_bounds],
        ),
    }


def _pack_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Pack documents into numbered chunks, materialized so that chunk ids stay stable if executors are lost."""

    def pack_batches(batches: Batches) -> Batches:
        for batch in rebatch(batches, chunk_bytes):
            yield pa.record_batch(
                {"n_bytes": [batch["text"].nbytes], "packed": [_Chunk.pack(batch)]}
            )

    chunks = select_text_as_bytes(docs).mapInArrow(
        pack_batches, "n_bytes long, packed binary"
    )
    return materialize(chunks.withColumn("chunk", monotonically_increasing_id()))


def _query_shards(packets: DataFrame, handler: Callable, output_col: str) -> DataFrame:
    """Run `handler` on each shard's packets, blocks first. Collect replies per chunk in shard order as `output_col`."""

    def process_shards(batches: Batches) -> Batches:
        for shard, group in groupby(
            iter_rows(batches, at_once=64), itemgetter("shard")
        ):
            if rows := [
                (chunk_id, shard, reply.tobytes())
                for chunk_id, reply in handler(shard, group)
                if len(reply)
            ]:
                yield pa.record_batch(
                    list(zip(*rows)), names=["chunk", "shard", "payload"]
                )

    sorted_packets = packets.repartition("shard").sortWithinPartitions(
        "shard", "kind", "chunk"
    )
    replies = sorted_packets.mapInArrow(process_shards, _REPLY_SCHEMA)
    return replies.groupBy("chunk").agg(
        collect_in_order("payload", "shard").alias(output_col)
    )


def remove_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return `(doc_id, n_words, n_removed, spans, text)` for each row, with duplicate passages removed from `text`.

    A word is removed if it is part of a sequence of `window_words` words that also starts earlier in the
    input, either under a lower `doc_id` or earlier in the same document. `spans` holds the maximal runs of
    removed words as zero-based word offsets. Windows are compared by fingerprints of at least 96 bits.
    `chunk_bytes` limits memory use per task and does not affect the result.

    Null texts become empty, texts shorter than a window are unchanged, and long texts are searched in full.
    Null ids sort last, and ties on `doc_id` are broken by read order, so one copy of a duplicate row keeps
    its words. Empty input returns no rows.
    """
    chunks = _pack_chunks(docs, chunk_bytes)
    n_bytes = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    # Use several shards per partition to keep partition sizes balanced.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(4 * n_partitions, math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD))

    def map_chunks(
        df: DataFrame, chunk_fn: Callable, reply_cols: list[str], schema: str
    ) -> DataFrame:
        def process_partition(batches: Batches) -> Batches:
            for row in iter_rows(batches, at_once=1):
                replies = [b"".join(row[col_name] or []) for col_name in reply_cols]
                for columns in chunk_fn(
                    _Chunk(row["packed"], window_words, n_shards), *replies
                ):
                    batch = pa.record_batch(columns)
                    yield batch.append_column(
                        "chunk", pa.array(np.full(len(batch), row["chunk"]))
                    )

        return df.select("chunk", "packed", *reply_cols).mapInArrow(
            process_partition, f"{schema}, chunk long"
        )

    anchors = _query_shards(
        map_chunks(chunks, _emit_index_and_probe_blocks, [], _PACKET_SCHEMA),
        _probe_index,
        "anchors",
    )
    chunks = chunks.join(anchors, "chunk", "left")
    seen_flags = _query_shards(
        map_chunks(chunks, _emit_candidate_windows, ["anchors"], _PACKET_SCHEMA),
        _flag_cross_chunk_duplicates,
        "seen",
    )
    deduplicated = map_chunks(
        chunks.join(seen_flags, "chunk", "left"),
        _remove_chunk_repeats,
        ["anchors", "seen"],
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", col("text").cast("string")).drop("chunk")
