"""Read and write token ids as Simple-8b encoded binary shards, in ascending `doc_id` order.

A shard is a sequence of little-endian 64-bit integers:

    code words | word offset of each block, plus the end offset | doc_ids | token count per document | trailer

Each document starts a new block, and a block holds at most `TOKENS_PER_BLOCK` token ids, so a reader can seek
to any block of any document. The trailer stores the counts of words, blocks, documents and leading
documents with a null id, followed by `TOKENS_PER_BLOCK` and `MAGIC`.

The Parquet table `manifest` lists the shards in order and is written last. Each shard is written to a temporary
file and renamed on completion, so failed or duplicate task attempts never expose partial output to readers.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, make_valid_utf8, xxhash64

from wokflow.llm import simple8b
from wokflow.llm.batches import (
    Batches,
    binary_array,
    bounded_ranges,
    sizes_to_offsets,
    positions_within_runs,
    rebatch,
)
from wokflow.llm.pretokens import ByteLevelEncoder
from wokflow.llm.text import document_id, text_or_empty
from wokflow.sources import files

MAGIC = b"S8BSHRD1"
TOKENS_PER_BLOCK = 256

_TRAILER_FIELD_COUNT = 6
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"

# Large tokenizer batches reuse more pre-tokens, while small codec batches fit in the CPU cache.
_TOKENIZE_BATCH_BYTES = 6 << 20
_CODEC_BATCH_TOKENS = 1 << 18


class _EncodedBatch(NamedTuple):
    """A batch of consecutive encoded documents, ready to be appended to a shard."""

    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray
    block_words: np.ndarray


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _broadcast_encoder(
    spark: SparkSession, path: str
) -> Callable[[], ByteLevelEncoder]:
    """Broadcast the tokenizer file and return a getter for a lazily created, per-worker encoder.

    Python workers reuse broadcast values across tasks, so storing the encoder there also preserves its cache.
    """
    content = Path(path).read_bytes()
    # Fail fast on an invalid tokenizer file, before any task starts.
    ByteLevelEncoder(content)
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_encoder() -> ByteLevelEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = ByteLevelEncoder(broadcast.value["content"])
        return broadcast.value["encoder"]

    return get_encoder


def _encode_documents(
    batches: Batches, encoder: ByteLevelEncoder, end_id: int
) -> Iterator[_EncodedBatch]:
    for batch in rebatch(batches, _TOKENIZE_BATCH_BYTES):
        all_ids, bounds = encoder.encode(batch["text"])
        for first, last in bounded_ranges(np.diff(bounds) + 1, _CODEC_BATCH_TOKENS):
            ids = np.insert(
                all_ids[bounds[first] : bounds[last]],
                bounds[first + 1 : last + 1] - bounds[first],
                end_id,
            )
            lengths = np.diff(bounds[first : last + 1]) + 1
            n_blocks = -(-lengths // TOKENS_PER_BLOCK)
            block_starts = np.repeat(
                sizes_to_offsets(lengths)[:-1], n_blocks
            ) + TOKENS_PER_BLOCK * positions_within_runs(n_blocks)
            words, word_offsets = simple8b.encode(
                ids, np.append(block_starts, len(ids))
            )
            yield _EncodedBatch(
                batch["doc_id"][first:last], lengths, words, np.diff(word_offsets)
            )


def _write_shard(
    folder: str, name: str, coded: Iterator[_EncodedBatch], shard_bytes: int
) -> dict:
    """Write batches from `coded` until the shard is full or the input is exhausted, and return its manifest row."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    batch_metadata = []
    n_words = 0
    with fs.open_output_stream(temp_path) as out:
        for batch in coded:
            out.write(batch.words.astype("<u8"))
            n_words += len(batch.words)
            batch_metadata.append((batch.doc_ids, batch.lengths, batch.block_words))
            if 8 * n_words >= shard_bytes:
                break
        doc_ids, lengths, block_words = zip(*batch_metadata)
        doc_ids, lengths, block_words = (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(block_words),
        )
        trailer = [
            n_words,
            len(block_words),
            len(doc_ids),
            doc_ids.null_count,
            TOKENS_PER_BLOCK,
        ]
        out.write(
            np.concatenate(
                [sizes_to_offsets(block_words), doc_ids.fill_null(0), lengths, trailer]
            ).astype("<i8")
        )
        out.write(MAGIC)
        n_bytes = out.tell()
    fs.move(temp_path, f"{path}/{name}")
    return {
        "file": name,
        "n_documents": len(doc_ids),
        "n_tokens": int(lengths.sum()),
        "n_bytes": n_bytes,
    }


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the token ids as shards to a new `folder`, and return the manifest.

    `folder` must be accessible to all executors, on a filesystem that Arrow supports. Every row is written as a
    document, including duplicates. Null ids sort first, and ties on `doc_id` are broken by a hash of the text.
    Null or empty texts encode to just `end_id`, long texts are never truncated, and empty input writes no shards.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    get_encoder = _broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        encoded = _encode_documents(batches, get_encoder(), end_id)
        for shard_idx, first_batch in enumerate(encoded):
            name = f"shard-{TaskContext.get().partitionId():08d}-{shard_idx:05d}.s8b"
            yield pa.RecordBatch.from_pylist(
                [_write_shard(folder, name, chain([first_batch], encoded), shard_bytes)]
            )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = docs.select(
        document_id().alias("doc_id"), text_or_empty().alias("text")
    ).orderBy(*sort_keys)
    shards = sorted_docs.withColumn("text", make_valid_utf8("text")).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    shards.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: `file`, `n_documents`, `n_tokens`, `n_bytes` and `start` (its global token offset)."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def _read_shard(file: pa.NativeFile, start: int) -> Batches:
    def read_ints(offset: int, count: int, dtype: str = "<i8") -> np.ndarray:
        return np.frombuffer(file.read_at(8 * count, 8 * offset), dtype)

    trailer = file.read_at(
        8 * _TRAILER_FIELD_COUNT, max(0, file.size() - 8 * _TRAILER_FIELD_COUNT)
    )
    if not trailer.endswith(MAGIC):
        raise ValueError("a token shard is cut off or of another format")
    n_words, n_blocks, n_docs, n_null_ids, tokens_per_block, _ = np.frombuffer(
        trailer, "<i8"
    ).tolist()
    index = read_ints(n_words, n_blocks + 1 + 2 * n_docs)
    block_offsets, doc_ids, lengths = np.split(
        index, [n_blocks + 1, n_blocks + 1 + n_docs]
    )
    word_offsets = block_offsets[sizes_to_offsets(-(-lengths // tokens_per_block))]
    starts = sizes_to_offsets(lengths)
    for first, last in bounded_ranges(lengths, _CODEC_BATCH_TOKENS):
        ids = simple8b.decode(
            read_ints(
                word_offsets[first], word_offsets[last] - word_offsets[first], "<u8"
            ),
            "<u4",
        )
        if len(ids) != starts[last] - starts[first]:
            raise ValueError("a token shard is damaged")
        columns = {
            "doc_id": pa.array(
                doc_ids[first:last], mask=np.arange(first, last) < n_null_ids
            ),
            "start": start + starts[first:last],
            "n_tokens": lengths[first:last],
            "ids": binary_array(ids, sizes_to_offsets(lengths[first:last])),
        }
        yield pa.record_batch(columns)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in `folder` into one row per document, using one task per shard.

    `start` is the document's global token offset, and `ids` holds its `n_tokens` token ids as
    little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
    """
    folder = files.qualify_path(spark, folder)
    manifest = read_manifest(spark, folder).select("file", "start")

    def read_shards(batches: Batches) -> Batches:
        fs, path = _resolve_filesystem(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _read_shard(file, shard["start"])

    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def checksum_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of `read_token_shards` with `ids` replaced by its CRC-32 checksum, `ids_crc32`."""
    return (
        read_token_shards(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
