"""Compare texts within arbitrarily large groups using bounded-size tiles, without materializing all pairs.

The first pass over the tiles uses only sketches to find each text's candidate matches. The second
pass fetches just those texts, once per tile, and verifies the links on their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wokflow.llm.batches import (
    Batches,
    bounded_ranges,
    get_data_and_offsets,
    sizes_to_offsets,
    positions_within_runs,
    iter_rows,
)
from wokflow.llm.set_sketch import JointLikelihood
from wokflow.operators.joins import lookup_join

# A tile is a pair of blocks. Shingles per block bound memory use, and texts per block bound the number of pairs.
BLOCK_SHINGLES = 400_000
_BLOCK_TEXTS = 256

# This cutoff gives a false-negative rate of about 3e-7 for a pair at the similarity threshold.
_MAX_STD_DEVIATIONS = 5

_PAIR_BATCH_SIZE = 1 << 13
_TILE_KEYS = ["group", "low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for linking texts.

    With the default bands, a pair at 80% similarity shares no band with a probability of about 6e-6.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_registers: int = 7

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash each group's members into blocks, probe blocks first, and replicate each member to its block's tiles."""
    weight = greatest("n_shingles", lit(block_shingles / _BLOCK_TEXTS))
    is_probe = col("probe")
    probe_weight = F.sum(when(is_probe, weight))
    other_weight = F.sum(when(is_probe, 0).otherwise(weight))
    # A small probe set is cheap to replicate, so the rest of its group is split into more, smaller blocks.
    other_block_size = least(
        lit(block_shingles), greatest(lit(block_shingles / 16), 2 * probe_weight)
    )
    block_counts = members.groupBy("group").agg(
        ceil(probe_weight / block_shingles).alias("n_probing"),
        ceil(other_weight / other_block_size).alias("n_other"),
    )
    n_probe_blocks = col("n_probing")
    n_other_blocks = col("n_other")
    node_hash = xxhash64("node")
    with_counts = lookup_join(
        members, block_counts.filter(n_probe_blocks > 0), ["group"]
    )
    block = when(is_probe, pmod(node_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(node_hash, n_other_blocks)
    )
    paired_blocks = sequence(
        lit(0).cast("long"),
        when(is_probe, n_probe_blocks + n_other_blocks).otherwise(n_probe_blocks) - 1,
    )
    replicated = with_counts.withColumn("block", block).withColumn(
        "facing", explode(paired_blocks)
    )
    tile_columns = {
        "low": least("block", "facing"),
        "high": greatest("block", "facing"),
    }
    return replicated.withColumns(tile_columns).select(
        *_TILE_KEYS, "block", "band", "node", "label", "n_shingles", "registers"
    )


def _run_ends(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal `keys`."""
    key_changed = np.logical_or.reduce(
        [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    )
    ends = np.append(np.flatnonzero(key_changed) + 1, len(batch))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no tile is split across batches."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_tile_start := int(
            np.searchsorted(_run_ends(buffer, _TILE_KEYS), len(buffer))
        ):
            yield buffer[:last_tile_start]
            buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield buffer


def _find_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the pairs in each tile whose sketches indicate they may meet the similarity threshold."""
    low, high, band, label, size = (
        batch[name].to_numpy()
        for name in ("low", "high", "band", "label", "n_shingles")
    )
    registers = get_data_and_offsets(batch["registers"])[0].reshape(
        len(batch), similarity.registers
    )
    first_partner = np.where(
        low == high, np.arange(len(batch)) + 1, _run_ends(batch, [*_TILE_KEYS, "block"])
    )
    n_partners = _run_ends(batch, _TILE_KEYS) - first_partner
    threshold = similarity.percent / 100
    min_matches = (
        threshold * similarity.registers
        - _MAX_STD_DEVIATIONS * math.sqrt(similarity.registers) / 2
    )

    for start, stop in bounded_ranges(n_partners, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(start, stop), n_partners[start:stop])
        right = first_partner[left] + positions_within_runs(n_partners[start:stop])
        has_similar_size = 100 * np.minimum(
            size[left], size[right]
        ) >= similarity.percent * np.maximum(size[left], size[right])
        needs_comparison = has_similar_size & (label[left] != label[right])
        left = left[needs_comparison]
        right = right[needs_comparison]

        register_matches = registers[left] == registers[right]
        candidates = np.flatnonzero(
            np.bitwise_count(np.packbits(register_matches, axis=1)).sum(axis=1)
            >= min_matches
        )
        shared_bands = (
            register_matches[candidates]
            .reshape(len(candidates), similarity.bands, similarity.band_registers)
            .all(axis=2)
        )
        candidates = candidates[shared_bands.argmax(axis=1) >= band[left[candidates]]]
        left, right = left[candidates], right[candidates]
        if len(left):
            likelihood = JointLikelihood(
                registers[left], registers[right], size[left], size[right]
            )
            is_candidate = likelihood.may_reach(threshold, _MAX_STD_DEVIATIONS)
            yield left[is_candidate], right[is_candidate]


def _attach_candidates(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Yield the members of candidate pairs, each with a `partners` list of its candidates in later rows."""
    for batch in _rebatch_by_tile(batches):
        if pairs := list(_find_candidate_pairs(batch, similarity)):
            left, right = map(np.concatenate, zip(*pairs))
            offsets = sizes_to_offsets(np.bincount(left, minlength=len(batch))).astype(
                np.int32
            )
            partners = pa.ListArray.from_arrays(offsets, batch["node"].take(right))
            with_partners = batch.select([*_TILE_KEYS, "node", "label"]).append_column(
                "partners", partners
            )
            yield with_partners.take(np.union1d(left, right))


def _find_spanning_links(
    tile: list[dict], similarity: SimilarityConfig
) -> Iterator[dict]:
    """Return verified links between a tile's labels, using union-find to skip pairs that are already connected."""
    by_node = {
        member["node"]: (member["label"], similarity.shingles(member["text"]))
        for member in tile
    }
    parents = {member["label"]: member["label"] for member in tile}

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    for member in tile:
        label, shingles = by_node[member["node"]]
        for other_label, other_shingles in map(by_node.get, member["partners"]):
            if find_root(label) != find_root(other_label) and similarity.links(
                shingles, other_shingles
            ):
                min_root, max_root = sorted((find_root(label), find_root(other_label)))
                parents[max_root] = min_root
    return (
        {"node": label, "root": find_root(label)}
        for label in parents
        if find_root(label) != label
    )


def _verify_candidates(batches: Batches, similarity: SimilarityConfig) -> Batches:
    links = []
    for _, tile in groupby(iter_rows(batches, at_once=256), itemgetter(*_TILE_KEYS)):
        links += _find_spanning_links(list(tile), similarity)
        if len(links) >= _PAIR_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(links)
            links = []
    if links:
        yield pa.RecordBatch.from_pylist(links)


def link_within_groups(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `(node, root)` links between labels that preserve the connectivity of the verified pairs in `members`.

    `members` has the columns `group`, `node`, `label`, `probe`, `band`, `n_shingles` and `registers`, and
    `texts` has `node` and `text`. Each probe is compared with every member of its group that has a different
    label, unless they share a band before `band`, in which case that band's group handles the pair.
    """
    tiles = (
        _assign_tiles(members, block_shingles)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
    )
    schema = (
        "group long, low long, high long, node long, label long, partners array<long>"
    )
    candidates = tiles.mapInArrow(
        lambda batches: _attach_candidates(batches, similarity), schema
    )
    with_texts = (
        candidates.join(texts, "node", "left")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    return with_texts.mapInArrow(
        lambda batches: _verify_candidates(batches, similarity), "node long, root long"
    )
