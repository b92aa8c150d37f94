"""Near-duplicate verification within candidate groups, without shuffling candidate pairs.

Each group is split into blocks of bounded size. A pair of blocks forms a *tile*, the unit of work.
The first pass over the tiles reads only signatures and prunes pairs with the sequential Bayesian
test. The second fetches the remaining documents' texts and compares their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import group_batches, list_array, raw_bytes
from millrace.llm.layout import join_lookup, join_groups, maybe_among
from millrace.llm.minhash import SIGNATURE_VALUE, MinHash, filter_candidate_pairs
from millrace.storage import pin

# Target shingle count per block. The per-document overhead limits a block to 256 documents.
BLOCK_SHINGLES = 1 << 18
_DOCUMENT_SHINGLES = 1 << 10

_TILES_PER_BATCH = 64


def find_verified_edges(
    memberships: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Return enough edges to connect all components that are linked by similar documents.

    ``memberships`` assigns a ``doc_id``, with its ``n_shingles`` and ``component``, to a ``group``.
    Documents flagged as ``probe`` are compared with all group members in other components. A pair
    that collides in one of its ``bands`` before the row's ``band`` is left to that band's group.
    ``sketches`` holds each document's ``signature`` and ``bands``, and ``texts`` its ``text``.
    ``memberships`` is read twice, so callers should pin it.
    """
    tiles = pin(_assign_tiles(memberships, block_shingles))
    prune = partial(_prune_candidates, minhash=minhash, bounds=minhash.pruning_bounds())
    candidates = pin(
        _per_tile(
            join_lookup(tiles, sketches, "doc_id", spread_by="tile"),
            prune,
            "tile long, doc_id long, component long, partners array<long>",
        )
    )
    candidate_texts = maybe_among(texts, candidates, "doc_id")
    return _per_tile(
        join_lookup(candidates, candidate_texts, "doc_id", spread_by="tile"),
        partial(_verify_candidates, minhash=minhash),
        "node long, root long",
    )


def with_probes(memberships: DataFrame) -> DataFrame:
    """Keep multi-component groups and flag members outside the largest component as ``probe``."""
    multi_component_groups = pin(
        memberships.groupBy("group", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("group")
        .agg(
            F.max_by("component", "members").alias("largest"),
            F.sum("members").alias("count"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    is_probe = F.col("component") != F.col("largest")
    return join_groups(memberships, multi_component_groups, "group").select(
        *memberships.columns, is_probe.alias("probe")
    )


def _assign_tiles(memberships: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each row to every tile of its block. Probes occupy a group's first blocks."""
    is_probe = F.col("probe")

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.col("n_shingles") + _DOCUMENT_SHINGLES).otherwise(
            0
        )
        return F.least(F.ceil(F.sum(weight) / block_shingles), F.count_if(condition))

    group_sizes = pin(
        memberships.groupBy("group").agg(
            count_blocks(is_probe).alias("probe_blocks"),
            count_blocks(~is_probe).alias("other_blocks"),
            F.count("*").alias("count"),
        )
    )
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_probe, F.pmod(doc_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(doc_hash, other_blocks)
    )
    paired_block_count = F.when(is_probe, probe_blocks + other_blocks).otherwise(
        probe_blocks
    )
    doc_block = F.col("block")
    paired_block = F.col("facing")
    return (
        join_groups(memberships, group_sizes, "group")
        .withColumn("block", block)
        .withColumn("facing", F.explode(F.sequence(F.lit(0), paired_block_count - 1)))
        .select(
            F.xxhash64(
                "group",
                F.least(doc_block, paired_block),
                F.greatest(doc_block, paired_block),
            ).alias("tile"),
            "doc_id",
            "component",
            "band",
            (doc_block <= paired_block).alias("on_left"),
            (doc_block >= paired_block).alias("on_right"),
        )
    )


def _per_tile(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            work(tile) for tile in group_batches(batches, "tile") if len(tile) > 1
        )
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.concat_batches(chunk)

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(process_partition, schema)
    )


def _prune_candidates(
    tile: pa.RecordBatch, minhash: MinHash, bounds: list[tuple[slice, int]]
) -> pa.RecordBatch:
    """Return the documents in pairs that pass pruning, listing each pair once in ``partners``."""
    doc_ids, components, on_left, on_right = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "component", "on_left", "on_right")
    )
    pair_mask = np.outer(on_left, on_right)
    left, right = np.nonzero(
        np.triu(pair_mask | pair_mask.T) & (components[:, None] != components)
    )
    signatures = (
        raw_bytes(tile["signature"])[0].view(SIGNATURE_VALUE).reshape(len(tile), -1)
    )
    left, right = filter_candidate_pairs(signatures, left, right, bounds)

    if (band := tile["band"][0].as_py()) and len(left):
        band_mask = np.zeros((len(tile), minhash.bands), bool)
        band_mask[pc.list_parent_indices(tile["bands"]), tile["bands"].flatten()] = True
        band_keys = signatures.view(f"V{minhash.band_rows * signatures.itemsize}")
        earlier_collisions = (
            (band_keys[left, :band] == band_keys[right, :band])
            & band_mask[left, :band]
            & band_mask[right, :band]
        )
        is_first_collision = ~earlier_collisions.any(axis=1)
        left = left[is_first_collision]
        right = right[is_first_collision]

    candidate_indices = np.union1d(left, right)
    partners = list_array(
        doc_ids[right], np.append(np.searchsorted(left, candidate_indices), len(left))
    )
    candidates = tile.select(["tile", "doc_id", "component"]).take(candidate_indices)
    return candidates.append_column("partners", partners)


def _verify_candidates(tile: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    """Return edges verified by exact Jaccard similarity, skipping already connected pairs."""
    shingle_sets, shingle_count = minhash.shingle_sets(tile["text"])
    numerator, denominator = minhash.threshold_ratio
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    in_left_set = np.zeros(shingle_count, bool)
    edges = []
    for left, partners in enumerate(tile["partners"].to_numpy(zero_copy_only=False)):
        in_left_set[shingle_sets[left]] = True
        for right in np.searchsorted(doc_ids, partners).tolist():
            root, node = sorted((components[left], components[right]))
            if root == node:
                continue
            overlap = int(np.count_nonzero(in_left_set[shingle_sets[right]]))
            if overlap * denominator >= numerator * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            ):
                edges.append((node, root))
                components[components == node] = root
        in_left_set[shingle_sets[left]] = False
    nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "root": roots})
