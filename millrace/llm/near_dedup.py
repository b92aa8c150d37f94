"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents whose signatures match on a band share a bucket and become candidates. The following steps
keep the cost of a large bucket far below an all-pairs comparison, without losing any matches:

* Exact duplicates are reduced to one representative.
* A matching pair shares ``MinHash.sure_bands`` buckets but only needs to be compared in one, so
  each document skips its ``sure_bands - 1`` largest buckets. This avoids comparing documents that
  merely quote the same passage.
* Each document is first compared with the leader of each of its buckets, the member with the
  largest total bucket size. Among near duplicates the leader is the one closest to the original,
  so this connects most of them at linear cost.
* After that, only pairs from different connected components remain. Documents in a bucket's
  largest component are not paired with each other again.
* If a bucket is still oversized, its documents are grouped by their rarest shingles instead of by
  bucket, and only if shingle counts show that they could have a match there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.llm.batches import slice_batches
from millrace.llm.components import connected_components
from millrace.llm.crowded_buckets import MAX_BUCKET_SIZE, split_oversized_buckets
from millrace.llm.layout import (
    select_id_and_text,
    join_groups,
    deduplicate_by_id,
    materialize,
    exclude_ids,
)
from millrace.llm.minhash import SIGNATURE_VALUE, MinHash
from millrace.llm.verification import BLOCK_SHINGLES, find_verified_edges, with_probes
from millrace.storage import pin, temporary_folder


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
    crowd_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle width yields one shingle. A null or blank text yields none and never matches.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Every
    match is verified on the full shingle sets; the similarity threshold is inclusive.
    ``block_shingles`` sizes the units of work, and ``crowd_size`` is the size threshold for
    splitting a bucket before comparison; neither affects the result.
    """
    require_at_least(1, block_shingles=block_shingles)
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    with temporary_folder(docs.sparkSession, "near-duplicates") as temp_dir:
        sketches = materialize(
            _compute_sketches(texts, minhash), f"{temp_dir}/sketches"
        )
        exact_dups = pin(_find_identical_texts(sketches))
        deduped = exclude_ids(
            sketches.filter(F.col("n_shingles") > 0), exact_dups, "doc_id"
        )
        candidates = materialize(
            _find_candidates(deduped, minhash), f"{temp_dir}/candidates"
        )
        signatures = candidates.select(
            "doc_id", "signature", F.col("buckets.band").alias("bands")
        )

        def find_edges(memberships: DataFrame) -> DataFrame:
            return find_verified_edges(
                memberships, signatures, texts, minhash, block_shingles
            )

        members = pin(_get_bucket_members(candidates))
        leader_roots = connected_components(
            find_edges(pin(_build_leader_memberships(members)))
        )
        unmerged = _build_bucket_memberships(members, leader_roots)
        remaining_edges = find_edges(
            split_oversized_buckets(unmerged, texts, minhash, crowd_size)
        )
        roots = connected_components(
            leader_roots.union(remaining_edges).union(exact_dups)
        )
        component = F.coalesce("root", "doc_id")
        return pin(
            sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
                F.col("doc_id").alias(id_col),
                "n_shingles",
                component.alias("component_id"),
                (component == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs, id_col)
    components = find_near_duplicates(docs, minhash, id_col=id_col, text_col=text_col)
    return exclude_ids(docs, components.filter(~F.col("kept")), id_col)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_counts, signatures = minhash.sketch(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_shingles": shingle_counts,
                    "signature": [signature.tobytes() for signature in signatures],
                }
            )

    schema = "doc_id long, digest binary, n_shingles long, signature binary"
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        sketch, schema
    )


def _find_identical_texts(sketches: DataFrame) -> DataFrame:
    """Map each non-blank exact duplicate to its ``root``, the smallest id with the same text.

    The root documents themselves are excluded.
    """
    digests = sketches.filter(F.col("n_shingles") > 0).select("doc_id", "digest")
    duplicate_digests = pin(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("root"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    members = join_groups(digests, duplicate_digests, "digest")
    return members.filter(F.col("doc_id") != F.col("root")).select("doc_id", "root")


def _find_candidates(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the sketches that may have a near duplicate, with the LSH ``buckets`` to search."""
    band_bytes = minhash.band_rows * SIGNATURE_VALUE.itemsize
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    banded = sketches.withColumn(
        "band", F.explode(F.lit(list(range(minhash.bands))))
    ).select("doc_id", "band", F.xxhash64("band", band_values).alias("bucket"))
    shared_buckets = pin(banded.groupBy("bucket").count().filter(F.col("count") > 1))
    buckets = F.collect_list(F.struct("count", "bucket", "band"))
    without_largest = F.slice(
        F.sort_array(buckets, asc=False), minhash.sure_bands, minhash.bands
    )
    return (
        join_groups(banded, shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(without_largest.alias("buckets"))
        .filter(F.size("buckets") > 0)
        .join(sketches.drop("digest"), "doc_id")
    )


def _get_bucket_members(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and non-singleton bucket, with that bucket's ``leader``."""
    total_size = F.aggregate(
        "buckets.count", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    members = candidates.select(
        "doc_id", "n_shingles", total_size.alias("company"), F.inline("buckets")
    )
    leader = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id"))
    buckets = members.groupBy("bucket").agg(
        leader.alias("leader"), F.count("*").alias("count")
    )
    shared_buckets = pin(buckets.filter(F.col("count") > 1))
    return join_groups(members.drop("company", "count"), shared_buckets, "bucket").drop(
        "count"
    )


def _build_leader_memberships(members: DataFrame) -> DataFrame:
    """Build one comparison group per leader, in which it probes the members of all its buckets."""
    memberships = members.select(
        "doc_id", "n_shingles", F.col("leader").alias("group")
    ).distinct()
    doc_id = F.col("doc_id")
    return memberships.withColumns(
        {"component": doc_id, "band": F.lit(0), "probe": doc_id == F.col("group")}
    )


def _build_bucket_memberships(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build one comparison group per bucket whose non-leader members span multiple components."""
    component = F.coalesce("root", "doc_id").alias("component")
    memberships = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .join(roots, F.col("doc_id") == F.col("node"), "left")
        .select(
            "doc_id", "n_shingles", component, "band", F.col("bucket").alias("group")
        )
    )
    return with_probes(memberships)
