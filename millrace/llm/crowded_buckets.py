"""Split oversized LSH buckets so that only plausible near-duplicates are compared.

Templated documents, or copies just below the similarity threshold, share dozens of buckets without
matching, and would need an all-pairs comparison in each. Instead, they are regrouped once by their
rarest shingles (prefix and positional filtering; Xiao, Wang, Lin and Yu, 2008).

A shingle is *common* if it occurs in more than one component; documents from different components
can share only common shingles. Common shingles that occur in roughly the same documents form a
*passage*, and all documents sort their passages in one global order, rarest first. A pair's overlap
is bounded by each document's suffix size: its shingle count from the first shared passage onward.
To reach Jaccard similarity ``t``, sets of sizes ``m`` and ``n`` need an overlap of at least
``t * max(m, n)`` and at least ``t / (1 + t) * (m + n)``. These filters therefore lose no matches:

* A document joins a passage's group only if its suffix there has at least a fraction ``t`` of its
  shingles.
* The suffix size determines its *reach*, the size of the largest document it can match. It is
  dropped from a group if no member is within its reach, or it is within no member's reach.
* Two documents that each have a reach below their own size need not be compared.

The assignment of shingles to passages and the passage order affect only performance.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.batches import map_slices
from millrace.llm.layout import join_lookup, join_groups, maybe_among, materialize
from millrace.llm.minhash import MinHash
from millrace.llm.verification import with_probes
from millrace.storage import pin, temporary_folder

# Up to this size, comparing a bucket's members costs a small multiple of reading them.
MAX_BUCKET_SIZE = 256


def split_oversized_buckets(
    memberships: DataFrame, texts: DataFrame, minhash: MinHash, max_bucket_size: int
) -> DataFrame:
    """Return pinned memberships for ``find_verified_edges``: same edges, fewer comparisons.

    Members of groups larger than ``max_bucket_size`` are compared with each other by passage. They
    keep their bucket memberships only for comparison with the remaining documents. Texts are read
    only for members of oversized groups.
    """
    memberships = pin(memberships)
    oversized_groups = pin(
        memberships.groupBy("group").count().filter(F.col("count") > max_bucket_size)
    )
    if oversized_groups.isEmpty():
        return memberships

    oversized_memberships = join_groups(memberships, oversized_groups, "group")
    members = pin(
        oversized_memberships.select("doc_id", "n_shingles", "component").distinct()
    )
    by_passage = _filter_matchable_memberships(
        with_probes(_build_prefix_memberships(members, texts, minhash))
    )
    regrouped = members.select("doc_id", F.lit(True).alias("passive"))
    by_bucket = memberships.join(regrouped, "doc_id", "left").fillna({"passive": False})
    combined = by_bucket.union(by_passage.select(by_bucket.columns))
    return pin(_minimize_probes(combined).select(memberships.columns))


def _build_prefix_memberships(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build a membership, with its ``reach``, for each passage in a document's prefix."""
    numerator, denominator = minhash.threshold_ratio
    size = F.col("n_shingles")
    suffix_size = F.col("left")
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("passage"))
    return pin(
        _count_passage_shingles(members, texts, minhash)
        .withColumn("left", F.sum("count").over(suffix_window))
        .join(members, "doc_id")
        .filter(suffix_size * denominator >= size * numerator)
        .select(
            *members.columns,
            F.lit(0).alias("band"),
            F.xxhash64("passage").alias("group"),
            (F.floor(suffix_size * (denominator + numerator) / numerator) - size).alias(
                "reach"
            ),
        )
    )


def _count_passage_shingles(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Count each member's shingles per ``passage``. Rare passages sort first."""
    hashes = map_slices(F.col("text"), minhash.shingle_hashes, pa.list_(pa.int64()))
    hashed = (
        maybe_among(texts, members, "doc_id")
        .join(members, "doc_id")
        .select("doc_id", "component", hashes.alias("shingles"))
    )
    # Similar document sets tend to share their min and max hashes. The widest hash range covers
    # most of a template's shingles, so sorting it first leaves too few for a second membership.
    doc_hash = F.xxhash64("doc_id")
    passage = F.struct(
        F.floor(F.log2(F.count("*"))), F.min(doc_hash), F.bitwise_not(F.max(doc_hash))
    )
    with temporary_folder(texts.sparkSession, "crowds") as temp_dir:
        shingles = materialize(hashed, f"{temp_dir}/shingles").select(
            "doc_id", "component", F.explode("shingles").alias("shingle")
        )
        common_shingles = pin(
            shingles.groupBy("shingle")
            .agg(
                F.count("*").alias("count"),
                passage.alias("passage"),
                (F.min("component") != F.max("component")).alias("is_common"),
            )
            .filter("is_common")
        )
        doc_passages = join_lookup(
            shingles.drop("component"),
            common_shingles.select("shingle", "passage"),
            "shingle",
            spread_by="doc_id",
            fact_count=common_shingles.count(),
            key_counts=common_shingles,
        )
        return pin(doc_passages.groupBy("doc_id", "passage").count())


def _filter_matchable_memberships(memberships: DataFrame) -> DataFrame:
    """Keep memberships that may match; flag as ``passive`` those that need a smaller document."""
    memberships = pin(memberships)
    size = F.col("n_shingles")
    reach = F.col("reach")
    is_probe = F.col("probe")
    group_stats = pin(
        memberships.groupBy("group").agg(
            F.count("*").alias("count"),
            F.min(size).alias("any_size"),
            F.max(reach).alias("any_reach"),
            F.min(F.when(is_probe, size)).alias("probe_size"),
            F.max(F.when(is_probe, reach)).alias("probe_reach"),
        )
    )
    return (
        join_groups(memberships, group_stats, "group")
        .filter(
            reach >= F.when(is_probe, F.col("any_size")).otherwise(F.col("probe_size"))
        )
        .filter(
            size <= F.when(is_probe, F.col("any_reach")).otherwise(F.col("probe_reach"))
        )
        .withColumn("passive", reach < size)
    )


def _minimize_probes(memberships: DataFrame) -> DataFrame:
    """Use a group's active members as its probes when that reduces the probe count.

    This is safe because ``passive`` members need not be compared with each other.
    """
    memberships = pin(memberships)
    probe_count = F.count_if("probe")
    active_count = F.count_if(~F.col("passive"))
    group_stats = pin(
        memberships.groupBy("group")
        .agg(
            F.count("*").alias("count"),
            F.least(probe_count, active_count).alias("probes"),
            (active_count < probe_count).alias("swap"),
        )
        .filter(F.col("probes") > 0)
    )
    is_probe = F.when(F.col("swap"), ~F.col("passive")).otherwise(F.col("probe"))
    return join_groups(memberships, group_stats, "group").withColumn("probe", is_probe)
