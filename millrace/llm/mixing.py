"""Mix sources to target weights by upsampling and downsampling their documents.

Only per-source totals are shuffled. Each document's copy count is derived from its source's
sampling rate and a hash of its id, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.folds import total
from millrace.llm.layout import join_lookup
from millrace.operators.partitioning import null_safe_join
from millrace.operators.scan import with_running_aggregates
from millrace.storage import pin


@dataclass(frozen=True)
class MixBudget:
    """Target mix size (``scale`` times the corpus) and per-source rate cap (``max_repeats``)."""

    scale: float = 1.0
    max_repeats: float = 4.0

    def __post_init__(self) -> None:
        if not (0 <= self.scale < math.inf and 0 < self.max_repeats < math.inf):
            raise ValueError(
                "scale must be 0 or more, max_repeats above 0, and both finite"
            )


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ordered = sources.orderBy(F.asc_nulls_last("source"))
    indexed = pin(ordered.withColumn("place", F.monotonically_increasing_id()))
    ranked = with_running_aggregates(
        indexed, {"rank": total(F.lit(1))}, order=["place"]
    )
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([*map(float, weights)]), weight_idx).alias("weight")
    )


def compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` (target / size) per source in ``sizes``.

    The budget is allocated in proportion to the weights. Any allocation above ``max_repeats`` is
    redistributed among the other sources in the same way, until none exceeds the cap. A source with
    no positive weight gets a target of 0. If a source has several weights, the largest is used.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    max_weights = valid.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = pin(
        null_safe_join(totals, max_weights, ["source"], "left").fillna({"weight": 0.0})
    )

    size_cap = F.col("source_size") * float(budget.max_repeats)
    target = F.least(
        size_cap, F.col("weight") * _size_per_weight(sources, size_cap, budget.scale)
    )
    rate = F.least(
        F.try_divide(target, F.col("source_size")), F.lit(float(budget.max_repeats))
    )
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, rate).otherwise(0.0).alias("rate"),
    )


def sample_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    *,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled copy, plus one with a null ``copy_no`` per unsampled document.

    The columns are the full input row as ``document``, its ``size`` (the word count of ``text`` by
    default), ``source_size``, ``target``, ``rate``, ``copies``, and ``copy_no`` from 1 to
    ``copies``. Each document gets ``floor(rate)`` copies, plus one more with probability equal to
    the fractional part of the rate.

    ``weights`` has ``source`` and ``weight`` columns; null is treated as a regular source. A null
    size counts as 0, and a source of size 0 gets no copies. Duplicate rows are counted separately,
    and rows with the same id, including null, share the same random draw.
    """
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    with_size = docs.select(
        F.struct("*").alias("document"),
        F.col(source_col).alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit("mix"), F.lit(seed), id_col).alias("lot"),
    )
    rates = compute_sampling_rates(with_size, weights, budget)
    joined = join_lookup(
        with_size, rates, "source", spread_by="lot", fact_count=4 * rates.count()
    )

    base_copies = F.floor("rate")
    has_extra_copy = (
        F.shiftrightunsigned("lot", 11) * 2.0**-53 < F.col("rate") - base_copies
    )
    sampled = joined.withColumn(
        "copies", (base_copies + has_extra_copy.cast("long")).cast("int")
    )
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    copy_no = F.explode_outer(copy_numbers).alias("copy_no")
    return sampled.select(
        "document", "size", "source_size", "target", "rate", "copies", copy_no
    )


def select_mixed_documents(copies: DataFrame) -> DataFrame:
    """Return the documents sampled by ``sample_copies``, with their original schema."""
    return copies.filter(F.col("copy_no").isNotNull()).select("document.*")


def _size_per_weight(sources: DataFrame, size_cap: Column, scale: float) -> float:
    """Compute the size allocated per unit of weight to the sources below their cap."""
    unit_size = 0.0
    while True:
        capped = (F.col("weight") > 0) & (size_cap <= F.col("weight") * unit_size)
        remaining = F.sum("source_size") * scale - F.sum(
            F.when(capped, size_cap).otherwise(0.0)
        )
        updated = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, F.col("weight"))))
        ).first()[0]
        if updated is None or updated <= unit_size:
            return unit_size
        unit_size = updated
