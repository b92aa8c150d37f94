"""A per-sender model of the lag between event time and arrival time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import folds
from millrace.functions.integers import saturating_subtract
from millrace.operators.partitioning import Lookup, null_safe_join
from millrace.operators.scan import with_running_aggregates
from millrace.storage import pin

# Because seq is unique, each bucket holds at most 2**16 rows.
_BUCKET_BITS = 16


def split_in_half(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events at the median ``seq``. If the count is odd, the first half gets the extra row.

    A histogram locates the bucket containing the median, and only that bucket is sorted.
    """
    seq = F.col("seq")
    buckets = pin(
        events.groupBy(F.shiftright(seq, _BUCKET_BITS).alias("bucket")).agg(
            F.count("*").alias("size")
        )
    )
    bucket_count, event_count = buckets.agg(F.count("*"), F.sum("size")).first()
    if not event_count:
        return events, events
    median_rank = (event_count + 1) // 2
    median_bucket = (
        with_running_aggregates(
            buckets,
            {"end": folds.total(F.col("size"))},
            order=["bucket"],
            row_count=bucket_count,
        )
        .withColumn("rank", median_rank - (F.col("end") - F.col("size")))
        .filter(F.col("rank").between(1, F.col("size")))
        .first()
    )
    bucket_start = median_bucket["bucket"] << _BUCKET_BITS
    bucket_seqs = events.select(seq).filter(
        seq.between(bucket_start, bucket_start + (1 << _BUCKET_BITS) - 1)
    )
    median_seq = (
        bucket_seqs.orderBy(seq).limit(median_bucket["rank"]).agg(F.max(seq)).first()[0]
    )
    return events.filter(seq <= median_seq), events.filter(seq > median_seq)


def learn_allowed_lateness(
    training_events: DataFrame, quantile: float = 0.9, min_events: int = 20
) -> DataFrame:
    """Compute each sender's ``allowance_ms`` as the given ``quantile`` of its arrival lags.

    Senders with fewer than ``min_events`` are omitted. They and unseen senders use the fallback
    row, which has a null ``sender_id`` and is computed from all events in the same pass. Ranks
    come from a histogram of the lags, so they are exact and deterministic.
    """
    sender = F.col("sender_id")
    training_count = F.col("training_count")
    sender_and_fallback = F.explode(
        F.array_distinct(F.array(sender, F.lit(None)))
    ).alias("sender_id")
    lags = training_events.select(sender_and_fallback, _arrival_lag().alias("lag"))
    histogram = pin(lags.groupBy(sender, "lag").count())
    ranked = with_running_aggregates(
        histogram,
        {"rank": folds.total(F.col("count"))},
        order=["lag"],
        keys=["sender_id"],
    )
    sender_counts = histogram.groupBy(sender).agg(
        F.sum("count").alias("training_count")
    )
    eligible_senders = sender_counts.filter(
        sender.isNull() | (training_count >= min_events)
    )
    target_rank = F.greatest(
        F.ceil(training_count * F.lit(Decimal(str(quantile)))), F.lit(1)
    )
    return (
        null_safe_join(ranked, eligible_senders, ["sender_id"], "inner")
        .filter(target_rank.between(F.col("rank") - F.col("count") + 1, F.col("rank")))
        .select(sender, F.col("lag").alias("allowance_ms"), training_count)
    )


def evaluate_allowed_lateness(allowances: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``allowance_ms``, ``test_count`` and ``covered_count`` per sender in ``events``."""
    is_fallback = F.col("sender_id").isNull()
    fallback = allowances.filter(is_fallback).select("allowance_ms").scalar()
    sender_allowances = allowances.filter(~is_fallback).select(
        "sender_id", F.col("allowance_ms").alias("own_ms")
    )
    return (
        Lookup(sender_allowances, ["sender_id"], sender_allowances.count())
        .join_to(events, spread_by="seq")
        .withColumn("allowance_ms", F.coalesce("own_ms", fallback))
        .groupBy("sender_id", "allowance_ms")
        .agg(
            F.count("*").alias("test_count"),
            F.count_if(_arrival_lag() <= F.col("allowance_ms")).alias("covered_count"),
        )
    )


def _arrival_lag() -> Column:
    return saturating_subtract(F.unix_millis("received_at"), F.col("ts_ms"))
