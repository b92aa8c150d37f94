"""Shared helpers for the built-in queries: input loading, scratch directories and table replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.events import drop_incomplete_events
from millrace.sources.replay import ReplaySource, staged_feed
from millrace.sources.tables import read_table
from millrace.storage import new_scratch_path
from millrace.streaming.job import JobChain, StreamJob


class Workspace:
    """New scratch directories in shared storage for one query run.

    They are not cleaned up, because the query result is read from them.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.root = new_scratch_path(spark, label)
        self.output = self.folder("output")
        self.checkpoint = self.folder("checkpoint")
        self.quarantine = self.folder("quarantine")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``timed_events``, dropping rows with a missing timestamp or key."""
    return drop_incomplete_events(read_table(spark, data_dir, "timed_events"))


def replay_table(
    df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob | JobChain],
    order: Column | None = None,
) -> None:
    """Replay all rows of ``df`` through a streaming job, ordered by ``order`` (default ``seq``).

    The job is cancelled after the first input batch and stops after each subsequent one, so it
    resumes from its checkpoint every time.
    """
    with staged_feed(df, F.col("seq") if order is None else order) as source:
        job = job_factory(source.stream)
        source.deliver()
        job.catch_up()
        replay_remaining(source, job)


def replay_remaining(source: ReplaySource, job: StreamJob | JobChain) -> None:
    """Run the job once per remaining input batch, finishing it on the last batch."""
    source.deliver()
    while source.has_more:
        job.drain()
        source.deliver()
    job.finish()
