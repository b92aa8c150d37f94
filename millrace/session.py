"""SparkSession setup and configuration keys for tuning this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BLOCK_ROWS_CONF = "spark.millrace.blockRows"
BROADCAST_ROWS_CONF = "spark.millrace.broadcastRows"
DELIVERY_ROWS_CONF = "spark.millrace.deliveryRows"
STATE_SHARDS_CONF = "spark.millrace.stateShards"
FILE_MEMORY_DAYS_CONF = "spark.millrace.fileMemoryDays"

_TUNING_DEFAULTS = {
    # Minimum number of rows for a single key to justify a separate task.
    BLOCK_ROWS_CONF: 65_536,
    # Maximum row count at which a narrow lookup table is broadcast.
    BROADCAST_ROWS_CONF: 4_000_000,
    # Maximum number of rows per delivery when replaying a stored table.
    DELIVERY_ROWS_CONF: 100_000_000,
    # Number of key shards per state store partition for a new job.
    STATE_SHARDS_CONF: 32,
    # File source maxFileAge in days, relative to the newest input file. Older files are skipped.
    FILE_MEMORY_DAYS_CONF: 36_500,
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Word count state grows with the vocabulary, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. SQL settings from the cluster or ``conf`` override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Jobs rebuild their plans in every micro-batch, and capturing call sites adds overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in _SQL_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def get_tuning_value(spark: SparkSession, conf_key: str) -> int:
    """Return the session's value for a tuning key, or its default if unset."""
    return int(spark.conf.get(conf_key, str(_TUNING_DEFAULTS[conf_key])))
