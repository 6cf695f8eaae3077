"""Tuning settings, read from the Spark session config so that they can be set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.jobmetrics.broadcastBytes"
HOT_KEY_ROWS = "spark.jobmetrics.hotKeyRows"
TASK_ROWS = "spark.jobmetrics.taskRows"
WHOLE_FILE_BYTES = "spark.jobmetrics.wholeFileBytes"

# Spark defaults tuned for these jobs. The CLI applies them unless they are already set.
SESSION_DEFAULTS = {
    # Postings compress about 10x, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A task falls back to sort-based aggregation once it holds this many sketches, and the number
    # of agencies and categories exceeds the default of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
}


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of postings for a task that holds them in memory."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def whole_file_bytes(spark: SparkSession) -> int:
    """Return the size, in bytes, above which a CSV export is split across tasks."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(32 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Call :func:`apply_defaults` on entry and unset the applied keys on exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
