"""Hot-key detection and partition sizing to mitigate data skew."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.settings import hot_key_rows, overridden, shuffle_partitions, task_rows

# Only the most frequent keys are split. Any other key has under 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 10_000

# Compressed byte budget per posting, used for the Spark partition size settings below.
_BYTES_PER_ROW = 160
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching the hot keys of ``df``, or None if there are none.

    Scans the key columns once and collects only hashes. A hash collision may mark a small group
    as hot, which does not affect results.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") > hot_key_rows(df.sparkSession))
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a materialized table."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_skewed(df: DataFrame, max_split_bytes: int) -> DataFrame:
    """Repartition across all cores if one input split could exceed a core's share of the data.

    ``max_split_bytes`` is the size of the largest unsplittable input chunk. Inputs with at least
    that many bytes per core are already balanced enough and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * max_split_bytes
        else df
    )


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps partition size, so larger inputs use more tasks.

    Postings grow to ten or more times their on-disk size when sorted, tokenized or cached as
    vectors. Session settings that already produce smaller tasks are preserved.
    """
    spark = df.sparkSession
    rows_per_task = task_rows(df.sparkSession)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_conf = {
        key: min(parse_bytes(spark.conf.get(key)), rows_per_task * _BYTES_PER_ROW)
        for key in _TASK_SIZES
    }
    partition_count = max(
        math.ceil(df.count() / rows_per_task), shuffle_partitions(spark)
    )
    return overridden(
        spark, size_conf | {"spark.sql.shuffle.partitions": partition_count}
    )
