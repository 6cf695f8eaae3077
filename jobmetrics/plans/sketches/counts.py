"""Approximate distinct counts and frequent items without shuffling the raw values."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.skills import skill_mentions
from jobmetrics.operators.skew import repartition_if_skewed
from jobmetrics.sources.postings import read_curated, read_valid
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize

# 2**14 registers give a standard error of 0.8%, so the 5% bound is about six standard errors.
_HLL_BITS = 14
_MERGE_GROUPS = 256

# Spark does not split scans below this size, though this much compressed text is costly to process.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024

# A frequent-items sketch tracking m items over n rows has an error of at most this factor * n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def _hash_column(name: str) -> Column:
    """Hash non-null values so that empty strings, which a sketch would skip, are counted."""
    return F.when(F.col(name).isNotNull(), F.xxhash64(name))


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count of an HLL sketch, independent of insertion order.

    A sketch keeps an order-dependent running estimate, which a union with itself discards.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_distinct_by_agency(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the number of distinct job IDs, titles and skills per agency, to within 5%.

    Duplicates cannot change a distinct count, so postings are not deduplicated first. Each task
    emits only one HyperLogLog sketch per agency and metric. The sketches are merged in two stages
    so that no single task receives them from every scan partition.
    """
    postings = read_valid(spark, data).select(
        "agency",
        _hash_column("job_id").alias("distinct_jobs"),
        _hash_column("business_title").alias("distinct_titles"),
        "preferred_skills",
    )
    metrics = ["distinct_jobs", "distinct_titles", "distinct_skills"]
    return (
        repartition_if_skewed(postings, _SMALLEST_SPLIT_BYTES)
        .withColumn("skill", F.explode_outer(skill_mentions(F.col("preferred_skills"))))
        .withColumn("distinct_skills", _hash_column("skill"))
        .groupBy("agency", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(*[F.hll_sketch_agg(name, _HLL_BITS).alias(name) for name in metrics])
        .groupBy("agency")
        .agg(
            *[
                _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in metrics
            ]
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find the values of a non-null column that make up at least ``min_share`` of ``total`` rows.

    Each ``estimate`` is within ``error * total`` of the true count. There are no false negatives,
    and false positives are at most ``error`` below ``min_share``. Each partition is aggregated
    into one fixed-size sketch, so the long tail is never shuffled.
    """
    # Half of the error budget goes to the estimates and half to the threshold. The first half is
    # split between sketch error and the values dropped from each partition's top k.
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * 4 / error)
    k = math.ceil(4 / error)
    top_k = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(max_tracked))
    partition_top_k = materialize(
        df.groupBy(F.spark_partition_id().alias("task")).agg(
            top_k.alias("leaders"), F.count("*").alias("rows")
        )
    )
    return (
        partition_top_k.select(F.inline("leaders"))
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
        .withColumn("total", partition_top_k.select(F.sum("rows")).scalar())
        .filter(F.col("estimate") >= F.col("total") * (min_share - error / 2))
    )


def approx_frequent_skills(
    spark: SparkSession, data: Inputs, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find skills with at least ``min_share`` of all mentions, to within ``error`` of the total."""
    postings = read_curated(spark, data, "preferred_skills")
    mentions = postings.select(
        F.explode(skill_mentions(F.col("preferred_skills"))).alias("skill")
    )
    return find_frequent_values(mentions, "skill", min_share, error).withColumnsRenamed(
        {"estimate": "mention_count", "total": "total_mentions"}
    )
