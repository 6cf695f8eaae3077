"""Salary percentiles for any period, estimated from persisted monthly KLL sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.sources.outputs import resolve_output_folder, replace_table
from jobmetrics.sources.postings import read_curated
from jobmetrics.sources.tables import Inputs

# Gives a rank error of about 0.3% at 99% confidence, using up to roughly 25 kB per sketch.
SKETCH_SIZE = 1024

PERCENTILES = {"p10_salary": 0.1, "p50_salary": 0.5, "p90_salary": 0.9}


def build_monthly_sketches(postings: DataFrame) -> DataFrame:
    """Build a salary ``sketch`` and an exact ``job_count`` per agency and ``month_start``."""
    return postings.groupBy(
        "agency", F.trunc("posting_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("job_count"),
        F.kll_sketch_agg_double("avg_salary", SKETCH_SIZE).alias("sketch"),
    )


def estimate_percentiles(sketches: DataFrame, group_key: str = "agency") -> DataFrame:
    """Merge monthly sketches into percentiles per group. Filter them first to choose a period."""
    merged = sketches.groupBy(group_key).agg(
        F.sum("job_count").alias("job_count"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in PERCENTILES.items()
    ]
    return merged.select(group_key, "job_count", *estimates)


def approx_salary_percentiles(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write ``salary_sketches`` per agency and month, and estimate percentiles from them.

    Returns each agency's 10th, 50th and 90th percentile over all months, with a rank error well
    below 1%. The persisted sketches can be queried for other periods without rescanning postings.
    """
    postings = read_curated(spark, data, "agency", "posting_date", "avg_salary")
    path = f"{resolve_output_folder(spark, output_dir)}/salary_sketches"
    return estimate_percentiles(replace_table(build_monthly_sketches(postings), path))
