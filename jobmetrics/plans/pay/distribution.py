"""Salary distributions within job categories. All ranks and quartiles are exact."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.salary import (
    PERIODS_PER_YEAR,
    band_start,
    is_annual,
    salary_range,
)
from jobmetrics.operators.lookup import join_lookup
from jobmetrics.operators.quantiles import exact_quantiles, value_ranks
from jobmetrics.sources.postings import read_curated
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize

# Salaries are only comparable within the same job category and pay frequency.
_PAY_GROUP_KEYS = ("job_category", "salary_frequency")

_QUARTILES = {
    "q1_salary": Fraction(1, 4),
    "median_salary": Fraction(1, 2),
    "q3_salary": Fraction(3, 4),
}


def category_salary_quartiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute salary quartiles per job category and pay frequency, for published pay bands.

    Each quartile is an observed salary, never an interpolated value.
    """
    postings = read_curated(spark, data, *_PAY_GROUP_KEYS, "avg_salary")
    quartiles = exact_quantiles(postings, _PAY_GROUP_KEYS, "avg_salary", _QUARTILES)
    return quartiles.withColumnRenamed("group_rows", "job_count")


def _find_outliers(postings: DataFrame, reach: float) -> DataFrame:
    """Return postings with pay outside their group's IQR fences, adding fences and quartiles."""
    postings = materialize(postings)
    margin = reach * (F.col("q3_salary") - F.col("q1_salary"))
    fences = exact_quantiles(
        postings, _PAY_GROUP_KEYS, "avg_salary", _QUARTILES
    ).withColumns(
        {
            "low_fence": F.col("q1_salary") - margin,
            "high_fence": F.col("q3_salary") + margin,
        }
    )
    is_within_fences = F.col("avg_salary").between(
        F.col("low_fence"), F.col("high_fence")
    )
    return join_lookup(postings, fences, _PAY_GROUP_KEYS).filter(~is_within_fences)


def salary_outliers(spark: SparkSession, data: Inputs, reach: float = 1.5) -> DataFrame:
    """Find salary outliers, such as pay with an extra digit or an hourly rate marked as annual.

    A posting is an outlier if its pay is more than ``reach`` interquartile ranges (IQR) below Q1
    or above Q3 for its job category and pay frequency.
    """
    columns = ["job_id", "posting_type", *_PAY_GROUP_KEYS, "avg_salary"]
    side = F.when(F.col("avg_salary") < F.col("low_fence"), "low").otherwise("high")
    outliers = _find_outliers(read_curated(spark, data, *columns), reach)
    return outliers.select(*columns, "low_fence", "high_fence", side.alias("side"))


def salary_corrections(
    spark: SparkSession, data: Inputs, reach: float = 1.5
) -> DataFrame:
    """Propose corrected ranges for ``salary_outliers`` explained by common data entry errors.

    Checks for an extra digit and for an hourly or daily rate marked as annual. The first correction
    that puts the pay between its group's Q1 and Q3 is proposed for the agency to confirm. The IQR
    fences would be too permissive: a tenth of a director's real salary still falls within them.
    """
    low, high = salary_range()
    candidates = [
        ("extra_digit_at_top", low, high / 10, F.lit(True)),
        ("extra_digit_at_both_ends", low / 10, high / 10, low > F.col("high_fence")),
    ]
    for frequency in ("hourly", "daily"):
        periods = PERIODS_PER_YEAR[frequency]
        candidates.append(
            (f"{frequency}_rate", low * periods, high * periods, is_annual())
        )
    quartile_bounds = F.col("q1_salary"), F.col("q3_salary")
    proposals = [
        F.when(
            condition & (start <= end) & ((start + end) / 2).between(*quartile_bounds),
            F.struct(
                F.lit(error_type).alias("likely_error"),
                start.alias("proposed_from"),
                end.alias("proposed_to"),
            ),
        )
        for error_type, start, end, condition in candidates
    ]
    columns = [
        "job_id",
        "posting_type",
        "agency",
        "salary_range_from",
        "salary_range_to",
    ]
    return (
        _find_outliers(
            read_curated(spark, data, *columns, *_PAY_GROUP_KEYS, "avg_salary"), reach
        )
        .withColumn("proposal", F.coalesce(*proposals))
        .filter(F.col("proposal").isNotNull())
        .select(*columns, "proposal.*")
    )


def salary_rank_in_category(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each posting's salary rank and cumulative distribution within its job category.

    The highest salary has rank 1. Ties share a rank and leave a gap, as with SQL ``RANK``.
    """
    columns = ["job_id", "posting_type", "job_category", "business_title", "avg_salary"]
    postings = materialize(read_curated(spark, data, *columns))
    cumulative_count = F.col("rows_below") + F.col("rows_at")
    salary_ranks = value_ranks(postings, ["job_category"], "avg_salary").select(
        "job_category",
        "avg_salary",
        (F.col("group_rows") - cumulative_count + 1).alias("pay_rank"),
        (cumulative_count / F.col("group_rows")).alias("share_at_or_below"),
    )
    ranked = join_lookup(postings, salary_ranks, ["job_category", "avg_salary"])
    return ranked.select(*columns, "pay_rank", "share_at_or_below")


def salary_histogram(
    spark: SparkSession, data: Inputs, band_width: float = 10_000
) -> DataFrame:
    """Count postings per job category and salary band, with per-band and cumulative shares."""
    band = band_start(F.col("avg_salary"), band_width).alias("band_from")
    postings = read_curated(spark, data, "job_category", band)
    band_count = F.col("rows_at")
    category_count = F.col("group_rows")
    return value_ranks(postings, ["job_category"], "band_from").select(
        "job_category",
        "band_from",
        band_count.alias("job_count"),
        (band_count / category_count).alias("band_share"),
        ((F.col("rows_below") + band_count) / category_count).alias("cumulative_share"),
    )
