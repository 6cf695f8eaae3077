"""Standalone KPI jobs, each shuffling only the columns it needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmetrics.functions.locations import CITY_PLACES
from jobmetrics.operators.summaries import LOOKBACK_MONTHS
from jobmetrics.plans.kpis import measures
from jobmetrics.plans.kpis.measures import LEADERBOARD_SIZE, MEDIAN_ACCURACY
from jobmetrics.sources.postings import read_curated, read_valid
from jobmetrics.sources.tables import Inputs


def top_categories(
    spark: SparkSession, data: Inputs, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top job categories by posting count, with their mean salary."""
    postings = read_curated(spark, data, "job_category", "avg_salary")
    return measures.largest_groups(postings, limit=limit)


def category_chart_series(
    spark: SparkSession, data: Inputs, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the bar chart series of posting counts per job category, in descending order."""
    return measures.build_chart_series(top_categories(spark, data, limit))


def category_salary_distribution(
    spark: SparkSession, data: Inputs, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Return the min, max, mean and approximate median salary per job category."""
    postings = read_curated(spark, data, "job_category", "avg_salary")
    return measures.salary_distribution(postings, accuracy=accuracy)


def education_salary_correlation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the correlation of required education and salary, or null if either is constant."""
    return measures.education_correlation(
        read_curated(spark, data, "edu_rank", "avg_salary")
    )


def top_posting_per_agency(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the highest-paid posting for each agency."""
    return measures.ranked_offers(read_valid(spark, data))


def agency_trailing_salary(
    spark: SparkSession, data: Inputs, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Return the mean salary per agency over the last ``months`` of the data."""
    postings = read_curated(spark, data, "agency", "posting_date", "avg_salary")
    return measures.trailing_salary(postings, months=months)


def top_paying_skills(
    spark: SparkSession,
    data: Inputs,
    limit: int = LEADERBOARD_SIZE,
    places: Sequence[str] = CITY_PLACES,
    min_mentions: int = 1,
) -> DataFrame:
    """Return the preferred skills with the highest mean salary among postings in the city.

    A posting is in the city if its address contains a whole-word match for one of ``places``. By
    default a single mention qualifies a skill; ``skill_pay_premium`` is the more robust metric.
    """
    postings = read_curated(
        spark, data, "work_location", "preferred_skills", "avg_salary"
    )
    return measures.best_paid_skills(
        postings, places, limit=limit, min_mentions=min_mentions
    )
