"""KPI calculations over curated postings, with defined results for ties and empty input.

Grouping uses the stored values, with null as a separate group. Hourly, daily and annual pay are
aggregated without conversion; ``annualized_salary_by_category`` quantifies the impact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmetrics.functions.locations import CITY_PLACES, contains_place
from jobmetrics.functions.salary import to_cents
from jobmetrics.functions.skills import FILLER_WORDS, skill_mentions
from jobmetrics.functions.statistics import pearson
from jobmetrics.operators.cleaning import if_education_named
from jobmetrics.operators.summaries import (
    LOOKBACK_MONTHS,
    first_per_group,
    lookback_start_date,
    descending_order,
    get_top_rows,
)

LEADERBOARD_SIZE = 10

# The relative rank error of the approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 20_000


def largest_groups(
    postings: DataFrame, by: str = "job_category", limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top groups by ``job_count``, with their mean salary as ``avg_sal``."""
    group_stats = postings.groupBy(by).agg(
        F.count("*").alias("job_count"), to_cents(F.avg("avg_salary")).alias("avg_sal")
    )
    return get_top_rows(group_stats, "job_count", by, limit)


def build_chart_series(top_groups: DataFrame, by: str = "job_category") -> DataFrame:
    """Convert the small result of :func:`largest_groups` to a numbered bar chart series."""
    bar_no = F.row_number().over(Window.orderBy(descending_order("job_count", by)))
    return top_groups.select(bar_no.alias("bar_no"), by, "job_count")


def salary_distribution(
    postings: DataFrame, by: str = "job_category", accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Return the min, max, mean and approximate median salary per group, highest mean first."""
    salary = F.col("avg_salary")
    group_stats = postings.groupBy(by).agg(
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
        to_cents(F.avg(salary)).alias("avg_salary"),
        F.percentile_approx(salary, 0.5, accuracy).alias("median_salary"),
    )
    return group_stats.orderBy(descending_order("avg_salary", by))


def education_correlation(postings: DataFrame) -> DataFrame:
    """Return one row correlating education rank with salary, where an education is specified."""
    rank_and_salary = postings.select(
        *map(if_education_named, ["edu_rank", "avg_salary"])
    )
    return rank_and_salary.agg(
        pearson("edu_rank", "avg_salary").alias("edu_salary_corr")
    )


def get_highest_paid_postings(postings: DataFrame, by: str = "agency") -> DataFrame:
    """Return the title and salary of each group's highest-paid posting, breaking ties by title."""
    candidates = postings.select(by, "business_title", "avg_salary")
    title = F.col("business_title")
    return first_per_group(
        candidates, [by], -F.col("avg_salary"), title.isNull(), title
    )


def ranked_offers(postings: DataFrame, by: str = "agency") -> DataFrame:
    """Return :func:`get_highest_paid_postings` sorted by descending salary."""
    return get_highest_paid_postings(postings, by).orderBy(
        descending_order("avg_salary", by)
    )


def trailing_salary(
    postings: DataFrame, by: str = "agency", months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Return the mean salary per group over the ``months`` up to the latest posting overall."""
    recent = postings.filter(
        F.col("posting_date") >= lookback_start_date(postings, months)
    )
    mean_salaries = recent.groupBy(by).agg(
        to_cents(F.avg("avg_salary")).alias("rolling_avg")
    )
    return mean_salaries.orderBy(descending_order("rolling_avg", by))


def best_paid_skills(
    postings: DataFrame,
    places: Sequence[str] = CITY_PLACES,
    filler_words: Sequence[str] = FILLER_WORDS,
    limit: int = LEADERBOARD_SIZE,
    min_mentions: int = 1,
) -> DataFrame:
    """Return the top skills by mean salary across their mentions in postings in ``places``."""
    skills = skill_mentions(F.col("preferred_skills"), filler_words)
    mentions = postings.filter(contains_place(F.col("work_location"), places)).select(
        F.explode(skills).alias("skill"), "avg_salary"
    )
    skill_stats = mentions.groupBy("skill").agg(
        to_cents(F.avg("avg_salary")).alias("skill_val"), F.count("*").alias("mentions")
    )
    frequent_skills = skill_stats.filter(F.col("mentions") >= min_mentions).drop(
        "mentions"
    )
    return get_top_rows(frequent_skills, "skill_val", "skill", limit)
