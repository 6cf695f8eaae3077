"""Demand and pay metrics for individual skills."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmetrics.functions.skills import skill_mentions, extract_skills
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.operators.summaries import LOOKBACK_MONTHS, lookback_start_date
from jobmetrics.sources.postings import read_annual, read_curated
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize


def aggregate_by_skill(
    postings: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate postings per group and skill, counting a posting once for each of its skills.

    A rollup row with a null ``skill`` holds each group's totals, including postings without
    skills, so shares can be computed without a second pass over the postings.
    """
    skills_and_null = F.array_append(extract_skills(F.col("preferred_skills")), None)
    exploded = postings.withColumn("skill", F.explode(skills_and_null))
    return exploded.groupBy(*keys, "skill").agg(*agg_exprs)


def posting_skills(spark: SparkSession, data: Inputs) -> DataFrame:
    """Explode each curated posting's free-text skill list into one row per skill mention."""
    columns = ["job_id", "posting_type", "posting_date"]
    postings = read_curated(spark, data, *columns, "preferred_skills")
    mentions = skill_mentions(F.col("preferred_skills"))
    return postings.select(*columns, F.explode(mentions).alias("skill"))


def top_skills_per_category(
    spark: SparkSession, data: Inputs, limit: int = 10
) -> DataFrame:
    """Return the most requested skills per job category, with their share of its postings."""
    postings = read_curated(spark, data, "job_category", "preferred_skills")
    counts = aggregate_by_skill(
        postings, ["job_category"], F.count("*").alias("posting_count")
    )
    # The category's rollup row sorts first. Spark applies the limit in each task before the
    # shuffle, so the window never receives all skills of a category.
    rank_window = Window.partitionBy("job_category").orderBy(
        F.desc("posting_count"), F.asc_nulls_first("skill")
    )
    top_skills = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= limit + 1
    )
    category_total = F.max("posting_count").over(Window.partitionBy("job_category"))
    return top_skills.select(
        "job_category",
        (F.col("place") - 1).alias("skill_rank"),
        "skill",
        "posting_count",
        (F.col("posting_count") / category_total).alias("posting_share"),
    ).filter(F.col("skill").isNotNull())


def skill_pay_premium(
    spark: SparkSession, data: Inputs, min_postings: int = 10
) -> DataFrame:
    """Compare the annual pay of postings with each skill to the mean pay of their job categories.

    A ``pay_ratio`` above 1 means the skill pays more than expected for its mix of job categories.
    """
    postings = read_annual(
        spark, data, "job_category", "preferred_skills", "avg_salary"
    )
    agg_exprs = F.count("*").alias("postings"), F.sum("avg_salary").alias("pay")
    skill_totals = materialize(
        aggregate_by_skill(postings, ["job_category"], *agg_exprs)
    )
    is_rollup = F.col("skill").isNull()
    category_means = skill_totals.filter(is_rollup).select(
        "job_category", (F.col("pay") / F.col("postings")).alias("usual_pay")
    )
    posting_count = F.sum("postings")
    expected_pay = F.sum(F.col("usual_pay") * F.col("postings"))
    return (
        join_materialized(
            skill_totals.filter(~is_rollup), category_means, ["job_category"]
        )
        .groupBy("skill")
        .agg(
            posting_count.alias("posting_count"),
            (F.sum("pay") / posting_count).alias("mean_salary"),
            (expected_pay / posting_count).alias("expected_salary"),
        )
        .filter(F.col("posting_count") >= min_postings)
        .withColumn("pay_ratio", F.try_divide("mean_salary", "expected_salary"))
    )


def skill_demand_shift(
    spark: SparkSession, data: Inputs, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compare demand for each skill in the last ``months`` months with the preceding period."""
    postings = read_curated(spark, data, "posting_date", "preferred_skills")
    is_recent = F.col("posting_date") >= lookback_start_date(postings, months)
    filtered = postings.filter(
        F.col("posting_date") >= lookback_start_date(postings, 2 * months)
    )
    counts = materialize(
        aggregate_by_skill(
            filtered.withColumn("is_recent", is_recent),
            [],
            F.count_if("is_recent").alias("recent_count"),
            F.count_if(~F.col("is_recent")).alias("earlier_count"),
        )
    )
    is_rollup = F.col("skill").isNull()

    def compute_share(count_col: str) -> Column:
        return F.try_divide(
            F.col(count_col), counts.filter(is_rollup).select(count_col).scalar()
        )

    return counts.filter(~is_rollup).withColumns(
        {
            "recent_share": compute_share("recent_count"),
            "earlier_share": compute_share("earlier_count"),
        }
    )
