"""Vacancy and open position counts, and detection of hard-to-fill roles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmetrics.functions.titles import normalize_title
from jobmetrics.operators.intervals import daily_totals
from jobmetrics.sources.postings import read_curated, read_valid
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize


def vacancies_by_agency(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count vacancies and positions per agency, deduplicating internal and external listings.

    Listings that share a ``job_id`` form one vacancy; each listing with a null ID is a separate
    vacancy. A vacancy's position count is the maximum across its listings.
    """
    listings = read_curated(
        spark, data, "agency", "job_id", "posting_type", "number_of_positions"
    )

    def has_posting_type(posting_type: str) -> Column:
        return F.bool_or(F.col("posting_type").eqNullSafe(posting_type))

    # Listings without a job ID are grouped by type and position count, but each is still a vacancy.
    is_missing_id = F.col("job_id").isNull()
    fallback_key = F.when(
        is_missing_id, F.struct("posting_type", "number_of_positions")
    )
    vacancy_groups = listings.groupBy("agency", "job_id", fallback_key).agg(
        F.count("*").alias("listings"),
        F.when(is_missing_id, F.count("*")).otherwise(1).alias("vacancies"),
        has_posting_type("Internal").alias("internal"),
        has_posting_type("External").alias("external"),
        F.coalesce(F.max("number_of_positions"), F.lit(0)).alias("positions"),
    )

    def sum_over_vacancies(value: Column) -> Column:
        return F.sum(F.col("vacancies") * value.cast("bigint"))

    is_internal = F.col("internal")
    is_external = F.col("external")
    return vacancy_groups.groupBy("agency").agg(
        F.sum("listings").alias("listing_count"),
        F.sum("vacancies").alias("vacancy_count"),
        sum_over_vacancies(is_internal & ~is_external).alias("internal_only"),
        sum_over_vacancies(is_external & ~is_internal).alias("external_only"),
        sum_over_vacancies(is_internal & is_external).alias("both_types"),
        sum_over_vacancies(F.col("positions")).alias("position_count"),
    )


def internal_external_gaps(spark: SparkSession, data: Inputs) -> DataFrame:
    """Summarize pay and timing differences between internal and external listings per agency.

    For vacancies with both posting types, compares the maximum pay and the earliest posting date
    of each type.
    """

    def value_for(posting_type: str, column: str) -> Column:
        return F.when(F.col("posting_type") == posting_type, F.col(column))

    max_pay = {
        kind: F.max(value_for(kind, "avg_salary")) for kind in ("Internal", "External")
    }
    min_date = {
        kind: F.min(value_for(kind, "posting_date"))
        for kind in ("Internal", "External")
    }
    return (
        read_valid(spark, data)
        .filter(F.col("job_id").isNotNull())
        .groupBy("agency", "job_id")
        .agg(
            (max_pay["Internal"] > max_pay["External"]).alias("more_inside"),
            (max_pay["Internal"] < max_pay["External"]).alias("more_outside"),
            F.datediff(min_date["External"], min_date["Internal"]).alias("head_start"),
        )
        .filter(F.col("head_start").isNotNull())
        .groupBy("agency")
        .agg(
            F.count("*").alias("vacancy_count"),
            F.count_if("more_inside").alias("internal_pays_more"),
            F.count_if("more_outside").alias("external_pays_more"),
            F.count_if(F.col("head_start") > 0).alias("internal_first"),
            F.avg("head_start").alias("mean_head_start_days"),
        )
    )


def open_postings_by_day(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count new postings, open postings and open positions for each day in the posting date range.

    A posting is open from its posting date through its closing date. If the closing date is null
    or precedes the posting date, it is counted in ``new_without_end`` and never as open.
    """
    postings = read_curated(
        spark, data, "posting_date", "post_until", "number_of_positions"
    )
    interval_totals = materialize(
        postings.groupBy("posting_date", "post_until").agg(
            F.count("*").alias("postings"),
            F.sum("number_of_positions").alias("positions"),
        )
    )
    start_date = F.col("posting_date")
    end_date = F.col("post_until")
    count = F.col("postings")
    first_day, last_day = interval_totals.select(
        F.min(start_date), F.max(start_date)
    ).first()
    new_intervals = interval_totals.select(
        start_date.alias("first_day"),
        start_date.alias("last_day"),
        count.alias("new_postings"),
        F.when(end_date >= start_date, 0).otherwise(count).alias("new_without_end"),
    )
    open_intervals = interval_totals.select(
        start_date.alias("first_day"),
        end_date.alias("last_day"),
        count.alias("open_postings"),
        F.col("positions").alias("open_positions"),
    )
    intervals = new_intervals.unionByName(open_intervals, allowMissingColumns=True)
    return daily_totals(intervals, first_day, last_day)


def repost_runs(
    spark: SparkSession, data: Inputs, max_gap_days: int = 180
) -> DataFrame:
    """Find hard-to-fill roles: runs in which a work unit posts one title under multiple job IDs.

    Each job ID is counted on its earliest posting date. A run ends when more than ``max_gap_days``
    days pass without a new job ID.
    """
    role_keys = ["agency", "division_work_unit", "title"]
    daily_counts = (
        read_valid(spark, data)
        .withColumn("title", normalize_title(F.col("business_title")))
        .dropna(subset=[*role_keys, "job_id"])
        .groupBy(*role_keys, "job_id")
        .agg(F.min("posting_date").alias("day"))
        .groupBy(*role_keys, "day")
        .count()
    )
    # Each window partition has at most one row per day, regardless of how many job IDs a role has.
    date_window = Window.partitionBy(*role_keys).orderBy("day")
    starts_run = F.datediff("day", F.lag("day").over(date_window)) > max_gap_days
    return (
        daily_counts.withColumn("starts_run", starts_run)
        .withColumn("run_no", F.count_if("starts_run").over(date_window))
        .groupBy(*role_keys, "run_no")
        .agg(
            F.min("day").alias("first_posted"),
            F.max("day").alias("last_posted"),
            F.sum("count").alias("times_posted"),
        )
        .filter(F.col("times_posted") > 1)
        .drop("run_no")
    )
