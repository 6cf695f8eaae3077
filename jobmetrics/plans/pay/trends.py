"""Pay and demand trends. Windows run over monthly or yearly aggregates, never over postings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmetrics.operators.summaries import LOOKBACK_MONTHS
from jobmetrics.sources.postings import read_annual, read_curated
from jobmetrics.sources.tables import Inputs


def agency_rolling_salary(
    spark: SparkSession, data: Inputs, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute each agency's rolling mean salary as a gap-filled monthly series.

    Each series runs from the agency's first posting to the last month in the data. The mean is
    weighted by posting count and is null when the window contains no postings.
    """
    month_start = F.trunc("posting_date", "month").alias("month_start")
    postings = read_curated(spark, data, "agency", month_start, "avg_salary")
    monthly_totals = postings.groupBy(
        "agency", F.col("month_start").alias("active_month")
    ).agg(F.count("*").alias("posted"), F.sum("avg_salary").alias("pay"))

    # Fill gaps by exploding each month with postings into itself and the empty months after it.
    active_month = F.col("active_month")
    next_active = F.lead(active_month).over(
        Window.partitionBy("agency").orderBy(active_month)
    )
    last_month = postings.select(F.max("month_start")).scalar()
    month_range = F.sequence(active_month, F.col("until"), F.expr("INTERVAL 1 MONTH"))
    is_active = F.col("month_start") == active_month
    monthly_series = (
        monthly_totals.withColumn(
            "until", F.coalesce(F.add_months(next_active, -1), last_month)
        )
        .withColumn("month_start", F.explode(month_range))
        .withColumn("month_count", F.when(is_active, F.col("posted")).otherwise(0))
    )

    rolling_window = (
        Window.partitionBy("agency").orderBy("month_start").rowsBetween(1 - months, 0)
    )
    rolling_count = F.sum("month_count").over(rolling_window)
    rolling_pay = F.sum(F.when(is_active, F.col("pay"))).over(rolling_window)
    return monthly_series.select(
        "agency",
        "month_start",
        "month_count",
        rolling_count.alias("window_count"),
        F.try_divide(rolling_pay, rolling_count).alias("rolling_avg"),
    )


def category_yearly_growth(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute posting count and mean pay per job category and year, with year-over-year ratios.

    The ratios are null if the category had no postings in the previous calendar year.
    """
    year = F.year("posting_date").alias("posting_year")
    yearly_stats = (
        read_curated(spark, data, "job_category", year, "avg_salary")
        .groupBy("job_category", "posting_year")
        .agg(F.count("*").alias("job_count"), F.avg("avg_salary").alias("mean_salary"))
    )
    prior_year = (
        Window.partitionBy("job_category").orderBy("posting_year").rangeBetween(-1, -1)
    )

    def compute_yoy_ratio(metric: str) -> Column:
        return F.try_divide(F.col(metric), F.first(metric).over(prior_year))

    return yearly_stats.withColumns(
        {
            "count_ratio": compute_yoy_ratio("job_count"),
            "salary_ratio": compute_yoy_ratio("mean_salary"),
        }
    )


def like_for_like_pay_growth(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute year-over-year growth in annual pay per job category, controlling for job mix.

    A posting is matched if its agency advertised its title code in that category the prior year.
    ``salary_ratio`` is the total pay of matched postings divided by their total at prior-year pay.
    """
    job_keys = ["job_category", "agency", "title_code_no"]
    year = F.year("posting_date").alias("posting_year")
    yearly_stats = (
        read_annual(spark, data, *job_keys, year, "avg_salary")
        .groupBy(*job_keys, "posting_year")
        .agg(F.count("*").alias("postings"), F.avg("avg_salary").alias("pay"))
    )
    prior_year = (
        Window.partitionBy(job_keys).orderBy("posting_year").rangeBetween(-1, -1)
    )
    has_match_keys = F.col("agency").isNotNull() & F.col("title_code_no").isNotNull()
    weight = F.when(F.col("old_pay").isNotNull(), F.col("postings"))
    current_total = F.sum(weight * F.col("pay"))
    prior_total = F.sum(weight * F.col("old_pay"))
    return (
        yearly_stats.withColumn(
            "old_pay", F.when(has_match_keys, F.first("pay").over(prior_year))
        )
        .groupBy("job_category", "posting_year")
        .agg(
            F.sum("postings").alias("job_count"),
            F.sum(weight.otherwise(0)).alias("matched_count"),
            F.try_divide(current_total, prior_total).alias("salary_ratio"),
        )
    )
