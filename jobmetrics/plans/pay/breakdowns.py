"""Counts and mean pay by category, area, agency and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.locations import area
from jobmetrics.functions.salary import periods_per_year
from jobmetrics.sources.outputs import resolve_output_folder, replace_table
from jobmetrics.sources.postings import read_curated
from jobmetrics.sources.tables import Inputs


def annualized_salary_by_category(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the mean stated pay and mean annualized pay per job category.

    The difference shows how much hourly and daily rates lower the unadjusted mean. Postings with an
    unknown pay frequency are counted but excluded from the annualized mean.
    """
    periods = periods_per_year(F.col("salary_frequency")).alias("periods")
    postings = read_curated(spark, data, "job_category", "avg_salary", periods)
    return postings.groupBy("job_category").agg(
        F.count("*").alias("job_count"),
        F.count_if(F.col("periods") > 1).alias("converted_count"),
        F.count_if(F.col("periods").isNull()).alias("unknown_count"),
        F.avg("avg_salary").alias("mean_stated"),
        F.avg(F.col("avg_salary") * F.col("periods")).alias("mean_yearly"),
    )


def salary_by_borough(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the posting count and mean pay per borough, with fallback groups for other addresses.

    ``city`` covers addresses that match the city but no borough, ``unmatched`` those that match
    neither, and ``unknown`` postings without an address.
    """
    area_col = area(F.col("work_location")).alias("area")
    postings = read_curated(spark, data, area_col, "avg_salary")
    return postings.groupBy("area").agg(
        F.count("*").alias("job_count"), F.avg("avg_salary").alias("mean_salary")
    )


def agency_category_year_totals(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of posting counts and pay by agency, job category and year for dashboards.

    ``rolled_up`` is the grouping ID bitmask that distinguishes subtotals from null values: 4 if the
    row spans all agencies, 2 for all categories and 1 for all years.
    """
    dimensions = ["agency", "job_category", "posting_year"]
    year = F.year("posting_date").alias("posting_year")
    postings = read_curated(spark, data, "agency", "job_category", year, "avg_salary")
    # Pre-aggregate because a cube replicates its input once per grouping set.
    pre_aggregated = postings.groupBy(dimensions).agg(
        F.count("*").alias("cell_rows"),
        F.sum("avg_salary").alias("cell_sum"),
        F.max("avg_salary").alias("cell_max"),
    )
    totals = pre_aggregated.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("cell_rows").alias("job_count"),
        (F.sum("cell_sum") / F.sum("cell_rows")).alias("mean_salary"),
        F.max("cell_max").alias("max_salary"),
    )
    summary = totals.select(
        "rolled_up", *dimensions, "job_count", "mean_salary", "max_salary"
    )
    return replace_table(
        summary,
        f"{resolve_output_folder(spark, output_dir)}/agency_category_year_totals",
    )
