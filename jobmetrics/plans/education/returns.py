"""Analyze how salary varies with education and experience."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmetrics.functions.dates import years_between
from jobmetrics.functions.qualifications import required_years
from jobmetrics.functions.statistics import pearson
from jobmetrics.operators.cleaning import if_education_named
from jobmetrics.operators.regression import fit_two_predictor_ols
from jobmetrics.sources.postings import read_annual, read_curated
from jobmetrics.sources.tables import Inputs


def salary_by_education(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute posting count and share, and min, mean and max salary, per education level."""
    postings = read_curated(spark, data, "education_level", "edu_rank", "avg_salary")
    job_count = F.count("*")
    # The unpartitioned window is safe because its input has only one row per level.
    total_count = F.sum(job_count).over(Window.partitionBy())
    return postings.groupBy("education_level", "edu_rank").agg(
        job_count.alias("job_count"),
        (job_count / total_count).alias("job_share"),
        F.min("avg_salary").alias("min_salary"),
        F.avg("avg_salary").alias("mean_salary"),
        F.max("avg_salary").alias("max_salary"),
    )


def education_correlation_by_category(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the Pearson correlation between education rank and salary per job category.

    Only postings that specify an education level are included. The correlation is null if rank or
    salary is constant within a category.
    """
    return (
        read_curated(spark, data, "job_category", "edu_rank", "avg_salary")
        .select("job_category", *map(if_education_named, ["edu_rank", "avg_salary"]))
        .groupBy("job_category")
        .agg(
            F.count("edu_rank").alias("job_count"),
            F.round(pearson("edu_rank", "avg_salary"), 6).alias("edu_salary_corr"),
        )
        .filter(F.col("job_count") > 0)
    )


def salary_by_experience(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute mean annual salary by required years of experience and education level."""
    years = required_years(F.col("minimum_qual_requirements")).alias("required_years")
    return (
        read_annual(spark, data, years, "education_level", "avg_salary")
        .groupBy("required_years", "education_level")
        .agg(F.count("*").alias("job_count"), F.avg("avg_salary").alias("mean_salary"))
    )


def salary_regression(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the annual salary increase per education rank, controlling for growth over time.

    Fits an OLS model to postings that specify an education level, with time measured in years since
    the earliest of them. If rank and time are collinear, only ``job_count`` is populated.
    """
    columns = ["posting_date", "edu_rank", "avg_salary"]
    postings = read_annual(spark, data, *columns).select(
        *map(if_education_named, columns)
    )
    years = years_between(F.lit("2020-01-01").cast("date"), F.col("posting_date"))
    fit = fit_two_predictor_ols(
        postings.withColumn("years", years), "avg_salary", "edu_rank", "years"
    )
    return fit.select(
        F.col("row_count").alias("job_count"),
        (F.col("intercept") + F.col("second_slope") * F.col("second_min")).alias(
            "intercept"
        ),
        F.col("first_slope").alias("per_edu_rank"),
        F.col("second_slope").alias("per_year"),
        "r_squared",
    )
