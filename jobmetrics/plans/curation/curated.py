"""Build the curated postings table and query it with SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from jobmetrics.operators.cleaning import POSTING_KEY, clean, enrich
from jobmetrics.sources.outputs import resolve_output_folder, replace_table
from jobmetrics.sources.postings import CURATED_TABLE, read_postings, read_valid
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize

PAY_BY_YEAR_AND_EDUCATION = """
    SELECT year(posting_date) AS posting_year,
           education_level,
           count(*) AS job_count,
           avg(avg_salary) AS mean_salary
    FROM jobs
    WHERE salary_frequency = 'Annual'
    GROUP BY ALL
"""


def clean_postings(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return deduplicated postings with parsed dates and a valid salary range.

    Exact duplicates are identified before date parsing, so rows that differ only in date format
    are both kept. A missing or unparseable closing date does not cause a posting to be dropped.
    """
    return clean(read_postings(spark, data))


def enrich_postings(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write ``curated_postings``: cleaned postings with salary midpoint, education level and rank.

    The midpoint uses the posting's own salary frequency. Each run overwrites the table. Analyses
    can use ``output_dir`` as their data folder to skip the cleaning step.
    """
    curated = enrich(clean(read_postings(spark, data)))
    return replace_table(
        curated, f"{resolve_output_folder(spark, output_dir)}/{CURATED_TABLE}"
    )


def sql_over_postings(
    spark: SparkSession,
    data: Inputs,
    statement: str = PAY_BY_YEAR_AND_EDUCATION,
    view: str = "jobs",
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement against a temp view of the curated postings (``jobs`` by default).

    The view is backed by a stored table, which enables column pruning and predicate pushdown.
    Raw postings are curated and materialized first. The view stays registered in the session for
    later queries. ``parameters`` binds values to ``:name`` markers. The default statement reports
    annual salary by year and education level.
    """
    curated = read_valid(spark, data)
    if POSTING_KEY in curated.columns:
        curated = materialize(enrich(clean(read_postings(spark, data))))
    curated.createOrReplaceTempView(view)
    return spark.sql(statement, args=dict(parameters or {}))
