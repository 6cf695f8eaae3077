"""Load CSV exports into a curated table for SQL queries and downstream analyses."""

from pyspark.sql import DataFrame, SparkSession

from jobmetrics.plans.curation.curated import enrich_postings, sql_over_postings
from jobmetrics.sources.exports import parse_deliveries, read_exports
from jobmetrics.sources.postings import CURATED_TABLE
from jobmetrics.sources.tables import Inputs

PAY_BY_AGENCY_AND_EDUCATION = """
    SELECT agency,
           education_level,
           count(*) AS job_count,
           avg(avg_salary) AS mean_salary,
           max(posting_date) AS last_posted
    FROM jobs
    WHERE salary_frequency = 'Annual'
    GROUP BY ALL
"""


def curate_deliveries(deliveries: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the deliveries' distinct valid records to ``curated_postings`` and return the table."""
    raw = parse_deliveries(deliveries)
    return enrich_postings(deliveries.sparkSession, {"postings": raw}, output_dir)


def csv_to_sql_answer(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    statement: str = PAY_BY_AGENCY_AND_EDUCATION,
) -> DataFrame:
    """Load the CSV exports into a stored curated table and run a SQL statement against it.

    Records are deduplicated across files, and the table is registered as the temp view ``jobs``.
    Later queries and analyses can use ``output_dir`` as their data folder to avoid rereading the
    exports. The default statement reports annual salary by agency and education level.
    """
    curated = curate_deliveries(read_exports(spark, data), output_dir)
    return sql_over_postings(spark, {CURATED_TABLE: curated}, statement)
