"""Data quality checks on the raw postings: column profiles, rejected rows and rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.dates import parse_date
from jobmetrics.functions.digest import row_digest
from jobmetrics.operators.cleaning import rejection_reason
from jobmetrics.operators.profiling import profile_columns
from jobmetrics.schema import LISTING_KEY
from jobmetrics.sources.outputs import resolve_output_folder, replace_table
from jobmetrics.sources.postings import read_curated, read_postings
from jobmetrics.sources.tables import Inputs


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return each distinct rejected row in full, with its ``reason`` and row count (``copies``)."""
    rejected = raw.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    return rejected.groupBy(rejected.columns).agg(F.count("*").alias("copies"))


def rejected_postings(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write rejected postings to the ``quarantine`` table so that agencies can fix them.

    The table contains the full raw rows. The returned DataFrame has only the columns that identify
    a posting and explain its rejection.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/quarantine"
    return replace_table(get_rejected_rows(read_postings(spark, data)), path).select(
        "job_id",
        "posting_type",
        "agency",
        "business_title",
        "posting_date",
        "salary_range_from",
        "salary_range_to",
        "reason",
        "copies",
    )


def cleaning_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the raw rows per agency that were duplicates, failed each cleaning rule or were kept.

    These counts sum to ``raw_rows``. ``lost_post_until`` counts the kept rows whose closing date
    was present but could not be parsed.
    """
    raw = read_postings(spark, data)
    closing_date = F.col("post_until")
    distinct_rows = raw.groupBy(
        row_digest(raw.schema).alias("digest"),
        "agency",
        rejection_reason().alias("reason"),
        (closing_date.isNotNull() & parse_date(closing_date).isNull()).alias(
            "closing_lost"
        ),
    ).agg(F.count("*").alias("copies"))
    reason = F.col("reason")
    return distinct_rows.groupBy("agency").agg(
        F.sum("copies").alias("raw_rows"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
        F.count_if(reason.isin("missing_date", "unreadable_date")).alias(
            "bad_date_rows"
        ),
        F.count_if(reason == "bad_salary").alias("bad_salary_rows"),
        F.count_if(reason == "reversed_range").alias("reversed_rows"),
        F.count_if(reason.isNull()).alias("kept_rows"),
        F.count_if(reason.isNull() & F.col("closing_lost")).alias("lost_post_until"),
    )


def posting_column_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile each raw postings column: null, blank and exact distinct counts, and max length."""
    return profile_columns(read_postings(spark, data))


def date_format_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count total and unparseable values per format in the raw posting and closing dates.

    ``shape`` is the value with digits replaced by 9 and letters by A, as in ``99/99/9999``.
    """
    dates = read_postings(spark, data).unpivot(
        [], ["posting_date", "post_until"], "column_name", "text"
    )
    text, count = F.col("text"), F.col("count")
    value_counts = dates.filter(text.isNotNull()).groupBy("column_name", "text").count()
    format_mask = F.regexp_replace(F.regexp_replace(text, r"\d", "9"), r"\p{L}", "A")
    return value_counts.groupBy("column_name", format_mask.alias("shape")).agg(
        F.sum(count).alias("value_count"),
        F.sum(F.when(parse_date(text).isNull(), count).otherwise(0)).alias(
            "unreadable_count"
        ),
        F.min(text).alias("example"),
    )


def conflicting_listings(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find listings that still have multiple rows after cleaning, which every KPI overcounts.

    The rows differ in at least one value, possibly only in date format. The minimum and maximum
    salary and posting date show whether the difference matters.
    """
    return (
        read_curated(spark, data, *LISTING_KEY, "posting_date", "avg_salary")
        .filter(F.col("job_id").isNotNull())
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("avg_salary").alias("min_salary"),
            F.max("avg_salary").alias("max_salary"),
            F.min("posting_date").alias("first_posted"),
            F.max("posting_date").alias("last_posted"),
        )
        .filter(F.col("row_count") > 1)
    )
