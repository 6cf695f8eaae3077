"""Deduplicated archive of all listing versions from the export and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.operators.listings import is_withdrawal
from jobmetrics.operators.sieve import (
    DuplicateAggregate,
    distinct_rows,
    aggregate_duplicates,
)
from jobmetrics.schema import POSTING_COLUMNS
from jobmetrics.sources.outputs import resolve_output_folder, replace_table
from jobmetrics.sources.postings import read_postings
from jobmetrics.sources.tables import Inputs, read_table
from jobmetrics.sources.workspace import materialize, temporary_tables


def get_distinct_versions(raw_postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct raw rows of both tables, with ``export_copies`` and ``update_count``."""
    feed_versions = distinct_rows(
        updates.filter(~is_withdrawal()).select("update_id", *POSTING_COLUMNS)
    )
    is_exported = F.col("update_id").isNull()
    return aggregate_duplicates(
        materialize(feed_versions).unionByName(raw_postings, allowMissingColumns=True),
        POSTING_COLUMNS,
        export_copies=DuplicateAggregate(
            F.count_if(is_exported), is_exported.cast("long")
        ),
        update_count=DuplicateAggregate(
            F.count_if(~is_exported), (~is_exported).cast("long")
        ),
    )


@temporary_tables()
def union_posting_versions(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write each distinct raw version from the export or the feed to ``posting_versions``.

    The archive contains all posting columns. The returned DataFrame has the main columns, plus
    each version's number of occurrences in the export and number of distinct updates in the feed.
    """
    updates = read_table(spark, data, "posting_updates")
    versions = get_distinct_versions(read_postings(spark, data), updates)
    return replace_table(
        versions, f"{resolve_output_folder(spark, output_dir)}/posting_versions"
    ).select(
        "job_id",
        "posting_type",
        "agency",
        "business_title",
        "salary_range_from",
        "salary_range_to",
        "posting_date",
        "post_until",
        "export_copies",
        "update_count",
    )
