"""Detect data loss between the CSV exports and the postings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from jobmetrics.functions.csv_text import cast_field
from jobmetrics.functions.salary import range_midpoint
from jobmetrics.operators.cleaning import filter_valid_postings
from jobmetrics.schema import LISTING_KEY, POSTING_SCHEMA
from jobmetrics.sources.exports import (
    data_records,
    parse_deliveries,
    is_usable,
    extract_posting_fields,
    read_exports,
    with_header,
)
from jobmetrics.sources.postings import read_postings
from jobmetrics.sources.tables import Inputs


def unreadable_export_values(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find values in numeric columns, such as ``$58,000``, that are silently cast to null on load.

    Returns one row per affected file and column, with the count and the first value in sort order.
    """
    files = with_header(read_exports(spark, data)).filter(is_usable())
    cast_checks = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("text"),
            cast_field(F.col(field.name), field.dataType)
            .isNull()
            .alias("becomes_null"),
        )
        for field in POSTING_SCHEMA
        if isinstance(field.dataType, NumericType)
    ]
    return (
        extract_posting_fields(data_records(files, ["file_id"]), ["file_id"])
        .select("file_id", F.inline(F.array(*cast_checks)))
        .filter(F.col("becomes_null") & (F.col("text") != ""))
        .groupBy("file_id", "column_name")
        .agg(F.count("*").alias("value_count"), F.min("text").alias("example"))
    )


def export_reconciliation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Reconcile listings and salaries between the CSV exports and the postings table, per agency.

    Only valid postings with a ``job_id`` are compared. A listing present in both sources counts as
    ``same_pay`` if its minimum and maximum salaries match.
    """
    key_columns = ["agency", *LISTING_KEY]

    def select_salaries(raw: DataFrame, source: str) -> DataFrame:
        valid_postings = filter_valid_postings(raw).filter(F.col("job_id").isNotNull())
        return valid_postings.select(*key_columns, range_midpoint().alias(source))

    exported = select_salaries(parse_deliveries(read_exports(spark, data)), "exported")
    stored = select_salaries(read_postings(spark, data), "stored")
    # Aggregating the union avoids a join, so heavily duplicated listings need no skew handling.
    same_pay = (F.min("exported") == F.min("stored")) & (
        F.max("exported") == F.max("stored")
    )
    listings = (
        exported.unionByName(stored, allowMissingColumns=True)
        .groupBy(key_columns)
        .agg(
            (F.count("stored") == 0).alias("only_exported"),
            (F.count("exported") == 0).alias("only_stored"),
            same_pay.alias("same_pay"),
        )
    )
    return listings.groupBy("agency").agg(
        F.count_if("same_pay").alias("same_pay"),
        F.count_if(~F.col("same_pay")).alias("different_pay"),
        F.count_if("only_exported").alias("only_in_exports"),
        F.count_if("only_stored").alias("only_in_postings"),
    )
