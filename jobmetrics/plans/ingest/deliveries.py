"""Detect schema drift and duplicate records across deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.digest import row_digest
from jobmetrics.schema import POSTING_SCHEMA
from jobmetrics.sources.exports import (
    ARRIVAL_ORDER,
    parse_deliveries,
    get_file_headers,
    read_exports,
)
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize


def export_layouts(spark: SparkSession, data: Inputs) -> DataFrame:
    """List each export column layout with its delivery time range and missing or extra columns.

    A new row indicates schema drift in a source. Column names are normalized and comma-separated.
    """

    def join_names(names: Column) -> Column:
        return F.array_join(names, ",")

    names = F.col("names")
    expected = F.lit(POSTING_SCHEMA.names)
    layouts = get_file_headers(read_exports(spark, data)).filter(names.isNotNull())
    return (
        layouts.groupBy("status", names)
        .agg(
            join_names(names).alias("layout"),
            join_names(F.array_except(expected, names)).alias("missing_columns"),
            join_names(F.array_except(names, expected)).alias("extra_columns"),
            F.count("*").alias("file_count"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
        )
        .drop("names")
    )


def export_overlap(spark: SparkSession, data: Inputs) -> DataFrame:
    """For each export with loadable records, count those that appear in no earlier export.

    A file with zero ``new_records`` is redundant.
    """
    records = parse_deliveries(read_exports(spark, data), ARRIVAL_ORDER)
    digest = row_digest(POSTING_SCHEMA).alias("digest")
    digest_counts = materialize(records.groupBy(*ARRIVAL_ORDER, digest).count())
    first_file = F.min_by("file_id", F.struct(*ARRIVAL_ORDER)).alias("file_id")
    first_seen = digest_counts.groupBy("digest").agg(
        first_file, F.lit(True).alias("is_first")
    )
    # A union avoids a join on the digest, which would be skewed if one appears in most files.
    return (
        digest_counts.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("loadable_records"),
            F.count("count").alias("distinct_records"),
            F.count("is_first").alias("new_records"),
        )
    )
