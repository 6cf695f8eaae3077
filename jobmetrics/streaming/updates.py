"""Streaming queries over the change feed. Late-arriving updates are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.dates import MICROS_PER_DAY, utc_week_start
from jobmetrics.operators.listings import (
    CHANGE_ORDER,
    with_changed_at,
    is_withdrawal,
    latest_changes,
)
from jobmetrics.schema import LISTING_KEY, UPDATE_SCHEMA
from jobmetrics.sources.outputs import resolve_output_folder
from jobmetrics.sources.tables import Inputs, stream_table
from jobmetrics.streaming.repeats import deduplicate_stream
from jobmetrics.streaming.runner import AVAILABLE_NOW, Pace
from jobmetrics.streaming.sinks import upsert_into_table

_LISTING_STATE_COLUMNS = (
    "agency",
    "business_title",
    "job_category",
    "salary_range_from",
    "salary_range_to",
    "post_until",
)


def _changes(spark: SparkSession, data: Inputs, pace: Pace) -> DataFrame:
    updates_df = stream_table(
        spark, data, "posting_updates", UPDATE_SCHEMA, pace.files_per_batch
    )
    return with_changed_at(updates_df)


def stream_weekly_updates(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count changes, new listings, withdrawals and late arrivals per agency and UTC week.

    Updates are assigned to weeks by event time, so a late update revises a week that was already
    written. An update is late if the feed published it more than a day after its event time.
    """
    delay_micros = F.unix_micros("process_date") - F.unix_micros("changed_at")
    changes_df = _changes(spark, data, pace).select(
        "update_id",
        "change_type",
        "agency",
        utc_week_start(F.col("changed_at")).alias("week_start"),
        (delay_micros > MICROS_PER_DAY).alias("is_late"),
    )
    key_columns = ["week_start", "agency"]
    weekly_counts_df = (
        deduplicate_stream(changes_df, "update_id")
        .groupBy(key_columns)
        .agg(
            F.count("*").alias("update_count"),
            F.count_if(F.col("change_type") == "new").alias("new_count"),
            F.count_if(is_withdrawal()).alias("withdraw_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )
    table_path = f"{resolve_output_folder(spark, output_dir)}/live_weekly_updates"
    return upsert_into_table(weekly_counts_df, key_columns, table_path, pace)


def stream_current_listings(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest state of every listing in the feed and delete withdrawn listings.

    Withdrawals stay in the streaming state as tombstones, so only a newer update restores a listing.
    """
    changes_df = _changes(spark, data, pace).select(
        *LISTING_KEY, *CHANGE_ORDER, "change_type", *_LISTING_STATE_COLUMNS
    )
    listings_df = latest_changes(changes_df).select(
        *LISTING_KEY,
        "update_id",
        *_LISTING_STATE_COLUMNS,
        is_withdrawal().alias("withdrawn"),
    )
    table_path = f"{resolve_output_folder(spark, output_dir)}/live_listings"
    return upsert_into_table(
        listings_df, LISTING_KEY, table_path, pace, deleted="withdrawn"
    )
