"""Streaming jobs that update the curated table and KPIs as postings arrive.

These jobs apply the same cleaning and measures as their batch equivalents and produce the same
final result, regardless of arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.salary import to_cents
from jobmetrics.operators.cleaning import POSTING_KEY, prepare_keyed_postings
from jobmetrics.operators.summaries import LOOKBACK_MONTHS, lookback_start_date
from jobmetrics.plans.kpis import measures
from jobmetrics.schema import POSTING_SCHEMA
from jobmetrics.sources.outputs import resolve_output_folder
from jobmetrics.sources.tables import Inputs, stream_table
from jobmetrics.streaming.repeats import (
    deduplicate_stream,
    deduplicate_within_watermark,
)
from jobmetrics.streaming.runner import AVAILABLE_NOW, Pace
from jobmetrics.streaming.sinks import (
    append_to_table,
    publish_snapshot,
    publish_rolling_snapshot,
)

_MAX_DAYS_PER_MONTH = 31


def _stream_valid_postings(spark: SparkSession, data: Inputs, pace: Pace) -> DataFrame:
    raw = stream_table(spark, data, "postings", POSTING_SCHEMA, pace.files_per_batch)
    return prepare_keyed_postings(raw)


def _stream_curated_postings(
    spark: SparkSession, data: Inputs, pace: Pace, *columns: str
) -> DataFrame:
    postings = _stream_valid_postings(spark, data, pace)
    return deduplicate_stream(postings.select(POSTING_KEY, *columns), POSTING_KEY)


def stream_enriched_postings(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean, enrich and deduplicate incoming postings, appending each valid one exactly once."""
    postings = deduplicate_stream(
        _stream_valid_postings(spark, data, pace), POSTING_KEY
    ).drop(POSTING_KEY)
    return append_to_table(
        postings, f"{resolve_output_folder(spark, output_dir)}/live_postings", pace
    )


def stream_top_categories(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a snapshot of the top job categories by posting count, with their mean salary."""
    postings = _stream_curated_postings(spark, data, pace, "job_category", "avg_salary")
    folder = f"{resolve_output_folder(spark, output_dir)}/live_top_categories"
    return publish_snapshot(measures.largest_groups(postings), folder, pace)


def stream_top_posting_per_agency(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each agency's highest-paid posting. State and output hold one row per agency."""
    top_postings = measures.get_highest_paid_postings(
        _stream_valid_postings(spark, data, pace)
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/live_top_postings"
    return publish_snapshot(top_postings, folder, pace)


def stream_agency_trailing_salary(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Maintain each agency's mean salary over a rolling window of ``months`` months.

    Totals are stored per agency and day, so days and entire agencies drop out of the snapshot once
    they fall outside the window. Each micro-batch writes only the days it updated. The window never
    moves backward, so state for older postings and totals can be evicted.
    """
    postings = _stream_valid_postings(spark, data, pace).select(
        POSTING_KEY, "agency", "posting_date", "avg_salary"
    )
    keys = ["agency", "posting_date"]
    daily_totals = (
        deduplicate_within_watermark(
            postings, POSTING_KEY, "posting_date", months * _MAX_DAYS_PER_MONTH + 1
        )
        .groupBy(*keys, "event_time")
        .agg(F.count("*").alias("postings"), F.sum("avg_salary").alias("pay"))
        .drop("event_time")
    )

    def filter_to_lookback_window(df: DataFrame) -> DataFrame:
        return df.filter(F.col("posting_date") >= lookback_start_date(df, months))

    def compute_mean_per_agency(df: DataFrame) -> DataFrame:
        mean = F.sum("pay") / F.sum("postings")
        return df.groupBy("agency").agg(to_cents(mean).alias("rolling_avg"))

    folder = f"{resolve_output_folder(spark, output_dir)}/live_trailing_salary"
    return publish_rolling_snapshot(
        daily_totals,
        keys,
        folder,
        pace,
        filter_to_lookback_window,
        compute_mean_per_agency,
    )


def stream_top_paying_skills(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a snapshot of the highest-paid skills in the city.

    The state holds every skill's mean, since a skill that drops out of the ranking can re-enter it.
    """
    postings = _stream_curated_postings(
        spark, data, pace, "work_location", "preferred_skills", "avg_salary"
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/live_top_skills"
    return publish_snapshot(measures.best_paid_skills(postings), folder, pace)
