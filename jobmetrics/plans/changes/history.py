"""Listing version history, point-in-time snapshots and salary revisions from the change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.salary import has_valid_range, range_midpoint
from jobmetrics.operators.listings import (
    CHANGE_ORDER,
    with_changed_at,
    is_withdrawal,
    latest_changes,
)
from jobmetrics.operators.ordered import next_row, previous_row, scan_groups, sum_before
from jobmetrics.schema import LISTING_KEY, POSTING_COLUMNS
from jobmetrics.sources.outputs import resolve_output_folder, replace_table
from jobmetrics.sources.tables import Inputs, read_table


def build_version_history(updates: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Return each listing version with its number, validity interval and closing change type."""
    changes = with_changed_at(updates).select(
        *LISTING_KEY, *CHANGE_ORDER, "change_type", *tracked
    )
    scanned = scan_groups(
        changes.distinct(),
        LISTING_KEY,
        CHANGE_ORDER,
        earlier_versions=sum_before((~is_withdrawal()).cast("int")),
        successor=next_row("changed_at", "change_type"),
    )
    return scanned.filter(~is_withdrawal()).select(
        "update_id",
        *LISTING_KEY,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        F.col("changed_at").alias("valid_from"),
        F.col("successor.changed_at").alias("valid_to"),
        F.col("successor.change_type").alias("ended_by"),
        *tracked,
    )


def is_valid_at(instant: Column) -> Column:
    """Return whether a version's validity interval contains ``instant``."""
    valid_to = F.col("valid_to")
    return (F.col("valid_from") <= instant) & (valid_to.isNull() | (instant < valid_to))


def posting_version_history(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    tracked: Sequence[str] = ("business_title", "salary_range_from", "salary_range_to"),
) -> DataFrame:
    """Write ``version_history``, an SCD Type 2 table of every version of each changed listing.

    A version is valid from its change until the listing's next change, which may be a withdrawal.
    A listing's intervals never overlap, and only the last can be open-ended. ``tracked`` lists the
    posting columns to keep for each version.
    """
    history = build_version_history(read_table(spark, data, "posting_updates"), tracked)
    return replace_table(
        history, f"{resolve_output_folder(spark, output_dir)}/version_history"
    )


def listings_as_of(
    spark: SparkSession, data: Inputs, instant: str | None = None
) -> DataFrame:
    """Return a snapshot of the feed's listings as of ``instant``, with all their raw values.

    ``instant`` defaults to 365 days before the feed's latest change.
    """
    changes = with_changed_at(read_table(spark, data, "posting_updates"))
    default_cutoff = changes.select(
        F.max("changed_at") - F.expr("INTERVAL 365 DAYS")
    ).scalar()
    cutoff = F.lit(instant).cast("timestamp") if instant else default_cutoff
    snapshot = latest_changes(changes.filter(F.col("changed_at") <= cutoff)).filter(
        ~is_withdrawal()
    )
    return snapshot.select("update_id", "changed_at", *POSTING_COLUMNS)


def salary_revisions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return advertised salary raises and cuts between consecutive updates of a listing.

    Withdrawals and updates without a valid salary range are skipped.
    """
    salaries = (
        with_changed_at(read_table(spark, data, "posting_updates"))
        .filter(~is_withdrawal() & has_valid_range())
        .select(*LISTING_KEY, *CHANGE_ORDER, "agency", range_midpoint().alias("salary"))
        .distinct()
    )
    old_salary = F.col("before.salary")
    new_salary = F.col("salary")
    return (
        scan_groups(salaries, LISTING_KEY, CHANGE_ORDER, before=previous_row("salary"))
        .filter(new_salary != old_salary)
        .select(
            "update_id",
            *LISTING_KEY,
            "agency",
            old_salary.alias("old_salary"),
            new_salary.alias("new_salary"),
            F.when(new_salary > old_salary, "raise")
            .otherwise("cut")
            .alias("direction"),
        )
    )
