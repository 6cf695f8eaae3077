"""Incrementally update the postings table and its category totals from the change feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.dates import utc_date
from jobmetrics.functions.salary import range_midpoint
from jobmetrics.functions.tallies import (
    TALLY_COLUMNS,
    negated_tally,
    sum_tallies,
    row_tally,
    tally_mean,
)
from jobmetrics.operators.backlog import pending_batches
from jobmetrics.operators.cleaning import curate, rejection_reason
from jobmetrics.operators.layout import build_range_filter
from jobmetrics.operators.listings import with_changed_at, is_withdrawal
from jobmetrics.operators.sieve import distinct_rows
from jobmetrics.operators.skew import limit_task_size
from jobmetrics.plans.changes.listing_table import ListingTable
from jobmetrics.schema import LISTING_KEY
from jobmetrics.sources.batch_store import Batch, BatchStore
from jobmetrics.sources.outputs import resolve_output_folder
from jobmetrics.sources.postings import read_postings
from jobmetrics.sources.tables import Inputs, read_table
from jobmetrics.sources.workspace import materialize, temporary_tables


def _compute_daily_checksums(updates: DataFrame) -> DataFrame:
    """Compute a checksum of the update IDs per publication day to detect changes in the feed."""
    checksum = F.sum(F.xxhash64("update_id").cast("decimal(28)"))
    return updates.groupBy("day").agg(checksum.alias("checksum"))


def _apply_pending_updates(
    store: BatchStore,
    updates: DataFrame,
    batches: int,
    apply_fn: Callable[[Batch, DataFrame], object],
) -> None:
    """Apply unprocessed updates in batches, recording the update IDs with each batch.

    Update IDs are compared only for days whose checksum has changed since the last completed run.
    """
    updates = updates.withColumn("day", utc_date(F.col("process_date")))
    processed = None
    with temporary_tables():
        checksums = materialize(_compute_daily_checksums(updates))
        if store.part_count("seen_updates"):
            changed_days = materialize(
                checksums.subtract(store.read("seen_days", checksums.schema))
            )
            if changed_days.isEmpty():
                return
            day_filter = build_range_filter(changed_days, "day")
            updates = updates.filter(day_filter)
            processed = store.read("seen_updates", "update_id bigint, day date").filter(
                day_filter
            )
        for pending in pending_batches(
            updates, "update_id", "process_date", processed, batches
        ):
            with store.batch("updates") as batch:
                apply_fn(batch, with_changed_at(pending))
                update_ids = pending.select("update_id", "day").distinct()
                batch.extend("seen_updates", update_ids.sortWithinPartitions("day"))
        if store.part_count("seen_updates"):
            with store.batch("caught up") as batch:
                batch.replace("seen_days", checksums)


def merge_updates(
    store: BatchStore, raw: DataFrame, updates: DataFrame, batches: int
) -> DataFrame:
    """Merge updates into the stored table and return it. An empty store is seeded from ``raw``."""
    table = ListingTable(store)
    if store.last_label() is None:
        with limit_task_size(raw), store.batch("start") as batch:
            table.start(batch, distinct_rows(raw))
    with limit_task_size(updates):
        _apply_pending_updates(store, updates, batches, table.apply)
    return table.rows()


def _compute_category_totals(partial_aggs: DataFrame) -> DataFrame:
    return (
        partial_aggs.groupBy("job_category")
        .agg(*sum_tallies())
        .filter(F.col("tally_rows") > 0)
    )


def refresh_totals(
    store: BatchStore, raw: DataFrame, updates: DataFrame, batches: int
) -> DataFrame:
    """Apply updates to the stored category totals and return them; see :func:`merge_updates`.

    The store also tracks each listing's contribution to the totals. Each batch retracts the old
    contributions of its listings and adds the new ones, which avoids a full recomputation.
    """
    contributions = (
        curate(raw, *LISTING_KEY, "job_category", "avg_salary")
        .select(*LISTING_KEY, "job_category", *row_tally(F.col("avg_salary")))
        .groupBy(*LISTING_KEY, "job_category")
        .agg(*sum_tallies())
    )
    table = ListingTable(store, contributions.schema)
    if store.last_label() is None:
        with store.batch("start") as batch:
            batch.replace(
                "totals", _compute_category_totals(table.start(batch, contributions))
            )

    tally_exprs = row_tally(
        F.when(~is_withdrawal() & rejection_reason().isNull(), range_midpoint())
    )

    def update_totals(batch: Batch, changes: DataFrame) -> None:
        applied = table.apply(batch, changes.select("*", *tally_exprs))
        additions = applied.select("job_category", *TALLY_COLUMNS)
        retractions = table.rows_of(applied).select("job_category", *negated_tally())
        combined = store.read("totals").unionByName(additions).unionByName(retractions)
        batch.replace("totals", _compute_category_totals(combined))

    _apply_pending_updates(store, updates, batches, update_totals)
    return store.read("totals").select(
        "job_category",
        F.col("tally_rows").alias("job_count"),
        tally_mean().alias("mean_salary"),
    )


def merge_posting_updates(
    spark: SparkSession, data: Inputs, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change feed into a stored copy of the deduplicated raw postings, in batches.

    The latest change to a listing replaces all its rows, or deletes them if it is a withdrawal.
    Changes are ordered by event time rather than arrival time, so late or duplicate updates are
    safe. Subsequent runs process only the updates that are not part of a committed batch.
    """
    store = BatchStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/merged_postings"
    )
    updates = read_table(spark, data, "posting_updates")
    return merge_updates(store, read_postings(spark, data), updates, batches)


def refresh_category_totals(
    spark: SparkSession, data: Inputs, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update stored counts and mean salaries per job category from the change feed.

    The totals cover the valid rows of ``merge_posting_updates``. Each batch adjusts them for the
    listings it inserts, updates, recategorizes or withdraws, and no batch is applied twice.
    """
    store = BatchStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/category_totals"
    )
    updates = read_table(spark, data, "posting_updates")
    return refresh_totals(store, read_postings(spark, data), updates, batches)
