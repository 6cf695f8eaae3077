"""Tests for change feed consumers: late updates, incremental loads, recovery and idempotency."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from jobmetrics.operators.backlog import pending_batches
from jobmetrics.plans.changes import listing_table, merging
from jobmetrics.plans.changes.history import (
    is_valid_at,
    listings_as_of,
    posting_version_history,
)
from jobmetrics.plans.changes.merging import (
    merge_posting_updates,
    refresh_category_totals,
)
from jobmetrics.plans.kpis.movements import kpi_report_changes
from jobmetrics.plans.kpis.report import read_report
from jobmetrics.sources.batch_store import BatchStore
from jobmetrics.sources.workspace import cached
from tests.builders import START, make_edge_case_tables, posting, update, write_data
from tests.comparison import assert_matches_reference_sql, assert_same_rows, rows_of
from tests.sessions import physical_plan, stopped_at_batch

CHANGE_FEED_CONSUMERS = [merge_posting_updates, refresh_category_totals]


@pytest.mark.parametrize("job", CHANGE_FEED_CONSUMERS)
def test_failed_job_resumes_after_new_updates_arrive(spark, tmp_path, output_dir, job):
    tables = make_edge_case_tables()
    updates = tables["posting_updates"]
    random.Random(1).shuffle(updates)
    data_dir = write_data(
        tmp_path, postings=tables["postings"], posting_updates=updates[:150]
    )
    with stopped_at_batch(3):
        job(spark, data_dir, output_dir)
    write_data(tmp_path, posting_updates=updates[150:])
    with stopped_at_batch(1, after_publishing=True):
        job(spark, data_dir, output_dir)
    assert_matches_reference_sql(
        job(spark, data_dir, output_dir, 1), job.__name__, data_dir
    )

    paths_before_rerun = sorted((tmp_path / "output").rglob("*"))
    assert_matches_reference_sql(
        job(spark, data_dir, output_dir), job.__name__, data_dir
    )
    assert sorted((tmp_path / "output").rglob("*")) == paths_before_rerun


def test_ignores_stale_updates_even_after_compaction(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(listing_table, "MAX_PARTS", 2)
    data_dir = write_data(
        tmp_path, postings=[posting(job_id=job_id) for job_id in (1, 2, 3)]
    )

    def merge(*updates: dict) -> list[tuple]:
        write_data(tmp_path, posting_updates=updates)
        merged = merge_posting_updates(spark, data_dir, output_dir, batches=1)
        return sorted(rows_of(merged.select("job_id", "update_id")))

    after_first = [(1, 10), (3, None)]
    assert (
        merge(update(10, 5), update(11, 5, job_id=2, change_type="withdraw"))
        == after_first
    )
    assert merge(update(12, made=4, published=9)) == after_first
    assert merge(update(13, made=4, published=9, job_id=2)) == after_first
    assert merge(update(14, made=6, job_id=2)) == [(1, 10), (2, 14), (3, None)]

    store = BatchStore(spark, f"{output_dir}/merged_postings")
    assert store.part_count("changes") == 2
    assert store.read("seen_updates").count() == 5


def test_reads_compacted_table_without_shuffle(
    spark, awkward_data, output_dir, monkeypatch
):
    monkeypatch.setattr(listing_table, "MAX_PARTS", 1)
    merged = merge_posting_updates(spark, awkward_data, output_dir, batches=2)
    assert "Exchange" not in physical_plan(merged)
    assert_matches_reference_sql(merged, "merge_posting_updates", awkward_data)


def test_compares_only_changed_days(spark, tmp_path, output_dir, monkeypatch):
    updates = [update(day, made=day, job_id=day) for day in range(30)]
    data_dir = write_data(tmp_path, postings=[], posting_updates=updates)
    merge_posting_updates(spark, data_dir, output_dir, batches=1)
    compared_ids = []

    def spy_pending_batches(feed, id_col, time_col, processed, count):
        compared_ids.extend(
            sorted(row.update_id for row in df.collect()) for df in (feed, processed)
        )
        return pending_batches(feed, id_col, time_col, processed, count)

    monkeypatch.setattr(merging, "pending_batches", spy_pending_batches)
    write_data(tmp_path, posting_updates=[updates[20], update(99, made=3.5, job_id=99)])
    assert merge_posting_updates(spark, data_dir, output_dir, batches=1).count() == 31
    assert compared_ids == [[3, 20, 20, 99], [3, 20]]


def test_report_changes_show_added_removed_and_reranked_categories(
    spark, tmp_path, output_dir
):
    postings = [
        posting(10, job_id=n, job_category=name) for n, name in enumerate(["A", None])
    ]
    updates = [update(1, 1, job_id=0, job_category="B", pay=30)]
    updates += [update(2, 1, job_id=5, job_category=None, pay=20)]
    data_dir = write_data(tmp_path, postings=postings, posting_updates=updates)
    changes = kpi_report_changes(spark, data_dir, output_dir).filter(
        "kpi = 'top_categories'"
    )
    expected = [
        ("A", "left", 10.0, None, 1, None),
        ("B", "entered", None, 30.0, None, 1),
        (None, "stayed", 10.0, 15.0, 1, 2),
    ]
    assert_same_rows(changes.drop("kpi", "old_title", "new_title"), expected)
    published = read_report(spark, output_dir)["top_categories"]
    assert_same_rows(published, [("B", 1, 30.0), (None, 2, 15.0)])


def test_totals_reflect_category_changes_withdrawals_and_invalid_edits(spark, tmp_path):
    postings = [
        posting(10 * n, job_id=n, job_category=name) for n, name in enumerate("AABC")
    ]
    updates = [
        update(1, 1, job_id=1, job_category="D", pay=7),
        update(2, 2, job_id=2, change_type="withdraw"),
        update(3, 3, job_id=3, job_category="C", posting_date="TBD"),
    ]
    data_dir = write_data(tmp_path, postings=postings, posting_updates=updates)
    assert_same_rows(
        refresh_category_totals(spark, data_dir), [("A", 1, 0.0), ("D", 1, 7.0)]
    )


def test_version_history_matches_point_in_time_replay(spark, awkward_data):
    as_of = START + timedelta(days=12)
    history = posting_version_history(spark, awkward_data).filter(
        is_valid_at(F.lit(as_of))
    )
    replayed = rows_of(
        listings_as_of(spark, awkward_data, as_of.isoformat()).select("update_id")
    )
    assert replayed
    assert_same_rows(history.select("update_id"), replayed)


def test_rewrites_large_table_only_after_many_changes(
    spark, tmp_path, output_dir, as_if_huge
):
    data_dir = write_data(tmp_path, postings=[posting(job_id=n) for n in range(40)])
    for update_ids, batches, expected_writes in (
        (range(6), 2, 1),
        (range(6, 30), 1, 2),
    ):
        write_data(
            tmp_path, posting_updates=[update(n, made=n, job_id=n) for n in update_ids]
        )
        merged = merge_posting_updates(spark, data_dir, output_dir, batches)
        assert (
            len(list(tmp_path.glob("output/merged_postings/starting_rows/*")))
            == expected_writes
        )
        assert_matches_reference_sql(merged, "merge_posting_updates", data_dir)


def test_report_reads_unique_postings_without_shuffle(
    spark, tmp_path, as_if_huge, monkeypatch
):
    plans = []

    def spy_cached(postings):
        plans.append(physical_plan(postings))
        return cached(postings)

    monkeypatch.setattr("jobmetrics.plans.kpis.report.cached", spy_cached)
    postings = [posting(10, job_id=n) for n in range(9)]
    data_dir = write_data(
        tmp_path, postings=postings, posting_updates=[update(1, 1, pay=19)]
    )
    changes = kpi_report_changes(spark, data_dir).filter("kpi = 'top_categories'")
    assert rows_of(changes.select("old_value", "new_value")) == [(10.0, 11.0)]
    assert "Exchange" not in plans[0]
    assert "Aggregate" not in plans[1]
