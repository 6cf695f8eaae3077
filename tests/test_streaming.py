"""Test streaming jobs across multiple micro-batches, interruptions and restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from jobmetrics.schema import POSTING_SCHEMA
from jobmetrics.sources.batch_store import BatchStore
from jobmetrics.streaming import postings, sinks, updates
from jobmetrics.streaming.runner import Pace
from tests.builders import make_edge_case_tables, posting, update, write_data
from tests.comparison import assert_matches_reference_sql, rows_of
from tests.sessions import stopped_at_batch

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

PUBLISHING_STREAMS = [
    postings.stream_top_categories,
    postings.stream_top_posting_per_agency,
    postings.stream_agency_trailing_salary,
    postings.stream_top_paying_skills,
    updates.stream_weekly_updates,
    updates.stream_current_listings,
]


def write_random_third(base_dir, split_index: int) -> str:
    """Append a random third of the rows so that duplicates and late data span micro-batches."""
    tables = make_edge_case_tables()
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return write_data(
        base_dir, **{name: rows[split_index::3] for name, rows in tables.items()}
    )


def assert_stream_matches_reference_sql(
    spark, job, data_dir: str, output_dir: str
) -> None:
    assert_matches_reference_sql(
        job(spark, data_dir, output_dir), job.__name__, data_dir
    )
    (sink_dir,) = Path(output_dir).iterdir()
    assert_matches_reference_sql(
        sinks.read_sink_table(spark, str(sink_dir)), job.__name__, data_dir
    )


@pytest.mark.parametrize("job", PUBLISHING_STREAMS)
def test_restarts_and_batch_boundaries_do_not_affect_result(
    spark, tmp_path, output_dir, job
):
    data_dir = write_random_third(tmp_path, 0)
    write_random_third(tmp_path, 1)
    with stopped_at_batch(2):
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    with stopped_at_batch(1, after_publishing=True):
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    write_random_third(tmp_path, 2)
    assert_stream_matches_reference_sql(spark, job, data_dir, output_dir)


def test_batch_replay_is_idempotent(spark, tmp_path, output_dir):
    job = postings.stream_enriched_postings
    data_dir = write_random_third(tmp_path, 0)
    write_random_third(tmp_path, 1)
    job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    # Delete the checkpoint commit to simulate a crash right after the second batch was written.
    commits_dir = tmp_path / "output" / "live_postings" / "checkpoint" / "commits"
    for commit_file in commits_dir.glob("*1*"):
        commit_file.unlink()
    write_random_third(tmp_path, 2)
    assert_stream_matches_reference_sql(spark, job, data_dir, output_dir)


def test_agencies_expire_and_reappear_in_trailing_window(spark, tmp_path, output_dir):
    def process_postings(*rows: dict) -> list[tuple]:
        data_dir = write_data(tmp_path, postings=rows)
        return sorted(
            rows_of(postings.stream_agency_trailing_salary(spark, data_dir, output_dir))
        )

    old_row = posting(1, agency="A", posting_date="1950-01-01")
    new_row = posting(2, agency="B", posting_date="2024-06-30")
    boundary_row = posting(3, agency="A", posting_date="2022-06-30")
    assert process_postings(old_row) == [("A", 1)]
    assert process_postings(new_row) == [("B", 2)]
    assert process_postings(old_row, boundary_row) == [("A", 3), ("B", 2)]
    assert process_postings(boundary_row, boundary_row | posting(5, agency="A")) == [
        ("A", 4),
        ("B", 2),
    ]


def test_daily_state_is_written_incrementally_and_evicted_on_expiry(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_PARTS", 2)
    sink_dir = f"{output_dir}/live_trailing_salary"

    def process_and_count_state(*rows: dict) -> tuple[list[tuple], int]:
        data_dir = write_data(
            tmp_path, postings=[row | {"agency": "A"} for row in rows]
        )
        result_df = postings.stream_agency_trailing_salary(spark, data_dir, output_dir)
        return rows_of(result_df), BatchStore(spark, sink_dir).read("totals").count()

    old_rows = [posting(day, posting_date=f"2010-01-0{day}") for day in range(1, 6)]
    assert process_and_count_state(*old_rows) == ([("A", 3)], 5)
    assert process_and_count_state(posting(9, posting_date="2010-01-01")) == (
        [("A", 4)],
        6,
    )
    assert process_and_count_state(posting(10, posting_date="2024-01-01")) == (
        [("A", 10)],
        1,
    )
    assert process_and_count_state(
        posting(20, posting_date="2024-01-01"), *old_rows
    ) == ([("A", 15)], 2)


def test_late_update_corrects_stored_weekly_aggregate(spark, tmp_path, output_dir):
    def process_updates(*rows: dict) -> list[tuple]:
        data_dir = write_data(tmp_path, posting_updates=rows)
        weekly_df = updates.stream_weekly_updates(spark, data_dir, output_dir)
        return sorted(
            rows_of(weekly_df.select("week_start", "update_count", "late_count"))
        )

    first_week = date(2024, 1, 1)
    last_week = date(2024, 12, 30)
    assert process_updates(update(1, 0), update(2, 365)) == [
        (first_week, 1, 0),
        (last_week, 1, 0),
    ]
    assert process_updates(update(1, 0), update(3, 6, 400)) == [
        (first_week, 2, 1),
        (last_week, 1, 0),
    ]


def test_withdrawal_tombstone_survives_compaction(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_PARTS", 1)

    def process_updates(*rows: dict) -> list[tuple]:
        data_dir = write_data(tmp_path, posting_updates=rows)
        listings_df = updates.stream_current_listings(spark, data_dir, output_dir)
        return sorted(rows_of(listings_df.select("job_id", "update_id")))

    assert process_updates(update(1, 1), update(2, 1, job_id=2)) == [(1, 1), (2, 2)]
    assert process_updates(update(3, 5, change_type="withdraw")) == [(2, 2)]
    assert (
        BatchStore(spark, f"{output_dir}/live_listings").read("versions").count() == 1
    )
    assert process_updates(update(4, made=4, published=9)) == [(2, 2)]
    assert process_updates(update(5, 6)) == [(1, 5), (2, 2)]


def test_stream_accepts_custom_source(spark, tmp_path):
    (tmp_path / "postings.json").write_text(
        "\n".join(json.dumps(posting(n)) for n in (1, 1, 3))
    )
    source_df = spark.readStream.json(str(tmp_path), POSTING_SCHEMA)
    result_df = postings.stream_top_categories(spark, {"postings": source_df})
    assert rows_of(result_df) == [("Transit", 2, 2)]


def test_running_stream_publishes_as_files_arrive(spark, tmp_path, output_dir):
    store = BatchStore(spark, f"{output_dir}/live_top_categories")

    def wait_for_count(expected: int) -> None:
        deadline = time.monotonic() + 120
        while rows_of(store.read("board", "job_count bigint")) != [(expected,)]:
            assert not future.done(), future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    data_dir = write_data(tmp_path, postings=[posting(1)])
    trigger = Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            postings.stream_top_categories, spark, data_dir, output_dir, trigger
        )
        try:
            wait_for_count(1)
            write_data(tmp_path, postings=[posting(1), posting(2)])
            wait_for_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()
