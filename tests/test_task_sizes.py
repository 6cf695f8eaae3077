"""Test that tasks stay small on larger inputs, without unnecessary shuffles or rewrites."""

from collections.abc import Iterator
from importlib import import_module

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.catalog import JOBS
from jobmetrics.settings import BROADCAST_BYTES, TASK_ROWS
from tests.builders import make_dataframe, posting
from tests.sessions import settings

POSTING_COUNT = 600


@pytest.fixture
def many_postings(spark) -> Iterator[dict[str, DataFrame]]:
    """Yield enough postings for several tasks, each duplicated; every fourth has an old date."""
    overrides = {
        "job_id": F.col("id") % POSTING_COUNT,
        "business_title": F.expr("concat('Grade', id % 30)"),
        "posting_date": F.when(F.col("id") % 4 == 0, "2019-05-01").otherwise(
            "2024-05-01"
        ),
    }
    base_df = spark.range(2 * POSTING_COUNT).crossJoin(
        make_dataframe(spark, [posting()])
    )
    with settings(spark, {TASK_ROWS: 100, BROADCAST_BYTES: -1}):
        yield {"postings": base_df.withColumns(overrides).drop("id")}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def assert_balanced_partitions(
    df: DataFrame, partition_id: Column, num_rows: int = POSTING_COUNT
) -> None:
    partition_counts_df = df.select(partition_id.alias("task")).groupBy("task").count()
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == num_rows
    assert max(sizes) < num_rows / 2


def expect_balanced_input(monkeypatch, job_name: str, num_rows: int) -> None:
    """Patch the job's `_fit` to assert that its training data has balanced partitions."""
    module = import_module(JOBS[job_name].__module__)
    original_fit = module._fit

    def check_and_fit(postings_df, *args):
        assert_balanced_partitions(postings_df, F.spark_partition_id(), num_rows)
        return original_fit(postings_df, *args)

    monkeypatch.setattr(module, "_fit", check_and_fit)


def test_segmentation_has_bounded_task_size(spark, many_postings, monkeypatch):
    expect_balanced_input(monkeypatch, "posting_segments", POSTING_COUNT)
    assert JOBS["posting_segments"](spark, many_postings).count() == POSTING_COUNT


def test_deduplication_has_bounded_task_size(spark, many_postings):
    assert_balanced_partitions(
        JOBS["clean_postings"](spark, many_postings), F.spark_partition_id()
    )


def test_category_training_has_bounded_task_size(spark, many_postings, monkeypatch):
    expect_balanced_input(monkeypatch, "predict_job_category", POSTING_COUNT // 4)
    predictions_df = JOBS["predict_job_category"](spark, many_postings)
    assert (
        predictions_df.filter("predicted_category = 'Transit'").count()
        == POSTING_COUNT * 3 // 4
    )


def test_version_archiving_has_bounded_task_size(spark, many_postings):
    tables = many_postings | {
        "posting_updates": make_dataframe(spark, [], "posting_updates")
    }
    archive_df = JOBS["union_posting_versions"](spark, tables)
    assert_balanced_partitions(
        archive_df.filter("export_copies = 2 AND update_count = 0"), F.input_file_name()
    )


def test_curated_table_write_has_bounded_task_size(spark, many_postings):
    assert_balanced_partitions(
        JOBS["enrich_postings"](spark, many_postings), F.input_file_name()
    )


def test_view_backing_table_write_has_bounded_task_size(spark, many_postings):
    query = "SELECT input_file_name() AS file FROM jobs"
    assert_balanced_partitions(
        JOBS["sql_over_postings"](spark, many_postings, query), F.col("file")
    )
