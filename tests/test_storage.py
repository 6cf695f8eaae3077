"""Test output tables, batch commits and the shared scratch folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from jobmetrics.operators.graphs import connected_components
from jobmetrics.sources import batch_store
from jobmetrics.sources.batch_store import BatchStore
from jobmetrics.sources.files import list_names
from jobmetrics.sources.outputs import (
    new_versions,
    read_output,
    read_outputs,
    replace_table,
)
from jobmetrics.sources.tables import write_table
from jobmetrics.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    release,
    get_shared_folder,
)
from tests.comparison import rows_of
from tests.sessions import stopped_at_batch


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_is_replaced_only_on_successful_write(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        read_output(spark, output_dir)
    original_df = replace_table(spark.range(2), output_dir)
    with pytest.raises(Exception, match="on purpose"):
        replace_table(
            spark.range(1).select(F.raise_error("on purpose").cast("int")), output_dir
        )
    assert ids(read_output(spark, output_dir)) == [0, 1]

    replace_table(original_df.select((F.col("id") + 5).alias("id")), output_dir)
    assert ids(read_output(spark, output_dir)) == [5, 6]
    assert ids(original_df) == [0, 1]


def test_replace_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(("after_publishing", "expected"), [(False, [1]), (True, [2])])
def test_related_tables_are_published_atomically(
    spark, output_dir, after_publishing, expected
):
    names = ["first", "second", "third"]

    def publish(value: int) -> None:
        with new_versions(spark, output_dir, names) as version_dirs:
            for name in names:
                write_table(spark.range(value, value + 1), version_dirs[name])
                assert value == 1 or ids(
                    read_output(spark, f"{output_dir}/{name}")
                ) == [1]

    publish(1)
    with stopped_at_batch(1, after_publishing):
        publish(2)
    individual_dfs = [read_output(spark, f"{output_dir}/{name}") for name in names]
    snapshot_dfs = read_outputs(spark, output_dir, names).values()
    assert [ids(df) for df in (*individual_dfs, *snapshot_dfs)] == [expected] * 6


def test_compaction_bounds_part_count_without_rewriting_large_part(spark, output_dir):
    store = BatchStore(spark, output_dir)
    with store.batch("bulk") as batch:
        bulk_df = batch.extend("log", spark.range(-50_000, 0))
    for batch_id in range(40):
        with store.batch(str(batch_id)) as batch:
            batch.extend("log", spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert store.part_count("log") <= batch_store.MAX_PARTS
    assert ids(store.read("log")) == [*range(-50_000, 40)]
    assert set(bulk_df.inputFiles()) < set(store.read("log").inputFiles())


def test_batch_commits_tables_atomically(spark, output_dir):
    store = BatchStore(spark, output_dir)
    assert store.last_label() is None
    assert rows_of(store.read("log", "id bigint")) == []
    with store.batch("first") as batch:
        batch.append("log", spark.range(2))
        batch.replace("total", spark.range(2, 3))
    with pytest.raises(OSError), store.batch("failed") as batch:
        batch.append("log", spark.range(7, 9))
        raise OSError
    with store.batch("second") as batch:
        batch.append("log", spark.range(2, 3))
        batch.replace(
            "total", store.read("total").select((F.col("id") + 1).alias("id"))
        )
        assert ids(store.read("log")) == [0, 1]

    reopened = BatchStore(spark, output_dir)
    assert reopened.last_label() == "second"
    assert (ids(reopened.read("log")), ids(reopened.read("total"))) == ([0, 1, 2], [3])


def test_detects_concurrent_writer(spark, output_dir):
    store = BatchStore(spark, output_dir)
    other_store = BatchStore(spark, output_dir)
    with pytest.raises(RuntimeError, match="Another job"), store.batch(
        "slow"
    ), other_store.batch("fast"):
        pass
    assert store.last_label() == "fast"


def test_cleanup_deletes_only_superseded_parts_of_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_store, "GRACE_BATCHES", 1)
    with BatchStore(spark, str(tmp_path)).batch("earlier run") as batch:
        previous_run_df = batch.replace("board", spark.range(1))
    store = BatchStore(spark, str(tmp_path))
    for batch_id in range(1, 6):
        with store.batch(str(batch_id)) as batch:
            batch.replace("board", spark.range(batch_id, batch_id + 1))
            batch.append("log", spark.range(batch_id, batch_id + 1))

    assert len([*(tmp_path / "board").iterdir()]) == 3
    assert len([*(tmp_path / "_batches").glob("*.json")]) == 3
    assert ids(previous_run_df) == [0]
    assert (ids(store.read("board")), ids(store.read("log"))) == ([5], [1, 2, 3, 4, 5])


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(1)).inputFiles()
    )
    cluster_session = make_stub_session(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///scratch/"}
    )
    assert get_shared_folder(cluster_session) == "hdfs:///scratch"


def test_iterative_operator_deletes_intermediates_and_preserves_input(spark):
    edges_df = materialize(spark.range(9).selectExpr("id AS node", "id + 1 AS other"))
    scratch_dir = f"{get_shared_folder(spark)}/jobmetrics"
    initial_entries = set(list_names(spark, scratch_dir))
    components_df = connected_components(edges_df)
    assert len(set(list_names(spark, scratch_dir)) ^ initial_entries) == 1
    assert (components_df.count(), edges_df.count()) == (10, 9)
    release(components_df, spark.range(1))
    assert set(list_names(spark, scratch_dir)) == initial_entries


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session(master, {}))
