"""Idempotent streaming table sinks. Replaying a committed micro-batch writes nothing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.operators.summaries import last_per_group
from jobmetrics.sources.batch_store import MAX_PARTS, Batch, BatchStore
from jobmetrics.sources.files import require_input
from jobmetrics.streaming.runner import Pace, run_stream


def _write_stream_to_store(
    stream: DataFrame,
    mode: str,
    folder: str,
    trigger_config: Pace,
    write_batch: Callable[[Batch, DataFrame, int], None],
) -> None:
    store = BatchStore(stream.sparkSession, folder)

    def write_idempotently(df: DataFrame, batch_id: int) -> None:
        if store.last_label() == str(batch_id):
            # Spark replays a batch to rebuild its state, so the rows must still be computed.
            df.write.format("noop").mode("append").save()
            return
        with store.batch(str(batch_id)) as batch:
            write_batch(batch, df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(write_idempotently)
    run_stream(stream.sparkSession, writer, folder, trigger_config)


def append_to_table(stream: DataFrame, folder: str, trigger_config: Pace) -> DataFrame:
    """Append a stream to the Parquet table ``rows`` in ``folder`` and return that table."""
    spark = stream.sparkSession
    path = f"{folder}/rows"
    run_stream(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        folder,
        trigger_config,
    )
    return spark.read.schema(stream.schema).parquet(path)


def publish_snapshot(
    aggregates: DataFrame, folder: str, trigger_config: Pace
) -> DataFrame:
    """Overwrite the ``board`` table with the complete streaming aggregate after each micro-batch.

    Returns the latest snapshot.
    """

    def replace_snapshot(batch: Batch, df: DataFrame, _batch_id: int) -> None:
        batch.replace("board", df)

    _write_stream_to_store(
        aggregates, "complete", folder, trigger_config, replace_snapshot
    )
    return BatchStore(aggregates.sparkSession, folder).read("board", aggregates.schema)


def _with_batch_number(changes: DataFrame, batch_id: int) -> DataFrame:
    return changes.withColumn("batch_no", F.lit(batch_id).cast("bigint"))


def _get_latest_records(versions: DataFrame) -> DataFrame:
    return last_per_group(versions, ["key"], "batch_no").filter(
        F.col("row").isNotNull()
    )


def publish_rolling_snapshot(
    aggregates: DataFrame,
    keys: Sequence[str],
    folder: str,
    trigger_config: Pace,
    drop_expired: Callable[[DataFrame], DataFrame],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the ``board`` table with a summary of unexpired aggregates after each micro-batch.

    Each micro-batch appends a version only for the ``keys`` it updated. ``drop_expired`` filters
    out expired keys, which must never become active again. Expired and superseded versions are
    removed during compaction. Returns the latest snapshot.
    """
    spark = aggregates.sparkSession
    store = BatchStore(spark, folder)

    def update_snapshot(batch: Batch, df: DataFrame, batch_id: int) -> None:
        updates = batch.append("totals", _with_batch_number(df, batch_id))
        versions = updates.unionByName(store.read("totals", updates.schema))
        current = last_per_group(drop_expired(versions), keys, "batch_no")
        if store.part_count("totals") >= MAX_PARTS:
            current = batch.replace("totals", current)
        batch.replace("board", summarize(current))

    _write_stream_to_store(
        aggregates, "update", folder, trigger_config, update_snapshot
    )
    return store.read(
        "board", summarize(spark.createDataFrame([], aggregates.schema)).schema
    )


def upsert_into_table(
    aggregates: DataFrame,
    keys: Sequence[str],
    folder: str,
    trigger_config: Pace,
    deleted: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into a table by ``keys`` and return that table.

    Each micro-batch appends a version for every key it updated, and readers use the latest one. A
    row whose ``deleted`` column is true is a tombstone for its key. Superseded and deleted rows are
    removed during compaction.
    """
    store = BatchStore(aggregates.sparkSession, folder)
    row = F.struct([name for name in aggregates.columns if name != deleted])
    if deleted:
        row = F.when(~F.col(deleted), row)
    changes = aggregates.select(F.struct(*keys).alias("key"), row.alias("row"))

    def upsert(batch: Batch, df: DataFrame, batch_id: int) -> None:
        updates = _with_batch_number(df, batch_id)
        if store.part_count("versions") < MAX_PARTS:
            batch.append("versions", updates)
        else:
            batch.replace(
                "versions",
                _get_latest_records(updates.unionByName(store.read("versions"))),
            )

    _write_stream_to_store(changes, "update", folder, trigger_config, upsert)
    return _get_latest_records(
        store.read("versions", _with_batch_number(changes, 0).schema)
    ).select("row.*")


def read_sink_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read any sink's output table in ``folder`` as of its last committed micro-batch."""
    store = BatchStore(spark, folder)
    if store.part_count("versions"):
        return _get_latest_records(store.read("versions")).select("row.*")
    if store.part_count("board"):
        return store.read("board")
    return spark.read.parquet(require_input(spark, f"{folder}/rows"))
