"""Run streaming queries with checkpointing and a RocksDB state store."""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jobmetrics.settings import defaults_applied

# Spark's default state store uses the JVM heap, which cannot hold every key ever seen.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # State eviction can wait for the next batch with data; no result depends on it.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class Pace(NamedTuple):
    """Maximum files per micro-batch and the trigger interval, such as ``1 minute``.

    Without an interval, the query stops after processing all available data.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger_config: Pace
) -> None:
    """Run a query with its checkpoint in ``folder`` until it finishes, fails or is stopped."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    # A query copies the session's settings when it starts, so they can be restored immediately.
    with defaults_applied(spark, _STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
