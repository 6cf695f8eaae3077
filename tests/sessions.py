"""Test helpers for overriding Spark config, inspecting query plans and injecting failures."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, SparkSession

from jobmetrics.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from jobmetrics.sources import files

# Force large-data code paths on small tables: disable broadcasts and lower the hot-key threshold.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES: -1,
    HOT_KEY_ROWS: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as untruncated text, one operator per line."""
    overrides = {
        "spark.sql.maxMetadataStringLength": 9999,
        "spark.sql.debug.maxToStringFields": 999,
    }
    with settings(df.sparkSession, overrides), redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def stopped_at_batch(number: int, after_publishing: bool = False) -> Iterator[None]:
    """Inject and expect a failure after batch ``number`` (1-based) has written its files."""
    original_publish, calls = files.publish_text, []

    def publish_or_fail(*args) -> None:
        calls.append(args)
        if len(calls) < number or after_publishing:
            original_publish(*args)
        if len(calls) == number:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(files, "publish_text", publish_or_fail)
        yield
