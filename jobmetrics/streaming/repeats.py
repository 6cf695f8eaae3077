"""Deduplicate streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmetrics.functions.dates import SECONDS_PER_DAY


def _deduplicate_before_shuffle(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation, so every row for a hot key would be
    shuffled to one task. This limits the shuffle to one row per key per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, however late a duplicate arrives. The state holds only the keys."""
    return _deduplicate_before_shuffle(stream, key).dropDuplicates([key])


def deduplicate_within_watermark(
    stream: DataFrame, key: str, date_column: str, delay_days: int
) -> DataFrame:
    """Keep one row per key among rows dated less than ``delay_days`` before the latest date seen.

    Older rows may be dropped, which allows their keys to be evicted from state. Adds an
    ``event_time`` column derived from ``date_column``; aggregates grouped by it also evict old days.
    """
    # The watermark starts at 1970 and would drop earlier dates, so measure event time from year 0.
    day_no = F.datediff(date_column, F.make_date(F.lit(0), F.lit(1), F.lit(1))).cast(
        "bigint"
    )
    return (
        _deduplicate_before_shuffle(stream, key)
        .withColumn("event_time", F.timestamp_seconds(day_no * SECONDS_PER_DAY))
        .withWatermark("event_time", f"{delay_days} days")
        .dropDuplicates([key, "event_time"])
    )
