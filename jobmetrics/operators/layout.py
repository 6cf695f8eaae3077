"""Data skipping: cluster a history table by a column so each batch reads only the relevant ranges.

Parquet records min/max statistics for every page, which lets a scan skip pages excluded by a range
filter. The clustering column must be an integer or date column.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

_MAX_RANGES = 48
_SHIFTS = (0, 2, 4, 6, 9, 12, 15, 18, 22, 26, 32, 44, 59)


def _is_date_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DateType)


def _to_long(df: DataFrame, column: str) -> Column:
    return (F.unix_date(column) if _is_date_column(df, column) else F.col(column)).cast(
        "long"
    )


def cluster_for_write(df: DataFrame, column: str, bucket_width: int) -> DataFrame:
    """Partition by buckets of ``bucket_width`` consecutive values and sort within partitions.

    Spark splits any bucket that is too large for one task.
    """
    bucketed = df.withColumn("layout_run", F.floor(_to_long(df, column) / bucket_width))
    return (
        bucketed.hint("rebalance", "layout_run")
        .drop("layout_run")
        .sortWithinPartitions(column)
    )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges that covers every value in ``column``, including null.

    ``df`` should be materialized. Values are grouped using the narrowest bucket width that keeps
    the bucket count low enough, so an outlier gets its own range instead of widening the others.
    """
    long_col = _to_long(df, column)
    bucket_counts = df.select(
        [F.approx_count_distinct(F.shiftright(long_col, n)) for n in _SHIFTS]
    )
    shift = next(
        n for n, count in zip(_SHIFTS, bucket_counts.first()) if count <= _MAX_RANGES
    )
    buckets = (
        df.groupBy(F.shiftright(long_col, shift))
        .agg(F.min(long_col), F.max(long_col))
        .collect()
    )

    sql_template = "date_from_unix_date({})" if _is_date_column(df, column) else "{}L"
    ranges = [
        F.col(column).between(
            F.expr(sql_template.format(low)), F.expr(sql_template.format(high))
        )
        for bucket, low, high in buckets
        if bucket is not None
    ]
    has_null = len(ranges) < len(buckets)
    return reduce(
        operator.or_, ranges, F.col(column).isNull() if has_null else F.lit(False)
    )
