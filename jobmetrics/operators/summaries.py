"""Summary helpers: top-N rows, first or last row per group, and lookback periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.functions.names import quoted

LOOKBACK_MONTHS = 24


def descending_order(measure: str, tie_breaker: str) -> list[Column]:
    """Return a total order: ``measure`` descending, then ``tie_breaker`` ascending, nulls last."""
    return [F.desc(measure), F.asc_nulls_last(tie_breaker)]


def get_top_rows(
    df: DataFrame, measure: str, tie_breaker: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows sorted by ``measure``. Each task emits only its local top N."""
    return df.orderBy(descending_order(measure, tie_breaker)).limit(limit)


def _pick_per_group(
    df: DataFrame, keys: Sequence[str], agg_func, order: Column
) -> DataFrame:
    non_key_struct = F.struct(
        *[quoted(name) for name in df.columns if name not in keys]
    )
    selected = df.groupBy(*keys).agg(agg_func(non_key_struct, order).alias("picked"))
    return selected.select(*keys, "picked.*").select(*map(quoted, df.columns))


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order: str | Column
) -> DataFrame:
    """Return the first row of each group in ascending ``order``.

    Uses an aggregate instead of a window, so each task reduces a group to one row before the
    shuffle and streaming DataFrames are supported.
    """
    return _pick_per_group(df, keys, F.min_by, F.struct(*order))


def last_per_group(
    df: DataFrame, keys: Sequence[str], *order: str | Column
) -> DataFrame:
    """Return the last row of each group in ascending ``order``; see :func:`first_per_group`."""
    return _pick_per_group(df, keys, F.max_by, F.struct(*order))


def lookback_start_date(
    df: DataFrame, months: int, date_col: str = "posting_date"
) -> Column:
    """Return the date ``months`` calendar months before the latest date, or null for empty input.

    The result is a scalar subquery that reads only the columns needed to compute that date.
    """
    return F.add_months(df.select(F.max(date_col)).scalar(), -months)
