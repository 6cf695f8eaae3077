"""Exact ranks and quantiles per group, computed from counts of the distinct values."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.operators.ordered import group_sum, scan_groups, sum_before


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``rows_below``, ``rows_at`` and ``group_rows`` for each distinct value per group."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows_at"))
    rows_at = F.col("rows_at")
    return scan_groups(
        counts,
        keys,
        [value_col],
        rows_below=sum_before(rows_at),
        group_rows=group_sum(rows_at),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's size (``group_rows``) and the value at rank ceil(q * n) per quantile q.

    Unlike ``percentile_disc``, this never holds all of a group's values in one task's memory.
    """
    cumulative_count = F.col("rows_below") + F.col("rows_at")

    def build_quantile_expr(quantile: Fraction) -> Column:
        reaches_rank = (
            cumulative_count * quantile.denominator
            >= F.col("group_rows") * quantile.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return (
        value_ranks(df, keys, value_col)
        .groupBy(*keys, "group_rows")
        .agg(
            *[
                build_quantile_expr(quantile).alias(name)
                for name, quantile in quantiles.items()
            ]
        )
    )
