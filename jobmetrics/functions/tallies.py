"""Salary count and sum aggregates (tallies) that support retracting rows.

Subtracting floating-point sums loses precision when small and large amounts are mixed, so tallies
sum amounts as decimals. An amount that overflows the decimal type can only be a data error, and is
added to a separate floating-point sum instead of failing the job. That overflow sum is used only
while the tally contains at least one such row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TALLY_COLUMNS = ("tally_rows", "tally_sum", "tally_huge_rows", "tally_huge_sum")


def row_tally(amount: Column) -> list[Column]:
    """Return the tally columns for a single row. All are zero for a null amount."""
    decimal_amount = amount.try_cast("decimal(28, 10)")
    is_overflow = amount.isNotNull() & decimal_amount.isNull()
    return [
        amount.isNotNull().cast("bigint").alias("tally_rows"),
        F.coalesce(decimal_amount, F.lit(0)).cast("decimal(38, 10)").alias("tally_sum"),
        is_overflow.cast("bigint").alias("tally_huge_rows"),
        F.when(is_overflow, amount).otherwise(0.0).alias("tally_huge_sum"),
    ]


def sum_tallies() -> list[Column]:
    """Return aggregate expressions that sum each tally column within a group."""
    return [F.sum(name).alias(name) for name in TALLY_COLUMNS]


def negated_tally() -> list[Column]:
    """Negate the tally columns to retract a row's contribution."""
    return [(-F.col(name)).alias(name) for name in TALLY_COLUMNS]


def tally_mean() -> Column:
    """Return the mean amount of a tally, or null if its row count is zero."""
    overflow_sum = F.when(
        F.col("tally_huge_rows") > 0, F.col("tally_huge_sum")
    ).otherwise(0.0)
    total = F.col("tally_sum").cast("double") + overflow_sum
    return F.try_divide(total, F.col("tally_rows"))
