"""Statistical aggregates that handle degenerate groups safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(column: str) -> Column:
    """Check whether a group has at least two distinct values.

    Testing for zero variance is unreliable: merging partial aggregates leaves a tiny positive
    variance in a constant column.
    """
    return F.min(column) < F.max(column)


def pearson(x: str, y: str) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant.

    Spark's ``corr`` divides by zero in that case, which fails the job in ANSI mode.
    """
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = (
        has_multiple_values(x)
        & has_multiple_values(y)
        & corr.isNotNull()
        & ~F.isnan(corr)
    )
    return F.when(is_defined, clamp(corr, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))
