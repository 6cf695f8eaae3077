"""Expressions for salary calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay periods per year, assuming 52 weeks, 5 days a week and 8 hours a day.
PERIODS_PER_YEAR = {"annual": 1, "daily": 260, "hourly": 2080}


def is_finite(amount: Column) -> Column:
    """Check whether an amount is finite. False for null, NaN and infinite values."""
    # Spark orders NaN above infinity.
    return amount.isNotNull() & (F.abs(amount) < math.inf)


def is_annual() -> Column:
    """Check whether the salary frequency is exactly ``Annual``, so no conversion is needed."""
    return F.col("salary_frequency") == "Annual"


def salary_range() -> tuple[Column, Column]:
    """Return the salary range bounds as doubles, even if stored as strings or integers."""
    low = F.col("salary_range_from")
    high = F.col("salary_range_to")
    return low.try_cast("double"), high.try_cast("double")


def has_valid_range() -> Column:
    """Check that both salary bounds are finite and in order. The result is never null."""
    low, high = salary_range()
    return is_finite(low) & is_finite(high) & (low <= high)


def range_midpoint() -> Column:
    """Return the midpoint of a posting's salary range, in its original pay frequency."""
    low, high = salary_range()
    return (low + high) / 2


def periods_per_year(frequency: Column) -> Column:
    """Return the annualization factor for a pay frequency, or null if it is unknown."""
    factors = F.map_from_arrays(
        F.lit([*PERIODS_PER_YEAR]), F.lit([*PERIODS_PER_YEAR.values()])
    )
    return F.try_element_at(factors, F.lower(F.trim(frequency)))


def band_start(amount: Column, width: float) -> Column:
    """Round an amount down to the nearest multiple of ``width``."""
    # The remainder of doubles is exact, whereas division can round up into the next band.
    truncated = amount - amount % width
    return F.when(truncated > amount, truncated - width).otherwise(truncated)


def to_cents(mean: Column) -> Column:
    """Round a mean half up to two decimals.

    The low-order bits of a floating-point sum depend on row order. Rounding them off first ensures
    that a mean on a half-cent boundary rounds the same way in every run.
    """
    return F.round(F.round(mean, 8), 2)
