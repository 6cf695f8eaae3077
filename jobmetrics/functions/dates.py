"""Date parsing and date arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Spark's cast also accepts signed years, 5+ digit years and year zero, which are typos in postings.
_STARTS_WITH_YEAR = r"^\s*(?!0000)\d{4}(?!\d)"


def parse_date(text: Column) -> Column:
    """Parse a year, a year and month, or an ISO date with an optional time.

    Month and day may be single digits and default to 1. Any other input, including an invalid
    calendar date, returns null instead of raising an error.
    """
    return F.when(text.rlike(_STARTS_WITH_YEAR), text.try_cast("date"))


def date_literal(value: date | None) -> Column:
    """Create a date literal. Plain ``lit`` fails on years before 1000, which typos can produce."""
    return F.lit(value and value.isoformat()).cast("date")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(instant)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_week_start(instant: Column) -> Column:
    """Truncate a timestamp to the Monday of its week in UTC."""
    return F.trunc(utc_date(instant), "week")


def years_between(start: Column, end: Column) -> Column:
    """Return the number of years between two dates, using 365.25 days per year."""
    return F.datediff(end, start) / 365.25
