"""Daily totals over date intervals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmetrics.functions.dates import date_literal

_BOUND_COLUMNS = ("first_day", "last_day")


def _split_by_year(intervals: DataFrame) -> DataFrame:
    def date_in_year(month: int, day: int) -> Column:
        return F.make_date("year", F.lit(month), F.lit(day))

    years = F.sequence(F.year("first_day"), F.year("last_day"))
    return intervals.withColumn("year", F.explode(years)).withColumns(
        {
            "first_day": F.greatest("first_day", date_in_year(1, 1)),
            "last_day": F.least("last_day", date_in_year(12, 31)),
        }
    )


def daily_totals(
    intervals: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """For each ``calendar_day`` from ``start`` through ``end``, sum the intervals that cover it.

    Intervals span ``first_day`` to ``last_day`` inclusive. All other columns are measures to sum,
    with null treated as 0. Rather than exploding into days, each interval emits a positive delta on
    its first day and a negative delta after its last, for a running sum partitioned by year.
    """
    measure_cols = [name for name in intervals.columns if name not in _BOUND_COLUMNS]
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    start_day = date_literal(start)
    end_day = date_literal(end)
    clipped = intervals.filter(
        (first_day <= last_day) & (first_day <= end_day) & (last_day >= start_day)
    ).withColumns(
        {
            "first_day": F.greatest(first_day, start_day),
            "last_day": F.least(last_day, end_day),
        }
    )

    boundary_events = F.array(
        F.struct(first_day.alias("calendar_day"), F.lit(1).alias("sign")),
        F.struct(
            F.date_add(last_day, 1).alias("calendar_day"), F.lit(-1).alias("sign")
        ),
    )
    day = F.col("calendar_day")
    deltas = (
        _split_by_year(clipped)
        .select("year", F.inline(boundary_events), *measure_cols)
        .filter((F.year(day) == F.col("year")) & (day <= end_day))
        .select(
            day, *[(F.col("sign") * F.col(name)).alias(name) for name in measure_cols]
        )
    )
    calendar = intervals.sparkSession.tvf.explode(F.sequence(start_day, end_day))
    daily_deltas = (
        deltas.unionByName(calendar.toDF("calendar_day"), allowMissingColumns=True)
        .groupBy(day)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measure_cols])
    )
    ytd_window = Window.partitionBy(F.year(day)).orderBy(day)
    return daily_deltas.withColumns(
        {name: F.sum(name).over(ytd_window) for name in measure_cols}
    )
