"""Like-for-like comparisons of annual pay by title code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmetrics.functions.tallies import (
    TALLY_COLUMNS,
    sum_tallies,
    row_tally,
    tally_mean,
)
from jobmetrics.operators.lookup import join_lookup
from jobmetrics.operators.regression import adjusted_effects
from jobmetrics.sources.postings import read_annual
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize

_TITLE_DAY_KEYS = ("title_code_no", "posting_date")
_TITLE_AGENCY_DAY_KEYS = ("title_code_no", "agency", "posting_date")


def _compute_rolling_totals(
    daily_totals: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Replace daily totals with rolling totals over that day and the preceding ``days`` days."""
    # Each window partition has one row per day. Spark recomputes a sliding frame for every row,
    # whereas each of these two cumulative frames needs only a single pass.
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date("posting_date"))
    cumulative = date_window.rangeBetween(Window.unboundedPreceding, 0)
    expired = date_window.rangeBetween(Window.unboundedPreceding, -days - 1)
    return daily_totals.withColumns(
        {
            name: F.sum(name).over(cumulative)
            - F.coalesce(F.sum(name).over(expired), F.lit(0))
            for name in TALLY_COLUMNS
        }
    )


def compute_peer_pay(postings: DataFrame, days: int) -> DataFrame:
    """Compute other agencies' mean pay over the last ``days`` days per title code, agency and date.

    Avoids a self-join on postings: the peer total is the rolling total for the title code minus
    the agency's own rolling total.
    """
    daily_totals = materialize(
        postings.dropna(subset=["title_code_no", "agency"])
        .select(*_TITLE_AGENCY_DAY_KEYS, *row_tally(F.col("avg_salary")))
        .groupBy(*_TITLE_AGENCY_DAY_KEYS)
        .agg(*sum_tallies())
    )
    agency_totals = _compute_rolling_totals(
        daily_totals, ["title_code_no", "agency"], days
    )
    title_totals = _compute_rolling_totals(
        daily_totals.groupBy(*_TITLE_DAY_KEYS).agg(*sum_tallies()),
        ["title_code_no"],
        days,
    ).withColumnsRenamed({name: f"overall_{name}" for name in TALLY_COLUMNS})
    peer_totals = join_lookup(agency_totals, title_totals, _TITLE_DAY_KEYS).withColumns(
        {name: F.col(f"overall_{name}") - F.col(name) for name in TALLY_COLUMNS}
    )
    return peer_totals.select(
        *_TITLE_AGENCY_DAY_KEYS,
        F.col("tally_rows").alias("peer_count"),
        tally_mean().alias("peer_salary"),
    )


def title_pay_benchmark(
    spark: SparkSession, data: Inputs, days: int = 365
) -> DataFrame:
    """Benchmark each annual posting against other agencies' mean pay for the same title code.

    Peers are postings from the same day or the preceding ``days`` days, so later postings never
    change a row. Postings with a null agency or title code have no peers and do not count as peers.
    """
    columns = [
        "job_id",
        "posting_type",
        "agency",
        "title_code_no",
        "posting_date",
        "avg_salary",
    ]
    postings = materialize(read_annual(spark, data, *columns))
    joined = join_lookup(
        postings, compute_peer_pay(postings, days), _TITLE_AGENCY_DAY_KEYS, "left"
    )
    return joined.select(*columns, "peer_count", "peer_salary").fillna(0, "peer_count")


def agency_pay_effects(
    spark: SparkSession, data: Inputs, sweeps: int = 10
) -> DataFrame:
    """Estimate each agency's relative pay, controlling for title code.

    A ``pay_index`` of 1.05 means 5% above the expected annual pay for the agency's mix of titles.
    It comes from fitting log pay as a title effect plus an agency effect.
    """
    postings = (
        read_annual(spark, data, "agency", "title_code_no", "avg_salary")
        .filter(F.col("avg_salary") > 0)
        .dropna(subset=["agency", "title_code_no"])
        .withColumn("log_pay", F.log("avg_salary"))
    )
    return adjusted_effects(
        postings, "log_pay", "agency", "title_code_no", sweeps
    ).select(
        "agency",
        F.col("row_count").alias("job_count"),
        F.exp("effect").alias("pay_index"),
    )
