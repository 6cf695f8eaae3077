"""Listing activity by agency: field edit counts and listing survival."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmetrics.functions.dates import parse_date, utc_date
from jobmetrics.functions.digest import canonical_text, short_identity
from jobmetrics.operators.listings import CHANGE_ORDER, with_changed_at, is_withdrawal
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.operators.ordered import previous_row, scan_groups
from jobmetrics.schema import LISTING_KEY, POSTING_SCHEMA
from jobmetrics.sources.postings import read_postings
from jobmetrics.sources.tables import Inputs, read_table
from jobmetrics.sources.workspace import materialize

_MUTABLE_FIELDS = [field for field in POSTING_SCHEMA if field.name not in LISTING_KEY]


def _state() -> Column:
    return F.transform(F.array(*map(canonical_text, _MUTABLE_FIELDS)), short_identity)


def _changed_field_names(old: Column, new: Column) -> Column:
    names = F.lit([field.name for field in _MUTABLE_FIELDS])
    return F.sort_array(F.filter(names, lambda _name, i: ~old[i].eqNullSafe(new[i])))


def _compare_with_postings(
    first_updates: DataFrame, raw_postings: DataFrame
) -> DataFrame:
    """Diff each listing's first update against its most similar raw posting, if any."""
    updates = first_updates.select(*LISTING_KEY, "update_id", "state")
    changed = F.col("changed")
    smallest_diffs = (
        join_materialized(raw_postings, updates, LISTING_KEY)
        .withColumn("before", _state())
        .withColumn("changed", _changed_field_names(F.col("before"), F.col("state")))
        .groupBy("update_id")
        .agg(F.min(F.struct(F.size(changed), changed))["changed"].alias("changed"))
    )
    return first_updates.join(smallest_diffs, "update_id", "left").select(
        "agency", changed
    )


def edited_fields(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count, per agency, the updates that changed each column from the listing's previous version.

    A listing's first update is compared with its row in the postings table, or the most similar
    row if there are several. ``outcome`` is ``changed`` (with ``column_name`` set), ``unchanged``
    or ``no_earlier_version``. All updates except withdrawals are counted.
    """
    versions = (
        with_changed_at(read_table(spark, data, "posting_updates"))
        .filter(~is_withdrawal())
        .select(*LISTING_KEY, *CHANGE_ORDER, "agency", _state().alias("state"))
        .distinct()
    )
    versions = scan_groups(
        versions, LISTING_KEY, CHANGE_ORDER, before=previous_row("state")
    )
    versions = materialize(versions)
    prev_state = F.col("before.state")
    changed = F.col("changed")
    later_updates = versions.filter(prev_state.isNotNull())
    later_updates = later_updates.select(
        "agency", _changed_field_names(prev_state, F.col("state")).alias("changed")
    )
    first_updates = _compare_with_postings(
        versions.filter(prev_state.isNull()), read_postings(spark, data)
    )

    outcome = F.when(changed.isNull(), "no_earlier_version").when(
        F.size(changed) > 0, "changed"
    )
    return (
        later_updates.unionByName(first_updates)
        .withColumn("outcome", outcome.otherwise("unchanged"))
        .withColumn("column_name", F.explode_outer(changed))
        .groupBy("agency", "outcome", "column_name")
        .agg(F.count("*").alias("update_count"))
    )


def _get_listing_lifespans(raw_postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each listing's ``agency`` and ``appeared``, ``expires`` and ``withdrawn_on`` dates."""
    versions = (
        with_changed_at(updates)
        .unionByName(
            raw_postings.filter(F.col("job_id").isNotNull()), allowMissingColumns=True
        )
        .withColumns(
            {name: parse_date(F.col(name)) for name in ("posting_date", "post_until")}
        )
    )
    change_date = utc_date(F.col("changed_at"))
    # Rows from the postings table have null CHANGE_ORDER columns, so they sort before all updates.
    recency = F.struct(*CHANGE_ORDER, "posting_date", "post_until", "agency")
    is_version = F.col("update_id").isNull() | ~is_withdrawal()
    last_version = F.max(F.when(is_version, recency))
    created_on = F.min(F.when(F.col("change_type") == "new", change_date))
    return versions.groupBy(*LISTING_KEY).agg(
        F.coalesce(last_version, F.max(recency))["agency"].alias("agency"),
        F.coalesce(F.min(F.when(is_version, F.col("posting_date"))), created_on).alias(
            "appeared"
        ),
        last_version["post_until"].alias("expires"),
        F.max_by(F.when(~is_version, change_date), recency).alias("withdrawn_on"),
    )


def listing_survival(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate, per agency, the share of listings still active each week after they appeared.

    Covers listings with a job ID in the postings table or the feed. A listing starts on its
    earliest posting date, falling back to its first ``new`` event. It ends when its latest closing
    date passes or its last change withdraws it, whichever is first. Other listings are
    right-censored: they count as ``at_risk`` until the feed ends (Kaplan and Meier, 1958), so
    recent listings do not bias the estimate.

    Returns a row for each zero-based week in which listings ended. A row with a null week counts
    the listings with an unknown start date.
    """
    updates = read_table(spark, data, "posting_updates")
    listings = materialize(_get_listing_lifespans(read_postings(spark, data), updates))
    observation_end = F.coalesce(
        updates.select(utc_date(F.max("process_date"))).scalar(),
        listings.select(F.max("appeared")).scalar(),
    )
    withdrawn_on = F.col("withdrawn_on")
    end_date = F.col("end")
    days_listed = F.datediff(F.coalesce(end_date, "today"), "appeared")
    weekly_counts = (
        listings.withColumn("today", observation_end)
        .withColumn(
            "passed", F.when(F.col("expires") < F.col("today"), F.col("expires"))
        )
        .withColumn("end", F.least(withdrawn_on, "passed"))
        .withColumn(
            "week_no", F.when(days_listed < 0, 0).otherwise(days_listed / 7).cast("int")
        )
        .groupBy("agency", "week_no")
        .agg(
            F.count("*").alias("last_seen"),
            F.count_if(end_date == withdrawn_on).alias("withdrawn"),
            (F.count(end_date) - F.count_if(end_date == withdrawn_on)).alias("expired"),
        )
    )

    # These windows run over aggregated data, with one row per agency and week.
    has_week = F.col("week_no").isNotNull()
    ended_count = F.col("withdrawn") + F.col("expired")
    by_agency = Window.partitionBy("agency", has_week)
    survival_rate = F.product(1 - ended_count / F.col("at_risk")).over(
        by_agency.orderBy("week_no")
    )
    return (
        weekly_counts.withColumn(
            "at_risk", F.sum("last_seen").over(by_agency.orderBy(F.desc("week_no")))
        )
        .filter((ended_count > 0) | ~has_week)
        .withColumn("share_listed", F.when(has_week, survival_rate))
        .select("agency", "week_no", "at_risk", "withdrawn", "expired", "share_listed")
    )
