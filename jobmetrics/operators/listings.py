"""Change feed semantics: update ordering and selection of the latest change per listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.operators.summaries import last_per_group
from jobmetrics.schema import LISTING_KEY

# Updates to a listing are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "update_id")


def with_changed_at(updates: DataFrame) -> DataFrame:
    """Add ``changed_at``: the agency's update time, falling back to the feed's publish time."""
    return updates.withColumn(
        "changed_at", F.coalesce("posting_updated", "process_date")
    )


def is_withdrawal() -> Column:
    """Return a predicate matching changes that withdraw a listing."""
    return F.col("change_type") == "withdraw"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per listing, which may be a withdrawal. Supports streaming input."""
    return last_per_group(changes, LISTING_KEY, *CHANGE_ORDER)
