"""A merge-on-read listings table that applies changes without a full rewrite per batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from jobmetrics.operators.layout import build_range_filter
from jobmetrics.operators.listings import CHANGE_ORDER, is_withdrawal, latest_changes
from jobmetrics.operators.lookup import (
    fits_broadcast,
    join_null_safe,
    join_materialized,
)
from jobmetrics.operators.sieve import anti_join_null_safe
from jobmetrics.schema import LISTING_KEY, POSTING_SCHEMA
from jobmetrics.sources.batch_store import MAX_PARTS, Batch, BatchStore
from jobmetrics.sources.workspace import materialize

_CHANGE_FIELDS = [
    StructField("update_id", LongType()),
    StructField("change_type", StringType()),
    StructField("changed_at", TimestampType()),
]


def _sort_by_job_id(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions("job_id")


class ListingTable:
    """Base rows merged with recent changes at read time.

    Each batch appends its changes and reads only the data pages near its job IDs. Changes are
    compacted into the base rows once they span too many parts, or are both too large to broadcast
    and at least half the base row count. Reads and compaction shuffle only base rows that may have
    changed.

    A withdrawal is kept as a tombstone so that a late-arriving older change cannot restore the
    listing. ``schema`` defines the row columns, which must include the listing key.
    """

    def __init__(self, store: BatchStore, schema: StructType = POSTING_SCHEMA) -> None:
        self._store = store
        self._columns = schema.names
        self._schema = StructType(_CHANGE_FIELDS + schema.fields)

    def start(self, batch: Batch, df: DataFrame) -> DataFrame:
        """Write and return the base rows. A listing may have any number of rows."""
        return batch.replace("starting_rows", _sort_by_job_id(df.select(self._columns)))

    def apply(self, batch: Batch, changes: DataFrame) -> DataFrame:
        """Write and return each listing's latest change, if it is newer than the stored version."""
        incoming = latest_changes(changes.select(self._schema.names))
        parts = self._store.part_count("changes")
        new_changes = (
            self._without_outdated(materialize(incoming)) if parts else incoming
        )
        applied = batch.append("changes", _sort_by_job_id(new_changes))

        uncompacted = self._changes().unionByName(applied)
        if parts >= MAX_PARTS or self._outgrown_by(uncompacted):
            batch.replace(
                "starting_rows", _sort_by_job_id(self._overlaid(uncompacted, parts + 1))
            )
            batch.replace("changes", uncompacted.limit(0))
        return applied

    def rows(self) -> DataFrame:
        """Return the current rows with their latest ``update_id`` (null if never changed)."""
        changes = self._changes()
        parts = self._store.part_count("changes")
        current = (
            self._starting_rows()
            if changes.isEmpty()
            else self._overlaid(changes, parts)
        )
        return self._listed(current).select("update_id", *self._columns)

    def rows_of(self, listings: DataFrame) -> DataFrame:
        """Look up rows for materialized, distinct ``listings`` as of the last published batch."""
        versions = self._versions_of(listings)
        is_change = F.col("update_id").isNotNull()
        latest = latest_changes(versions.filter(is_change))
        unchanged = join_null_safe(
            versions.filter(~is_change), latest, LISTING_KEY, "left_anti"
        )
        return self._listed(latest).unionByName(unchanged).select(self._columns)

    def _versions_of(self, listings: DataFrame) -> DataFrame:
        stored = self._changes().unionByName(self._starting_rows())
        pruned = stored.filter(build_range_filter(listings, "job_id"))
        return join_materialized(
            pruned, listings.select(*LISTING_KEY), LISTING_KEY, "left_semi"
        )

    def _without_outdated(self, incoming: DataFrame) -> DataFrame:
        version = F.struct(*CHANGE_ORDER)
        stored_changes = self._versions_of(incoming).filter(
            F.col("update_id").isNotNull()
        )
        latest_stored = stored_changes.groupBy(*LISTING_KEY).agg(
            F.max(version).alias("held")
        )
        joined = join_null_safe(incoming, latest_stored, LISTING_KEY, "left")
        return joined.filter(F.col("held").isNull() | (version > F.col("held"))).drop(
            "held"
        )

    def _outgrown_by(self, changes: DataFrame) -> bool:
        if fits_broadcast(changes.select(*LISTING_KEY)):
            return False
        return 2 * changes.count() >= self._starting_rows().count()

    def _overlaid(self, changes: DataFrame, parts: int) -> DataFrame:
        unchanged = anti_join_null_safe(
            self._starting_rows(), changes.select(*LISTING_KEY)
        )
        # A single part is already deduplicated by listing key.
        return (latest_changes(changes) if parts > 1 else changes).unionByName(
            unchanged
        )

    @staticmethod
    def _listed(df: DataFrame) -> DataFrame:
        return df.filter(F.col("update_id").isNull() | ~is_withdrawal())

    def _starting_rows(self) -> DataFrame:
        return self._store.read("starting_rows", self._schema)

    def _changes(self) -> DataFrame:
        return self._store.read("changes", self._schema)
