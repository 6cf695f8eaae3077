"""Incrementally load CSV exports into a curated table."""

from pyspark.sql import DataFrame, SparkSession

from jobmetrics.operators.backlog import pending_batches
from jobmetrics.operators.cleaning import POSTING_KEY, prepare_keyed_postings
from jobmetrics.operators.layout import build_range_filter, cluster_for_write
from jobmetrics.operators.lookup import prefilter_by_keys
from jobmetrics.operators.summaries import first_per_group
from jobmetrics.schema import POSTING_SCHEMA
from jobmetrics.sources.batch_store import BatchStore
from jobmetrics.sources.exports import (
    ARRIVAL_ORDER,
    parse_deliveries,
    get_file_headers,
    read_exports,
)
from jobmetrics.sources.outputs import resolve_output_folder
from jobmetrics.sources.postings import CURATED_TABLE, LOADED_EXPORTS
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize, temporary_tables

_FILES_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp, status string"
)
_DAYS_PER_RUN = 32


def _deduplicate_delivered_postings(deliveries: DataFrame) -> DataFrame:
    """Return each distinct valid posting, enriched and tagged with the first file containing it."""
    records = prepare_keyed_postings(
        parse_deliveries(deliveries, ARRIVAL_ORDER), identity=POSTING_SCHEMA
    )
    deduplicated = first_per_group(records, [POSTING_KEY], *ARRIVAL_ORDER)
    return deduplicated.withColumnRenamed("file_id", "first_file_id").drop(
        "delivered_at"
    )


class ExportLoader:
    """Maintain a curated postings table and a log of the files it was loaded from.

    Both are committed in one atomic batch, so an interrupted load is safe to retry. Postings are
    clustered by date. Duplicates share the same posting date, so each batch is deduplicated only
    against the stored postings in its own date ranges.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = BatchStore(spark, folder)

    def postings(self) -> DataFrame:
        """Return the curated table. ``first_file_id`` is the first file containing each posting."""
        return self._store.read(CURATED_TABLE)

    def files(self) -> DataFrame:
        """Return all processed files. ``status`` is ``ok`` or the reason the file was skipped."""
        return self._store.read("files", _FILES_SCHEMA)

    def load(self, deliveries: DataFrame, batches: int = 1) -> None:
        """Load unprocessed deliveries, oldest first, in up to ``batches`` batches."""
        processed = None if self._is_new() else self.files()
        for new_files in pending_batches(
            deliveries, "file_id", "delivered_at", processed, batches
        ):
            self._load_batch(new_files)
        if self._is_new():
            # No deliveries yet, so commit an empty batch to create the tables.
            self._load_batch(deliveries)

    def _is_new(self) -> bool:
        return self._store.last_label() is None

    def _load_batch(self, deliveries: DataFrame) -> None:
        files = get_file_headers(deliveries).select(
            "file_id", "file_name", "delivered_at", "status"
        )
        with self._store.batch("load") as batch:
            new_rows = self._not_yet_stored(_deduplicate_delivered_postings(deliveries))
            batch.extend(
                CURATED_TABLE,
                cluster_for_write(new_rows, "posting_date", _DAYS_PER_RUN),
            )
            batch.extend("files", files)

    def _not_yet_stored(self, postings: DataFrame) -> DataFrame:
        if self._is_new():
            return postings
        incoming = materialize(postings)
        keys = self._store.read(
            CURATED_TABLE, f"{POSTING_KEY} binary, posting_date date"
        )
        keys_in_range = keys.filter(build_range_filter(incoming, "posting_date"))
        existing_keys = prefilter_by_keys(
            keys_in_range.select(POSTING_KEY), incoming.select(POSTING_KEY)
        )
        return incoming.join(existing_keys, POSTING_KEY, "left_anti")


def incremental_csv_load(
    spark: SparkSession, data: Inputs, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Append unprocessed exports to the curated table and return the table.

    The backlog is processed in delivery order in up to ``batches`` batches, and committed batches
    survive an interruption. Records already loaded from an earlier file are skipped, so the load
    is idempotent across redelivered files and reruns.
    """
    loader = ExportLoader(
        spark, f"{resolve_output_folder(spark, output_dir)}/{LOADED_EXPORTS}"
    )
    with temporary_tables():
        loader.load(read_exports(spark, data, loaded=loader.files()), batches)
    return loader.postings().select(
        "first_file_id",
        "job_id",
        "posting_type",
        "agency",
        "business_title",
        "job_category",
        "posting_date",
        "post_until",
        "avg_salary",
        "education_level",
        "edu_rank",
    )
