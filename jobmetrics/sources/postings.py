"""Read raw or curated postings from a job's inputs.

A data folder may also be the output folder of an upstream job, such as the landing job that writes
the raw table. The inputs may instead contain a curated table written by ``enrich_postings``,
``csv_to_sql_answer`` or ``incremental_csv_load``. Jobs then read only the columns they use and
skip the deduplication shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from jobmetrics.functions.salary import is_annual
from jobmetrics.operators.cleaning import (
    POSTING_KEY,
    prepare_keyed_postings,
    deduplicate_postings,
)
from jobmetrics.schema import POSTING_COLUMNS
from jobmetrics.sources.batch_store import BatchStore
from jobmetrics.sources.files import exists
from jobmetrics.sources.outputs import read_output
from jobmetrics.sources.tables import Inputs, has_table, read_table

CURATED_TABLE = "curated_postings"
LOADED_EXPORTS = "loaded_exports"


def _has_output(spark: SparkSession, data: Inputs, name: str) -> bool:
    return not isinstance(data, Mapping) and exists(spark, f"{data}/{name}")


def read_postings(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the raw postings."""
    if not has_table(spark, data, "postings") and _has_output(spark, data, "postings"):
        return read_output(spark, f"{data}/postings").select(*POSTING_COLUMNS)
    return read_table(spark, data, "postings")


def read_valid(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read valid, enriched postings without deduplicating, for results unaffected by duplicates.

    This avoids a shuffle and lets Spark prune unused columns.
    """
    if not has_table(spark, data, "postings"):
        if has_table(spark, data, CURATED_TABLE):
            return read_table(spark, data, CURATED_TABLE)
        if _has_output(spark, data, CURATED_TABLE):
            return read_output(spark, f"{data}/{CURATED_TABLE}")
        if _has_output(spark, data, LOADED_EXPORTS):
            curated = BatchStore(spark, f"{data}/{LOADED_EXPORTS}").read(CURATED_TABLE)
            return curated.drop(POSTING_KEY, "first_file_id")
    return prepare_keyed_postings(read_postings(spark, data))


def read_curated(
    spark: SparkSession, data: Inputs, *columns: str | Column
) -> DataFrame:
    """Select the given columns or expressions from valid, deduplicated, enriched postings."""
    return deduplicate_postings(read_valid(spark, data), *columns)


def read_annual(spark: SparkSession, data: Inputs, *columns: str | Column) -> DataFrame:
    """Like :func:`read_curated`, but only for postings with an annual salary."""
    return deduplicate_postings(read_valid(spark, data).filter(is_annual()), *columns)
