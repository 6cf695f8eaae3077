"""Load CSV exports into one typed landing table, tracking malformed records and skipped files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.schema import POSTING_COLUMNS
from jobmetrics.sources.exports import (
    parse_well_formed_records,
    data_records,
    get_file_headers,
    is_usable,
    is_well_formed,
    read_deliveries,
    read_exports,
    parse_records,
    with_header,
)
from jobmetrics.sources.outputs import new_versions, resolve_output_folder
from jobmetrics.sources.tables import Inputs, write_table
from jobmetrics.sources.workspace import cached, temporary_tables

_log = logging.getLogger(__name__)

RECORD_SHAPES = ("whole", "short", "long")


class LandingTables(NamedTuple):
    """Output tables of the landing step, each written to a folder of the same name."""

    postings: DataFrame
    malformed_records: DataFrame
    skipped_files: DataFrame


def write_landing_tables(deliveries: DataFrame, output_dir: str) -> LandingTables:
    """Parse the deliveries once and write the three landing tables, replacing previous output."""
    files = with_header(deliveries)
    unusable = get_file_headers(deliveries).filter(~is_usable())
    skipped = unusable.select("file_id", "file_name", F.col("status").alias("reason"))
    records = data_records(files.filter(is_usable()), ["file_id"])
    # The raw text is only needed for records that will be quarantined.
    records = records.withColumn("record", F.when(~is_well_formed(), F.col("record")))
    malformed = records.filter(F.col("record").isNotNull()).select(
        "file_id",
        "record_no",
        "header_fields",
        F.size("fields").alias("record_fields"),
        "record",
    )
    with new_versions(
        files.sparkSession, output_dir, LandingTables._fields
    ) as folders, cached(records):
        return LandingTables(
            write_table(
                parse_well_formed_records(records, ["file_id"]), folders["postings"]
            ),
            write_table(malformed, folders["malformed_records"]),
            write_table(skipped, folders["skipped_files"]),
        )


def land_csv_exports(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the records of all usable exports to one typed table of raw postings.

    Columns are matched by header name, duplicates are kept and dates remain strings. Records with
    the wrong field count go to ``malformed_records``, and ``skipped_files`` lists unusable files.
    """
    with temporary_tables():
        return write_landing_tables(
            read_exports(spark, data), resolve_output_folder(spark, output_dir)
        ).postings


def load_export(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write every record of a CSV export of any size to ``postings`` and return the table.

    No records are rejected. ``record_shape`` is ``short`` if a record has fewer fields than the
    header (missing fields are null), ``long`` if it has more (extra fields are ignored), and
    ``whole`` otherwise. The ``record_counts`` table holds the count of each. Raises
    ``FileNotFoundError`` if the export is missing, and ``ValueError`` on duplicate column names.
    """
    tables = ["postings", "record_counts"]
    with temporary_tables(), new_versions(spark, output_dir, tables) as folders:
        deliveries = read_deliveries(spark, input_path)
        if (
            collision := get_file_headers(deliveries)
            .filter("status = 'name_collision'")
            .first()
        ):
            raise ValueError(
                f"{collision.file_name} repeats a column name: {collision.header}"
            )

        size_diff = F.size("fields") - F.col("header_fields")
        shape = (
            F.when(size_diff < 0, "short")
            .when(size_diff > 0, "long")
            .otherwise("whole")
        )
        records = data_records(with_header(deliveries)).filter(
            F.col("record").isNotNull()
        )
        parsed = parse_records(
            records.withColumn("record_shape", shape), ["record_shape"]
        )
        postings = write_table(
            parsed.select(*POSTING_COLUMNS, "record_shape"), folders["postings"]
        )

        count_exprs = [
            F.count_if(F.col("record_shape") == name).alias(name)
            for name in RECORD_SHAPES
        ]
        record_counts = write_table(
            postings.select(count_exprs), folders["record_counts"]
        )
        _log.info("Records of %s: %s", input_path, record_counts.first().asDict())
        return postings
