"""Read and parse CSV exports of postings.

A *delivery* is a row representing one export file: ``file_id``, ``file_name``, ``delivered_at``
and ``content``. Each delivery is mapped to the posting schema using its own header, so one job can
read files with different column layouts.

A large file is split into several rows, each with the header and a subset of the records, so files
of any size share the same parser. All rows but the first are flagged ``is_continued``.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    cast_field,
)
from jobmetrics.functions.names import normalized_name
from jobmetrics.schema import POSTING_SCHEMA, REQUIRED_COLUMNS
from jobmetrics.settings import whole_file_bytes
from jobmetrics.sources.files import list_empty_files, exists, require_input
from jobmetrics.sources.large_csv import build_record_segments
from jobmetrics.sources.tables import Inputs, has_table, read_table

STATUS_OK = "ok"
ARRIVAL_ORDER = ("delivered_at", "file_id")


def _file_metadata_columns(path: Column, modified_at: Column) -> list[Column]:
    return [
        F.xxhash64(path, modified_at).alias("file_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
        # Filtering on this column lets Spark prune files without opening them.
        modified_at.alias("delivered_at"),
    ]


def _scanned_file_metadata_columns() -> list[Column]:
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return _file_metadata_columns(path, F.col("_metadata.file_modification_time"))


def _with_defaults(deliveries: DataFrame) -> DataFrame:
    """Add defaults for the columns that are optional in a table with one whole file per row."""
    defaults = {
        "is_continued": F.lit(False),
        "records_before": F.lit(0).cast("bigint"),
        "is_oversized": F.octet_length("content")
        > whole_file_bytes(deliveries.sparkSession),
    }
    missing = {
        name: value
        for name, value in defaults.items()
        if name not in deliveries.columns
    }
    return deliveries.withColumns(missing)


def _read_files(spark: SparkSession, path: str, loaded: DataFrame | None) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    is_large = F.col("_metadata.file_size") > whole_file_bytes(spark)
    content = F.make_valid_utf8(F.col("content").cast("string")).alias("content")
    dfs = [files.filter(~is_large).select(*_scanned_file_metadata_columns(), content)]

    large_files = files.filter(is_large).select(
        *_scanned_file_metadata_columns(), "_metadata.file_path"
    )
    if loaded is not None:
        large_files = large_files.join(loaded.select("file_id"), "file_id", "left_anti")
    if paths := [file.file_path for file in large_files.collect()]:
        lines = spark.read.text(path, lineSep="\n").filter(
            F.col("_metadata.file_path").isin(paths)
        )
        offset = F.col("_metadata.file_block_start").alias("offset")
        line = F.make_valid_utf8("value").alias("line")
        dfs.append(
            build_record_segments(
                lines.select(*_scanned_file_metadata_columns(), offset, line)
            )
        )

    # Spark's file scans skip zero-byte files.
    if empty_files := list_empty_files(spark, path):
        empty_files_df = spark.createDataFrame(
            empty_files, "path string, modified bigint"
        )
        metadata_columns = _file_metadata_columns(
            F.col("path"), F.timestamp_millis("modified")
        )
        dfs.append(empty_files_df.select(*metadata_columns, F.lit("").alias("content")))

    aligned_dfs = [
        _with_defaults(df.withColumn("is_oversized", F.lit(False))) for df in dfs
    ]
    return reduce(DataFrame.unionByName, aligned_dfs)


def read_deliveries(
    spark: SparkSession, path: str, loaded: DataFrame | None = None
) -> DataFrame:
    """Read deliveries from a table if the path ends in ``.parquet``, otherwise from CSV files.

    The path may be a file, a folder or a glob pattern. ``file_id`` hashes the path and modification
    time, so a corrected file with the same name is a new delivery. Large files are segmented
    eagerly, or skipped if their ``file_id`` is in ``loaded``.
    """
    require_input(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return _read_files(spark, path, loaded)


def read_exports(
    spark: SparkSession, data: Inputs, loaded: DataFrame | None = None
) -> DataFrame:
    """Read the ``posting_files`` table, falling back to the files in ``<data>/exports``."""
    is_table = isinstance(data, Mapping) or has_table(spark, data, "posting_files")
    if not is_table and exists(spark, f"{data}/exports"):
        return read_deliveries(spark, f"{data}/exports", loaded)
    return read_table(spark, data, "posting_files")


def _with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expression in a generator so it is not re-evaluated in every pushed-down filter."""
    return F.explode(F.array(column))


def with_header(deliveries: DataFrame) -> DataFrame:
    """Add each file's ``header`` fields, their normalized ``names`` and the file's ``status``."""
    names = F.col("names")
    status = (
        F.when(names.isNull(), "empty")
        .when(F.size(F.array_distinct(names)) < F.size(names), "name_collision")
        .when(
            F.size(F.array_except(F.lit([*REQUIRED_COLUMNS]), names)) > 0,
            "missing_column",
        )
        .otherwise(STATUS_OK)
    )
    header = split_fields(first_record(F.col("content")))
    return (
        _with_defaults(deliveries)
        .withColumn("header", _with_pushdown_barrier(header))
        .withColumn("names", F.transform("header", normalized_name))
        .withColumn("status", status)
    )


def get_file_headers(deliveries: DataFrame) -> DataFrame:
    """Apply :func:`with_header` and return one row per file, dropping continuation segments."""
    return with_header(deliveries).filter(~F.col("is_continued"))


def is_usable() -> Column:
    """Return whether a file's header passed validation."""
    return F.col("status") == STATUS_OK


def _split_records(files: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    field_indices = F.transform(
        F.lit(POSTING_SCHEMA.names),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layout = {
        "header_fields": F.coalesce(F.array_size("names"), F.lit(0)),
        "places": field_indices,
    }
    body = F.filter(
        split_records(F.col("content")), lambda _record, position: position > 0
    )
    record_no = (F.col("records_before") + F.col("position") + 1).alias("record_no")
    return (
        files.withColumns(layout)
        .select("*", F.posexplode_outer(body).alias("position", "record"))
        .select(*keep_columns, *layout, record_no, "record")
    )


def data_records(files: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per data record, with ``record_no``, the raw ``record`` and its ``fields``.

    ``files`` is the output of :func:`with_header`; its ``keep_columns`` are passed through. Each
    row also has the header's field count (``header_fields``) and the index of each posting column
    (``places``). A file with no data records is preserved as one row with a null record.

    Records are parsed in the task that reads their file. Only records from oversized files stored
    as a single table value are repartitioned first.
    """
    oversized = files.filter("is_oversized")
    if oversized_bytes := oversized.select(F.sum(F.octet_length("content"))).first()[0]:
        num_partitions = math.ceil(
            oversized_bytes / whole_file_bytes(files.sparkSession)
        )
        repartitioned = _split_records(oversized, keep_columns).repartition(
            num_partitions
        )
        records = _split_records(
            files.filter(~F.col("is_oversized")), keep_columns
        ).union(repartitioned)
    else:
        records = _split_records(files, keep_columns)
    return records.withColumn(
        "fields", _with_pushdown_barrier(split_fields(F.col("record")))
    )


def is_well_formed() -> Column:
    """Return whether a record's field count matches its header's, or null for a null record."""
    return F.array_size("fields") == F.col("header_fields")


def _extract_text_fields(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    exprs = [
        f"get(fields, places[{i}]) AS {name}"
        for i, name in enumerate(POSTING_SCHEMA.names)
    ]
    return records.selectExpr(*keep_columns, *exprs)


def extract_posting_fields(
    records: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract posting columns as strings from well-formed records; missing columns are null."""
    return _extract_text_fields(records.filter(is_well_formed()), keep_columns)


def parse_records(records: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Cast records, even malformed ones, to the posting schema; empty/missing fields are null."""
    casts = {
        field.name: cast_field(F.col(field.name), field.dataType)
        for field in POSTING_SCHEMA
    }
    return _extract_text_fields(records, keep_columns).withColumns(casts)


def parse_well_formed_records(
    records: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`parse_records` to the well-formed records only."""
    return parse_records(records.filter(is_well_formed()), keep_columns)


def parse_deliveries(
    deliveries: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse deliveries with valid headers into raw postings, passing through ``keep_columns``."""
    return parse_well_formed_records(
        data_records(with_header(deliveries).filter(is_usable()), keep_columns),
        keep_columns,
    )
