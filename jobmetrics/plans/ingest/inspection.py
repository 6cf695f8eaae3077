"""Inspect delivered files before loading: headers, malformed records and column types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.csv_text import check_castable_types
from jobmetrics.sources.exports import (
    data_records,
    get_file_headers,
    is_usable,
    is_well_formed,
    read_exports,
    with_header,
)
from jobmetrics.sources.tables import Inputs


def inspect_headers(deliveries: DataFrame) -> DataFrame:
    """Return one row per header field with its normalized column name and a name collision flag."""
    fields = get_file_headers(deliveries).select(
        "file_id", "names", F.posexplode("header").alias("position", "raw_name")
    )
    column_name = F.get("names", "position")
    matching_names = F.filter("names", lambda name: name == column_name)
    return fields.select(
        "file_id",
        (F.col("position") + 1).alias("field_no"),
        "raw_name",
        column_name.alias("column_name"),
        (F.size(matching_names) > 1).alias("collides"),
    )


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per file with its status and its field, record and malformed record counts."""
    file_columns = ["file_id", "file_name", "status"]
    return (
        data_records(with_header(deliveries), file_columns)
        .groupBy(*file_columns, "header_fields")
        .agg(
            F.count("record").alias("data_records"),
            F.count_if(~is_well_formed()).alias("malformed_records"),
        )
    )


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per column of each usable file."""
    records = data_records(
        with_header(deliveries).filter(is_usable()), ["file_id", "names"]
    )
    cells = records.select("*", F.posexplode("names").alias("position", "column_name"))
    field = F.get("fields", "position")
    values = cells.withColumn("value", F.when(is_well_formed() & (field != ""), field))
    # bool_and ignores nulls, so empty values do not rule out any type.
    value = F.col("value")
    candidates = [
        F.when(F.bool_and(F.when(value.isNotNull(), is_castable)), type_name)
        for type_name, is_castable in check_castable_types(value).items()
    ]
    return values.groupBy("file_id", "column_name").agg(
        F.coalesce(*candidates, F.lit("string")).alias("inferred_type"),
        F.count(value).alias("filled_values"),
    )


def normalize_headers(spark: SparkSession, data: Inputs) -> DataFrame:
    """Map the header fields of every export to column names, and flag names that collide."""
    return inspect_headers(read_exports(spark, data))


def check_export_files(spark: SparkSession, data: Inputs) -> DataFrame:
    """Check whether each export can be loaded, and count its malformed records.

    The status is ``empty``, ``name_collision``, ``missing_column`` or ``ok``. A record is malformed
    if it has more or fewer fields than the header.
    """
    return validate_files(read_exports(spark, data))


def infer_export_types(spark: SparkSession, data: Inputs) -> DataFrame:
    """Infer each usable export's column types to show where invalid values force a string type.

    All values in well-formed records are scanned. A column is ``bigint``, ``double`` or
    ``timestamp`` if every non-empty value parses as that type, and ``string`` otherwise.
    """
    return infer_column_types(read_exports(spark, data))
