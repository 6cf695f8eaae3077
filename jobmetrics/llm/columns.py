"""Column expressions shared by the corpus operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.functions.names import quoted


def column(name: str) -> Column:
    """Reference a column by name, escaping any special characters."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def draw(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_col = f"fields_{uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def unpack_rows(packed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct, with ``extra_columns`` replacing matching fields or appended.

    Operators wrap their input in this struct to avoid name collisions with their internal columns.
    """
    row = F.col("row")
    for name in extra_columns:
        row = row.withField(name, F.col(name))
    return packed_df.select(row.alias("row")).select("row.*")


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as a schema string."""
    return df.select(column(name)).schema[0].dataType.simpleString()
