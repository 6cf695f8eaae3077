"""Read a job's input tables and write Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobmetrics.sources.files import exists, is_file, require_input

# Job inputs: either a data folder with a ``<name>.parquet`` file or folder for each table, or a
# mapping of table names to DataFrames from any source.
Inputs = str | Mapping[str, DataFrame]


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data: Inputs, name: str) -> bool:
    """Return whether the inputs contain the named table."""
    return (
        name in data
        if isinstance(data, Mapping)
        else exists(spark, _table_path(data, name))
    )


def read_table(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    """Read an input table; raise ``FileNotFoundError`` if it is missing from the data folder."""
    if isinstance(data, Mapping):
        return data[name]
    return spark.read.parquet(require_input(spark, _table_path(data, name)))


def stream_table(
    spark: SparkSession,
    data: Inputs,
    name: str,
    schema: StructType,
    files_per_batch: int,
) -> DataFrame:
    """Stream an input table's existing and new files, or return the stream supplied in ``data``."""
    if isinstance(data, Mapping):
        return data[name]
    path = require_input(spark, _table_path(data, name))
    if is_file(spark, path):
        # The file source rejects a single file path but accepts a glob matching only that file.
        path = _table_path(data, "{" + name + "}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to a folder that does not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
