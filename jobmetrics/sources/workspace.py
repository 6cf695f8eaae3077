"""Store intermediate data in the cluster's shared folder so that it survives executor loss."""

import sys
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from jobmetrics.settings import defaults_applied
from jobmetrics.sources.files import make_temporary_folder, remove_temporary_folder
from jobmetrics.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_tables: ContextVar[set[DataFrame]] = ContextVar("steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    A local session falls back to a temporary folder. On a cluster that folder would not be shared
    between nodes, so the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobmetrics-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a temporary table in the shared folder and read them back.

    This truncates the lineage and allows downstream column pruning. The table is kept until it is
    released or the application exits.
    """
    spark = rows.sparkSession
    folder = make_temporary_folder(spark, f"{get_shared_folder(spark)}/jobmetrics")
    with defaults_applied(spark, _SHUFFLE_CLEANUP_SETTINGS):
        table = write_table(rows, f"{folder}/rows")
    _materialized_paths[table] = folder
    _intermediate_tables.get(set()).add(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables from :func:`materialize` that are no longer needed; ignore other DataFrames."""
    for table in tables:
        if table in _materialized_paths:
            remove_temporary_folder(table.sparkSession, _materialized_paths.pop(table))


@contextmanager
def temporary_tables() -> Iterator[set[DataFrame]]:
    """On exit, release tables materialized in the block unless removed from the yielded set."""
    tables: set[DataFrame] = set()
    token = _intermediate_tables.set(tables)
    try:
        yield tables
    finally:
        _intermediate_tables.reset(token)
        release(*tables)


def stored_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and release its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_tables() as tables:
            result = compute(*args, **kwargs)
            if result not in tables:
                result = materialize(result)
            tables.remove(result)
        _intermediate_tables.get(set()).add(result)
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of a block and unpersist them on exit, even after an error."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def ship_module_to_executors(module_name: str) -> None:
    """Register a module or package for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
