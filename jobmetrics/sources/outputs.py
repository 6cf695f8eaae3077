"""Versioned storage for job outputs.

Each run writes a table or model to a new numbered folder under its path, then marks that folder as
published. Readers use the latest published version. A rerun therefore replaces an output
atomically, a failed run leaves it unchanged, and no file is deleted while it is being read.

Outputs published together share one commit marker in the sibling ``_runs`` folder.
"""

import logging
import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobmetrics.sources import files
from jobmetrics.sources.tables import write_table
from jobmetrics.sources.workspace import get_shared_folder

_log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v(\d+)-\w+")
_PUBLISHED = "_PUBLISHED"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path in the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/jobmetrics/output-{uuid4().hex}"


def _list_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Return the number and path of every version, published or not, newest first."""
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, files.list_names(spark, path))
    )
    return sorted(
        ((int(match[1]), f"{path}/{match[0]}") for match in matches), reverse=True
    )


def _next_version_path(spark: SparkSession, path: str, run_id: str) -> str:
    latest_version = max(
        (number for number, _ in _list_versions(spark, path)), default=0
    )
    return f"{path}/v{latest_version + 1:06d}-{run_id}"


def _generate_run_id() -> str:
    return uuid4().hex[:12]


def _parse_run_id(version_path: str) -> str:
    return version_path.rpartition("-")[2]


def _run_marker_path(folder: str, run_id: str) -> str:
    return posixpath.join(folder, "_runs", run_id)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version path to write to, and publish it if the block succeeds."""
    version_path = _next_version_path(spark, path, _generate_run_id())
    yield version_path
    files.publish_text(spark, f"{version_path}/{_PUBLISHED}", "")
    _log.info("Published %s", version_path)


@contextmanager
def new_versions(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> Iterator[dict[str, str]]:
    """Like :func:`new_version`, but publish several named outputs in one atomic commit."""
    run_id = _generate_run_id()
    yield {
        name: _next_version_path(spark, f"{folder}/{name}", run_id) for name in names
    }
    files.publish_text(spark, _run_marker_path(folder, run_id), "\n".join(names))
    _log.info("Published %s in %s", ", ".join(names), folder)


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest published version's path; raise ``FileNotFoundError`` if there is none."""
    folder = posixpath.dirname(path.rstrip("/"))
    for _, version_path in _list_versions(spark, path):
        markers = f"{version_path}/{_PUBLISHED}", _run_marker_path(
            folder, _parse_run_id(version_path)
        )
        if any(files.exists(spark, marker) for marker in markers):
            return version_path
    raise FileNotFoundError(f"No run has published {path}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as the new version of the table at ``path`` and read it back."""
    with new_version(df.sparkSession, path) as folder:
        return write_table(df, folder)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the table published at ``path`` by the last successful run."""
    return spark.read.parquet(get_current_version_path(spark, path))


def read_outputs(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables published together by one run, even if another run commits concurrently."""
    run_id = _parse_run_id(get_current_version_path(spark, f"{folder}/{names[0]}"))
    return {
        name: spark.read.parquet(version_path)
        for name in names
        for _, version_path in _list_versions(spark, f"{folder}/{name}")
        if _parse_run_id(version_path) == run_id
    }
