"""Crash-safe storage for Parquet tables, with atomic multi-table batch commits.

A batch writes its data to new directories (parts), then commits a small manifest listing the parts
of every table. Readers use the latest manifest, so they never see a partial batch. A store supports
only one writer at a time.
"""

import json
import logging
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobmetrics.sources.files import (
    ManagedPaths,
    list_names,
    read_text,
    get_folder_size_bytes,
)
from jobmetrics.sources.tables import write_table
from jobmetrics.sources.workspace import temporary_tables

_log = logging.getLogger(__name__)

# A table should be compacted or rewritten when it reaches this many parts.
MAX_PARTS = 16

# Replaced parts are retained for this many more batches so that in-flight reads can finish.
GRACE_BATCHES = 100


class Batch:
    """The staged writes of one batch. Each method returns the rows it has just written."""

    def __init__(
        self, root: str, parts: dict[str, list[str]], own: ManagedPaths
    ) -> None:
        self._root = root
        self._own = own
        self.parts = parts
        self.replaced: list[str] = []

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table as a new part."""
        part_path = self._own.new_folder(f"{self._root}/{table}")
        written_df = write_table(df, part_path)
        self.parts.setdefault(table, []).append(
            part_path.removeprefix(f"{self._root}/")
        )
        return written_df

    def extend(self, table: str, df: DataFrame) -> DataFrame:
        """Add rows to an append-only table, compacting it if it exceeds ``MAX_PARTS`` parts.

        Compaction merges parts from newest to oldest, stopping at one that is larger than all newer
        parts combined. The bulk of a long history is thus rewritten only when the table doubles.
        """
        spark = df.sparkSession
        written_df = self.append(table, df)
        paths = [f"{self._root}/{part}" for part in self.parts[table]]
        if len(paths) > MAX_PARTS:
            sizes = [get_folder_size_bytes(spark, path) for path in paths]
            cutoff = MAX_PARTS - 1
            while cutoff and sizes[cutoff - 1] <= sum(sizes[cutoff:]):
                cutoff -= 1
            del self.parts[table][cutoff:]
            self.replaced += paths[cutoff:]
            self.append(table, spark.read.schema(df.schema).parquet(*paths[cutoff:]))
        return written_df

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from the table's current contents."""
        self.replaced += [f"{self._root}/{part}" for part in self.parts.pop(table, [])]
        return self.append(table, df)


class BatchStore:
    """A set of tables and their commit log under one root directory.

    A long-running writer deletes its own superseded files once the retention period has passed.
    Files written by earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._record = f"{root}/_batches"
        self._own = ManagedPaths(spark)
        self._expiring: deque[list[str]] = deque()

    def last_label(self) -> str | None:
        """Return the label of the latest committed batch, or None for a new store."""
        return self._state(self._last_number())["label"]

    def part_count(self, table: str) -> int:
        """Return the number of parts in a table, or 0 if it was never written."""
        return len(self._paths(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table's latest snapshot. If a schema is given, a missing table reads as empty."""
        if paths := self._paths(table):
            reader = self._spark.read.schema(schema) if schema else self._spark.read
            return reader.parquet(*paths)
        if schema:
            return self._spark.createDataFrame([], schema).limit(0)
        raise FileNotFoundError(
            f"No batch has written the table {table} in {self._root}"
        )

    @contextmanager
    def batch(self, label: str) -> Iterator[Batch]:
        """Stage writes and commit them atomically if the block exits without an error.

        Intermediate tables materialized inside the block are released on exit.
        """
        last_number = self._last_number()
        batch = Batch(self._root, self._state(last_number)["parts"], self._own)
        with temporary_tables():
            yield batch
        if self._last_number() != last_number:
            raise RuntimeError(
                f"Another job has written to {self._root} during batch {label}"
            )
        manifest = {"label": label, "parts": batch.parts}
        self._own.publish_text(self._entry(last_number + 1), json.dumps(manifest))
        _log.info("Published batch %d of %s", last_number + 1, self._root)

        self._expiring.append([self._entry(last_number), *batch.replaced])
        if len(self._expiring) > GRACE_BATCHES:
            for path in self._expiring.popleft():
                self._own.discard(path)

    def _entry(self, number: int) -> str:
        return f"{self._record}/{number:010d}.json"

    def _last_number(self) -> int:
        entries = [
            name
            for name in list_names(self._spark, self._record)
            if name.endswith(".json")
        ]
        return int(entries[-1].removesuffix(".json")) if entries else 0

    def _state(self, number: int) -> dict:
        if not number:
            return {"label": None, "parts": {}}
        return json.loads(read_text(self._spark, self._entry(number)))

    def _paths(self, table: str) -> list[str]:
        parts = self._state(self._last_number())["parts"].get(table, [])
        return [f"{self._root}/{part}" for part in parts]
