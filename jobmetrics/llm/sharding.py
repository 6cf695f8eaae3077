"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. Rows are assigned in key hash order, each
to the first node clockwise whose shard has spare capacity.

That algorithm is sequential, but all rows between two adjacent nodes share a probe sequence. The
ring is therefore split into cells, Spark counts the rows per cell, and the algorithm runs on those
counts. Assigning a row then only requires its rank in its cell. No Python runs on the executors.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from jobmetrics.llm.columns import column, unpack_rows
from jobmetrics.settings import hot_key_rows, shuffle_partitions
from jobmetrics.sources.files import exists
from jobmetrics.sources.workspace import materialize

# These two limits cap the number of cells, and therefore the data collected and broadcast.
MAX_RING_POINTS = 2**18
_MAX_SECTORS = 2**16


class VirtualNode(NamedTuple):
    """A position on the hash ring and the shard that owns it."""

    position: int
    shard: int


class _SlotRange(NamedTuple):
    """A range of ranks within one (cell, salt) group, mapped to consecutive slots of one shard."""

    run_cell: int
    run_lane: int
    first_rank: int
    last_rank: int
    shard: int
    first_slot: int


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. Adding a shard does not move existing nodes."""
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_POINTS
    ):
        raise ValueError(
            f"shards times virtual_nodes must be from 1 to {MAX_RING_POINTS}"
        )
    shard = F.floor(F.col("id") / virtual_nodes)
    node = F.col("id") % virtual_nodes
    nodes_df = spark.range(num_shards * virtual_nodes).select(
        F.xxhash64(shard, node), shard
    )
    return sorted(VirtualNode(*row) for row in nodes_df.collect())


def compute_shard_capacities(
    row_count: int, num_shards: int, slack: float
) -> list[int]:
    """Split a total capacity of ``(1 + slack) * row_count`` rows as evenly as possible."""
    base_capacity, remainder = divmod(
        row_count + math.ceil(slack * row_count), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_cell_index(position: Column, cell_ends: list[int]) -> Column:
    """Count the cells that end before ``position``, using binary search."""
    ends = _typed_literal(cell_ends, "array<bigint>")
    strides = [2**power for power in reversed(range(len(cell_ends).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        ends_before = F.get(ends, index + stride - 1) < position
        return F.when(ends_before, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _count_rows_per_salt(df: DataFrame) -> list[tuple[int, int, int]]:
    return sorted(map(tuple, df.groupBy("cell", "lane").count().collect()))


def _salt_skewed_cells(
    df: DataFrame, num_cells: int, num_sectors: int
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Add a salt column, ``lane``, to split cells with hot keys; count rows per (cell, salt)."""
    df = df.withColumn("lane", F.lit(0))
    sizes = _count_rows_per_salt(df)
    mean_sector_rows = sum(size for *_, size in sizes) / num_sectors
    skew_threshold = max(hot_key_rows(df.sparkSession), 2 * mean_sector_rows)
    salts_per_cell = [1] * num_cells
    for cell, _, size in sizes:
        salts_per_cell[cell] = math.ceil(size / skew_threshold)
    if max(salts_per_cell) == 1:
        return df, sizes
    salt = F.pmod(
        F.hash(F.monotonically_increasing_id()),
        F.get(_typed_literal(salts_per_cell, "array<int>"), "cell"),
    )
    # Materialize so that counting and ranking see the same salts even if tasks are retried.
    df = materialize(df.withColumn("lane", salt))
    return df, _count_rows_per_salt(df)


def _plan_slot_ranges(
    sizes: list[tuple[int, int, int]],
    cell_ends: list[int],
    ring: list[VirtualNode],
    capacities: list[int],
) -> Iterator[_SlotRange]:
    positions = [node.position for node in ring]
    loads = [0] * len(capacities)
    for cell, salt, size in sizes:
        node_index = bisect_left(positions, cell_ends[cell])
        num_assigned = 0
        while num_assigned < size:
            shard = ring[node_index % len(ring)].shard
            range_size = min(size - num_assigned, capacities[shard] - loads[shard])
            if range_size:
                yield _SlotRange(
                    cell,
                    salt,
                    num_assigned + 1,
                    num_assigned + range_size,
                    shard,
                    loads[shard],
                )
            loads[shard] += range_size
            num_assigned += range_size
            node_index += 1


def _content_hash(df: DataFrame) -> Column:
    hashable_types = (BinaryType, NumericType, StringType)
    names = [
        field.name for field in df.schema if isinstance(field.dataType, hashable_types)
    ]
    return F.xxhash64(F.lit(0), *map(column, names))


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot``, the row's contiguous index within its shard.

    No shard exceeds ``1 + slack`` times the mean row count, rounded up. With no slack, row counts
    differ by at most one; more slack means fewer rows move when rows or shards are added.
    ``df`` is evaluated twice and must be deterministic.

    Every row is assigned, including duplicates and rows with null keys. Rows with equal keys are
    ordered by content hash and overflow into further shards if they do not fit in one. Existing
    ``shard`` or ``slot`` columns are replaced, and empty input returns an empty result.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    spark = df.sparkSession
    ring = build_hash_ring(spark, num_shards, virtual_nodes)
    num_sectors = min(8 * shuffle_partitions(spark), _MAX_SECTORS)
    sector_ends = {
        2**64 * (sector + 1) // num_sectors - 2**63 - 1 for sector in range(num_sectors)
    }
    cell_ends = sorted(sector_ends.union(node.position for node in ring))

    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(column(key)).alias("position"),
        _content_hash(df).alias("content"),
    ).withColumn("cell", _find_cell_index(F.col("position"), cell_ends))
    hashed_df, sizes = _salt_skewed_cells(hashed_df, len(cell_ends), num_sectors)

    capacities = compute_shard_capacities(
        sum(size for *_, size in sizes), num_shards, slack
    )
    plan = [
        slot_range._asdict()
        for slot_range in _plan_slot_ranges(sizes, cell_ends, ring, capacities)
    ]
    range_fields = ", ".join(f"{field}: bigint" for field in _SlotRange._fields)
    ranges_df = spark.range(1).select(
        F.inline(_typed_literal(plan, f"array<struct<{range_fields}>>"))
    )

    rank = F.row_number().over(
        Window.partitionBy("cell", "lane").orderBy("position", "content")
    )
    join_condition = [
        F.col("cell") == F.col("run_cell"),
        F.col("lane") == F.col("run_lane"),
        F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    ]
    assigned_df = hashed_df.withColumn("rank", rank).join(
        F.broadcast(ranges_df), join_condition, "left"
    )
    slot = F.col("first_slot") + F.col("rank") - F.col("first_rank")
    assigned_df = assigned_df.withColumns(
        {"shard": F.col("shard").cast("int"), "slot": slot}
    )
    return unpack_rows(assigned_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files to a new path, partitioned by shard and sorted by slot.

    Empty input is written as a single zero-row file so that its schema can be read back.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    if not exists(sharded_df.sparkSession, f"{path}/shard=*"):
        sharded_df.limit(0).write.mode("append").parquet(path)
