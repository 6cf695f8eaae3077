"""Skew-resistant running sums and lag/lead over ordered groups.

A window sorts each group in a single task, so only non-skewed groups use one directly. Hot-key
groups are range-partitioned into blocks. The window runs within each block, then again over one
summary row per block to compute the carry between blocks.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobmetrics.operators.lookup import join_lookup
from jobmetrics.operators.skew import build_hot_key_predicate
from jobmetrics.settings import shuffle_partitions
from jobmetrics.sources.workspace import materialize

_BLOCK = "scan_block"

# Blocks are hash-partitioned across tasks, so balancing the load takes several blocks per task.
_BLOCKS_PER_TASK = 4


class Scan(NamedTuple):
    """A window function together with the rules for computing it block by block."""

    value: Column
    over_window: Callable[[Column, WindowSpec], Column]
    summarize_block: Callable[[Column, Column], Column]
    combine_with_carry: Callable[[Column, Column], Column]


def _block_sum(value: Column, _position: Column) -> Column:
    return F.sum(value)


def sum_before(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the group's preceding rows (0 for the first row)."""

    def over_window(value: Column, window: WindowSpec) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_frame), F.lit(0))

    return Scan(value, over_window, _block_sum, operator.add)


def group_sum(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the whole group."""

    def over_window(value: Column, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(value).over(full_frame)

    return Scan(
        value, over_window, _block_sum, lambda _block_total, group_total: group_total
    )


def previous_row(*columns: str) -> Scan:
    """Build a lag scan over a struct of ``columns`` (null for the group's first row)."""
    return Scan(
        F.struct(*columns),
        lambda row, window: F.lag(row).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Build a lead scan over a struct of ``columns`` (null for the group's last row)."""
    return Scan(
        F.struct(*columns),
        lambda row, window: F.lead(row).over(window),
        F.min_by,
        F.coalesce,
    )


def scan_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per named scan. ``order`` is ascending and must be unique within a group."""
    df = materialize(df)
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return _scan_in_window(df, keys, order, scans)
    non_skewed = _scan_in_window(df.filter(~is_hot), keys, order, scans)
    return non_skewed.unionByName(
        _scan_in_blocks(df.filter(is_hot), keys, order, scans)
    )


def _scan_in_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: scan.over_window(scan.value, window) for name, scan in scans.items()}
    )


def _scan_in_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    block_count = _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize the blocks to keep both passes consistent.
    partitioned = df.repartitionByRange(block_count, *keys, *order)
    blocks = materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))
    block_keys = [*keys, _BLOCK]

    carry_cols = {name: f"{name}_carry" for name in scans}
    position = F.struct(*order)
    summaries = blocks.groupBy(block_keys).agg(
        *[
            scan.summarize_block(scan.value, position).alias(carry_cols[name])
            for name, scan in scans.items()
        ]
    )
    carry_scans = {
        carry_cols[name]: scan._replace(value=F.col(carry_cols[name]))
        for name, scan in scans.items()
    }
    carries = _scan_in_window(summaries, keys, [_BLOCK], carry_scans)

    scanned = _scan_in_window(
        join_lookup(blocks, carries, block_keys), block_keys, order, scans
    )
    combined = {
        name: scan.combine_with_carry(F.col(name), F.col(carry_cols[name]))
        for name, scan in scans.items()
    }
    return scanned.withColumns(combined).drop(_BLOCK, *carry_cols.values())
