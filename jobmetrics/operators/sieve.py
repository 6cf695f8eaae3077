"""Hash prefiltering to reduce shuffles when deduplicating or anti-joining wide tables.

A broadcast hash bitmap selects candidate rows during the scan, and only those are shuffled.
Candidates are then compared by value, so false positives do not affect the result. The input is
read more than once and must be deterministic.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.functions.names import quoted
from jobmetrics.operators.lookup import (
    fits_broadcast,
    join_null_safe,
    join_materialized,
)
from jobmetrics.operators.skew import estimate_size_bytes, build_hot_key_predicate
from jobmetrics.settings import broadcast_bytes, hot_key_rows, task_rows
from jobmetrics.sources.workspace import materialize

# Maximum number of 64-bit words in the bitmap, which caps its broadcast size.
_BITMAP_WORDS = 2**21
_HASH = "sieve_hash"


class DuplicateAggregate(NamedTuple):
    """An aggregate over duplicate rows, with the equivalent value for a unique row (``alone``)."""

    aggregate: Column
    alone: Column


def _with_row_hash(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    return df.withColumn(_HASH, F.xxhash64(*columns))


def _split_by_hash_filter(
    hashed: DataFrame, filter_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``filter_hashes``."""
    word = F.shiftright(_HASH, 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit = F.expr(f"shiftleft(1L, int({_HASH} & 63))")
    bitmap = filter_hashes.groupBy(word.alias("sieve_word")).agg(
        F.bit_or(bit).alias("sieve_bits")
    )
    joined = hashed.join(
        F.broadcast(materialize(bitmap)), word == F.col("sieve_word"), "left"
    )
    is_set = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(bit) != 0
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )


def aggregate_duplicates(
    df: DataFrame, columns: Sequence[str], **agg_specs: DuplicateAggregate
) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with the named aggregates.

    For large tables, row hashes are counted first. Only potential duplicates are then shuffled,
    with the partition count scaled to their number.
    """
    spark = df.sparkSession
    keys = [quoted(name) for name in columns]
    aggregates = [spec.aggregate.alias(name) for name, spec in agg_specs.items()]
    unique_row_cols = [
        *keys,
        *(spec.alone.alias(name) for name, spec in agg_specs.items()),
    ]

    def deduplicate(subset: DataFrame, *partition_cols: str) -> DataFrame:
        if aggregates:
            return subset.groupBy(*partition_cols, *keys).agg(*aggregates).drop(_HASH)
        return subset.select(*partition_cols, *keys).distinct().drop(_HASH)

    if df.isStreaming or estimate_size_bytes(df) <= broadcast_bytes(spark):
        return deduplicate(df)
    hashed = _with_row_hash(df, keys)
    duplicate_hashes = materialize(
        hashed.groupBy(_HASH).count().filter(F.col("count") > 1)
    )
    hash_count, duplicate_count, max_count = duplicate_hashes.select(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    if not hash_count:
        return df.select(unique_row_cols)

    candidates, unique_rows = _split_by_hash_filter(hashed, duplicate_hashes)
    results = [unique_rows.select(unique_row_cols)]
    if max_count > hot_key_rows(spark):
        # Aggregate hot keys map-side to avoid sending all their duplicates to one task.
        is_hot = build_hot_key_predicate(candidates, [_HASH])
        results.append(deduplicate(hashed.filter(is_hot)))
        candidates = candidates.filter(~is_hot)
    expected_false_positives = (df.count() - duplicate_count) * min(
        hash_count / (64 * _BITMAP_WORDS), 1
    )
    partition_count = math.ceil(
        (duplicate_count + expected_false_positives) / task_rows(spark)
    )
    partitioned = candidates.repartition(
        max(partition_count, spark.sparkContext.defaultParallelism), _HASH
    )
    return reduce(
        lambda acc, x: acc.unionByName(x), [*results, deduplicate(partitioned, _HASH)]
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``df.distinct()``, tuned for wide rows; see :func:`aggregate_duplicates`."""
    return aggregate_duplicates(df, df.columns)


def anti_join_null_safe(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe anti join ``df`` against the materialized ``keys`` table on all its columns."""
    key_cols = keys.columns
    if fits_broadcast(keys):
        return join_null_safe(df, F.broadcast(keys), key_cols, "left_anti")
    # Hashes depend on the data type, so cast the join keys to match the left side.
    cast_keys = [F.col(name).try_cast(df.schema[name].dataType) for name in key_cols]
    candidates, unmatched = _split_by_hash_filter(
        _with_row_hash(df, key_cols), _with_row_hash(keys, cast_keys)
    )
    return (
        join_materialized(candidates, keys, key_cols, "left_anti")
        .unionByName(unmatched)
        .drop(_HASH)
    )
