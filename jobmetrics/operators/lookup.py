"""Skew-aware joins between a large DataFrame and a lookup table with one row per join key.

The lookup table's size is estimated first. A small table is broadcast to avoid a shuffle.
Otherwise both sides are shuffled, and hot keys are salted to spread their rows across tasks.
Joins are null-safe: null keys match each other, as they do in ``GROUP BY``.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from jobmetrics.functions.names import quoted
from jobmetrics.operators.skew import estimate_size_bytes, build_hot_key_predicate
from jobmetrics.settings import broadcast_bytes, shuffle_partitions
from jobmetrics.sources.workspace import cached, materialize

_SALT = "lookup_salt"
_MAX_SALTS = 1024
_EXACT_TYPES = (BinaryType, DateType, IntegralType, StringType)
_FIELD_BYTES = 16
_MIN_TASK_BYTES = 512 * 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Right and full joins are not supported."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES
    if isinstance(field.dataType, AtomicType):
        return F.lit(_FIELD_BYTES)
    if isinstance(field.dataType, ArrayType):
        if isinstance(field.dataType.elementType, NumericType):
            return (
                F.coalesce(F.array_size(value), F.lit(0)).cast("long") + 1
            ) * _FIELD_BYTES
    return F.octet_length(F.to_json(F.array(value))) + _FIELD_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's uncompressed size is within the broadcast threshold."""
    row_bytes = sum(_estimate_field_bytes(field) for field in df.schema)
    total_bytes = df.select(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= broadcast_bytes(df.sparkSession)


def _deterministic_salt(df: DataFrame, num_salts: int) -> Column:
    """Return a per-row salt in ``[0, num_salts)`` that is stable across task retries.

    Floating-point and nested columns are excluded from the hash because they may come from
    order-dependent aggregates. The partition ID distinguishes otherwise identical rows.
    """
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return F.pmod(
        F.hash(F.spark_partition_id(), *map(quoted, hash_cols)), F.lit(num_salts)
    )


def _prepare_salted_join(
    df: DataFrame, keys: Sequence[str], how: str
) -> Callable[[DataFrame], DataFrame]:
    """Detect hot keys in ``df`` and return a function that joins it to a lookup table."""
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return lambda lookup: join_null_safe(df, lookup.hint("merge"), keys, how)

    num_salts = min(shuffle_partitions(df.sparkSession), _MAX_SALTS)
    salted = df.withColumn(
        _SALT, F.when(is_hot, _deterministic_salt(df, num_salts)).otherwise(0)
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))

    def join_salted(lookup: DataFrame) -> DataFrame:
        # Hot keys are identified by their hash, which depends on the data type.
        if any(lookup.schema[key].dataType != df.schema[key].dataType for key in keys):
            raise TypeError(
                f"The keys {list(keys)} must have the same types on both sides"
            )
        replicated = lookup.withColumn(_SALT, F.explode(all_salts))
        return join_null_safe(
            salted, replicated.hint("merge"), [*keys, _SALT], how
        ).drop(_SALT)

    return join_salted


def join_materialized(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table; ``how`` is inner, left, left_semi or left_anti."""
    if fits_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    return _prepare_salted_join(df, keys, how)(lookup)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup``, then join it with :func:`join_materialized`."""
    return join_materialized(df, materialize(lookup), keys, how)


@contextmanager
def regrouping(
    pairs: DataFrame, lookup: DataFrame, key: str, by: str
) -> Iterator[Callable[[DataFrame], GroupedData]]:
    """Yield a per-iteration function that joins a DataFrame to ``pairs`` and groups the result.

    ``pairs`` must be materialized and unique on the join key ``key`` and grouping column ``by``
    together. The function accepts any DataFrame the size of the materialized ``lookup``. If
    ``lookup`` is small enough to broadcast, every group is small too, so ``pairs`` is repartitioned
    by group once and cached to avoid a shuffle in each iteration.
    """
    if fits_broadcast(lookup):
        # Spark does not coalesce cached partitions, however small they are.
        partitions_by_size = 2 + estimate_size_bytes(pairs) // _MIN_TASK_BYTES
        num_partitions = min(partitions_by_size, shuffle_partitions(pairs.sparkSession))
        with cached(pairs.repartition(num_partitions, by)) as partitioned:
            # Spark only uses a cache's partitioning once the cache is populated.
            partitioned.count()
            yield lambda df: join_null_safe(
                partitioned, F.broadcast(df), [key]
            ).groupBy(by)
    else:
        join = _prepare_salted_join(pairs, [key], "inner")
        yield lambda df: join(df).groupBy(by)


def prefilter_by_keys(history: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``history`` with a broadcast semi-join against the materialized ``keys_df``.

    Joining a small batch to the result then scans the large table instead of shuffling it.
    Returns ``history`` unfiltered if ``keys_df`` is too large to broadcast.
    """
    if not fits_broadcast(keys_df):
        return history
    return join_null_safe(history, F.broadcast(keys_df), keys_df.columns, "left_semi")
