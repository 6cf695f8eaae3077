"""Exact nearest-neighbor search over sparse vectors at scale.

Vectors are given as rows of ``name``, ``feature`` and a positive ``weight``. They are
hash-partitioned into blocks by name, and each block pair is compared once on its shared features.
This spreads the work for very common features across all tasks and never multiplies vectors with
no features in common. Each block pair emits only the top candidates for each vector.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmetrics.operators.lookup import join_lookup, join_materialized
from jobmetrics.sources.workspace import (
    materialize,
    stored_result,
    ship_module_to_executors,
)

ship_module_to_executors(__name__)


def _build_inverted_index(
    entries: pa.Table,
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the sorted names and, for each feature in order, its vector indices and weights."""
    entries = entries.sort_by("feature")
    names = entries["name"].unique().sort()
    indices = pc.index_in(entries["name"], names).to_numpy()
    splits = 1 + np.flatnonzero(
        np.diff(pc.rank(entries["feature"], tiebreaker="dense").to_numpy())
    )
    return names, list(
        zip(np.split(indices, splits), np.split(entries["weight"].to_numpy(), splits))
    )


def _find_nearest_neighbors(
    entries: pa.Table, limit: int, min_shared: int, min_similarity: float
) -> pa.Table:
    """For each vector in a block pair, find its ``limit`` nearest neighbors in the other block."""
    (names, other_names), (left_index, right_index) = (
        _build_inverted_index(entries.filter(pc.equal(entries["block"], entries[side])))
        for side in ("low", "high")
    )
    cosines = np.zeros((len(names), len(other_names)))
    shared = np.zeros(cosines.shape, np.int64)
    for (rows, row_weights), (columns, column_weights) in zip(
        left_index, right_index, strict=True
    ):
        cosines[rows[:, None], columns] += row_weights[:, None] * column_weights
        shared[rows[:, None], columns] += 1
    # Round so that floating-point summation order does not break ties nondeterministically.
    cosines = cosines.round(9)
    cosines[(shared < max(min_shared, 1)) | (cosines < min_similarity)] = -np.inf

    def get_top_k(
        names: pa.Array, other_names: pa.Array, cosines: np.ndarray, shared: np.ndarray
    ):
        nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :limit]
        rows, ranks = np.nonzero(
            np.isfinite(np.take_along_axis(cosines, nearest, axis=1))
        )
        columns = nearest[rows, ranks]
        pairs = {"name": names.take(rows), "other": other_names.take(columns)}
        scores = {"similarity": cosines[rows, columns], "shared": shared[rows, columns]}
        return pa.table(pairs | scores)

    if entries["low"][0] == entries["high"][0]:
        np.fill_diagonal(cosines, -np.inf)
        return get_top_k(names, other_names, cosines, shared)
    neighbors = [
        get_top_k(names, other_names, cosines, shared),
        get_top_k(other_names, names, cosines.T, shared.T),
    ]
    return pa.concat_tables(neighbors)


@stored_result
def similar_vectors(
    weights: DataFrame,
    limit: int = 5,
    min_shared: int = 1,
    min_similarity: float = 0.0,
    block_size: int = 1024,
) -> DataFrame:
    """Return pairs (``name`` < ``other``) where either is among the other's ``limit`` nearest.

    ``weights`` is a materialized table with one row per name and feature. ``similarity`` is the
    cosine similarity and ``shared`` is the number of common features. Only pairs that meet both
    thresholds are ranked, and ties go to the smaller name. ``block_size`` is the mean number of
    vectors per block; it controls partitioning and does not affect the result.
    """
    l2_norm = F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    norms = materialize(weights.groupBy("name").agg(l2_norm))
    block_count = max(math.ceil(norms.count() / block_size), 1)
    block = F.pmod(F.xxhash64("name"), F.lit(block_count)).alias("block")
    normalized_weight = (F.col("weight") / F.col("length")).alias("weight")
    with_norms = join_materialized(weights, norms, ["name"])
    normalized = materialize(
        with_norms.select("name", "feature", normalized_weight, block)
    )

    feature_blocks = normalized.groupBy("feature").agg(
        F.collect_set("block").alias("blocks")
    )
    replicated = join_lookup(normalized, feature_blocks, ["feature"]).withColumn(
        "met", F.explode("blocks")
    )
    low = F.least("block", "met").alias("low")
    high = F.greatest("block", "met").alias("high")
    block_pairs = replicated.select(*normalized.columns, low, high).groupBy(
        "low", "high"
    )
    name_type = weights.schema["name"].dataType.simpleString()
    candidates = block_pairs.applyInArrow(
        lambda entries: _find_nearest_neighbors(
            entries, limit, min_shared, min_similarity
        ),
        f"name {name_type}, other {name_type}, similarity double, shared long",
    )

    rank_window = Window.partitionBy("name").orderBy(F.desc("similarity"), "other")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    sorted_pair = {
        "name": F.least("name", "other"),
        "other": F.greatest("name", "other"),
    }
    return (
        ranked.filter(F.col("rank") <= limit)
        .drop("rank")
        .withColumns(sorted_pair)
        .distinct()
    )
