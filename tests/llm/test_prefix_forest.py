"""Tests for prefix forest nearest-neighbor search against a brute-force reference."""

import math

import numpy as np
import pytest

from jobmetrics.llm.prefix_forest import nearest_neighbors
from jobmetrics.llm.queries import similar_embeddings
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import sample_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbors(vectors: np.ndarray, k: int) -> list[tuple]:
    expected = []
    for query in range(0, len(vectors), 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        top_k = [
            int(row) for row in np.argsort(-scores, kind="stable") if row != query
        ][:k]
        expected += [
            (query, rank, row, float(scores[row])) for rank, row in enumerate(top_k, 1)
        ]
    return expected


def compute_recall(result, vectors: np.ndarray, k: int) -> float:
    actual = rows_of(result)
    for query, _, row, score in actual:
        assert score == pytest.approx(vectors[query] @ vectors[row], rel=1e-12)
    expected = {(query, row) for query, _, row, _ in exact_neighbors(vectors, k)}
    assert len(actual) == len(expected)
    return len(expected & {(query, row) for query, _, row, _ in actual}) / len(expected)


def search(spark, vectors: np.ndarray, k: int, **options):
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return nearest_neighbors(df.filter("vec_id % 20 = 0"), df, k, **options)


def test_recall_on_sample_embeddings(spark, larger_sample_data):
    rows = sorted(
        sample_rows(larger_sample_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(similar_embeddings(spark, larger_sample_data), vectors, 20)
        >= 0.95
    )


def test_recall_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 24)) * rng.lognormal(0, 0.7, (4000, 1))
    result = search(spark, vectors, 10, shard_rows=1500, block_rows=120)
    assert compute_recall(result, vectors, 10) >= 0.95


def test_full_recall_is_exact_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8))
    vectors[rng.random(600) < 1 / 3] = vectors[0]
    result = search(spark, vectors, 5, recall=1.0, trees=4, shard_rows=200)
    assert_same_rows(result, exact_neighbors(vectors, 5))


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(20 * index, vector) for index, vector in enumerate(invalid_vectors, 1)]
    rows += [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [-1.0, 5.0]), (None, [9.0, 9.0])] * 2
    rows += [(3, [1.0, 1.0, 1.0]), (200, [4.0])]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS rank", "'y' AS id"
    )
    result = similar_embeddings(spark, {"embeddings": df})
    assert_same_rows(result, [(0, 1, 1, 2.0), (0, 2, 2, -1.0)])
    assert rows_of(similar_embeddings(spark, {"embeddings": df.limit(0)})) == []
