"""Test generic operators against brute-force results on data with null keys and a hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmetrics.operators.backlog import pending_batches
from jobmetrics.operators.graphs import connected_components, page_rank
from jobmetrics.operators.intervals import daily_totals
from jobmetrics.operators.itemsets import FrequentSets
from jobmetrics.operators.layout import build_range_filter
from jobmetrics.operators.lookup import join_materialized, regrouping
from jobmetrics.operators.neighbors import similar_vectors
from jobmetrics.operators.ordered import (
    group_sum,
    next_row,
    previous_row,
    scan_groups,
    sum_before,
)
from jobmetrics.operators.quantiles import exact_quantiles
from jobmetrics.operators.regression import fit_two_predictor_ols
from jobmetrics.settings import BROADCAST_BYTES
from tests.builders import make_dataframe, update
from tests.comparison import assert_same_rows, rows_of
from tests.sessions import physical_plan, settings

SKEWED_SCHEMA = "key string, place bigint, value bigint"
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(params=["small", "huge"])
def either_route(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def make_skewed_rows(num_rows: int = 300) -> list[tuple]:
    rng = random.Random(2)
    keys = (
        rng.choice(["hot", None, f"key {rng.randrange(40)}"]) for _ in range(num_rows)
    )
    return [
        (key, position, rng.randrange(-50, 50)) for position, key in enumerate(keys)
    ]


def test_scan_groups_computes_sums_lag_and_lead(spark, either_route):
    rows = make_skewed_rows()
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = []
    for group in groups.values():
        values = [value for _, _, value in group]
        lags, leads = [None, *values], [*values[1:], None]
        for i, row in enumerate(group):
            expected.append((*row, sum(values[:i]), sum(values), lags[i], leads[i]))

    value = F.col("value")
    result_df = scan_groups(
        spark.createDataFrame(rows, SKEWED_SCHEMA),
        ["key"],
        ["place"],
        so_far=sum_before(value),
        total=group_sum(value),
        before=previous_row("value"),
        after=next_row("value"),
    )
    lag_lead_cols = {name: F.col(f"{name}.value") for name in ("before", "after")}
    assert_same_rows(result_df.withColumns(lag_lead_cols), expected)


def test_exact_quantiles(spark, either_route):
    rows = make_skewed_rows()
    groups = defaultdict(list)
    for key, _, value in rows:
        groups[key].append(value)
    quantiles = {"low": Fraction(1, 10), "third": Fraction(1, 3), "top": Fraction(1)}
    expected = []
    for key, values in groups.items():
        ranks = [math.ceil(quantile * len(values)) for quantile in quantiles.values()]
        expected.append(
            (key, len(values), *(sorted(values)[rank - 1] for rank in ranks))
        )
    df = spark.createDataFrame(rows, SKEWED_SCHEMA)
    assert_same_rows(exact_quantiles(df, ["key"], "value", quantiles), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_types(spark, either_route, how):
    rows = make_skewed_rows()
    labels = {None: "none", "key 1": "one", "absent": "unused"}
    expected = {
        "inner": [(*row, labels[row[0]]) for row in rows if row[0] in labels],
        "left": [(*row, labels.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in labels],
        "left_anti": [row for row in rows if row[0] not in labels],
    }
    lookup_df = spark.createDataFrame(list(labels.items()), "key string, label string")
    joined_df = join_materialized(
        spark.createDataFrame(rows, SKEWED_SCHEMA), lookup_df, ["key"], how
    )
    assert_same_rows(joined_df, expected[how])


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    for limit, is_broadcast in ((200_000, True), (100_000, False)):
        with settings(spark, {BROADCAST_BYTES: limit}):
            assert (
                "Broadcast" in physical_plan(join_materialized(df, lookup_df, ["id"]))
            ) == is_broadcast


@pytest.mark.parametrize("payload", ["id", "'exact copies'"])
def test_join_spreads_hot_key_across_partitions(spark, as_if_huge, payload):
    df = spark.range(0, 8000, 1, 40).selectExpr("1L AS id", f"{payload} AS payload")
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        joined_df = join_materialized(df, spark.range(10), ["id"])
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in partition_counts_df.collect()) < 8000 / 5


def test_hot_key_partitioning_ignores_floating_point_error(spark, as_if_huge):
    def get_row_partitions(total: float) -> list[tuple]:
        df = spark.range(200).selectExpr(
            "1L AS id", "id AS place", f"{total}D AS total"
        )
        joined_df = join_materialized(df, spark.range(10), ["id"])
        return sorted(rows_of(joined_df.select("place", F.spark_partition_id())))

    with settings(spark, MANY_PARTITIONS_SETTINGS):
        assert get_row_partitions(0.1 + 0.2 + 0.3) == get_row_partitions(
            0.3 + 0.2 + 0.1
        )


def test_skewed_join_rejects_mismatched_key_types(spark, as_if_huge):
    with pytest.raises(TypeError, match="same types"):
        join_materialized(
            spark.range(50).selectExpr("1 AS id"), spark.range(10), ["id"]
        )


def test_iteration_with_small_lookup_does_not_shuffle(spark):
    pairs_df = spark.range(100).selectExpr("id % 10 AS key", "id div 10 AS target")
    lookup_df = spark.range(10).selectExpr("id AS key", "id AS value")
    with regrouping(pairs_df, lookup_df, "key", by="target") as group_by_target:
        totals_df = group_by_target(lookup_df).sum("value")
        plan_above_cache = physical_plan(totals_df).partition("InMemoryTableScan")[0]
        assert "Exchange" not in plan_above_cache
        assert_same_rows(totals_df, [(target, 45) for target in range(10)])


def test_page_rank_matches_power_iteration(spark, either_route):
    weights = np.triu(np.random.default_rng(9).integers(0, 4, (12, 12)), 1)
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    adjacency = weights + weights.T
    scores = np.full(12, 1 / 12)
    for _ in range(6):
        scores = 0.1 / 12 + 0.9 * adjacency @ (scores / adjacency.sum(axis=0))
    ranks_df = page_rank(
        spark.createDataFrame(edges, "node int, other int, weight int"), 6, 0.9
    )
    assert_same_rows(ranks_df.select("node", "score"), enumerate(scores.tolist()))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(4).sample(range(300), 300)
    groups = [chain, [*range(1000, 1100)], [2000, 2001]]
    edges = [
        *zip(chain, chain[1:]),
        *((1050, node) for node in groups[1]),
        *[(2000, 2001)] * 2,
    ]
    nodes_by_component = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "node int, other int")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(group) for group in groups
    ]


def test_frequent_itemsets_do_not_truncate_large_baskets(spark):
    rng = random.Random(5)
    sizes = [0, 1, 2, 3, 5, 8, 31, 32, 33, 34, 65, 70] * 2
    baskets = [
        (sorted(rng.sample(range(100), size)), rng.choice([1, 1, 2])) for size in sizes
    ]
    baskets.append(([*range(50, 400)], 1))
    itemsets = FrequentSets(
        spark.createDataFrame(baskets, "items array<int>, support bigint"), 7
    )
    for size, result_df in enumerate(
        [itemsets.singles, itemsets.pairs, itemsets.triples], 1
    ):
        counts = Counter()
        for items, support in baskets:
            candidates = [item for item in items if item < 100 or size == 1]
            counts.update(dict.fromkeys(combinations(candidates, size), support))
        expected = [(*items, count) for items, count in counts.items() if count >= 7]
        assert expected
        assert_same_rows(result_df, expected)


@pytest.mark.parametrize("year", [2019, 221])
def test_daily_totals_across_year_boundaries(spark, year):
    rng = random.Random(6)
    start = date(year, 12, 20)
    end = date(year + 2, 1, 1)
    first_days = [start + timedelta(rng.randrange(-30, 400)) for _ in range(200)]
    intervals = [
        (day, day + timedelta(rng.choice([-1, 0, 11, 900])), day.day)
        for day in first_days
    ]
    df = spark.createDataFrame(
        intervals, "first_day date, last_day date, amount bigint"
    )
    days = [start + timedelta(offset) for offset in range((end - start).days + 1)]
    expected = [
        (day, sum(n for first, last, n in intervals if first <= day <= last))
        for day in days
    ]
    assert_same_rows(daily_totals(df, start, end), expected)


def test_ols_matches_numpy_and_returns_nulls_for_collinear_predictors(spark):
    points = np.random.default_rng(7).normal(size=(50, 3)) * [1000, 1, 5] + [
        50_000,
        3,
        2000,
    ]
    df = spark.createDataFrame(points.tolist(), "y double, a double, b double")
    target = points[:, 0]
    design = np.column_stack([np.ones(50), points[:, 1:]])
    coefficients, (residual,), *_ = np.linalg.lstsq(design, target)
    expected = (
        50,
        *coefficients,
        1 - residual / (target.var() * 50),
        design[:, 2].min(),
    )
    assert tuple(fit_two_predictor_ols(df, "y", "a", "b").first()) == pytest.approx(
        expected
    )

    collinear_df = df.withColumn("b", F.col("a") / 3 + 1)
    assert fit_two_predictor_ols(collinear_df, "y", "a", "b").first()[:5] == (
        50,
        None,
        None,
        None,
        None,
    )


def make_weights_df(spark, matrix: np.ndarray):
    entries = [
        (int(row), int(col), float(matrix[row, col]))
        for row, col in np.argwhere(matrix)
    ]
    return spark.createDataFrame(entries, "name int, feature int, weight double")


def test_similar_vectors_returns_exact_cosines_with_high_recall(spark):
    rng = np.random.default_rng(8)
    topics = rng.random((25, 400)) < 0.04
    matrix = rng.random((500, 400)) * (
        rng.random((500, 400)) < 0.005 + 0.7 * topics.repeat(20, 0)
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - np.eye(500)

    actual = rows_of(similar_vectors(make_weights_df(spark, matrix)))
    assert [row[2] for row in actual] == pytest.approx(
        [cosines[row[:2]] for row in actual], abs=1e-8
    )
    expected = {
        (min(a, b), max(a, b)) for a in range(500) for b in np.argsort(-cosines[a])[:5]
    }
    assert len(expected & {row[:2] for row in actual}) > 0.97 * len(expected)
    assert len(actual) < 500 * 499 / 2 / 5


def nearest_pairs(
    matrix: np.ndarray, limit=5, min_shared=1, min_similarity=0.0
) -> set[tuple]:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    nonzero = np.sign(matrix)
    cosines = (normalized @ normalized.T).round(9)
    cosines[(nonzero @ nonzero.T < min_shared) | (cosines < min_similarity)] = -1
    np.fill_diagonal(cosines, -1)
    top_k = enumerate(np.argsort(-cosines, axis=1, kind="stable")[:, :limit].tolist())
    return {
        (min(a, b), max(a, b))
        for a, neighbors in top_k
        for b in neighbors
        if cosines[a, b] >= 0
    }


def test_similar_vectors_has_full_recall_with_shared_dominant_features(spark):
    rng = np.random.default_rng(9)
    sparse_features = rng.random((3000, 40)) * (rng.random((3000, 40)) < 0.1)
    matrix = np.hstack([3 + rng.random((3000, 3)), sparse_features])
    actual = {
        row[:2] for row in rows_of(similar_vectors(make_weights_df(spark, matrix)))
    }
    expected = nearest_pairs(matrix)
    recall = len(actual & expected) / len(expected)
    assert recall == 1
    assert len(actual) == len(expected)


@pytest.mark.parametrize("block_size", [16, 1024])
def test_block_size_does_not_affect_tie_breaking_or_filtering(
    spark, either_route, block_size
):
    rng = np.random.default_rng(10)
    matrix = rng.choice([0.0, 1.0, 5.0], (150, 8), p=[0.7, 0.2, 0.1])
    matrix = matrix[matrix.any(axis=1)]
    options = {"limit": 3, "min_shared": 2, "min_similarity": 0.6}
    result_df = similar_vectors(
        make_weights_df(spark, matrix), block_size=block_size, **options
    )
    assert_same_rows(
        result_df.select("name", "other"), list(nearest_pairs(matrix, **options))
    )


def test_identical_vectors_do_not_produce_all_pairs(spark):
    pairs = rows_of(
        similar_vectors(make_weights_df(spark, np.ones((400, 2))), block_size=8)
    )
    assert len({name for pair in pairs for name in pair[:2]}) == 400
    assert len(pairs) < 400 * 8


@pytest.mark.parametrize("value", ["id", "date_from_unix_date(int(id))"])
def test_outlier_does_not_widen_range_filter(spark, value):
    history_df = spark.range(-5, 10_000).selectExpr(
        f"if(id = -5, NULL, {value}) AS value", "id"
    )
    batch_df = history_df.filter("id IN (-5, -1) OR id >= 9900")
    filtered_df = history_df.filter(build_range_filter(batch_df, "value"))
    assert_same_rows(filtered_df, rows_of(batch_df))


def test_pending_batches_are_chronological_and_skip_processed_rows(spark):
    feed_df = make_dataframe(
        spark, [update(n % 30, made=-(n % 30)) for n in range(40)], "posting_updates"
    )
    processed_df = spark.range(10, 20).toDF("update_id")
    batches = pending_batches(feed_df, "update_id", "process_date", processed_df, 4)
    actual = [{row.update_id for row in batch_df.collect()} for batch_df in batches]
    assert actual == [set(range(start, start + 5)) for start in (25, 20, 5, 0)]
