"""Algorithms on undirected graphs, represented as edge lists with ``node`` and ``other`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.operators.lookup import join_materialized, regrouping
from jobmetrics.sources.workspace import materialize, release, stored_result

_STEPS_PER_CHECKPOINT = 5


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.unionByName(
        links.withColumns({"node": F.col("other"), "other": F.col("node")})
    )


def _distinct_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("node"), F.greatest(
        src_col, dst_col
    ).alias("other")
    return links.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    min_priority = F.least(F.min(priority("other")), priority("node"))
    return (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(min_priority["node"].alias("leader"))
    )


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        links = join_materialized(
            links, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    return _distinct_edges(links, "node_leader", "other_leader")


@stored_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return a materialized mapping from each linked ``node`` to its ``component`` (a member's ID).

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into the lowest-hash node among itself and its neighbors, then drops self-loops. The graph
    shrinks by a constant factor per iteration on average, so even a long chain converges in a
    logarithmic number of iterations, each cheaper than the last.
    """
    links = materialize(_distinct_edges(links, "node", "other"))
    leader_maps = []
    while not links.isEmpty():
        leader_maps.append(materialize(_choose_leaders(links, seed=len(leader_maps))))
        previous = links
        links = materialize(_contract_edges(links, leader_maps[-1]))
        release(previous)

    components = (leader_maps.pop() if leader_maps else links).toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = join_materialized(
            leaders, components.toDF("leader", "later"), ["leader"], "left"
        )
        component = F.coalesce("later", "leader").alias("component")
        previous = components
        components = materialize(joined.select("node", component))
        release(previous, leaders)
    return components


@stored_result
def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute ``link_count`` and PageRank ``score`` for every linked ``node``. Scores sum to 1.

    Each edge must appear once and have a positive ``weight``. A node distributes its score to its
    neighbors in proportion to the edge weights.
    """
    directed_edges = _symmetrize_edges(links)
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("link_count"), F.sum("weight").alias("total")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    checkpoint = scores = nodes.withColumn("score", F.lit(uniform_score))
    # Edges are symmetric, so a node's incoming edges also give its own degree and total weight.
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("total"))
    agg_exprs = (
        F.count("*").alias("link_count"),
        F.sum("weight").alias("total"),
        ((1 - damping) * uniform_score + damping * incoming_score).alias("score"),
    )
    with regrouping(directed_edges, nodes, "node", by="other") as join_and_group:
        for iteration in range(1, iterations + 1):
            scores = (
                join_and_group(scores)
                .agg(*agg_exprs)
                .withColumnRenamed("other", "node")
            )
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
                release(checkpoint)
                checkpoint = scores
    return scores
