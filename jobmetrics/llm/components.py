"""Connected components of the near-duplicate graph.

The graph consists of many small stars and a few huge ones. Each task first contracts its own
partition in memory, so that only the edges between partitions need further iterations.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmetrics.llm.arrays import mix_hashes
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.sources.workspace import materialize, stored_result

EDGES_PER_TASK = 1_000_000


def _find_roots(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes numbered from 0."""
    root = np.arange(node_count)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_partition(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    """Assign each node a ``leader``: the first node of its partition-local component in hash order.

    The order is the same in all tasks and changes each step, so that long chains shrink quickly.
    """
    edges = [np.stack([batch["node"], batch["other"]], axis=1) for batch in batches]
    if not edges:
        return
    nodes = np.concatenate(edges).ravel()
    priorities = mix_hashes(
        mix_hashes(nodes.view(np.uint64) + np.uint64(1)) ^ np.uint64(step)
    )
    _, first_seen, local_ids = np.unique(
        mix_hashes(priorities), return_index=True, return_inverse=True
    )
    nodes = nodes[first_seen]
    leaders = nodes[_find_roots(len(nodes), local_ids[0::2], local_ids[1::2])]
    yield pa.record_batch({"node": nodes, "leader": leaders})


@stored_result
def _compute_components(links: DataFrame, links_per_task: int, step: int) -> DataFrame:
    links = materialize(links)
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    contract = partial(_contract_partition, step=step)
    contracted = links.repartition(num_partitions).mapInArrow(
        contract, "node long, leader long"
    )
    if num_partitions == 1:
        return contracted.toDF("node", "component")

    contracted = materialize(contracted)
    min_leaders = materialize(
        contracted.groupBy("node").agg(F.min("leader").alias("chosen"))
    )
    cross_edges = contracted.join(min_leaders, "node").filter(
        F.col("leader") != F.col("chosen")
    )
    cross_edges = (
        cross_edges.select("leader", "chosen").distinct().toDF("node", "other")
    )
    leader_components = _compute_components(cross_edges, links_per_task, step + 1).toDF(
        "chosen", "component"
    )
    joined = join_materialized(min_leaders, leader_components, ["chosen"], "left")
    return joined.select("node", F.coalesce("component", "chosen").alias("component"))


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized table mapping each ``node`` to its ``component``.

    ``links`` holds the edges from ``node`` to ``other``. Nodes are 64-bit integers, and a component
    is identified by one of its members.
    """
    return _compute_components(links.select("node", "other"), links_per_task, step=0)
