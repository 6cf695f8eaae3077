"""Approximate maximum inner product search with an LSH forest (Bawa et al., 2005).

Each tree hashes a vector to one bit per random hyperplane and stores the hash codes in a sorted
array. A query starts at its longest prefix match in any tree. The prefix is then shortened in all
trees together, one bit at a time, and each step adds candidates to score. The search stops once a
vector as close as the current k-th neighbor would have been found with the target probability
(Aumüller et al., 2019), so recall holds on hard data at the cost of more work.

An extra coordinate gives all vectors the same norm, which reduces maximizing the inner product to
minimizing the angle (Neyshabur and Srebro, 2015).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
builds the forest for one shard and searches it for one block of queries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmetrics.llm.arrays import concat_ranges
from jobmetrics.llm.columns import column
from jobmetrics.sources.workspace import materialize, stored_result

_BITS = 48


class Forest:
    """An LSH forest stored as one sorted array of hash codes, each prefixed with its tree index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self._vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._scaled = (vectors / norms.max()).astype(np.float32)
        shape = trees, vectors.shape[1] + 1, _BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        extra_coord = np.sqrt(1 - (norms / norms.max()) ** 2)
        codes = self._hash(np.column_stack([self._scaled, extra_coord]))
        self._members = np.concatenate(
            [tree.argsort().astype(np.int32) for tree in codes]
        )
        codes.sort(axis=1)
        # The sentinel belongs to no tree and guards both ends, since index -1 wraps around to it.
        self._strings = np.append(codes, trees << _BITS)

    def _hash(self, points: np.ndarray) -> np.ndarray:
        points = points.astype(np.float32)
        codes = np.empty((len(self._planes), len(points)), np.int64)
        packed = np.zeros((len(points), 8), np.uint8)
        for tree, planes in enumerate(self._planes):
            packed[:, : _BITS // 8] = np.packbits(points @ planes > 0).reshape(
                len(points), -1
            )
            codes[tree] = packed.view("<i8")[:, 0] | tree << _BITS
        return codes

    def _ascend(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield candidate rows level by level, from the longest prefix match up to the roots.

        Each batch is paired with the shortest prefix length whose matches have all been yielded.
        """
        start = end = np.searchsorted(self._strings, codes)
        rows = np.empty(0, np.int64)
        while True:
            boundary_xor = self._strings[[start - 1, end]] ^ codes
            suffix_bits = min(int(boundary_xor.min()).bit_length(), _BITS + 1)
            yield rows, _BITS + 1 - suffix_bits
            if suffix_bits > _BITS:
                return
            min_codes = codes >> suffix_bits << suffix_bits
            should_expand = boundary_xor >> suffix_bits == 0
            span = np.stack([start, end])
            bounds = np.stack([min_codes, min_codes + (1 << suffix_bits)])
            span[should_expand] = np.searchsorted(self._strings, bounds[should_expand])
            indices = concat_ranges(
                np.append(span[0], end), np.append(start - span[0], span[1] - end)
            )
            rows, (start, end) = self._members.take(indices).astype(np.int64), span

    def _best_rows(
        self,
        unit_query: np.ndarray,
        codes: np.ndarray,
        unseen: np.ndarray,
        count: int,
        recall: float,
    ) -> np.ndarray:
        """Return the top ``count`` rows found, plus any ties within float32 rounding error."""
        tolerance = 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        rows = np.empty(0, np.int64)
        cosines = np.empty(0, np.float32)
        position_by_row = np.empty(len(unseen), np.int64)
        for candidates, depth in self._ascend(codes):
            candidates = candidates.compress(unseen.take(candidates))
            # Deduplicate: only one write per row survives, so keep the occurrence that matches it.
            position_by_row[candidates] = positions = np.arange(len(candidates))
            candidates = candidates.compress(
                position_by_row.take(candidates) == positions
            )
            unseen[candidates] = False
            rows = np.concatenate([rows, candidates])
            cosines = np.concatenate(
                [cosines, self._scaled.take(candidates, axis=0) @ unit_query]
            )
            if len(rows) >= count:
                cutoff = np.partition(cosines, -count)[-count] - tolerance
                rows = rows[cosines >= cutoff]
                cosines = cosines[cosines >= cutoff]
                collision_prob = 1 - math.acos(max(-1, min(1, cutoff))) / math.pi
                if (
                    recall < 1
                    and (1 - collision_prob**depth) ** len(self._planes) <= 1 - recall
                ):
                    break
        return rows

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        ids: np.ndarray,
        count: int,
        recall: float,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top rows and their exact inner products, excluding its own id.

        Ties are broken by row index.
        """
        unit_queries = (
            queries / np.linalg.norm(queries, axis=1, keepdims=True)
        ).astype(np.float32)
        query_codes = self._hash(
            np.column_stack([unit_queries, np.zeros(len(unit_queries))])
        ).T.copy()
        results = []
        for query, query_id, unit_query, codes in zip(
            queries, query_ids, unit_queries, query_codes
        ):
            rows = self._best_rows(unit_query, codes, ids != query_id, count, recall)
            # Unlike a matrix product, this sum gives identical vectors exactly equal scores.
            scores = (self._vectors[rows] * query).sum(axis=1)
            top_k = np.lexsort((rows, -scores))[:count]
            results.append((rows[top_k], scores[top_k]))
        return results


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _search_tile(
    shard: pa.Table, block: pa.Table, count: int, recall: float, trees: int, seed: int
) -> pa.Table:
    results = [(np.empty(0, np.int32), np.empty(0))]
    shard = shard.sort_by("id")
    if len(shard) and len(block):
        forest = Forest(_to_matrix(shard), trees, seed)
        ids = block["id"].to_numpy(), shard["id"].to_numpy()
        results = forest.search(_to_matrix(block), *ids, count, recall)
    rows, scores = zip(*results)
    neighbors = {
        "query_id": block["id"].take(
            np.repeat(np.arange(len(rows)), list(map(len, rows)))
        ),
        "vec_id": shard["id"].take(np.concatenate(rows)),
        "score": np.concatenate(scores),
    }
    return pa.table(neighbors)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(column(id_column).cast("long"), column(vector_column)).toDF(
        "id", "vector"
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    has_valid_norm = (squared_norm > 0) & (squared_norm < math.inf)
    return materialize(df.filter(F.isnotnull("id") & has_valid_norm).distinct())


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("id", "vector"), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


@stored_result
def nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 65_536,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``count`` vectors by inner product for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner
    product in double precision. Ids are integers. Each true neighbor is found with probability at
    least ``recall``; ``recall=1`` makes the search exact. Ties go to the smaller id.

    Each query is compared with vectors of the same dimension, excluding those with its own id. If
    fewer than ``count`` qualify, all are returned. Rows are dropped if the id is null, or if the
    vector is null, zero or contains a null or non-finite value. Rows are deduplicated, other
    columns are ignored, and the result is empty if either input is empty.
    """
    if count < 1 or not 0 < recall <= 1 or not 0 < trees < 2**15:
        raise ValueError(
            "count must be positive, recall in (0, 1], and trees from 1 to 32767"
        )
    queries, vectors = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        tile_keys = {"dimension": F.size("vector"), "shard": shard, "block": block}
        return df.withColumns(tile_keys).groupBy(*tile_keys)

    tiles = group_by_tile(
        vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    ).cogroup(
        group_by_tile(
            queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
        )
    )
    candidates_df = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, count, recall, trees, seed),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= count)
