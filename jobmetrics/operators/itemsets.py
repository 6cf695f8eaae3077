"""Frequent itemset mining with exact support counts for pairs and triples.

Candidates are generated within each basket, never across baskets, and aggregated map-side. An
itemset can only be frequent if all its subsets are (the Apriori property; Agrawal and Srikant,
1994), which allows lossless pruning of large baskets and candidate triples. MLlib's FP-growth is
unsuitable: it cannot cap itemsets at three items, and one repeated large basket makes it exponential.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.functions.digest import sha256
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.settings import shuffle_partitions
from jobmetrics.sources.workspace import materialize

# Baskets with more items than this are split into chunks and spread across tasks.
_ITEMS_PER_STRIP = 32


def _items_after(items_col: str, position: Column) -> Column:
    return F.slice(items_col, position + 2, F.size(items_col))


class FrequentSets:
    """Itemsets that occur in at least ``min_support`` baskets.

    ``baskets`` is a materialized DataFrame with ``items``, a sorted array of distinct values, and
    ``support``, the number of identical baskets the row represents. Columns in ``sums`` are summed
    along with ``support``. In each result row, ``a``, ``b`` and ``c`` are in ascending order.
    """

    def __init__(
        self, baskets: DataFrame, min_support: int, sums: Sequence[str] = ()
    ) -> None:
        self._measures = ["support", *sums]
        self._baskets = baskets.select("items", *self._measures)
        self._min_support = min_support

    @cached_property
    def singles(self) -> DataFrame:
        """Materialized frequent items (``a``)."""
        candidates = self._baskets.withColumn("a", F.explode("items"))
        return materialize(self._frequent(candidates, "a"))

    @cached_property
    def pairs(self) -> DataFrame:
        """Materialized frequent pairs (``a``, ``b``)."""
        candidates = self._heads.withColumn("b", F.explode("tail"))
        return materialize(self._frequent(candidates, "a", "b"))

    @cached_property
    def triples(self) -> DataFrame:
        """Materialized frequent triples (``a``, ``b``, ``c``)."""
        prefixes = self._heads.select("*", F.posexplode("tail").alias("b_at", "b"))
        candidates = self._holding_frequent_pair(prefixes, "a", "b").select(
            "a",
            "b",
            F.explode(_items_after("tail", F.col("b_at"))).alias("c"),
            *self._measures
        )
        for first_col in ("a", "b"):
            candidates = self._holding_frequent_pair(candidates, first_col, "c")
        return materialize(self._frequent(candidates, "a", "b", "c"))

    @cached_property
    def _heads(self) -> DataFrame:
        """One row per basket item ``a``, with the items that follow it in ``tail``."""
        is_small = F.size("items") <= _ITEMS_PER_STRIP
        chunks = self._baskets.filter(is_small).withColumn("offset", F.lit(0))
        large_baskets = self._baskets.filter(~is_small)
        if not large_baskets.isEmpty():
            chunks = chunks.unionByName(
                self._in_strips(self._without_rare_items(large_baskets))
            )
        chunk_items = F.slice("items", F.col("offset") + 1, _ITEMS_PER_STRIP)
        return chunks.select("*", F.posexplode(chunk_items).alias("a_at", "a")).select(
            "a",
            _items_after("items", F.col("offset") + F.col("a_at")).alias("tail"),
            *self._measures
        )

    def _without_rare_items(self, baskets: DataFrame) -> DataFrame:
        basket_items = (
            self._totals(baskets, "items")
            .withColumn("basket", sha256(F.to_json("items")))
            .select("basket", F.explode("items").alias("a"), *self._measures)
        )
        measures = [F.first(name).alias(name) for name in self._measures]
        pruned = (
            join_materialized(
                basket_items, self.singles.select("a"), ["a"], "left_semi"
            )
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("a")).alias("items"), *measures)
        )
        # Re-aggregate, since pruning makes variants of the same boilerplate list identical.
        return self._totals(pruned, "items")

    @staticmethod
    def _in_strips(baskets: DataFrame) -> DataFrame:
        offsets = F.sequence(F.lit(0), F.size("items") - 1, F.lit(_ITEMS_PER_STRIP))
        chunks = baskets.withColumn("offset", F.explode(offsets))
        return chunks.repartition(
            shuffle_partitions(baskets.sparkSession), "items", "offset"
        )

    def _holding_frequent_pair(
        self, candidates: DataFrame, first_col: str, second_col: str
    ) -> DataFrame:
        pairs = self.pairs.select("a", "b").toDF(first_col, second_col)
        return join_materialized(
            candidates, pairs, [first_col, second_col], "left_semi"
        )

    def _totals(self, df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in self._measures]
        )

    def _frequent(self, candidates: DataFrame, *item_cols: str) -> DataFrame:
        return self._totals(candidates, *item_cols).filter(
            F.col("support") >= self._min_support
        )
