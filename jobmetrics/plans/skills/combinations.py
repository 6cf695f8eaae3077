"""Skill co-occurrence analysis. Skill lists are never truncated, regardless of length."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.skills import extract_skills
from jobmetrics.operators.graphs import page_rank
from jobmetrics.operators.itemsets import FrequentSets
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.sources.postings import read_curated
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize

MIN_POSTINGS = 5


def read_skill_baskets(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return materialized, non-empty skill baskets with their ``support`` and total ``pay``.

    Postings with identical skill lists are aggregated first, so a boilerplate list is parsed and
    expanded into combinations only once.
    """
    skill_lists = (
        read_curated(spark, data, "preferred_skills", "avg_salary")
        .filter(F.col("preferred_skills").isNotNull())
        .groupBy("preferred_skills")
        .agg(F.count("*").alias("support"), F.sum("avg_salary").alias("pay"))
    )
    items = F.sort_array(extract_skills(F.col("preferred_skills"))).alias("items")
    return materialize(skill_lists.select(items, "support", "pay")).filter(
        F.size("items") > 0
    )


def _count_postings(baskets: DataFrame) -> int:
    return baskets.select(F.sum("support")).first()[0] or 0


def skill_pairs(
    spark: SparkSession, data: Inputs, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Find co-occurring skill pairs and the mean pay of the postings that list them.

    ``lift`` is the ratio of a pair's observed count to its expected count under independence.
    """
    baskets = read_skill_baskets(spark, data)
    itemsets = FrequentSets(baskets, min_postings, sums=["pay"])
    pairs = itemsets.pairs
    for item_col in ("a", "b"):
        item_support = itemsets.singles.select("a", "support").toDF(
            item_col, f"{item_col}_support"
        )
        pairs = join_materialized(pairs, item_support, [item_col])
    expected_support = (
        F.col("a_support") / _count_postings(baskets) * F.col("b_support")
    )
    return pairs.select(
        F.col("a").alias("skill_a"),
        F.col("b").alias("skill_b"),
        F.col("support").alias("pair_count"),
        (F.col("support") / expected_support).alias("lift"),
        (F.col("pay") / F.col("support")).alias("mean_salary"),
    )


def skill_centrality(
    spark: SparkSession,
    data: Inputs,
    min_postings: int = MIN_POSTINGS,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank skills by PageRank over ``skill_pairs`` to identify transferable skills."""
    pairs = FrequentSets(read_skill_baskets(spark, data), min_postings).pairs
    edges = pairs.select("a", "b", "support").toDF("node", "other", "weight")
    return page_rank(edges, iterations, damping).select(
        F.col("node").alias("skill"), "link_count", F.col("score").alias("centrality")
    )


def skill_association_rules(
    spark: SparkSession,
    data: Inputs,
    min_postings: int = MIN_POSTINGS,
    min_share: float = 0.001,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules that suggest a third skill from two that a posting already lists.

    All three must co-occur in at least ``min_postings`` postings and ``min_share`` of all postings
    with skills. ``confidence`` is the share of postings with the first two that list the third.
    """
    baskets = read_skill_baskets(spark, data)
    min_support_from_share = math.ceil(
        Fraction(str(min_share)) * _count_postings(baskets)
    )
    itemsets = FrequentSets(baskets, max(min_postings, min_support_from_share))

    candidate_rules = [
        F.struct(
            F.col(antecedent_a).alias("skill_a"),
            F.col(antecedent_b).alias("skill_b"),
            F.col(consequent).alias("suggested_skill"),
        )
        for antecedent_a, antecedent_b, consequent in ("abc", "acb", "bca")
    ]
    rules = itemsets.triples.select(
        F.inline(F.array(*candidate_rules)), F.col("support").alias("support_count")
    )
    antecedents = itemsets.pairs.toDF("skill_a", "skill_b", "premise_count")
    return (
        join_materialized(rules, antecedents, ["skill_a", "skill_b"])
        .withColumn("confidence", F.col("support_count") / F.col("premise_count"))
        .filter(F.col("confidence") >= min_confidence)
        .drop("premise_count")
    )
