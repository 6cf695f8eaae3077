"""Find interchangeable skills by comparing their co-occurrence patterns in postings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmetrics.operators.itemsets import FrequentSets
from jobmetrics.operators.lookup import join_lookup, join_materialized
from jobmetrics.operators.neighbors import similar_vectors
from jobmetrics.plans.skills.combinations import MIN_POSTINGS, read_skill_baskets
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize, stored_result

# Standard deviations subtracted from an observed count before comparing it with the expected count.
_SMOOTHING = 2.0

# A single shared feature, or a similarity below the minimum, is too weak to relate two skills.
_MIN_SHARED_FEATURES = 2
_MIN_SIMILARITY = 0.25

# Allow one edit per this many characters. In shorter names an edit changes the skill ("c++", "c#").
_LETTERS_PER_TYPO = 6


def spelling_key(skill: Column) -> Column:
    """Strip a leading "and"/"or", whitespace and punctuation; collapse doubled inner letters."""
    stripped = F.regexp_replace(skill, r"^(?:and|or)\s+(?=\p{L})|[^\p{L}\p{Nd}+#]", "")
    return F.regexp_replace(stripped, r"(?<=\p{L}{3})(\p{L})\1(?=\p{L}{2})", "$1")


def get_canonical_spellings(baskets: DataFrame) -> DataFrame:
    """Return each ``skill`` with its ``posting_count`` and most common spelling as ``name``."""
    counts = materialize(
        baskets.select(F.explode("items").alias("skill"), "support")
        .groupBy("skill")
        .agg(F.sum("support").alias("posting_count"))
        .withColumn("key", spelling_key(F.col("skill")))
    )
    most_common = F.min(F.struct(-F.col("posting_count"), "skill"))["skill"]
    canonical_names = counts.groupBy("key").agg(most_common.alias("name"))
    return join_lookup(counts, canonical_names, ["key"]).drop("key")


def compute_pmi_weights(baskets: DataFrame, spellings: DataFrame) -> DataFrame:
    """Compute the PMI ``weight`` of each skill ``name`` and co-occurring skill ``feature``.

    Pointwise mutual information (PMI) is the log ratio of observed to expected co-occurrences. Only
    pairs well above the expected count are kept, which excludes filler that occurs with everything.
    """
    pairs = FrequentSets(baskets, min_support=1).pairs
    for side, column in (("a", "name"), ("b", "feature")):
        pairs = join_materialized(
            pairs, spellings.select("skill", "name").toDF(side, column), [side]
        )
    pairs = pairs.filter(F.col("name") != F.col("feature"))
    symmetric_pairs = F.array(
        F.struct("name", "feature"),
        F.struct(F.col("feature").alias("name"), F.col("name").alias("feature")),
    )
    counts = pairs.select(F.inline(symmetric_pairs), "support").groupBy(
        "name", "feature"
    )
    counts = materialize(counts.agg(F.sum("support").cast("double").alias("together")))

    marginals = materialize(
        counts.groupBy("name").agg(F.sum("together").alias("total"))
    )
    total_pairs = marginals.select(F.sum("total")).first()[0] or 1.0
    for column in ("name", "feature"):
        counts = join_materialized(
            counts, marginals.toDF(column, f"{column}_total"), [column]
        )
    expected_count = F.col("name_total") * F.col("feature_total") / total_pairs
    # The square root of a Poisson count has a standard deviation of about 0.5.
    discounted_count = F.pow(F.sqrt("together") - _SMOOTHING / 2, 2)
    weighted = counts.withColumn("weight", F.log(discounted_count / expected_count))
    return weighted.filter(F.col("weight") > 0).select("name", "feature", "weight")


def _find_related_skills(
    baskets: DataFrame, spellings: DataFrame, limit: int, min_postings: int
) -> DataFrame:
    skill_counts = spellings.groupBy("name").agg(
        F.max("posting_count").alias("posting_count"),
        F.sum("posting_count").alias("mentions"),
    )
    frequent = materialize(
        skill_counts.filter(F.col("mentions") >= min_postings).drop("mentions")
    )
    weights = join_materialized(
        compute_pmi_weights(baskets, spellings), frequent, ["name"], "left_semi"
    )
    pairs = similar_vectors(
        materialize(weights), limit, _MIN_SHARED_FEATURES, _MIN_SIMILARITY
    )
    related = pairs.select("name", "other", "similarity")
    related = related.union(pairs.select("other", "name", "similarity"))
    related = related.toDF("skill", "related_skill", "similarity")
    for join_key, count_col in (
        ("skill", "posting_count"),
        ("related_skill", "related_count"),
    ):
        related = join_materialized(
            related, frequent.toDF(join_key, count_col), [join_key]
        )

    # Each window partition holds only a skill's nearest neighbors and reverse nearest neighbors.
    rank_window = Window.partitionBy("skill").orderBy(
        F.desc("similarity"), "related_skill"
    )
    is_typo = F.levenshtein("skill", "related_skill") * _LETTERS_PER_TYPO <= F.length(
        "skill"
    )
    is_rarer = F.col("posting_count") < F.col("related_count")
    return (
        related.withColumn("related_rank", F.row_number().over(rank_window))
        .filter(F.col("related_rank") <= limit)
        .withColumn(
            "relation", F.when(is_typo & is_rarer, "spelling").otherwise("alternative")
        )
        .drop("related_count")
    )


@stored_result
def related_skills(
    spark: SparkSession, data: Inputs, limit: int = 5, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Map each skill to its canonical spelling or to interchangeable skills.

    A variant that differs only in whitespace, punctuation or a doubled letter maps to the canonical
    spelling regardless of frequency, and its postings count toward that spelling. A canonical skill
    with at least ``min_postings`` gets up to ``limit`` nearest neighbors by co-occurrence, or none
    if its co-occurrences do not exceed chance.

    ``relation`` is ``spelling`` if the skill can be merged into the related one, including typos
    that occur in the same contexts as the correct spelling, and ``alternative`` otherwise.
    """
    baskets = read_skill_baskets(spark, data)
    spellings = materialize(get_canonical_spellings(baskets))
    variants = spellings.filter(F.col("skill") != F.col("name")).select(
        "skill",
        "posting_count",
        F.col("name").alias("related_skill"),
        F.lit("spelling").alias("relation"),
        F.lit(1.0).alias("similarity"),
        F.lit(1).alias("related_rank"),
    )
    return variants.unionByName(
        _find_related_skills(baskets, spellings, limit, min_postings)
    )
