"""Summarize education requirements and audit the keyword-based education labels."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.keywords import FALLBACK_LABEL, as_word, classify
from jobmetrics.functions.qualifications import EDUCATION_RULES
from jobmetrics.operators.cleaning import deduplicate_postings
from jobmetrics.sources.postings import read_curated, read_valid
from jobmetrics.sources.tables import Inputs

_LEVELS = (*(rule.label for rule in EDUCATION_RULES), FALLBACK_LABEL)


def _column_name(level: str) -> str:
    """Convert a level to snake case, e.g. ``HighSchool`` to ``high_school``, ``PhD`` to ``phd``."""
    return re.sub(r"(?<=[a-z])(?=[A-Z][a-z])", "_", level).lower()


def education_mix_by_agency(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build a crosstab of posting counts by agency and required education level.

    ``mean_edu_rank`` includes only postings that specify an education level.
    """
    postings = read_curated(spark, data, "agency", "education_level", "edu_rank")
    level = F.col("education_level")
    rank = F.col("edu_rank")
    return postings.groupBy("agency").agg(
        F.count("*").alias("job_count"),
        *[F.count_if(level == name).alias(_column_name(name)) for name in _LEVELS],
        F.avg(F.when(rank > 0, rank)).alias("mean_edu_rank"),
    )


def education_keyword_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count postings by education label and by two stricter classifications of the same text.

    ``whole_word_level`` ignores keywords inside other words, as in "undergraduate".
    ``lowest_level`` is the lowest degree matched as a whole word, usually the actual minimum.
    """
    text = F.col("minimum_qual_requirements")
    lowercased = read_valid(spark, data).withColumn(
        "minimum_qual_requirements", F.lower(text)
    )
    whole_word_level = classify(text, EDUCATION_RULES, as_word)["label"].alias(
        "whole_word_level"
    )
    lowest_level = classify(text, EDUCATION_RULES[::-1], as_word)["label"].alias(
        "lowest_level"
    )
    return (
        deduplicate_postings(
            lowercased, "education_level", whole_word_level, lowest_level
        )
        .groupBy("education_level", "whole_word_level", "lowest_level")
        .agg(F.count("*").alias("job_count"))
    )
