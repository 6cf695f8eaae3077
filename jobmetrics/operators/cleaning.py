"""Curation of raw postings: normalize column names, deduplicate, drop invalid rows and enrich."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmetrics.functions.dates import parse_date
from jobmetrics.functions.digest import row_digest
from jobmetrics.functions.keywords import KeywordRule, classify
from jobmetrics.functions.names import normalize_name
from jobmetrics.functions.qualifications import EDUCATION_RULES
from jobmetrics.functions.salary import (
    has_valid_range,
    is_finite,
    range_midpoint,
    salary_range,
)
from jobmetrics.operators.sieve import distinct_rows

# Digest of a posting's raw row. Two rows are duplicates if and only if their digests match.
POSTING_KEY = "posting_key"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns such as ``Job ID`` to ``job_id``; raises ``ValueError`` if names collide."""
    names = [normalize_name(header) for header in df.columns]
    name_counts = Counter(names)
    colliding = [
        header for header, name in zip(df.columns, names) if name_counts[name] > 1
    ]
    if colliding:
        raise ValueError(
            f"These columns have the same name once normalized: {colliding}"
        )
    return df.toDF(*names)


def rejection_reason() -> Column:
    """Return a raw posting's first failed check, or null if :func:`filter_valid_postings` keeps it."""
    posting_date = F.col("posting_date")
    min_salary, max_salary = salary_range()
    return (
        F.when(posting_date.isNull(), "missing_date")
        .when(parse_date(posting_date).isNull(), "unreadable_date")
        .when(~(is_finite(min_salary) & is_finite(max_salary)), "bad_salary")
        .when(max_salary < min_salary, "reversed_range")
    )


def filter_valid_postings(raw_df: DataFrame) -> DataFrame:
    """Parse both dates and keep the postings that have a posting date and a valid salary range."""
    parsed_dates = {
        name: parse_date(F.col(name)) for name in ("posting_date", "post_until")
    }
    return raw_df.withColumns(parsed_dates).filter(
        has_valid_range() & F.col("posting_date").isNotNull()
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Drop exact duplicates and invalid postings. Rows are compared before dates are parsed."""
    return filter_valid_postings(distinct_rows(raw_df))


def enrich(
    postings: DataFrame, education_rules: Sequence[KeywordRule] = EDUCATION_RULES
) -> DataFrame:
    """Add ``avg_salary`` (the salary range midpoint), ``education_level`` and ``edu_rank``."""
    lowercased = postings.withColumn(
        "lowered_requirements", F.lower("minimum_qual_requirements")
    )
    education = classify(F.col("lowered_requirements"), education_rules)
    return lowercased.withColumns(
        {
            "avg_salary": range_midpoint(),
            "education_level": education["label"],
            "edu_rank": education["rank"],
        }
    ).drop("lowered_requirements")


def if_education_named(column: str) -> Column:
    """Return ``column`` for enriched postings that mention an education level, otherwise null.

    Aggregates ignore these nulls. A filter would also work, but Spark pushes it down to the scan,
    where it re-evaluates the keyword rules and lowercases the text once per keyword.
    """
    return F.when(F.col("edu_rank") > 0, F.col(column)).alias(column)


def prepare_keyed_postings(
    raw_df: DataFrame, identity: StructType | None = None
) -> DataFrame:
    """Return valid, enriched postings with a ``posting_key``. Does not deduplicate or shuffle.

    The key is a digest of the columns in ``identity``, which defaults to all columns.
    """
    return enrich(
        filter_valid_postings(
            raw_df.withColumn(POSTING_KEY, row_digest(identity or raw_df.schema))
        )
    )


def deduplicate_postings(postings: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` once per ``posting_key`` (see :func:`prepare_keyed_postings`).

    Deduplicating full rows would shuffle every description. This shuffles only the key and the
    selected columns, after map-side deduplication. Downstream filters on these columns are pushed
    down to the scan. Postings without a key, such as a stored curated table, are already distinct.
    """
    if POSTING_KEY not in postings.columns:
        return postings.select(*columns)
    return postings.select(POSTING_KEY, *columns).distinct().drop(POSTING_KEY)


def curate(raw_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Compute ``enrich(clean(raw_df)).select(*columns)`` with a much smaller shuffle."""
    return deduplicate_postings(prepare_keyed_postings(raw_df), *columns)
