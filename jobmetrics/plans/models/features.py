"""Term feature extraction and time-based train/test splitting for postings."""

import sys

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.functions.dates import date_literal
from jobmetrics.functions.skills import extract_skills
from jobmetrics.functions.titles import title_words


def _prefix_values(prefix: str, values: Column) -> Column:
    return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}="), value))


def value_terms(*columns: str) -> Column:
    """Return one term per non-null column, such as ``agency=office of footbridges``."""
    values = {name: F.lower(F.trim(F.col(name).cast("string"))) for name in columns}
    terms = [F.concat(F.lit(f"{name}="), value) for name, value in values.items()]
    return F.array_compact(F.array(*terms))


def word_terms(column: str) -> Column:
    """Return one term per distinct word in a title."""
    return _prefix_values(column, title_words(F.col(column)))


def skill_terms() -> Column:
    """Return one term per distinct preferred skill."""
    return _prefix_values("skill", extract_skills(F.col("preferred_skills")))


def build_term_hasher(postings: DataFrame, max_features: int) -> HashingTF:
    """Build a pipeline stage that hashes ``terms`` into the binary feature vector ``present``.

    The vector has two to four hash buckets per distinct term, capped at ``max_features``. The cap
    increases hash collisions but never drops a term.
    """
    terms = postings.select(F.explode("terms").alias("term"))
    vocab_size = terms.select(F.approx_count_distinct("term")).first()[0]
    num_features = min(2 ** (max(vocab_size, 256).bit_length() + 1), max_features)
    return HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="present"
    )


def log_scale_pay(pay: Column) -> Column:
    """Apply a signed log transform that is finite for any pay, including zero and negatives."""
    return F.signum(pay) * F.log1p(F.least(F.abs(pay), F.lit(sys.float_info.max)))


def exact_median(scaled_pay: Column) -> Column:
    """Return the exact median of :func:`log_scale_pay` values rounded to three decimals.

    Unlike a quantile sketch, this is independent of row order. Rounding keeps the cardinality low
    enough to count every distinct value.
    """
    return F.median(F.round(scaled_pay, 3))


def build_recency_predicate(postings: DataFrame, months: int) -> Column:
    """Build a predicate matching postings in the last ``months`` of a materialized table."""
    # Collect the date once, since training evaluates the filter many times.
    latest_date = postings.select(F.max("posting_date")).first()[0]
    return F.col("posting_date") >= F.add_months(date_literal(latest_date), -months)
