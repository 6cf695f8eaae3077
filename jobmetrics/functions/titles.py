"""Normalization and tokenization for comparing job titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_title(title: Column) -> Column:
    """Trim and lowercase a title."""
    return F.lower(F.trim(title))


def title_words(title: Column) -> Column:
    """Tokenize a title into distinct lowercase words. Null input returns an empty array."""
    text = F.lower(F.coalesce(title, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0))
