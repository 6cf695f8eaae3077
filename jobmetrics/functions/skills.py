"""Expressions for parsing free-text skill lists into arrays of skill names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters between list entries.
SEPARATORS = "[,;/|]"

# Characters removed from each entry: periods, brackets, colons, curly quotes, and en and em dashes.
PUNCTUATION = ".()[]:‘’“”–—"

# Stop words that do not count as skills.
FILLER_WORDS = (
    "and",
    "or",
    "with",
    "experience",
    "years",
    "year",
    "skills",
    "knowledge",
    "ability",
    "including",
    "etc",
    "preferred",
    "required",
    "strong",
    "excellent",
    "good",
    "demonstrated",
    "responsibilities",
)

# A letter followed by at least one character, on a single line with an optional trailing newline.
_SKILL_NAME = r"^[a-z](?!\z).*$"


def skill_mentions(text: Column, filler_words: Sequence[str] = FILLER_WORDS) -> Column:
    """Extract lowercase skills, preserving order and duplicates. Null input returns null.

    Entries are trimmed only before punctuation is removed, so ``python )`` keeps a trailing space
    and ``( python`` is dropped because it does not start with a letter.
    """
    entries = F.transform(
        F.split(F.lower(text), SEPARATORS),
        lambda entry: F.translate(F.trim(entry), PUNCTUATION, ""),
    )
    return F.filter(
        entries, lambda entry: entry.rlike(_SKILL_NAME) & ~entry.isin([*filler_words])
    )


def extract_skills(text: Column) -> Column:
    """Extract the distinct skills from a list. Null input returns an empty array."""
    return F.array_distinct(skill_mentions(F.coalesce(text, F.lit(""))))
