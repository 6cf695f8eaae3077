"""Text classification with ordered keyword rules, where the first matching rule sets the label."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_LABEL = "Other"
FALLBACK_RANK = 0


class KeywordRule(NamedTuple):
    """A keyword to match, with the label and rank to assign."""

    keyword: str
    label: str
    rank: int


def anywhere(text: Column, keyword: str) -> Column:
    """Check whether the text contains the keyword as a substring."""
    return text.contains(keyword)


def as_word(text: Column, keyword: str) -> Column:
    """Check whether lowercase text contains the keyword or its -s plural as a whole word."""
    # The substring check is much cheaper than the regex and short-circuits most rows.
    return text.contains(keyword) & text.rlike(
        f"(?<![a-z]){re.escape(keyword)}s?(?![a-z])"
    )


def classify(
    lower_text: Column,
    rules: Sequence[KeywordRule],
    matcher: Callable[[Column, str], Column] = anywhere,
) -> Column:
    """Return a struct with the ``label`` and ``rank`` of the first matching rule.

    Precedence follows rule order, not position in the text. Null or unmatched text gets the
    fallback label and rank. The text must be lowercase. Convert it in an earlier projection, or
    Spark will repeat the conversion for every keyword.
    """
    matches = [
        F.when(matcher(lower_text, rule.keyword.lower()), i)
        for i, rule in enumerate(rules)
    ]
    rule_index = F.coalesce(*matches, F.lit(len(rules)))
    labels = F.lit([*(rule.label for rule in rules), FALLBACK_LABEL])
    ranks = F.lit([*(rule.rank for rule in rules), FALLBACK_RANK])
    return F.struct(labels[rule_index].alias("label"), ranks[rule_index].alias("rank"))
