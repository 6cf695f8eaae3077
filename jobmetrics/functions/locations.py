"""Expressions for matching free-text work addresses to New York City and its boroughs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five boroughs, and aliases for the city as a whole.
BOROUGHS = ("manhattan", "bronx", "brooklyn", "queens", "staten island")
CITY_NAMES = ("new york", "nyc", "ny ny", "ny, ny")
CITY_PLACES = BOROUGHS + CITY_NAMES

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"


def contains_place(location: Column, places: Sequence[str] = CITY_PLACES) -> Column:
    """Check whether an address contains any of the places as whole words (Queens, not Queensmere)."""
    pattern = "|".join(re.escape(place.lower()) for place in places)
    return F.lower(location).rlike(
        f"(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})"
    )


def area(location: Column) -> Column:
    """Classify an address as its borough, ``city``, ``unmatched`` or, if null, ``unknown``."""
    result = F.when(location.isNull(), "unknown")
    for borough in BOROUGHS:
        # The substring check is much cheaper than the regex and rules out most boroughs.
        is_match = F.lower(location).contains(borough) & contains_place(
            location, [borough]
        )
        result = result.when(is_match, borough)
    return result.when(contains_place(location, CITY_NAMES), "city").otherwise(
        "unmatched"
    )
