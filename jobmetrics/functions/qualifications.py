"""Extraction of education and experience requirements from a posting's qualification text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmetrics.functions.keywords import KeywordRule

# Education keywords with their level and rank, ordered from highest degree to lowest.
EDUCATION_RULES = (
    KeywordRule("phd", "PhD", 6),
    KeywordRule("doctorate", "Doctorate", 6),
    KeywordRule("master", "Masters", 5),
    KeywordRule("graduate", "Graduate", 5),
    KeywordRule("bachelor", "Bachelors", 4),
    KeywordRule("associate", "Associates", 2),
    KeywordRule("vocational", "Vocational", 1),
    KeywordRule("high school", "HighSchool", 1),
)

_NUMBER_WORDS = [
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
]

# Matching " year" with a lookbehind is several times faster than trying each number at each offset.
_NUMBER_OF_YEARS = rf" year(?<=(?<![a-z0-9])(\d\d?|{'|'.join(_NUMBER_WORDS)}) year)"


def required_years(text: Column) -> Column:
    """Extract the first number of years mentioned (e.g. "3 years", "one year"), or null if none."""
    number = F.regexp_extract(F.lower(text), _NUMBER_OF_YEARS, 1)
    word_value = F.array_position(F.lit(_NUMBER_WORDS), number).cast("int")
    return F.when(word_value > 0, word_value).otherwise(number.try_cast("int"))
