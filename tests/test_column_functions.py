"""Unit tests for column expressions. The malformed strings are synthetic test data."""

import csv
import io
import itertools
import math
import random
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmetrics.functions.csv_text import split_fields, split_records
from jobmetrics.functions.dates import parse_date, utc_week_start
from jobmetrics.functions.digest import row_digest
from jobmetrics.functions.keywords import KeywordRule, as_word, classify
from jobmetrics.functions.locations import area
from jobmetrics.functions.names import normalize_name, normalized_name
from jobmetrics.functions.qualifications import EDUCATION_RULES, required_years
from jobmetrics.functions.salary import band_start, periods_per_year, to_cents
from jobmetrics.functions.skills import FILLER_WORDS, PUNCTUATION, skill_mentions
from jobmetrics.functions.tallies import (
    negated_tally,
    sum_tallies,
    row_tally,
    tally_mean,
)
from tests.sessions import settings


def assert_maps(
    spark, column_fn: Callable[[Column], Column], expected: Mapping, data_type="string"
):
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    results = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
    assert dict(zip(expected, results, strict=True)) == expected


def test_header_normalization(spark):
    expected = {
        "Job ID": "job_id",
        "Full-Time/Part-Time indicator": "full_time_part_time_indicator",
        " # Of  Posts ": "_#_of__posts_",
        "job_id": "job_id",
        "Éire.Ref": "éire.ref",
        "": "",
    }
    assert {header: normalize_name(header) for header in expected} == expected
    assert_maps(spark, normalized_name, expected)


def test_parse_date(spark):
    full_dates = [
        "2021-03-04",
        "2021-3-4",
        " 2021-03-04\t",
        "2021-03-04T00:00:00.000",
        "2021-03-04 am",
    ]
    invalid_dates = [
        None,
        "",
        "TBD",
        "03/14/2021",
        "2021-02-30",
        "2021-03T1",
        "20210304",
        "-2021",
    ]
    partial_dates = {"2021-03": date(2021, 3, 1), "2021": date(2021, 1, 1)}
    expected = (
        dict.fromkeys(full_dates, date(2021, 3, 4))
        | dict.fromkeys(invalid_dates)
        | partial_dates
    )
    assert_maps(spark, parse_date, expected)


def test_week_starts_on_utc_monday_regardless_of_session_timezone(spark):
    expected = {
        datetime(2024, 1, 7, 23, 59, tzinfo=UTC): date(2024, 1, 1),
        datetime(2024, 1, 8, 0, 0, tzinfo=UTC): date(2024, 1, 8),
        datetime(1969, 12, 28, 23, 0, tzinfo=UTC): date(1969, 12, 22),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_maps(spark, utc_week_start, expected, "timestamp")


def test_education_level_uses_highest_ranked_substring_match(spark):
    expected = {
        "Bachelor, or better a PHD": ("PhD", 6),
        "a doctorate": ("Doctorate", 6),
        "Master plumber": ("Masters", 5),
        "Undergraduate": ("Graduate", 5),
        "high school graduate": ("Graduate", 5),
        "Bachelor’s": ("Bachelors", 4),
        "associated trades": ("Associates", 2),
        "vocational high school": ("Vocational", 1),
        "High School": ("HighSchool", 1),
        "Ph.D., baccalaureate or high  school": ("Other", 0),
        None: ("Other", 0),
    }
    assert_maps(spark, lambda text: classify(F.lower(text), EDUCATION_RULES), expected)


def test_classify_with_custom_rules_and_word_matching(spark):
    rules = [KeywordRule("C++", "Systems", 2), KeywordRule("pilot", "Helm", 1)]
    expected = {
        "pilots, c++": "Systems",
        "2pilots": "Helm",
        "copilot": "Other",
        "ccc": "Other",
    }
    assert_maps(spark, lambda text: classify(text, rules, as_word)["label"], expected)


def test_years_of_experience(spark):
    expected = {
        "Three Years, or 5 years": 3,
        "100 years or 07 years": 7,
        "someone year, x2 years, (ten year)": 10,
        "1-2 years": 2,
        "2  years, eleven years": None,
        None: None,
    }
    assert_maps(spark, required_years, expected)


def test_maps_locations_to_areas(spark):
    expected = {
        "Queens or the BRONX, New York": "bronx",
        "(Staten Island)": "staten island",
        "NY, NY 10007": "city",
        "nyc-wide": "city",
        **dict.fromkeys(
            ["NY,NY", "N.Y.", "Queensmere", "ébronx", "nyc_1", ""], "unmatched"
        ),
        None: "unknown",
    }
    assert_maps(spark, area, expected)


def test_skill_mentions(spark):
    expected = {
        "SQL;;sql | Node.js/(C++)": ["sql", "sql", "nodejs", "c++"],
        "python ), ( python": ["python "],
        "r, 3d, and, Etc.,,": [],
        "knots\n,good\nsense,\tknots": ["knots\n"],
        None: None,
    }
    assert_maps(spark, skill_mentions, expected)


def test_skill_mentions_matches_python_reference_on_random_input(spark):
    def is_skill(token: str) -> bool:
        is_single_line = len(token.splitlines()) == 1
        return (
            len(token) > 1
            and "a" <= token[0] <= "z"
            and is_single_line
            and token not in FILLER_WORDS
        )

    def extract_skills(text: str) -> list[str]:
        tokens = text.lower().translate(str.maketrans(";/|", ",,,")).split(",")
        punctuation_table = str.maketrans("", "", PUNCTUATION)
        return [
            *filter(
                is_skill,
                (token.strip(" ").translate(punctuation_table) for token in tokens),
            )
        ]

    rng = random.Random(1)
    line_breaks = [
        "\n",
        "\r",
        "\r\n",
        "\x85",
        "\N{LINE SEPARATOR}",
        "\N{PARAGRAPH SEPARATOR}",
    ]
    fragments = [*"aaaaZZZZ7é🚢,;/|   \t\xa0-", "or", *PUNCTUATION, *line_breaks]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]
    assert_maps(spark, skill_mentions, {text: extract_skills(text) for text in texts})


def test_csv_round_trip_on_random_tables(spark):
    rng, expected = random.Random(2), {}
    characters = 'aé🚢 ,,""\r\n\\\t\0\N{LINE SEPARATOR}'
    for _ in range(2000):
        rows = [
            [
                "".join(rng.choices(characters, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(rows)
        expected[buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))] = rows
    assert_maps(
        spark, lambda text: F.transform(split_records(text), split_fields), expected
    )


def test_pay_periods_bands_and_rounding(spark):
    assert_maps(
        spark,
        periods_per_year,
        {" HOURLY ": 2080, "Daily": 260, "day": None, None: None},
    )
    expected_bands = {
        0.0: 0,
        10_000.0: 10_000,
        math.nextafter(30_000, 0): 20_000,
        -0.5: -10_000,
    }
    assert_maps(spark, lambda pay: band_start(pay, 10_000), expected_bands, "double")
    expected_rounded = {
        0.125: 0.13,
        math.nextafter(0.125, 0): 0.13,
        0.1249: 0.12,
        -0.125: -0.13,
    }
    assert_maps(spark, to_cents, expected_rounded, "double")


def test_retracting_large_values_from_aggregate_preserves_precision(spark):
    values = [0.1, 0.2, 1e17, 3e18, 1e300, math.inf, None]
    amounts_df = spark.createDataFrame([(value,) for value in values], "pay double")
    pay = F.col("pay")
    retractions_df = (
        amounts_df.filter(pay > 1).select(row_tally(pay)).select(negated_tally())
    )
    totals_df = (
        amounts_df.select(row_tally(pay)).union(retractions_df).select(sum_tallies())
    )
    assert totals_df.select("tally_rows", tally_mean()).first() == (2, 0.15)


def test_digests_match_iff_rows_are_equal(spark):
    strings = [None, "", "a", "aa", "a,", "null", "þ", "ÿ", "\0"]
    numbers = [None, 0.0, -0.0, math.nan, 0.1, math.nextafter(0.1, 1)]
    arrays = [None, [], [None], ["a", "b"], ["a, b"]]
    df = spark.createDataFrame(
        list(itertools.product(strings, strings, numbers, arrays)),
        "`a.b` string, c string, d double, e array<string>",
    )
    hashed_df = df.withColumn("digest", row_digest(df.schema))
    distinct_count = df.distinct().count()
    assert hashed_df.distinct().count() == distinct_count
    assert hashed_df.select("digest").distinct().count() == distinct_count
