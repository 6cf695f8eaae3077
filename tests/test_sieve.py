"""Test that pre-filtering rows with a bitmap gives the same results as a full shuffle."""

import math

import pytest
from pyspark.sql import functions as F

from jobmetrics.operators import sieve
from tests.comparison import assert_same_rows, rows_of


@pytest.mark.parametrize("bitmap_words", [1, 2**21])
def test_results_are_exact_at_any_bitmap_saturation(
    spark, as_if_huge, monkeypatch, bitmap_words
):
    monkeypatch.setattr(sieve, "_BITMAP_WORDS", bitmap_words)
    rows = [(str(n % 150), "x", 1.0) for n in range(200)] + [("hot", "x", 2.0)] * 30
    rows += [("a", None, 1.0), (None, "a", 1.0), ("z", "z", 0.0), ("z", "z", -0.0)]
    rows += [(None, None, None), ("n", None, math.nan)] * 2
    df = spark.createDataFrame(rows, "a string, b string, `c.d` double")
    assert_same_rows(sieve.distinct_rows(df), rows_of(df.distinct()))
    counts_df = sieve.aggregate_duplicates(
        df, ["a", "b"], copies=sieve.DuplicateAggregate(F.count("*"), F.lit(1))
    )
    assert_same_rows(counts_df, rows_of(df.groupBy("a", "b").count()))

    keys = [(None, "a"), (None, None), *((str(n), "x") for n in range(40))]
    unmatched_df = sieve.anti_join_null_safe(
        df.select("a", "b"), spark.createDataFrame(keys, ["a", "b"])
    )
    assert_same_rows(unmatched_df, [row[:2] for row in rows if row[:2] not in keys])
