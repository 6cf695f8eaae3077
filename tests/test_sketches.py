"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobmetrics.plans.sketches import counts, percentiles
from jobmetrics.sources.outputs import read_output
from tests.builders import make_dataframe, posting
from tests.comparison import assert_same_rows, get_reference_rows


@pytest.fixture(params=["larger_sample_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_in_rank(estimates_df, values_by_agency: dict) -> None:
    rows = estimates_df.collect()
    assert Counter(row.agency for row in rows) == Counter(values_by_agency.keys())
    for row in rows:
        values = sorted(values_by_agency[row.agency])
        size = len(values)
        tolerance = math.ceil(len(values) / 100)
        assert row.job_count == size
        assert row.p10_salary <= row.p50_salary <= row.p90_salary
        for percentile in (10, 50, 90):
            rank = math.ceil(percentile * size / 100)
            low = values[max(rank - tolerance, 1) - 1]
            high = values[min(rank + tolerance, size) - 1]
            assert low <= row[f"p{percentile}_salary"] <= high


def test_percentiles_for_all_months_and_filtered_period(spark, data_dir, output_dir):
    all_salaries = defaultdict(list)
    recent_salaries = defaultdict(list)
    for row in get_reference_rows("enrich_postings", data_dir):
        all_salaries[row["agency"]].append(row["avg_salary"])
        if row["posting_date"].year >= 2022:
            recent_salaries[row["agency"]].append(row["avg_salary"])

    estimates_df = percentiles.approx_salary_percentiles(spark, data_dir, output_dir)
    assert_close_in_rank(estimates_df, all_salaries)
    sketches_df = read_output(spark, f"{output_dir}/salary_sketches")
    recent_sketches_df = sketches_df.filter(F.year("month_start") >= 2022)
    assert_close_in_rank(
        percentiles.estimate_percentiles(recent_sketches_df), recent_salaries
    )


def test_percentiles_when_input_exceeds_sketch_capacity(spark):
    size = 300_007
    postings_df = spark.range(size).select(
        F.lit("A").alias("agency"),
        F.date_from_unix_date((F.col("id") / 100).cast("int")).alias("posting_date"),
        (F.col("id") * 7919 % size).cast("double").alias("avg_salary"),
    )
    estimates_df = percentiles.estimate_percentiles(
        percentiles.build_monthly_sketches(postings_df)
    )
    assert_close_in_rank(estimates_df, {"A": range(size)})


def test_distinct_counts(spark, data_dir):
    values_by_agency = defaultdict(lambda: (set(), set(), set()))
    for row in get_reference_rows("postings_with_skills", data_dir):
        jobs, titles, skills = values_by_agency[row["agency"]]
        jobs.add(row["job_id"])
        titles.add(row["business_title"])
        skills.update(row["skills"] or [])

    rows = counts.approx_distinct_by_agency(spark, data_dir).collect()
    assert Counter(row.agency for row in rows) == Counter(values_by_agency.keys())
    for agency, *estimates in rows:
        for estimate, distinct_values in zip(
            estimates, values_by_agency[agency], strict=True
        ):
            exact = len(distinct_values - {None})
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    job_ids = F.explode(F.sequence(F.lit(1), F.lit(40_000)))
    # Agency sizes range from one job to many thousands.
    raw_df = make_dataframe(spark, [posting()]).withColumn("job_id", job_ids)
    raw_df = raw_df.withColumn("agency", F.floor(F.log(1.5, "job_id")).cast("string"))
    duplicated_df = raw_df.union(raw_df).repartition(7)
    baseline = counts.approx_distinct_by_agency(spark, {"postings": raw_df}).collect()
    assert_same_rows(
        counts.approx_distinct_by_agency(spark, {"postings": duplicated_df}), baseline
    )
    exact_counts = dict(raw_df.groupBy("agency").count().collect())
    assert {row.agency: row.distinct_jobs for row in baseline} == pytest.approx(
        exact_counts, rel=0.05
    )


def assert_frequent_within_error(result_df, exact_counts: Counter) -> None:
    total = exact_counts.total()
    rows = result_df.collect()
    reported = {value for value, _, _ in rows}
    assert len(reported) == len(rows)
    assert reported >= {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    }
    for value, estimate, reported_total in rows:
        assert exact_counts[value] >= 0.004 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total
        assert reported_total == total


def test_frequent_skills(spark, data_dir):
    exact_counts = Counter(
        row["skill"] for row in get_reference_rows("posting_skills", data_dir)
    )
    assert_frequent_within_error(
        counts.approx_frequent_skills(spark, data_dir), exact_counts
    )


def test_frequent_values_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    frequent_value = F.floor(F.sqrt(F.pmod(F.xxhash64(row_id), F.lit(2500))))
    value = F.when(row_id % 3 == 0, frequent_value).otherwise(-row_id).cast("string")
    df = spark.range(0, 300_000, 1, 3).select(value.alias("value"))
    exact_counts = Counter(df.toArrow()["value"].to_pylist())
    assert_frequent_within_error(
        counts.find_frequent_values(df, "value", 0.005, 0.001), exact_counts
    )
