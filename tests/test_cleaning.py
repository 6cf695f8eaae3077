"""Tests for column normalization, cleaning, enrichment, labeling and the curated table."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from jobmetrics.catalog import JOBS
from jobmetrics.operators.cleaning import (
    clean,
    curate,
    enrich,
    normalize_columns,
    prepare_keyed_postings,
)
from jobmetrics.plans.curation.curated import enrich_postings, sql_over_postings
from jobmetrics.plans.curation.labels import keyword_rule_labels, label_postings
from jobmetrics.plans.curation.quality import rejected_postings
from jobmetrics.schema import POSTING_COLUMNS
from jobmetrics.sources.outputs import read_output
from jobmetrics.sources.postings import read_postings
from jobmetrics.sources.tables import read_table
from tests.builders import make_dataframe, posting, write_data
from tests.comparison import assert_matches_reference_sql, assert_same_rows, rows_of


def test_normalize_columns_renames_and_preserves_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Job ID", "Division/Work Unit", "Ref. No"])
    assert normalize_columns(df).columns == ["job_id", "division_work_unit", "ref._no"]


def test_normalize_columns_rejects_name_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Job ID", "Agency", "job-id"])
    with pytest.raises(ValueError, match="'Job ID', 'job-id'"):
        normalize_columns(df)


def test_clean_drops_invalid_posting_dates_and_salary_ranges(spark):
    valid_rows = [
        posting(pay=0),
        posting(pay=-5),
        posting(post_until="TBD"),
        posting(post_until="1999"),
    ]
    invalid_rows = [
        posting(job_id=2, **overrides)
        for overrides in (
            {"posting_date": None},
            {"posting_date": "2021-02-30"},
            {"salary_range_to": 39_999.0},
            {"salary_range_from": None},
            {"salary_range_to": math.nan},
            {"salary_range_to": math.inf},
        )
    ]
    assert rows_of(
        clean(make_dataframe(spark, valid_rows + invalid_rows)).select("job_id")
    ) == [(1,)] * len(valid_rows)


def test_deduplicates_before_parsing_dates(spark):
    raw_df = make_dataframe(
        spark, [posting(), posting(), posting(posting_date="2024-3-1")]
    )
    expected = [(date(2024, 3, 1),)] * 2
    assert rows_of(clean(raw_df).select("posting_date")) == expected
    assert rows_of(curate(raw_df, "posting_date")) == expected


def test_enrich_adds_salary_midpoint_and_education(spark):
    raw_df = make_dataframe(
        spark, [posting(minimum_qual_requirements="A Master of Arts")]
    )
    enriched_df = enrich(clean(raw_df))
    assert enriched_df.columns == [
        *POSTING_COLUMNS,
        "avg_salary",
        "education_level",
        "edu_rank",
    ]
    assert enriched_df.first()[-3:] == (45_000, "Masters", 5)


@pytest.mark.parametrize(
    ("pay_type", "date_type"), [("int", "timestamp"), ("string", "date")]
)
def test_curate_handles_inferred_column_types(spark, pay_type, date_type):
    # As strings the first amount sorts after the second, and as integers their sum overflows.
    raw_df = make_dataframe(spark, [posting()]).withColumns(
        {
            "salary_range_from": F.lit(900_000_000).cast(pay_type),
            "salary_range_to": F.lit(2_000_000_000).cast(pay_type),
            "posting_date": F.col("posting_date").cast(date_type),
        }
    )
    assert rows_of(curate(raw_df, "posting_date", "avg_salary")) == [
        (date(2024, 3, 1), 1.45e9)
    ]


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    raw_df = make_dataframe(spark, [posting()]).withColumn(
        "level", F.explode(F.lit(["A", "B", "B"]))
    )
    assert_same_rows(curate(raw_df, "level"), [("A",), ("B",)])


def test_digest_deduplication_matches_full_row_deduplication(spark, awkward_data):
    raw_df = read_postings(spark, awkward_data)
    expected_df = enrich(clean(raw_df))
    assert_same_rows(
        curate(raw_df.union(raw_df), *expected_df.columns), rows_of(expected_df)
    )


def test_rerun_overwrites_curated_table(spark, tmp_path, output_dir):
    for job_id in (1, 2):
        data_dir = write_data(tmp_path / str(job_id), postings=[posting(job_id=job_id)])
        enrich_postings(spark, data_dir, output_dir)
    curated_df = read_output(spark, f"{output_dir}/curated_postings")
    assert rows_of(curated_df.select("job_id")) == [(2,)]


@pytest.fixture(scope="module")
def curated_folder(spark, awkward_data, tmp_path_factory) -> str:
    curated_dir = str(tmp_path_factory.mktemp("curated"))
    enrich_postings(spark, awkward_data, curated_dir)
    return curated_dir


@pytest.mark.parametrize(
    "name",
    ["kpi_report", "sql_over_postings", "vacancies_by_agency", "salary_by_experience"],
)
def test_jobs_on_curated_table_match_reference_sql(
    spark, awkward_data, curated_folder, name
):
    assert_matches_reference_sql(JOBS[name](spark, curated_folder), name, awkward_data)


def test_jobs_accept_dataframe_inputs(spark):
    raw_df = make_dataframe(spark, [posting(1), posting(1), posting(3)])
    for inputs in ({"postings": raw_df}, {"curated_postings": enrich(clean(raw_df))}):
        assert rows_of(JOBS["top_categories"](spark, inputs)) == [("Transit", 2, 2)]


def test_quarantine_preserves_all_columns(spark, tmp_path, output_dir):
    invalid_row = posting(
        posting_date="", salary_range_to=None, job_description="Ties up boats"
    )
    rejected_postings(
        spark,
        write_data(tmp_path, postings=[invalid_row, invalid_row, posting()]),
        output_dir,
    )
    quarantined_rows = (
        read_output(spark, f"{output_dir}/quarantine").toArrow().to_pylist()
    )
    assert quarantined_rows == [
        invalid_row | {"reason": "unreadable_date", "copies": 2}
    ]


def test_parameterized_sql_on_custom_view(spark, tmp_path):
    data_dir = write_data(
        tmp_path, postings=[posting(10), posting(20), posting(20), posting(30)]
    )
    query = "SELECT sum(avg_salary) FROM offers WHERE avg_salary > :floor"
    result_df = sql_over_postings(spark, data_dir, query, "offers", {"floor": 15})
    assert rows_of(result_df) == [(50,)]
    assert spark.table("offers").count() == 3


def test_paginated_rules_match_reference_sql(spark, awkward_data):
    raw_df, rules_df = (
        read_table(spark, awkward_data, name) for name in ("postings", "keyword_rules")
    )
    keep_columns = ["job_id", "posting_type", "business_title"]
    labeled_df = label_postings(
        prepare_keyed_postings(raw_df), rules_df, keep_columns, rules_per_page=3
    )
    assert_matches_reference_sql(labeled_df, "keyword_rule_labels", awkward_data)


def test_rules_apply_to_curated_table(spark, awkward_data):
    rules_df = read_table(spark, awkward_data, "keyword_rules")
    inputs = {
        "curated_postings": enrich_postings(spark, awkward_data),
        "keyword_rules": rules_df,
    }
    assert_matches_reference_sql(
        keyword_rule_labels(spark, inputs), "keyword_rule_labels", awkward_data
    )
