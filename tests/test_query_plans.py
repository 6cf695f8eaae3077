"""Test the physical plan properties that determine how jobs scale to large data."""

import re

import pytest

from jobmetrics.catalog import JOBS
from jobmetrics.plans.curation.curated import enrich_postings
from tests.sessions import physical_plan


@pytest.fixture
def plan_of(spark, sample_data):
    return lambda name, data_dir=sample_data: physical_plan(JOBS[name](spark, data_dir))


def scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    "name", ["top_categories", "cleaning_audit", "keyword_rule_labels"]
)
def test_deduplication_does_not_shuffle_descriptions(plan_of, name):
    nodes = [
        line
        for line in plan_of(name).splitlines()
        if re.search("Exchange|Aggregate", line)
    ]
    assert nodes
    assert not any("job_description" in node for node in nodes)


def test_duplicate_insensitive_job_prunes_unused_columns(plan_of):
    assert scanned_columns(plan_of("top_posting_per_agency")) == {
        "agency",
        "business_title",
        "posting_date",
        "salary_range_from",
        "salary_range_to",
    }


@pytest.mark.parametrize(
    "name", ["salary_by_experience", "sql_over_postings", "csv_to_sql_answer"]
)
def test_filters_are_pushed_down_through_deduplication(plan_of, name):
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan_of(name))
    assert "EqualTo(salary_frequency,Annual)" in pushed_filters


def test_sql_query_prunes_unused_columns(plan_of):
    expected = {"posting_date", "education_level", "avg_salary", "salary_frequency"}
    assert scanned_columns(plan_of("sql_over_postings")) == expected


def test_anchor_date_uses_column_pruned_scan(plan_of):
    scans = re.findall("ReadSchema: .*", plan_of("agency_trailing_salary"))
    assert len(scans) > 1
    assert sum("job_description" in scan for scan in scans) == 1


@pytest.mark.parametrize(
    "name",
    [
        "education_salary_correlation",
        "education_correlation_by_category",
        "salary_regression",
    ],
)
def test_education_level_is_evaluated_once_per_row(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("lower(minimum_qual_requirements") == plan.count("ReadSchema") == 1
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_paying_skills")
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_skills_per_category"))


def test_kpi_on_curated_table_prunes_columns_and_shuffles_once(
    spark, plan_of, sample_data, output_dir
):
    enrich_postings(spark, sample_data, output_dir)
    plan = plan_of("top_categories", output_dir)
    assert scanned_columns(plan) == {"job_category", "avg_salary"}
    assert plan.count("Exchange") == 1
