"""Check that every job with a reference SQL definition produces the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from jobmetrics.catalog import JOBS
from jobmetrics.definitions import definition_files
from tests.comparison import assert_matches_reference_sql
from tests.sessions import LARGE_DATA_SETTINGS, settings

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in definition_files()]

# Jobs that use a different execution plan for large lookup tables or skewed keys.
SIZE_SENSITIVE_JOBS = [
    "agency_pay_effects",
    "salary_outliers",
    "salary_rank_in_category",
    "title_pay_benchmark",
    "title_families",
    "skill_pay_premium",
    "skill_association_rules",
    "merge_posting_updates",
    "refresh_category_totals",
    "posting_version_history",
    "salary_revisions",
]

CASES = [
    *((name, "as_if_huge") for name in SIZE_SENSITIVE_JOBS),
    *(
        (name, dataset)
        for dataset in ("sample", "awkward", "empty")
        for name in JOBS_WITH_REFERENCE_SQL
    ),
]


@pytest.fixture(scope="module")
def comparisons(
    spark, request, sample_data, awkward_data, empty_data
) -> Iterator[dict]:
    """Run the selected cases concurrently, since query planning dominates runtime on small data."""
    data_dirs = {"sample": sample_data, "empty": empty_data}

    def run_comparison(name: str, dataset: str) -> None:
        session = spark.newSession()
        data_dir = data_dirs.get(dataset, awkward_data)
        with settings(session, LARGE_DATA_SETTINGS if dataset == "as_if_huge" else {}):
            assert_matches_reference_sql(JOBS[name](session, data_dir), name, data_dir)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_comparison, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(comparisons: dict[tuple, Future], name, data):
    comparisons[name, data].result()
