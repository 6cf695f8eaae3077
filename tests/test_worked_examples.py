"""Tests for the analyses, using small inputs with hand-computed expected results."""

from collections.abc import Sequence
from datetime import date

from jobmetrics.plans.changes.activity import edited_fields, listing_survival
from jobmetrics.plans.curation.naming import name_variants, postings_by_field
from jobmetrics.plans.pay.comparisons import title_pay_benchmark
from jobmetrics.plans.pay.distribution import salary_corrections
from jobmetrics.plans.pay.trends import like_for_like_pay_growth
from jobmetrics.plans.vacancies.openings import repost_runs
from tests.builders import make_dataframe, posting, update
from tests.comparison import assert_same_rows


def postings(spark, *rows: dict) -> dict:
    """Build job inputs from the rows, assigning each a unique job_id to avoid duplicates."""
    return {
        "postings": make_dataframe(
            spark, [row | {"job_id": i} for i, row in enumerate(rows)]
        )
    }


def make_change_feed_inputs(spark, *rows: dict, earlier: Sequence[dict] = ()) -> dict:
    updates_df = make_dataframe(spark, rows, "posting_updates")
    return {"posting_updates": updates_df, "postings": make_dataframe(spark, earlier)}


def test_pay_benchmark_uses_other_agencies_in_preceding_365_days(spark):
    offers = [
        ("A", "2023-12-31", 1),
        ("A", "2023-06-01", 2),
        ("B", "2023-12-31", 10),
        ("B", "2022-12-31", 30),
        ("B", "2022-12-30", 100),
        ("B", "2024-01-01", 200),
        (None, "2023-12-31", 400),
    ]
    rows = [
        posting(pay, agency=agency, posting_date=day, title_code_no="7")
        for agency, day, pay in offers
    ]
    benchmark_df = title_pay_benchmark(spark, postings(spark, *rows)).filter(
        "job_id IN (0, 6)"
    )
    assert_same_rows(
        benchmark_df.select("peer_count", "peer_salary"), [(2, 20.0), (0, None)]
    )


def test_repost_run_ends_when_gap_exceeds_180_days(spark):
    posting_dates = ["2023-01-01", "2023-06-30", "2023-12-28"]
    inputs = postings(
        spark,
        *[
            posting(posting_date=day, division_work_unit="Docks")
            for day in posting_dates
        ],
    )
    runs_df = repost_runs(spark, inputs).select(
        "first_posted", "last_posted", "times_posted"
    )
    assert_same_rows(runs_df, [(date(2023, 1, 1), date(2023, 6, 30), 2)])


def test_salary_corrections_classifies_data_entry_errors(spark):
    typical_rows = [posting(pay) for pay in range(40_000, 60_000, 500)]
    error_rows = [
        posting(salary_range_to=500_000.0),
        *map(posting, [450_000, 25, 200, 99_000_000]),
    ]
    corrections_df = salary_corrections(
        spark, postings(spark, *typical_rows, *error_rows)
    )
    expected = [
        ("extra_digit_at_top", 40_000.0, 50_000.0),
        ("extra_digit_at_both_ends", 45_000.0, 45_000.0),
        ("hourly_rate", 52_000.0, 52_000.0),
        ("daily_rate", 52_000.0, 52_000.0),
    ]
    assert_same_rows(
        corrections_df.select("likely_error", "proposed_from", "proposed_to"), expected
    )


def test_salary_corrections_ignores_valid_high_salary(spark):
    typical_rows = [posting(pay) for pay in range(30_000, 110_000, 2000)]
    assert salary_corrections(
        spark, postings(spark, *typical_rows, posting(190_000))
    ).isEmpty()


def test_pay_growth_controls_for_changes_in_title_mix(spark):
    offers = [
        ("2023", "1", 10),
        ("2023", "2", 100),
        ("2024", "1", 11),
        ("2024", "3", 999),
    ]
    offers += [("2024", "2", 110)] * 5
    rows = [
        posting(pay, posting_date=year, title_code_no=code)
        for year, code, pay in offers
    ]
    expected = [("Transit", 2023, 2, 0, None), ("Transit", 2024, 7, 6, 1.1)]
    assert_same_rows(like_for_like_pay_growth(spark, postings(spark, *rows)), expected)


def test_compound_categories_split_only_into_known_categories(spark):
    pay_by_category = {
        "Law, Order": 1,
        "Sea Transit": 3,
        "Sea Transit Law, Order": 5,
        "Law, Order ": 7,
    }
    inputs = postings(
        spark,
        *[
            posting(pay, job_category=category)
            for category, pay in pay_by_category.items()
        ],
    )
    expected_fields = [("Law, Order", 3, 1, 13 / 3), ("Sea Transit", 2, 1, 4.0)]
    assert_same_rows(postings_by_field(spark, inputs), expected_fields)
    expected_variants = [("job_category", "Law, Order ", 1, "Law, Order", 1)]
    assert_same_rows(name_variants(spark, inputs), expected_variants)


def test_field_matching_normalizes_case_and_whitespace(spark):
    categories = [
        "Law",
        "Law",
        "LAW",
        "Sea Transit",
        "sea  transit LAW ",
        "Air Law",
        " ",
        None,
    ]
    inputs = postings(
        spark, *[posting(10, job_category=category) for category in categories]
    )
    expected = [("Law", 4, 1), ("Sea Transit", 2, 1), ("Air Law", 1, 0), (None, 2, 0)]
    assert_same_rows(postings_by_field(spark, inputs).drop("mean_salary"), expected)


def test_edits_are_compared_in_event_time_order(spark):
    changed_fields = {"business_title": None, "post_until": "2025"}
    inputs = make_change_feed_inputs(
        spark,
        update(3, 1, published=9),
        update(2, 2, **changed_fields),
        update(1, 3, **changed_fields),
    )
    expected = [("changed", field, 1) for field in changed_fields]
    expected += [("unchanged", None, 1), ("no_earlier_version", None, 1)]
    assert_same_rows(edited_fields(spark, inputs).drop("agency"), expected)


def test_first_edit_is_compared_with_most_similar_existing_posting(spark):
    existing_postings = [
        posting(business_title="Mate"),
        posting(7, business_title="Cook"),
        posting(job_id=2),
    ]
    edits_df = edited_fields(
        spark, make_change_feed_inputs(spark, update(1, 1), earlier=existing_postings)
    )
    assert_same_rows(edits_df, [("Ferry Office", "changed", "business_title", 1)])


def test_recent_listing_is_censored_at_end_of_observation_window(spark):
    new_listing_fields = {"change_type": "new", "posting_date": "TBD"}
    new_listings = [
        update(i, day, job_id=i, **new_listing_fields)
        for i, day in enumerate([0, 0, 0, 20])
    ]
    withdrawals = [
        update(9 + i, day, job_id=i, change_type="withdraw")
        for i, day in enumerate([3, 21])
    ]
    survival_df = listing_survival(
        spark, make_change_feed_inputs(spark, *new_listings, *withdrawals)
    )
    assert_same_rows(
        survival_df.drop("agency"), [(0, 4, 1, 0, 3 / 4), (3, 2, 1, 0, 3 / 8)]
    )


def test_listing_duration_spans_posting_date_to_withdrawal_or_expiry(spark):
    initial_edit = update(1, 0, job_id=1, posting_date="2023-12-04")
    withdrawals = [
        update(1 + job_id, 7, job_id=job_id, change_type="withdraw")
        for job_id in (1, 2, 3, 9)
    ]
    existing_postings = [
        posting(job_id=2, posting_date="2023-12-25"),
        posting(job_id=3, posting_date="2023-01-01", post_until="2023-01-08"),
        posting(job_id=4, posting_date="2023-01-01", post_until="2099-12-31"),
    ]
    survival_df = listing_survival(
        spark,
        make_change_feed_inputs(
            spark, initial_edit, *withdrawals, earlier=existing_postings
        ),
    )
    expected = [
        (1, 4, 0, 1, 0.75),
        (2, 3, 1, 0, 0.5),
        (5, 2, 1, 0, 0.25),
        (None, 1, 1, 0, None),
    ]
    assert_same_rows(survival_df.drop("agency"), expected)
