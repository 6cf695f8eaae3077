"""Test audit and breakdown jobs on small inputs with hand-computed expected results."""

import math
from datetime import date

from jobmetrics.catalog import JOBS
from tests.builders import SCHEMAS, make_dataframe, posting, update
from tests.comparison import assert_same_rows


def run(spark, job_name: str, postings=(), **other_tables):
    """Run the named job on the given rows and return its result."""
    tables = {"postings": postings} | other_tables
    return JOBS[job_name](
        spark, {table: make_dataframe(spark, tables[table], table) for table in tables}
    )


def with_job_ids(*rows: dict) -> list[dict]:
    return [row | {"job_id": job_id} for job_id, row in enumerate(rows)]


def test_archive_counts_copies_and_updates_per_version(spark):
    reversed_range = posting(salary_range_to=39_999.0)
    updates = [update(1, 1), update(1, 1), update(2, 2), update(3, 3, pay=7)]
    updates.append(update(4, 4, change_type="withdraw"))
    postings = [posting(), posting(), posting(), reversed_range]
    versions_df = run(
        spark, "union_posting_versions", postings, posting_updates=updates
    )
    counts_df = versions_df.select("salary_range_to", "export_copies", "update_count")
    assert_same_rows(counts_df, [(50_000.0, 3, 2), (39_999.0, 1, 0), (7.0, 0, 1)])


def test_keyword_rules_resolve_by_ascending_priority_then_rule_id(spark):
    rules = [
        (1, "level", "business_title", 2, "senior", "Senior", 2),
        (3, "level", "business_title", 1, "CHIEF", "Chief", 3),
        (2, "level", "business_title", 1, "ate", "Officer", 1),
    ]
    rules = [dict(zip(SCHEMAS["keyword_rules"].names, rule)) for rule in rules]
    postings = [
        posting(business_title=title) for title in ("Senior Chief", "Chief Mate", None)
    ]
    labels_df = run(spark, "keyword_rule_labels", postings, keyword_rules=rules)
    expected = [("Senior Chief", 3, "Chief", 3), ("Chief Mate", 2, "Officer", 1)]
    expected.append((None, None, "Other", 0))
    assert_same_rows(labels_df.drop("job_id", "posting_type", "rule_set"), expected)


def test_cleaning_audit_counts_each_row_once(spark):
    postings = [
        posting(),
        posting(),
        posting(post_until="TBD"),
        posting(math.nan, posting_date="TBD"),
    ]
    postings += [posting(math.inf), posting(salary_range_to=1.0)]
    assert_same_rows(
        run(spark, "cleaning_audit", postings), [("Ferry Office", 6, 1, 1, 1, 1, 2, 1)]
    )


def test_pay_effects_compare_within_titles(spark):
    samples = [
        ("A", "1", 40),
        ("B", "1", 10),
        ("A", "2", 400),
        ("B", "2", 100),
        ("B", None, 9),
    ]
    postings = [
        posting(pay, agency=agency, title_code_no=code) for agency, code, pay in samples
    ]
    assert_same_rows(
        run(spark, "agency_pay_effects", postings), [("A", 2, 2.0), ("B", 2, 0.5)]
    )


def test_rolling_mean_excludes_postings_after_24_months(spark):
    samples = [
        (10, "2020-01-31"),
        (20, "2020-01-01"),
        (60, "2021-12-31"),
        (80, "2022-01-01"),
    ]
    monthly_df = run(
        spark, "agency_rolling_salary", [posting(p, posting_date=d) for p, d in samples]
    )
    rows = [row[1:] for row in monthly_df.orderBy("month_start").collect()]
    assert len(rows) == 25 and rows[1] == (date(2020, 2, 1), 0, 2, 15)
    assert rows[-2:] == [(date(2021, 12, 1), 1, 3, 30), (date(2022, 1, 1), 1, 2, 70)]


def test_yearly_growth_compares_only_consecutive_years(spark):
    samples = [(10, "2020"), (10, "2021"), (20, "2021"), (5, "2023")]
    growth_df = run(
        spark,
        "category_yearly_growth",
        [posting(p, posting_date=d) for p, d in samples],
    )
    expected = [
        (2020, 1, 10.0, None, None),
        (2021, 2, 15.0, 2.0, 1.5),
        (2023, 1, 5.0, None, None),
    ]
    assert_same_rows(growth_df.drop("job_category"), expected)


def test_subtotals_are_distinguished_from_null_group_keys(spark):
    totals_df = run(
        spark, "agency_category_year_totals", [posting(10), posting(30, agency=None)]
    )
    assert totals_df.count() == 4 * 2 + 4
    agency_totals_df = totals_df.filter("rolled_up IN (3, 7)").drop(
        "job_category", "posting_year"
    )
    expected = [(3, "Ferry Office", 1, 10.0, 10.0), (3, None, 1, 30.0, 30.0)]
    assert_same_rows(agency_totals_df, [*expected, (7, None, 2, 20.0, 30.0)])


def test_tied_salaries_share_rank_and_leave_gap(spark):
    ranks_df = run(
        spark, "salary_rank_in_category", with_job_ids(*map(posting, [9, 5, 5, 1]))
    )
    expected = [(0, 1, 1.0), (1, 2, 0.75), (2, 2, 0.75), (3, 4, 0.25)]
    assert_same_rows(
        ranks_df.select("job_id", "pay_rank", "share_at_or_below"), expected
    )


def test_revisions_skip_invalid_and_unchanged_salaries(spark):
    updates = [
        update(n, n, pay=pay) for n, pay in enumerate([10, 10, math.nan, 30, 20])
    ]
    revisions_df = run(spark, "salary_revisions", posting_updates=updates)
    expected = [(3, 10.0, 30.0, "raise"), (4, 30.0, 20.0, "cut")]
    assert_same_rows(revisions_df.drop("job_id", "posting_type", "agency"), expected)


def test_lift_counts_only_postings_with_skills(spark):
    skill_lists = (
        ["radar, knots, radar"] * 5 + ["knots, sonar"] * 3 + ["sonar"] * 2 + [None] * 7
    )
    postings = with_job_ids(
        *[posting(8, preferred_skills=skills) for skills in skill_lists]
    )
    assert_same_rows(
        run(spark, "skill_pairs", postings),
        [("knots", "radar", 5, 5 * 10 / (8 * 5), 8.0)],
    )


def test_skill_premium_is_relative_to_category_average(spark):
    postings = [posting(30, preferred_skills="radar")] * 10 + [posting(10)] * 10
    postings += [posting(99, preferred_skills="sonar", job_category="Law")] * 9
    premiums_df = run(spark, "skill_pay_premium", with_job_ids(*postings))
    assert_same_rows(premiums_df, [("radar", 10, 30.0, 20.0, 1.5)])


def test_skill_demand_compares_two_24_month_windows(spark):
    skills_by_date = {
        "2024-03-01": None,
        "2022-03-01": "radar",
        "2022-02-28": "radar, knots",
    }
    skills_by_date["2020-02-29"] = "sails"
    postings = [
        posting(posting_date=day, preferred_skills=skills)
        for day, skills in skills_by_date.items()
    ]
    expected = [("radar", 1, 1, 0.5, 1.0), ("knots", 0, 1, 0.0, 1.0)]
    assert_same_rows(run(spark, "skill_demand_shift", postings), expected)


def test_skill_ranking_breaks_ties_by_name(spark):
    skill_lists = ["sonar, radar", "sonar; knots; Sonar", None, ""]
    ranked_df = run(
        spark,
        "top_skills_per_category",
        [posting(preferred_skills=s) for s in skill_lists],
    )
    expected = [(1, "sonar", 2, 0.5), (2, "knots", 1, 0.25), (3, "radar", 1, 0.25)]
    assert_same_rows(ranked_df.drop("job_category"), expected)


def test_vacancies_are_deduplicated_by_job_id_unless_null(spark):
    postings = [
        posting(number_of_positions=2),
        posting(posting_type="Internal", number_of_positions=3),
    ]
    postings += [
        posting(1, job_id=None),
        posting(2, job_id=None),
        posting(job_id=2, posting_type=None),
    ]
    assert_same_rows(
        run(spark, "vacancies_by_agency", postings),
        [("Ferry Office", 5, 4, 0, 2, 1, 3)],
    )


def test_column_profile_distinguishes_nulls_blanks_and_nan(spark):
    samples = [("é🚢", math.nan), ("  ", math.nan), ("", 0.0), (None, -0.0)]
    profile_df = run(
        spark, "posting_column_profile", [posting(pay, agency=a) for a, pay in samples]
    )
    expected = [("agency", 4, 1, 3, 2, 2), ("salary_range_to", 4, 0, 2, None, None)]
    assert_same_rows(
        profile_df.filter("column_name IN ('agency', 'salary_range_to')"), expected
    )


def test_date_audit_groups_by_format_pattern(spark):
    postings = [posting(), posting(posting_date="2021-02-30", post_until="TBD")]
    expected = [("posting_date", "9999-99-99", 2, 1, "2021-02-30")]
    expected.append(("post_until", "AAA", 1, 1, "TBD"))
    assert_same_rows(run(spark, "date_format_audit", postings), expected)


def test_conflicting_listings_ignore_exact_duplicates(spark):
    postings = [
        posting(1),
        posting(2, posting_date="2024-04"),
        posting(job_id=2),
        posting(job_id=2),
    ]
    expected = [(1, "External", 2, 1.0, 2.0, date(2024, 3, 1), date(2024, 4, 1))]
    assert_same_rows(run(spark, "conflicting_listings", postings), expected)


def test_gaps_require_both_internal_and_external_listings(spark):
    internal_posting = posting(9, posting_type="Internal", posting_date="2024-02-27")
    gaps_df = run(
        spark,
        "internal_external_gaps",
        [posting(5), internal_posting, posting(job_id=2)],
    )
    assert_same_rows(gaps_df, [("Ferry Office", 1, 1, 0, 1, 3.0)])
