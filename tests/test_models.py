"""Tests for model holdout accuracy, data leakage, persistence and synthetic pattern recovery."""

import math
import random
from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from jobmetrics.operators.cleaning import clean, enrich
from jobmetrics.plans.models.category import predict_job_category, propose_categories
from jobmetrics.plans.models.salary import predict_salary, suggest_salaries
from jobmetrics.plans.models.segments import posting_segments
from jobmetrics.plans.models.similar_skills import related_skills
from jobmetrics.sources.outputs import read_output
from tests.builders import make_dataframe, posting, write_data
from tests.comparison import assert_same_rows, get_reference_rows, rows_of
from tests.sessions import settings

OLD, RECENT = "2019-05-01", "2024-05-01"
DECK_SKILLS = ["knots", "rigging", "navigation", "radar", "mooring", "first aid"]
DESK_SKILLS = ["python", "sql", "spreadsheets", "typing", "filing", "data modeling"]


def split_at_cutoff(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    latest = max(row["posting_date"] for row in rows)
    day = min(latest.day, 28) if latest.month == 2 else latest.day
    cutoff = latest.replace(year=latest.year - 2, day=day)
    train_rows = [row for row in rows if row["posting_date"] < cutoff]
    return train_rows, [row for row in rows if row["posting_date"] >= cutoff]


def assert_matches_records(result_df, expected_rows: list[dict]) -> None:
    assert_same_rows(
        result_df, [[row[name] for name in result_df.columns] for row in expected_rows]
    )


def test_salary_model_beats_median_baseline_on_holdout(
    spark, larger_sample_data, output_dir
):
    curated_rows = get_reference_rows("enrich_postings", larger_sample_data)
    train_rows, holdout_rows = split_at_cutoff(
        [row for row in curated_rows if row["salary_frequency"] == "Annual"]
    )
    result_df = predict_salary(spark, larger_sample_data, output_dir)
    assert_matches_records(result_df.drop("predicted_salary"), holdout_rows)

    mae = mean(
        abs(row.predicted_salary - row.avg_salary) for row in result_df.collect()
    )
    median_salary = median(row["avg_salary"] for row in train_rows)
    assert mae < 0.5 * mean(
        abs(median_salary - row["avg_salary"]) for row in holdout_rows
    )
    metrics = read_output(spark, f"{output_dir}/salary_model_error").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


def test_category_model_accuracy_on_holdout(spark, larger_sample_data, output_dir):
    train_rows, holdout_rows = split_at_cutoff(
        get_reference_rows("clean_postings", larger_sample_data)
    )
    unlabeled_rows = [row for row in train_rows if not row["job_category"]]
    result_df = predict_job_category(spark, larger_sample_data, output_dir)
    assert_matches_records(
        result_df.drop("predicted_category"), holdout_rows + unlabeled_rows
    )

    rows = result_df.collect()
    train_labels = {row["job_category"] for row in train_rows} - {None, ""}
    assert {row.predicted_category for row in rows} <= train_labels
    accuracy = mean(
        row.predicted_category == row.job_category for row in rows if row.job_category
    )
    assert accuracy > 0.75
    metrics = read_output(spark, f"{output_dir}/category_model_accuracy").first()
    assert metrics.accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("job", "apply_stored", "expected"),
    [
        (predict_salary, suggest_salaries, pytest.approx(90_000, rel=0.05)),
        (predict_job_category, propose_categories, "Bridge"),
    ],
)
def test_holdout_labels_do_not_leak_and_saved_model_matches(
    spark, tmp_path, output_dir, job, apply_stored, expected
):
    row_specs = [
        (
            50,
            posting(
                30_000, business_title="Deckhand", job_category="Deck", posting_date=OLD
            ),
        ),
        (
            50,
            posting(
                90_000,
                business_title="Captain",
                job_category="Bridge",
                posting_date=OLD,
            ),
        ),
        (
            900,
            posting(
                1, business_title="Captain", job_category="Galley", posting_date=RECENT
            ),
        ),
    ]
    rows = [
        row | {"job_id": job_id} for count, row in row_specs for job_id in range(count)
    ]
    if job is predict_salary:
        rows = [row | {"job_category": None} for row in rows]
    result_df = job(spark, write_data(tmp_path, postings=rows), output_dir)
    (prediction,) = {row[-1] for row in result_df.collect()}
    assert prediction == expected

    (model_path,) = (tmp_path / "output").glob("*_model")
    scored_df = apply_stored(
        str(model_path), enrich(clean(make_dataframe(spark, rows[-1:])))
    )
    assert scored_df.first()[-1] == prediction


def make_inputs_with_rare_title(spark) -> dict:
    """Build inputs with 2,500 titles, each in its own category, plus a rarer high-paying title."""
    titles = [f"Grade{i}" for i in range(2500)] * 10
    rows = [
        posting(30_000, business_title=title, job_category=title) for title in titles
    ]
    rows += [
        posting(200_000, business_title="Harbor Pilot", job_category="Pilotage")
    ] * 9
    rows = [
        row | {"job_id": job_id, "posting_date": OLD} for job_id, row in enumerate(rows)
    ]
    return {
        "postings": make_dataframe(spark, [*rows, rows[-1] | {"posting_date": RECENT}])
    }


def test_predicts_rare_title_salary_and_category_at_high_cardinality(spark):
    inputs = make_inputs_with_rare_title(spark)
    assert predict_salary(spark, inputs).first().predicted_salary == pytest.approx(
        200_000, rel=0.05
    )
    assert predict_job_category(spark, inputs).first().predicted_category == "Pilotage"


def test_learns_singleton_titles_with_bounded_feature_count(spark, monkeypatch):
    original_fit = LinearRegression.fit
    feature_counts = []

    def fit_and_record_feature_count(estimator, train_df):
        model = original_fit(estimator, train_df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(LinearRegression, "fit", fit_and_record_feature_count)
    titles = F.expr("explode(transform(sequence(1, 80000), n -> concat('Grade', n)))")
    base_df = make_dataframe(spark, [posting(30_000, posting_date=OLD)])
    pilot_rows = [
        posting(200_000, business_title="Sea Pilot", posting_date=d)
        for d in (OLD, RECENT)
    ]
    raw_df = base_df.withColumn("business_title", titles).unionByName(
        make_dataframe(spark, pilot_rows)
    )
    assert (
        100_000
        < predict_salary(spark, {"postings": raw_df}).first().predicted_salary
        < 200_000
    )
    assert max(feature_counts) < 20_000


def test_saved_model_fit_on_shared_features_matches_direct_fit(
    spark, output_dir, monkeypatch
):
    titles = ["Cook", "Cook", "Head Cook", "Mate", "Pilot"] * 2 + ["Sea Pilot", "Oiler"]
    rows = [
        posting(30_000 + 4000 * n, business_title=title)
        for n, title in enumerate(titles)
    ]
    raw_df = make_dataframe(
        spark, [row | {"posting_date": day} for row in rows for day in (OLD, RECENT)]
    )
    direct_df = predict_salary(spark, {"postings": raw_df}).select(
        "avg_salary", "predicted_salary"
    )
    monkeypatch.setattr("jobmetrics.plans.models.salary._DIRECT_SLOTS", 0)
    predict_salary(spark, {"postings": raw_df}, output_dir)
    holdout_df = enrich(clean(raw_df)).filter(F.col("posting_date") == RECENT)
    scored_df = suggest_salaries(f"{output_dir}/salary_model", holdout_df).select(
        direct_df.columns
    )
    assert dict(rows_of(scored_df)) == pytest.approx(dict(rows_of(direct_df)), rel=0.01)


def test_salary_prediction_is_robust_to_outliers(spark):
    salaries = [50_000] * 18 + [500_000, 5e11]
    rows = [
        posting(pay, job_id=job_id, posting_date=OLD)
        for job_id, pay in enumerate(salaries)
    ]
    inputs = {"postings": make_dataframe(spark, [*rows, posting(posting_date=RECENT)])}
    assert predict_salary(spark, inputs).first().predicted_salary == pytest.approx(
        50_000, rel=0.05
    )


def test_salary_prediction_is_independent_of_partitioning(spark):
    job_ids = F.explode(F.sequence(F.lit(0), F.lit(40_000)))
    pay = 30_000.0 + F.pmod(F.xxhash64("job_id"), F.lit(90_000))
    posting_date = F.when(F.col("job_id") == 0, RECENT).otherwise(OLD)
    overrides = {
        "salary_range_from": pay,
        "salary_range_to": pay,
        "posting_date": posting_date,
    }
    raw_df = (
        make_dataframe(spark, [posting()])
        .withColumn("job_id", job_ids)
        .withColumns(overrides)
    )

    def predict_with_partitions(num_partitions: int) -> float:
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": False,
        }
        with settings(spark, conf):
            return predict_salary(spark, {"postings": raw_df}).first().predicted_salary

    assert predict_with_partitions(1) == pytest.approx(
        predict_with_partitions(4), rel=1e-9
    )


def test_edge_case_postings_get_valid_predictions(spark, awkward_data):
    salaries = rows_of(predict_salary(spark, awkward_data).select("predicted_salary"))
    assert salaries and all(math.isfinite(salary) for (salary,) in salaries)
    categories = rows_of(
        predict_job_category(spark, awkward_data).select("predicted_category")
    )
    assert categories and all(category for (category,) in categories)


def test_models_handle_single_training_row_with_null_features(spark, tmp_path):
    null_fields = {"agency": None, "business_title": None}
    rows = [
        posting(0, posting_date=OLD, **null_fields),
        posting(9, posting_date=RECENT, **null_fields),
    ]
    data_dir = write_data(tmp_path, postings=rows)
    assert predict_salary(spark, data_dir).first().predicted_salary == 0
    assert predict_job_category(spark, data_dir).first().predicted_category == "Transit"
    assert posting_segments(spark, data_dir).count() == 2


def test_training_handles_extreme_salaries_and_dates(spark, tmp_path):
    train_rows = [posting(pay, posting_date="0200") for pay in (-1e19, 50_000, 1.7e308)]
    data_dir = write_data(
        tmp_path, postings=[*train_rows, posting(posting_date="0221-03-04")]
    )
    assert math.isfinite(predict_salary(spark, data_dir).first().predicted_salary)


@pytest.mark.parametrize("job", [predict_salary, predict_job_category])
def test_predictions_are_null_without_training_data(spark, tmp_path, job):
    result_df = job(spark, write_data(tmp_path, postings=[posting()]))
    assert [row[-1] for row in result_df.collect()] == [None]


@pytest.mark.parametrize(
    "job", [predict_salary, predict_job_category, posting_segments, related_skills]
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def make_postings_with_disjoint_skills() -> list[dict]:
    """Build postings for two occupations in the same category with disjoint skill sets."""
    rng = random.Random(3)
    occupations = [("Deckhand", DECK_SKILLS, 40_000), ("Analyst", DESK_SKILLS, 90_000)]
    return [
        posting(
            pay + i,
            business_title=title,
            preferred_skills=",".join(rng.sample(skills, 4)),
        )
        for i in range(100)
        for title, skills, pay in occupations
    ]


def test_segments_recover_synthetic_occupations(spark, tmp_path, output_dir):
    data_dir = write_data(tmp_path, postings=make_postings_with_disjoint_skills())
    result_df = posting_segments(spark, data_dir, output_dir, segments=2)
    assignments = rows_of(
        result_df.select("business_title", "segment", "segment_name").distinct()
    )
    assert len(assignments) == len({segment for _, segment, _ in assignments}) == 2
    for title, _, name in assignments:
        allowed_terms = {
            title.lower(),
            *(DECK_SKILLS if title == "Deckhand" else DESK_SKILLS),
        }
        assert set(name.split(", ")) <= allowed_terms
    profiles_df = read_output(spark, f"{output_dir}/segment_profiles")
    expected = [(100, 40_049.5), (100, 90_049.5)]
    assert_same_rows(profiles_df.select("job_count", "mean_yearly_pay"), expected)


def test_rare_skill_set_forms_separate_segment(spark):
    skill_lists = ["typing,filing"] * 3000 + ["diving,salvage"] * 4
    rows = [
        posting(job_id=job_id, preferred_skills=skills)
        for job_id, skills in enumerate(skill_lists)
    ]
    result_df = posting_segments(
        spark, {"postings": make_dataframe(spark, rows)}, segments=2
    )
    name, size = result_df.groupBy("segment_name").count().orderBy("count").first()
    assert name.startswith("diving, salvage") and size == 4


def test_every_edge_case_posting_is_assigned_a_segment(spark, awkward_data):
    result_df = posting_segments(spark, awkward_data, segments=4)
    postings_df = result_df.select("job_id", "posting_type", "business_title")
    assert_matches_records(
        postings_df, get_reference_rows("clean_postings", awkward_data)
    )
    assert {row.segment for row in result_df.collect()} == {0, 1, 2, 3}


def test_related_skills_recovers_spelling_variants_and_skill_groups(spark, tmp_path):
    rows = make_postings_with_disjoint_skills()
    spellings = {"and knots": "knots", "spread sheets\t": "spreadsheets"}
    spellings |= {"data modelling": "data modeling"}
    variant_rows = [posting(preferred_skills=variant) for variant in spellings]
    typo_rows = [
        row
        | {
            "preferred_skills": row["preferred_skills"].replace(
                "navigation", "navigasion"
            )
        }
        for row in rows[:80]
    ]
    data_dir = write_data(tmp_path, postings=rows + variant_rows + typo_rows)
    related_by_skill = defaultdict(list)
    for row in (
        related_skills(spark, data_dir, limit=3).orderBy("related_rank").collect()
    ):
        related_by_skill[row.skill].append(row)

    spelling_matches = {
        row.skill: row.related_skill
        for related in related_by_skill.values()
        for row in related
        if row.relation == "spelling"
    }
    assert spelling_matches == spellings | {"navigasion": "navigation"}
    for group in ([*DECK_SKILLS, "navigasion"], DESK_SKILLS):
        for skill in group:
            assert [row.related_rank for row in related_by_skill[skill]] == [1, 2, 3]
            assert {row.related_skill for row in related_by_skill[skill]} <= set(
                group
            ) - {skill}
            similarities = [row.similarity for row in related_by_skill[skill]]
            assert similarities == sorted(similarities, reverse=True)


def test_related_skills_ranks_substitutes_above_generic_skills_and_keeps_rare_skills(
    spark,
):
    rng = random.Random(5)
    rare_skills = ["diving", "salvage", "welding", "sonar"]
    skill_groups = [
        [f"trade{group} skill{letter}" for letter in "abcdefghij"]
        for group in range(30)
    ]
    skill_lists = [
        rng.sample(group, 5) for group in skill_groups for _ in range(60)
    ] + [rare_skills] * 8
    skill_lists += [
        [tool, "ledgers", "payroll", "audits"] for tool in ("excel", "calc")
    ] * 20
    skill_lists = [
        skills + rng.sample(["teamwork", "punctuality", "manners"], 2)
        for skills in skill_lists
    ]
    rows = [
        posting(job_id=n, preferred_skills=",".join(skills))
        for n, skills in enumerate(skill_lists)
    ]

    related_by_skill = defaultdict(list)
    result_df = related_skills(spark, {"postings": make_dataframe(spark, rows)})
    for row in result_df.orderBy("related_rank").collect():
        related_by_skill[row.skill].append(row.related_skill)
    assert (related_by_skill["excel"][0], related_by_skill["calc"][0]) == (
        "calc",
        "excel",
    )
    assert all(
        {skill, *related_by_skill[skill]} == set(rare_skills) for skill in rare_skills
    )
    assert all(
        len(related_by_skill[skill]) == 5 and set(related_by_skill[skill]) < set(g)
        for g in skill_groups
        for skill in g
    )
    assert not related_by_skill["teamwork"]


def test_related_skills_returns_valid_pairs_for_edge_case_postings(spark, awkward_data):
    skills = {
        row["skill"] for row in get_reference_rows("posting_skills", awkward_data)
    }
    rows = related_skills(spark, awkward_data).collect()
    assert len({(row.skill, row.related_skill) for row in rows}) == len(rows) > 0
    for row in rows:
        assert row.skill in skills and row.related_skill in skills - {row.skill}
        assert 0 < row.similarity <= 1
