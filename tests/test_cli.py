"""Tests for the CLI, run in-process with the test Spark session."""

from pathlib import Path

import pytest

from jobmetrics.catalog import JOBS
from jobmetrics.cli import main
from jobmetrics.plans.kpis.report import CHART_TABLE, KPIS
from jobmetrics.sources.outputs import read_output
from tests.builders import csv_text, posting, write_data
from tests.comparison import rows_of

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_data(
        tmp_path, postings=[posting(1), posting(3), posting(job_category="Law")]
    )


def test_all_jobs_appear_in_list_and_readme(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_describe_prints_job_description_and_parameters(capsys):
    assert main(["describe", "salary_outliers"]) == 0
    stdout = capsys.readouterr().out
    assert "interquartile" in stdout and "reach = 1.5" in stdout


def test_run_with_parameter_prints_and_writes_result(
    spark, data_dir, output_dir, capsys
):
    arguments = [
        "run",
        "top_categories",
        data_dir,
        "--set",
        "limit=1",
        "--output",
        output_dir,
    ]
    assert main(arguments) == 0
    assert "Transit" in capsys.readouterr().out
    assert rows_of(read_output(spark, f"{output_dir}/top_categories")) == [
        ("Transit", 2, 2)
    ]


@pytest.fixture
def exports(tmp_path) -> Path:
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text(csv_text([posting(1), posting(3)]))
    (exports_dir / "b.csv").write_text(csv_text([posting(3), posting(8)]))
    return exports_dir


def test_report_from_csv_files(spark, exports, output_dir, capsys):
    assert main(["report", f"{exports}/*.csv", output_dir]) == 0
    assert {*KPIS, CHART_TABLE} <= set(capsys.readouterr().out.splitlines())
    assert rows_of(read_output(spark, f"{output_dir}/top_categories")) == [
        ("Transit", 3, 4)
    ]


@pytest.mark.parametrize(
    "loading",
    [
        ["sql", "{tables}", "SELECT 1", "--csv", "{data}/exports"],
        ["load", "{data}/exports/*.csv", "{tables}"],
        ["run", "land_csv_exports", "{data}", "--output", "{tables}"],
        [
            "run",
            "incremental_csv_load",
            "{data}",
            "--output",
            "{tables}",
            "--set",
            "batches=1",
        ],
    ],
)
def test_ingested_csv_is_available_to_sql_and_jobs(spark, exports, output_dir, loading):
    assert (
        main([arg.format(data=exports.parent, tables=output_dir) for arg in loading])
        == 0
    )
    (exports / "a.csv").write_text("no longer needed")
    query = "SELECT count(*), sum(avg_salary) FROM jobs"
    assert main(["sql", output_dir, query, "--output", output_dir]) == 0
    assert rows_of(read_output(spark, f"{output_dir}/answer")) == [(3, 12)]
    assert main(["run", "top_categories", output_dir, "--output", output_dir]) == 0
    assert rows_of(read_output(spark, f"{output_dir}/top_categories")) == [
        ("Transit", 3, 4)
    ]


def test_sql_binds_named_parameters(data_dir, capsys):
    query = "SELECT count(*) * 111 FROM jobs WHERE job_category = :field"
    assert main(["sql", data_dir, query, "--set", "field=Transit"]) == 0
    assert "222" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["report", "/nowhere/jobs.csv", "/nowhere/out"],
            "Input not found: /nowhere/jobs.csv",
        ),
        (
            ["sql", "/nowhere", "SELECT 1", "--csv", "/no/jobs.csv"],
            "Input not found: /no/jobs.csv",
        ),
        (
            ["load", "/nowhere/jobs.csv", "/nowhere/out"],
            "Input not found: /nowhere/jobs.csv",
        ),
        (
            ["run", "kpi_report", "/nowhere"],
            "Input not found: /nowhere/postings.parquet",
        ),
        (
            ["run", "top_categories", "/nowhere", "--set", "top=3"],
            "parameters are ['limit']",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    assert main(arguments) == 1
    assert message in capsys.readouterr().err
