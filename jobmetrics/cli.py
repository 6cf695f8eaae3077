"""Command-line interface to list and run jobs, load or report on CSV files, and run SQL queries."""

import argparse
import ast
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmetrics.catalog import JOBS
from jobmetrics.plans.curation.curated import sql_over_postings
from jobmetrics.plans.ingest.answers import curate_deliveries
from jobmetrics.plans.ingest.landing import load_export
from jobmetrics.plans.kpis.report import report_from_csv
from jobmetrics.settings import SESSION_DEFAULTS, apply_defaults
from jobmetrics.sources.exports import read_deliveries
from jobmetrics.sources.outputs import replace_table
from jobmetrics.sources.postings import CURATED_TABLE
from jobmetrics.streaming.runner import Pace


def _get_spark_session() -> SparkSession:
    """Get or create the Spark session. The master and resources come from ``spark-submit``."""
    spark = SparkSession.builder.appName("jobmetrics").getOrCreate()
    apply_defaults(spark, SESSION_DEFAULTS)
    return spark


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _show(title: str, df: DataFrame, num_rows: int) -> None:
    if num_rows:
        print(title)
        df.show(num_rows, truncate=40)


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")


def _get_job_parameters(job_name: str) -> dict[str, object]:
    """Return a job's parameters and their defaults, excluding the session and inputs."""
    parameters = list(inspect.signature(JOBS[job_name]).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _describe_job(options: argparse.Namespace) -> None:
    print(inspect.getdoc(JOBS[options.job]), end="\n\n")
    for name, default in _get_job_parameters(options.job).items():
        print(f"  {name} = {default!r}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    accepted_names = list(_get_job_parameters(options.job))
    parameters = dict(options.set)
    if options.every:
        parameters["pace"] = Pace(interval=options.every)
    if unknown := sorted(parameters.keys() - accepted_names):
        raise ValueError(
            f"{options.job} does not take {unknown}; its parameters are {accepted_names}"
        )
    writes_own_output = "output_dir" in accepted_names
    if writes_own_output:
        parameters.setdefault("output_dir", options.output)

    result_df = job(_get_spark_session(), options.data_dir, **parameters)
    if options.output and not writes_own_output:
        result_df = replace_table(result_df, f"{options.output}/{options.job}")
    _show(options.job, result_df, options.show)


def _run_report(options: argparse.Namespace) -> None:
    for name, df in report_from_csv(
        _get_spark_session(), options.input, options.output
    ).items():
        _show(name, df, options.show)


def _run_load(options: argparse.Namespace) -> None:
    _show(
        "postings",
        load_export(_get_spark_session(), options.input, options.output),
        options.show,
    )


def _run_sql(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    data = options.data_dir
    if options.csv:
        data = {
            CURATED_TABLE: curate_deliveries(read_deliveries(spark, options.csv), data)
        }
    result_df = sql_over_postings(
        spark, data, options.statement, parameters=dict(options.set)
    )
    if options.output:
        result_df = replace_table(result_df, f"{options.output}/answer")
    _show("answer", result_df, options.show)


def _build_parser() -> argparse.ArgumentParser:
    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument(
        "--show", type=int, default=10, metavar="N", help="rows to print"
    )
    query_parser = argparse.ArgumentParser(add_help=False, parents=[display_parser])
    query_parser.add_argument(
        "--output", metavar="DIR", help="folder for tables and state"
    )
    query_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    parser = argparse.ArgumentParser(prog="jobmetrics", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    describe = commands.add_parser("describe", help="show a job's rules and parameters")
    describe.add_argument("job", choices=JOBS, metavar="job")
    describe.set_defaults(command=_describe_job)

    run = commands.add_parser(
        "run", parents=[query_parser], help="run a job on a data folder"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--every", metavar="INTERVAL", help='keep a stream running, as in "1 minute"'
    )
    run.set_defaults(command=_run_job)

    report = commands.add_parser(
        "report", parents=[display_parser], help="KPIs from CSV exports"
    )
    report.add_argument(
        "input", help="CSV file, folder or pattern, or a table of deliveries"
    )
    report.add_argument("output", help="folder for the KPI tables")
    report.set_defaults(command=_run_report)

    load = commands.add_parser(
        "load", parents=[display_parser], help="a typed table from a CSV export"
    )
    load.add_argument("input", help="CSV file of any size")
    load.add_argument("output", help="folder for the table")
    load.set_defaults(command=_run_load)

    sql = commands.add_parser(
        "sql", parents=[query_parser], help="query the curated postings"
    )
    sql.add_argument("data_dir")
    sql.add_argument("statement", help="SQL over the view jobs")
    sql.add_argument(
        "--csv", metavar="INPUT", help="first curate these exports into data_dir"
    )
    sql.set_defaults(command=_run_sql)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobmetrics").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, ValueError) as error:
        print(f"jobmetrics: {error}", file=sys.stderr)
        return 1
    return 0
