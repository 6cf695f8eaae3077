"""KPI report: clean and enrich postings once, then write all six KPIs and the chart series."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.operators.cleaning import (
    POSTING_KEY,
    clean,
    enrich,
    prepare_keyed_postings,
    deduplicate_postings,
)
from jobmetrics.plans.kpis import measures
from jobmetrics.sources.exports import parse_deliveries, read_deliveries, read_exports
from jobmetrics.sources.outputs import new_versions, resolve_output_folder, read_outputs
from jobmetrics.sources.postings import read_postings, read_valid
from jobmetrics.sources.tables import Inputs, write_table
from jobmetrics.sources.workspace import cached, temporary_tables


class Kpi(NamedTuple):
    """A KPI's compute function, dimension column (``subject``) and main metric (``figure``)."""

    compute: Callable[[DataFrame], DataFrame]
    subject: str | None
    figure: str


KPIS = {
    "top_categories": Kpi(measures.largest_groups, "job_category", "avg_sal"),
    "category_salary_distribution": Kpi(
        measures.salary_distribution, "job_category", "avg_salary"
    ),
    "education_salary_correlation": Kpi(
        measures.education_correlation, None, "edu_salary_corr"
    ),
    "top_posting_per_agency": Kpi(measures.ranked_offers, "agency", "avg_salary"),
    "agency_trailing_salary": Kpi(measures.trailing_salary, "agency", "rolling_avg"),
    "top_paying_skills": Kpi(measures.best_paid_skills, "skill", "skill_val"),
}
CHART_TABLE = "category_chart_series"

_KPI_INPUT_COLUMNS = (
    "agency",
    "business_title",
    "job_category",
    "work_location",
    "preferred_skills",
    "posting_date",
    "avg_salary",
    "edu_rank",
)
_DETAIL_COLUMNS = (
    "job_count",
    "business_title",
    "min_salary",
    "max_salary",
    "median_salary",
)


def compute_kpis(postings: DataFrame) -> dict[str, DataFrame]:
    """Build a lazy DataFrame for each KPI from curated postings, keyed by KPI name."""
    return {name: kpi.compute(postings) for name, kpi in KPIS.items()}


def write_report(valid_postings: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write each KPI and the chart series as a table, and return the tables by name.

    ``valid_postings`` holds curated postings or the output of :func:`prepare_keyed_postings`. Only
    the KPI input columns are cached. The KPIs run concurrently because their final stages are too
    small to saturate a cluster. On failure, the cache is released and the previous report remains
    valid.
    """
    spark = valid_postings.sparkSession
    with (
        new_versions(spark, output_dir, [*KPIS, CHART_TABLE]) as folders,
        cached(deduplicate_postings(valid_postings, *_KPI_INPUT_COLUMNS)) as postings,
        ThreadPoolExecutor(len(KPIS)) as pool,
    ):
        postings.count()
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_table), kpi_df, folders[name]
            )
            for name, kpi_df in compute_kpis(postings).items()
        }
        tables = {name: future.result() for name, future in futures.items()}
        chart = measures.build_chart_series(tables["top_categories"])
        return tables | {CHART_TABLE: write_table(chart, folders[CHART_TABLE])}


def read_report(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the tables of the latest report published in ``output_dir``, keyed by name."""
    return read_outputs(spark, output_dir, [*KPIS, CHART_TABLE])


def report_from_csv(
    spark: SparkSession, input_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run :func:`write_report` on CSV exports, raising ``FileNotFoundError`` if they are missing.

    ``input_path`` is a CSV file, a directory or glob of CSV files, or a Parquet deliveries table.
    """
    with temporary_tables():
        raw = parse_deliveries(read_deliveries(spark, input_path))
        return write_report(prepare_keyed_postings(raw), output_dir)


def stack_kpis(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all KPIs in long format: ``kpi``, ``subject``, ``kpi_value`` and any detail columns."""
    kpi_dfs = [
        tables[name].select(
            F.lit(name).alias("kpi"),
            (F.col(kpi.subject) if kpi.subject else F.lit(None))
            .cast("string")
            .alias("subject"),
            F.col(kpi.figure).alias("kpi_value"),
            *[column for column in _DETAIL_COLUMNS if column in tables[name].columns],
        )
        for name, kpi in KPIS.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), kpi_dfs
    )
    return combined.select("kpi", "subject", "kpi_value", *_DETAIL_COLUMNS)


def kpi_report(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write each of the six KPIs to its own table, and return them in long format."""
    valid_postings = read_valid(spark, data)
    if POSTING_KEY in valid_postings.columns:
        # Deduplicating by key would shuffle the skills and titles of every posting.
        valid_postings = enrich(clean(read_postings(spark, data)))
    return stack_kpis(
        write_report(valid_postings, resolve_output_folder(spark, output_dir))
    )


def csv_to_kpi_report(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from CSV exports to the KPI and chart series tables.

    Each file is parsed using its own header, and records are deduplicated across files. Returns the
    KPIs in long format. Raises ``FileNotFoundError`` if the exports are missing.
    """
    with temporary_tables():
        raw = parse_deliveries(read_exports(spark, data))
        return stack_kpis(
            write_report(
                prepare_keyed_postings(raw), resolve_output_folder(spark, output_dir)
            )
        )
