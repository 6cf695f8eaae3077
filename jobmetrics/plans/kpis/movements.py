"""Compare KPIs before and after applying the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.plans.changes.merging import merge_posting_updates
from jobmetrics.plans.kpis.report import kpi_report
from jobmetrics.sources.outputs import resolve_output_folder
from jobmetrics.sources.tables import Inputs

_COMPARED_COLUMNS = {
    "value": "kpi_value",
    "count": "job_count",
    "title": "business_title",
}


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two long-format reports, returning ``status`` and old/new values per KPI and subject."""
    metrics = F.struct(
        *[F.col(column).alias(name) for name, column in _COMPARED_COLUMNS.items()]
    )
    combined = old.select("kpi", "subject", metrics.alias("old")).unionByName(
        new.select("kpi", "subject", metrics.alias("new")), allowMissingColumns=True
    )
    sides = {side: F.first(side, ignorenulls=True) for side in ("old", "new")}
    status = F.when(sides["old"].isNull(), "entered").when(
        sides["new"].isNull(), "left"
    )
    return combined.groupBy("kpi", "subject").agg(
        status.otherwise("stayed").alias("status"),
        *[
            sides[side][name].alias(f"{side}_{name}")
            for name in _COMPARED_COLUMNS
            for side in sides
        ],
    )


def kpi_report_changes(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Publish the KPIs before and after applying the change feed, and return the comparison.

    Each KPI marks a category, agency or skill as ``entered``, ``left`` or ``stayed``. The new
    report atomically replaces the old one, which is retained as the previous version.
    """
    folder = resolve_output_folder(spark, output_dir)
    old_report = kpi_report(spark, data, folder)
    merged = merge_posting_updates(spark, data, folder, batches=1).drop("update_id")
    return compare_reports(old_report, kpi_report(spark, {"postings": merged}, folder))
