"""Detect inconsistent agency and category names that fragment KPI groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.operators.lookup import join_lookup, join_materialized
from jobmetrics.operators.summaries import first_per_group
from jobmetrics.sources.postings import read_curated
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize


def _normalize_name(column_name: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(column_name), r"[\s\p{Z}]+", " "))


def name_variants(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find agency and category names that are case or whitespace variants of a more common name.

    The KPIs treat each variant as a separate group. ``usual_name`` is the canonical name to use.
    """
    columns = ["agency", "job_category"]
    name_counts = materialize(
        read_curated(spark, data, *columns)
        .unpivot([], columns, "column_name", "name")
        .filter(F.col("name").isNotNull())
        .groupBy("column_name", "name")
        .agg(F.count("*").alias("job_count"))
        .withColumn("plain", _normalize_name("name"))
    )
    join_keys = ["column_name", "plain"]
    canonical = first_per_group(
        name_counts, join_keys, -F.col("job_count"), "name"
    ).withColumnsRenamed({"name": "usual_name", "job_count": "usual_count"})
    variants = join_lookup(name_counts, canonical, join_keys).filter(
        F.col("name") != F.col("usual_name")
    )
    return variants.drop("plain")


def find_compound_categories(categories: DataFrame) -> DataFrame:
    """Find ``job_category`` values that concatenate two others, returning the pair as ``fields``.

    ``categories`` must be distinct and materialized. To avoid a cross join, each value is split at
    every space and both parts are looked up. If several splits match, the leftmost is used.
    """
    category = F.col("job_category")
    split_pos = F.col("cut")
    splits = (
        categories.select(
            category, F.posexplode(F.split(category, "")).alias("cut", "character")
        )
        .filter(F.col("character") == " ")
        .withColumns(
            {
                "head": F.left(category, split_pos),
                "tail": F.substr(category, split_pos + 2),
            }
        )
    )
    for part in ("head", "tail"):
        splits = join_materialized(
            splits, categories.filter(category != "").toDF(part), [part], "left_semi"
        )
    return splits.groupBy(category).agg(
        F.min_by(F.array("head", "tail"), split_pos).alias("fields")
    )


def postings_by_field(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute posting count and mean salary per job field, counting postings in each listed field.

    Agencies concatenate two categories when both apply, which ``top_categories`` treats as a
    separate category. ``shared_count`` counts these postings per field. Matching ignores case and
    spacing, and each field uses its most common spelling. Uncategorized postings have a null field.
    """
    spellings = (
        read_curated(spark, data, "job_category", "avg_salary")
        .groupBy(F.col("job_category").alias("spelling"))
        .agg(F.count("*").alias("postings"), F.sum("avg_salary").alias("pay"))
    )
    most_common = F.min(F.struct(-F.col("postings"), "spelling"))["spelling"]
    categories = materialize(
        spellings.groupBy(
            F.nullif(_normalize_name("spelling"), F.lit("")).alias("job_category")
        ).agg(
            F.sum("postings").alias("postings"),
            F.sum("pay").alias("pay"),
            most_common.alias("field"),
        )
    )
    compounds = find_compound_categories(categories.select("job_category"))
    fields = F.array_distinct(F.coalesce("fields", F.array("job_category")))
    shared_count = F.when(F.size(fields) > 1, F.col("postings")).otherwise(0)
    totals = (
        categories.join(compounds, "job_category", "left")
        .withColumn("plain", F.explode(fields))
        .groupBy("plain")
        .agg(
            F.sum("postings").alias("job_count"),
            F.sum(shared_count).alias("shared_count"),
            (F.sum("pay") / F.sum("postings")).alias("mean_salary"),
        )
    )
    display_names = categories.select(F.col("job_category").alias("plain"), "field")
    return display_names.join(totals, "plain", "right").drop("plain")
