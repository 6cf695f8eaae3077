"""Grouping of business titles into families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.titles import normalize_title
from jobmetrics.operators.graphs import connected_components
from jobmetrics.operators.lookup import join_lookup, join_materialized
from jobmetrics.sources.postings import read_curated
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize


def title_families(spark: SparkSession, data: Inputs) -> DataFrame:
    """Group business titles that are linked by shared title codes, directly or transitively.

    A family is named after its alphabetically first title. To avoid pairing titles, each is mapped
    to one of its codes, and connected components are computed on the much smaller graph of codes
    that share a title.
    """
    title = normalize_title(F.col("business_title")).alias("title")
    code = F.nullif(F.col("title_code_no"), F.lit("")).alias("code")
    postings = read_curated(spark, data, title, code).filter(F.col("title") != "")
    counts = materialize(postings.groupBy("title", "code").count())
    titles = materialize(
        counts.groupBy("title").agg(
            F.sum("count").alias("job_count"), F.min("code").alias("node")
        )
    )

    code_edges = join_materialized(counts, titles.select("title", "node"), ["title"])
    components = connected_components(
        code_edges.select("node", F.col("code").alias("other"))
    )
    title_components = join_materialized(titles, components, ["node"], "left").select(
        "title", "job_count", F.coalesce("component", "node").alias("component")
    )

    families = (
        title_components.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(F.min("title").alias("family"), F.count("*").alias("family_size"))
    )
    # A title without a code has no match in this join and becomes its own family.
    return join_lookup(title_components, families, ["component"], "left").select(
        "title",
        "job_count",
        F.coalesce("family", "title").alias("family"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )
