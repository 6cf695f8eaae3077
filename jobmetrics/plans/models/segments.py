"""Market segments: clusters of postings with similar skills, titles, education and pay."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmetrics.functions.qualifications import EDUCATION_RULES
from jobmetrics.functions.salary import periods_per_year
from jobmetrics.operators.lookup import join_lookup
from jobmetrics.operators.skew import limit_task_size
from jobmetrics.plans.models.features import (
    exact_median,
    log_scale_pay,
    skill_terms,
    build_term_hasher,
    word_terms,
)
from jobmetrics.plans.models.storage import save_model
from jobmetrics.sources.outputs import resolve_output_folder, replace_table
from jobmetrics.sources.postings import read_curated, read_valid
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize, temporary_tables

MAX_HASH_FEATURES = 2**15
_ITERATIONS = 15
_TERMS_IN_NAME = 4


def _with_features(postings: DataFrame) -> DataFrame:
    """Add terms, annualized and log-scaled pay, and education rank scaled to [-0.25, 0.25]."""
    periods = F.coalesce(periods_per_year(F.col("salary_frequency")), F.lit(1))
    # No rank lies exactly at the midpoint, which rules out zero vectors (undefined cosine distance).
    centered_rank = F.col("edu_rank") / max(rule.rank for rule in EDUCATION_RULES) - 0.5
    return postings.withColumns(
        {
            "yearly_pay": F.col("avg_salary") * periods,
            "scaled_pay": log_scale_pay(F.col("avg_salary")) + F.log(periods),
            "terms": F.concat(skill_terms(), word_terms("business_title")),
            "schooling": centered_rank / 2,
        }
    )


def _fit(postings: DataFrame, segments: int, max_term_slots: int) -> PipelineModel:
    """Fit k-means on L2-normalized TF-IDF term vectors, education and pay."""
    median = postings.select(exact_median(F.col("scaled_pay"))).first()[0]
    # tanh saturates far from the median, so a data entry error cannot form its own cluster.
    pay_level_sql = (
        f"SELECT *, tanh(scaled_pay - {median}D) / 2 AS pay_level FROM __THIS__"
    )
    stages = [
        build_term_hasher(postings, max_term_slots),
        IDF(inputCol="present", outputCol="scaled"),
        Normalizer(inputCol="scaled", outputCol="profile"),
        SQLTransformer(statement=pay_level_sql),
        VectorAssembler(
            inputCols=["profile", "schooling", "pay_level"], outputCol="features"
        ),
        KMeans(
            k=segments,
            distanceMeasure="cosine",
            # The block solver fails if there are fewer distinct postings than segments.
            solver="row",
            maxIter=_ITERATIONS,
            seed=1,
            predictionCol="segment",
        ),
    ]
    return Pipeline(stages=stages).fit(postings)


def _build_segment_names(clustered: DataFrame) -> DataFrame:
    """Name each segment after its most overrepresented terms relative to all postings."""
    terms = clustered.select("segment", F.explode("terms").alias("term"))
    counts = materialize(terms.groupBy("segment", "term").count())
    # Each window partition has at most one row per segment.
    overall_share = F.sum("count").over(Window.partitionBy("term")) / clustered.count()
    segment_sizes = clustered.groupBy("segment").agg(F.count("*").alias("size"))
    shares = join_lookup(counts, segment_sizes, ["segment"])
    shares = shares.withColumn("excess", F.col("count") / F.col("size") - overall_share)

    rank = F.row_number().over(
        Window.partitionBy("segment").orderBy(F.desc("excess"), "term")
    )
    top_terms = shares.withColumn("place", rank).filter(
        F.col("place") <= _TERMS_IN_NAME
    )
    word = F.regexp_replace("term", "^[^=]*=", "").alias("word")
    words = F.sort_array(F.collect_list(F.struct("place", word)))["word"]
    return top_terms.groupBy("segment").agg(
        F.array_join(words, ", ").alias("segment_name")
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, mean annual pay, category count and most frequent category."""
    segment_cols = ["segment", "segment_name"]
    category_totals = segmented.groupBy(*segment_cols, "job_category").agg(
        F.count("*").alias("postings"), F.sum("yearly_pay").alias("pay")
    )
    top_category = F.min(F.struct(-F.col("postings"), "job_category"))
    return category_totals.groupBy(segment_cols).agg(
        F.sum("postings").alias("job_count"),
        (F.sum("pay") / F.sum("postings")).alias("mean_yearly_pay"),
        F.count("job_category").alias("category_count"),
        top_category["job_category"].alias("main_category"),
        (F.max("postings") / F.sum("postings")).alias("main_category_share"),
    )


@temporary_tables()
def posting_segments(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    segments: int = 20,
    max_term_slots: int = MAX_HASH_FEATURES,
) -> DataFrame:
    """Assign every posting to a market segment by k-means over skills, title, education and pay.

    All skills and title words are hashed into at most ``max_term_slots`` features. The job
    category is not used, so segments can cut across the official categories. The model is saved as
    ``segment_model``, and ``segment_profiles`` summarizes each segment.
    """
    folder = resolve_output_folder(spark, output_dir)
    output_cols = [
        "job_id",
        "posting_type",
        "business_title",
        "job_category",
        "education_level",
    ]
    feature_cols = ["preferred_skills", "edu_rank", "avg_salary", "salary_frequency"]
    featurized = _with_features(read_curated(spark, data, *output_cols, *feature_cols))
    with limit_task_size(read_valid(spark, data)):
        postings = materialize(featurized.drop(*feature_cols))
        if postings.isEmpty():
            labeled = postings.withColumns(
                {"segment": F.lit(0), "segment_name": F.lit("")}
            )
        else:
            model = _fit(postings, segments, max_term_slots)
            save_model(spark, model, f"{folder}/segment_model")
            clustered = materialize(
                model.transform(postings).select(*postings.columns, "segment")
            )
            labeled = join_lookup(
                clustered, _build_segment_names(clustered), ["segment"], "left"
            )
        labeled = labeled.select(*output_cols, "yearly_pay", "segment", "segment_name")
        segmented = replace_table(labeled, f"{folder}/posting_segments")
    replace_table(segment_profiles(segmented), f"{folder}/segment_profiles")
    return segmented
