"""Predict a posting's job category from its titles and skills.

The model is a weighted voting classifier stored as a table with one row per term, so it scales to
any number of terms and categories. Each term votes for the category it co-occurs with most often.
The vote weight is p * log(p / q), where p = P(category | term) and q is the category's prior.
Uninformative terms therefore get zero weight, and a rare title can outweigh many common terms.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.operators.lookup import join_lookup, join_materialized
from jobmetrics.operators.skew import limit_task_size
from jobmetrics.operators.summaries import LOOKBACK_MONTHS
from jobmetrics.plans.models.features import (
    build_recency_predicate,
    skill_terms,
    value_terms,
    word_terms,
)
from jobmetrics.plans.models.storage import report_scores
from jobmetrics.sources.outputs import resolve_output_folder, read_output, replace_table
from jobmetrics.sources.postings import read_curated, read_valid
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize, temporary_tables

_FEATURE_COLUMNS = (
    "civil_service_title",
    "title_code_no",
    "preferred_skills",
    "education_level",
)

# Added to every posting. Its zero-weight vote makes the most frequent category the fallback.
_BIAS_TERM = "any="


def _with_features(postings: DataFrame) -> DataFrame:
    terms = F.concat(
        word_terms("business_title"),
        word_terms("civil_service_title"),
        value_terms("business_title", "title_code_no", "education_level"),
        skill_terms(),
        F.lit([_BIAS_TERM]),
    )
    return postings.withColumns(
        {"terms": terms, "posting_no": F.monotonically_increasing_id()}
    )


def _fit(train_df: DataFrame) -> DataFrame:
    """Compute the most frequent ``category`` and its vote ``weight`` for each ``term``."""
    counts = train_df.select(F.explode("terms").alias("term"), "job_category")
    counts = counts.groupBy("term", "job_category").count()
    votes = counts.groupBy("term").agg(
        F.min(F.struct(-F.col("count"), "job_category"))["job_category"].alias(
            "category"
        ),
        # Smooth the denominator so that a single posting cannot yield a probability of 1.
        (F.max("count") / (F.sum("count") + 1)).alias("share"),
    )
    category_sizes = (
        train_df.groupBy("job_category").count().toDF("category", "category_size")
    )
    lift = F.col("share") * train_df.count() / F.col("category_size")
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    weight = F.greatest(F.col("share") * F.log(lift), F.lit(0.0)).cast("decimal(8, 6)")
    weighted = join_lookup(votes, category_sizes, ["category"]).withColumn(
        "weight", weight
    )
    return weighted.select("term", "category", "category_size", "weight")


def _predict_category(model: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the top-scoring category to materialized postings; ties go to the larger category."""
    terms = postings.select("posting_no", F.explode("terms").alias("term"))
    votes = join_materialized(terms, model, ["term"]).groupBy(
        "posting_no", "category", "category_size"
    )
    prediction = F.min(F.struct(-F.col("weight"), -F.col("category_size"), "category"))[
        "category"
    ]
    scores = votes.agg(F.sum("weight").alias("weight")).groupBy("posting_no")
    return postings.join(
        scores.agg(prediction.alias("predicted_category")), "posting_no", "left"
    )


def propose_categories(model_path: str, postings: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to enriched postings using a saved model."""
    model = read_output(postings.sparkSession, model_path)
    scored = _predict_category(model, materialize(_with_features(postings)))
    return scored.select(*postings.columns, "predicted_category")


@temporary_tables()
def predict_job_category(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Train on older labeled postings, and predict a job category for all other postings.

    Predictions cover postings from the last ``months`` and unlabeled postings. The model is saved
    as ``category_model``, and its accuracy on recent labeled postings as
    ``category_model_accuracy``. Predictions are null if there are no older labeled postings.
    """
    folder = resolve_output_folder(spark, output_dir)
    output_cols = [
        "job_id",
        "posting_type",
        "business_title",
        "posting_date",
        "job_category",
    ]
    featurized = _with_features(
        read_curated(spark, data, *output_cols, *_FEATURE_COLUMNS)
    )
    with limit_task_size(read_valid(spark, data)):
        postings = materialize(featurized.select(*output_cols, "terms", "posting_no"))
        category = F.col("job_category")
        is_labeled = category.isNotNull() & (category != "")
        is_train = is_labeled & ~build_recency_predicate(postings, months)

        model = replace_table(
            _fit(postings.filter(is_train)), f"{folder}/category_model"
        )
        scored = _predict_category(model, postings.filter(~is_train))
        predictions = replace_table(
            scored.select(*output_cols, "predicted_category"),
            f"{folder}/proposed_categories",
        )

    accuracy = predictions.filter(is_labeled).agg(
        F.count("*").alias("job_count"),
        F.avg((F.col("predicted_category") == category).cast("int")).alias("accuracy"),
    )
    report_scores(accuracy, f"{folder}/category_model_accuracy")
    return predictions
