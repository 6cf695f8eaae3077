"""Predict a posting's annual salary from similar historical postings."""

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.dates import years_between
from jobmetrics.functions.qualifications import required_years
from jobmetrics.operators.lookup import join_lookup
from jobmetrics.operators.summaries import LOOKBACK_MONTHS
from jobmetrics.plans.models.features import (
    exact_median,
    log_scale_pay,
    build_recency_predicate,
    build_term_hasher,
    value_terms,
    word_terms,
)
from jobmetrics.plans.models.storage import load_model, report_scores, save_model
from jobmetrics.sources.outputs import resolve_output_folder, replace_table
from jobmetrics.sources.postings import read_annual
from jobmetrics.sources.tables import Inputs
from jobmetrics.sources.workspace import materialize, temporary_tables

MAX_HASH_FEATURES = 2**22
_ITERATIONS = 40

# Each solver iteration collects one value per feature. Above this many features, it is cheaper to
# exclude those whose coefficients have a closed-form solution.
_DIRECT_SLOTS = 2**17

# L2 regularization strength, expressed as zero-effect pseudo-observations per term.
_PRIOR_POSTINGS = 0.5

# Huber loss threshold on the deviation of log pay from the title's median. Capping the influence
# of larger deviations keeps data entry errors from distorting the fit.
_TYPICAL_DEVIATION = 0.3

# Adds the annual growth trend and inverts the log transform, clamping to avoid overflow.
_PREDICTION_TO_SALARY_SQL = """
    SELECT *, prediction + {growth}D * time AS scaled_pay,
           sign(scaled_pay) * expm1(least(abs(scaled_pay), 709D)) AS predicted_salary
    FROM __THIS__
"""

_TITLE_COLUMNS = ("business_title", "civil_service_title")
_CATEGORICAL_COLUMNS = ("agency", "job_category", "title_code_no", "education_level")


def _with_features(postings: DataFrame) -> DataFrame:
    categorical_terms = value_terms(
        "business_title", *_CATEGORICAL_COLUMNS, "required_years"
    )
    title_keys = [F.lower(F.trim(name)) for name in ("title_code_no", "business_title")]
    return postings.withColumns(
        {
            "terms": F.concat(*map(word_terms, _TITLE_COLUMNS), categorical_terms),
            "time": years_between(
                F.lit("2020-01-01").cast("date"), F.col("posting_date")
            ),
            "title": F.coalesce(*title_keys),
        }
    )


def _with_title_deviations(train_df: DataFrame) -> DataFrame:
    """Add deviations from the title's median log pay and mean date, and a Huber ``weight``."""
    scaled = train_df.withColumn("pay", log_scale_pay(F.col("avg_salary")))
    # Integer days sum exactly, so a title posted on a single day has zero time variance.
    day = F.unix_date("posting_date")
    title_stats = scaled.groupBy("title").agg(
        exact_median(F.col("pay")).alias("usual_pay"), F.avg(day).alias("usual_day")
    )
    pay_gap = F.col("pay") - F.col("usual_pay")
    time_gap = (day - F.col("usual_day")) / 365.25
    weight = _TYPICAL_DEVIATION / F.greatest(F.abs(pay_gap), F.lit(_TYPICAL_DEVIATION))
    deviation_cols = {"pay_gap": pay_gap, "time_gap": time_gap, "weight": weight}
    return join_lookup(scaled, title_stats, ["title"]).withColumns(deviation_cols)


def _weighted_sum(*factors: str) -> Column:
    return F.sum(math.prod(map(F.col, factors), start=F.col("weight")))


def _fit_ridge(train_df: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression of ``label`` on the ``present`` vector, weighted by ``weight``."""
    moments = _weighted_sum(), _weighted_sum("label"), _weighted_sum("label", "label")
    weight_sum, label_sum, label_sq_sum = train_df.select(*moments).first()
    label_std = math.sqrt(
        abs(label_sq_sum / weight_sum - (label_sum / weight_sum) ** 2)
    )
    return LinearRegression(
        featuresCol="present",
        weightCol="weight",
        solver="l-bfgs",
        maxIter=_ITERATIONS,
        standardization=False,
        # Spark divides the penalty by the label standard deviation and the loss by the weight sum.
        regParam=_PRIOR_POSTINGS * label_std / weight_sum,
    ).fit(train_df)


def _fit_ridge_on_shared_features(
    train_df: DataFrame, num_features: int
) -> LinearRegressionModel:
    """Fit the :func:`_fit_ridge` model, running the solver only on features shared by postings.

    Unused features have zero coefficients. Features unique to one posting absorb a known fraction
    of its residual, which is equivalent to downweighting that posting in the reduced fit.
    """
    active_indices = F.unwrap_udt("present")["indices"]
    rows = train_df.select(
        "label", "weight", active_indices.cast("array<string>").alias("slots")
    )
    rows = materialize(rows)
    vectorizer = CountVectorizer(
        minDF=2, vocabSize=num_features, inputCol="slots", outputCol="present"
    )
    vectorizer = vectorizer.fit(rows)
    num_singletons = F.size("slots") - F.size(active_indices)
    weight = F.col("weight")
    adjusted_weight = weight / (1 + num_singletons * weight / _PRIOR_POSTINGS)
    reduced_df = materialize(
        vectorizer.transform(rows).withColumn("weight", adjusted_weight)
    )
    reduced_model = _fit_ridge(reduced_df)

    coef = weight * (F.col("label") - F.col("prediction")) / _PRIOR_POSTINGS
    singleton_coefs = (
        reduced_model.transform(reduced_df.filter(num_singletons > 0))
        .select(
            F.explode(F.col("slots").cast("array<int>")).alias("slot"),
            coef.alias("effect"),
        )
        .groupBy("slot")
        .agg(F.sum("effect").alias("effect"), F.count("*").alias("postings"))
        .filter(F.col("postings") == 1)
        .drop("postings")
        .toArrow()
    )
    coefs = np.zeros(num_features)
    coefs[singleton_coefs["slot"].to_numpy()] = singleton_coefs["effect"].to_numpy()
    coefs[np.array(vectorizer.vocabulary, np.int64)] = (
        reduced_model.coefficients.toArray()
    )
    full_model = LinearRegressionModel._create_from_java_class(
        "org.apache.spark.ml.regression.LinearRegressionModel",
        reduced_model.uid,
        Vectors.dense(coefs),
        reduced_model.intercept,
    )
    return full_model.setFeaturesCol("present")


def _fit(train_df: DataFrame, max_term_slots: int) -> PipelineModel:
    """Estimate annual growth within titles, then ridge-regress detrended log pay on all terms."""
    centered = _with_title_deviations(train_df)
    time_sq_sum = _weighted_sum("time_gap", "time_gap") + _PRIOR_POSTINGS
    growth = centered.select(
        _weighted_sum("pay_gap", "time_gap") / time_sq_sum
    ).first()[0]

    labeled = centered.withColumn("label", F.col("pay") - growth * F.col("time"))
    hasher = build_term_hasher(train_df, max_term_slots)
    if hasher.getNumFeatures() <= _DIRECT_SLOTS:
        ridge = _fit_ridge(hasher.transform(labeled))
    else:
        ridge = _fit_ridge_on_shared_features(
            hasher.transform(labeled), hasher.getNumFeatures()
        )
    to_salary = SQLTransformer(
        statement=_PREDICTION_TO_SALARY_SQL.format(growth=growth)
    )
    return PipelineModel([hasher, ridge, to_salary])


def suggest_salaries(model_path: str, postings: DataFrame) -> DataFrame:
    """Add ``predicted_salary`` to enriched postings using a saved model."""
    years = required_years(F.col("minimum_qual_requirements"))
    featurized = _with_features(postings.withColumn("required_years", years))
    scored = load_model(postings.sparkSession, model_path).transform(featurized)
    return scored.select(*postings.columns, "predicted_salary")


@temporary_tables()
def predict_salary(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    months: int = LOOKBACK_MONTHS,
    max_term_slots: int = MAX_HASH_FEATURES,
) -> DataFrame:
    """Train on older postings, and predict the annual salary of those from the last ``months``.

    The model uses title, agency, category, qualifications and date, and is saved as
    ``salary_model``. ``salary_model_error`` compares its mean absolute error on recent postings
    with a baseline that predicts the training median. Without older postings, predictions are null.

    All terms, however rare, are hashed into at most ``max_term_slots`` features.
    """
    folder = resolve_output_folder(spark, output_dir)
    output_cols = [
        "job_id",
        "posting_type",
        "business_title",
        "posting_date",
        "avg_salary",
    ]
    years = required_years(F.col("minimum_qual_requirements")).alias("required_years")
    annual = read_annual(
        spark, data, *output_cols, "civil_service_title", *_CATEGORICAL_COLUMNS, years
    )
    postings = materialize(
        _with_features(annual).select(*output_cols, "terms", "time", "title")
    )
    is_recent = build_recency_predicate(postings, months)
    train_df = postings.filter(~is_recent)
    test_df = postings.filter(is_recent)

    if train_df.isEmpty():
        scored = test_df.withColumn("predicted_salary", F.lit(None).cast("double"))
    else:
        model = _fit(train_df, max_term_slots)
        save_model(spark, model, f"{folder}/salary_model")
        scored = model.transform(test_df)
    predictions = replace_table(
        scored.select(*output_cols, "predicted_salary"), f"{folder}/suggested_salaries"
    )

    salary = F.col("avg_salary")
    baseline = train_df.select(F.percentile_approx("avg_salary", 0.5))
    errors = predictions.withColumn("old_median", baseline.scalar()).agg(
        F.count("*").alias("job_count"),
        F.avg(F.abs(F.col("predicted_salary") - salary)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("old_median") - salary)).alias("baseline_error"),
    )
    report_scores(errors, f"{folder}/salary_model_error")
    return predictions
