"""Shared classifier utilities: bounded stratified sampling and score calibration."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmetrics.llm.columns import draw
from jobmetrics.operators.lookup import join_lookup
from jobmetrics.sources.workspace import materialize

_OVERSAMPLING = 1.25
_NEWTON_STEPS = 50
_L2_PENALTY = 1e-3


def sample_per_label(examples: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample by hash at most ``limit`` rows with distinct ``key`` values per non-null ``label``.

    ``pick`` numbers them from 0 in random order. A prefilter keeps slightly more than the limit,
    and only the hash values of these rows are aggregated for ranking. Its sampling rate depends on
    the label's distinct key count, so that a heavily duplicated key does not displace the others.
    """
    examples = examples.filter(F.isnotnull("label")).withColumn("lot", draw(key))
    label_sizes = examples.groupBy("label").agg(
        F.approx_count_distinct("lot").alias("label_size")
    )
    sampled = join_lookup(examples, label_sizes, ["label"])
    sampled = sampled.filter(F.col("lot") * F.col("label_size") < _OVERSAMPLING * limit)
    sampled = materialize(sampled.drop("label_size").dropDuplicates(["label", "lot"]))

    smallest_hashes = F.slice(F.sort_array(F.collect_list("lot")), 1, limit).alias(
        "lots"
    )
    hashes_by_label = sampled.groupBy("label").agg(smallest_hashes)
    ranks = hashes_by_label.select("label", F.posexplode("lots").alias("pick", "lot"))
    return join_lookup(sampled, ranks, ["label", "lot"]).drop("lot")


def predict_logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Predict the probability for each row of features; the last weight is the intercept."""
    return 0.5 + 0.5 * np.tanh(
        0.5 * ((features * weights[:-1]).sum(axis=1) + weights[-1])
    )


def fit_logistic(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit weights for :func:`predict_logistic` by Platt scaling; return zeros for empty input.

    The targets are smoothed slightly away from 0 and 1, so that separable examples give finite
    weights.
    """
    if not len(features):
        return np.zeros(features.shape[1] + 1)
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    center = features.mean(axis=0)
    scale = features.std(axis=0)
    scale[scale < 1e-9] = 1.0
    standardized = (features - center) / scale
    design = np.column_stack([standardized, np.ones(len(features))])

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = predict_logistic(standardized, weights)
        hessian = (design.T * fitted * (1 - fitted)) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - fitted) - _L2_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    coefficients = weights[:-1] / scale
    return np.append(coefficients, weights[-1] - coefficients @ center)
