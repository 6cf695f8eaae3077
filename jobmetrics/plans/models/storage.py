"""Versioned storage for models and evaluation metrics, using the same scheme as output tables."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from jobmetrics.sources.outputs import (
    get_current_version_path,
    new_version,
    replace_table,
)

_log = logging.getLogger(__name__)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the new current version at ``path``."""
    with new_version(spark, path) as folder:
        model.save(folder)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the model saved at ``path`` by the last successful run."""
    return PipelineModel.load(get_current_version_path(spark, path))


def report_scores(scores: DataFrame, path: str) -> None:
    """Write and log a single row of evaluation metrics computed on held-out postings."""
    _log.info("Held-out scores: %s", replace_table(scores, path).first().asDict())
