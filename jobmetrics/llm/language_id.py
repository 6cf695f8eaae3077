"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy, in bits per
character. Out-of-distribution (OOD) texts are rejected based on excess cross-entropy: the amount
above the baseline for that language. The threshold is calibrated on held-out texts as positive
examples. The same texts, reversed or scored by other languages' models, are the negative examples.
Labels can be noisy, so held-out texts that are clearly OOD are excluded from the positives.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.llm.arrays import as_bytes, from_blobs, to_blobs
from jobmetrics.llm.columns import column, text_or_empty, with_struct_fields
from jobmetrics.llm.fitting import fit_logistic, predict_logistic, sample_per_label
from jobmetrics.llm.kneser_ney import (
    NgramLevel,
    compute_cross_entropies,
    estimate,
    extract_ngrams,
)
from jobmetrics.llm.texts import map_chunks, map_text_chunks, share
from jobmetrics.sources.workspace import materialize, temporary_tables

UNDETERMINED = "und"

# Total n-gram limit across all models. At up to 32 bytes each, this bounds the broadcast size.
MAX_NGRAMS = 2**22

# A labelled text with an in-distribution probability below this is treated as mislabelled. The
# logistic fit is smoothed, so even known OOD texts get a probability of a few percent.
_FOREIGN_THRESHOLD = 0.1

_CALIBRATE_ONE_IN = 5
_LEVEL_TYPES = NgramLevel(np.uint64, np.float64, np.uint64, np.float64)


class LanguageIdentifier(NamedTuple):
    """Per-language n-gram models and the calibration parameters for their cross-entropies."""

    languages: list[str]
    models: list[list[NgramLevel]]
    order: int
    usual_bits: np.ndarray
    fit_weights: np.ndarray
    max_excess: float


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def _count_ngrams(
    chunks: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        labels = chunk["label"].dictionary_encode()
        for label_idx, label in enumerate(labels.dictionary):
            texts = chunk["text"].filter(labels.indices.to_numpy() == label_idx)
            ngrams = extract_ngrams(_decode_texts(texts), order)
            counts = {
                "label": pa.repeat(label, len(ngrams.distinct)),
                "gram": to_blobs(
                    ngrams.distinct.ravel(), np.full(len(ngrams.distinct), order)
                ),
                "count": np.bincount(ngrams.index),
            }
            yield pa.record_batch(counts)


def _fit_language_model(counts: pa.Table, table_size: int) -> pa.Table:
    ngrams = from_blobs(counts["gram"], np.uint32)[0].reshape(len(counts), -1)
    levels = estimate(ngrams, counts["count"].to_numpy(), table_size)
    serialized_levels = [[array.tobytes() for array in level] for level in levels]
    return pa.table({"label": counts["label"][:1], "levels": [serialized_levels]})


def _train_models(sample_df: DataFrame, order: int) -> dict[str, list[NgramLevel]]:
    num_languages = sample_df.select("label").distinct().count()
    table_size = max(MAX_NGRAMS // (order * max(num_languages, 1)), 1)
    partial_counts_df = map_chunks(
        sample_df,
        partial(_count_ngrams, order=order),
        "label string, gram binary, count long",
    )
    counts_df = partial_counts_df.groupBy("label", "gram").agg(
        F.sum("count").alias("count")
    )
    models_df = counts_df.groupBy("label").applyInArrow(
        lambda label_counts: _fit_language_model(label_counts, table_size),
        "label string, levels array<array<binary>>",
    )
    return {
        label: [
            NgramLevel(*map(np.frombuffer, level, _LEVEL_TYPES)) for level in levels
        ]
        for label, levels in sorted(models_df.collect())
    }


def _measure_cross_entropies(
    chunks: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield cross-entropies under the label's model (forward, reversed) and the best other one."""
    languages, models, order = shared.value
    for chunk in chunks:
        texts = _decode_texts(chunk["text"])
        label_idx = np.array(
            [languages.index(label) for label in chunk["label"].to_pylist()]
        )
        rows = np.arange(len(texts))
        bits = compute_cross_entropies(models, extract_ngrams(texts, order))
        reversed_bits = compute_cross_entropies(
            models, extract_ngrams([text[::-1] for text in texts], order)
        )
        metrics = {
            "own": label_idx,
            "own_bits": bits[rows, label_idx],
            "backward_bits": reversed_bits[rows, label_idx],
        }
        bits[rows, label_idx] = np.inf
        metrics |= {"rival": bits.argmin(axis=1), "rival_bits": bits.min(axis=1)}
        yield pa.record_batch(metrics).filter(metrics["own_bits"] > 0)


def _calibrate(
    metrics: pa.Table, num_languages: int, false_rejections: float
) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Return baseline cross-entropies, logistic weights, rejection threshold and mislabel rate."""
    if not len(metrics):
        return np.zeros(num_languages), np.zeros(2), np.inf, 0.0
    metrics = metrics.sort_by([(name, "ascending") for name in metrics.column_names])
    label_idx, label_bits, reversed_bits, alt_idx, alt_bits = (
        col.to_numpy() for col in metrics.columns
    )
    baselines = np.full(num_languages, label_bits.max())
    for language in np.unique(label_idx):
        baselines[language] = np.median(label_bits[label_idx == language])

    label_excess = label_bits - baselines[label_idx]
    ood_excess = np.concatenate(
        [reversed_bits - baselines[label_idx], alt_bits - baselines[alt_idx]]
    )
    ood_excess = ood_excess[np.isfinite(ood_excess)]
    # Exclude texts above half the lower quartile of OOD excess: they would bias their own scores.
    is_trusted = label_excess <= max(np.quantile(ood_excess, 0.25) / 2, 0)
    excess = np.concatenate([label_excess[is_trusted], ood_excess])
    weights = fit_logistic(excess[:, None], np.arange(len(excess)) < is_trusted.sum())
    inlier_excess = label_excess[
        is_trusted
        | (predict_logistic(label_excess[:, None], weights) >= _FOREIGN_THRESHOLD)
    ]
    slope, intercept = weights
    decision_boundary = -intercept / slope if slope < 0 else np.inf
    quantile_threshold = np.quantile(
        inlier_excess, 1 - false_rejections, method="higher"
    )
    mislabel_rate = 1 - len(inlier_excess) / len(label_excess)
    return (
        baselines,
        weights,
        float(max(decision_boundary, quantile_threshold)),
        mislabel_rate,
    )


def _fit(
    training: DataFrame, held_out: DataFrame, order: int, false_rejections: float
) -> tuple[LanguageIdentifier, float]:
    """Return a fitted identifier and the fraction of ``held_out`` texts that are clearly OOD."""
    models = _train_models(training, order)
    model_params = list(models), list(models.values()), order
    metrics_df = map_chunks(
        held_out.filter(F.col("label").isin(list(models))),
        partial(
            _measure_cross_entropies, shared=share(training.sparkSession, model_params)
        ),
        "own long, own_bits double, backward_bits double, rival long, rival_bits double",
    )
    *calibration, mislabel_rate = _calibrate(
        metrics_df.toArrow(), len(models), false_rejections
    )
    return LanguageIdentifier(*model_params, *calibration), mislabel_rate


@temporary_tables()
def train_identifier(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    order: int = 4,
    texts_per_language: int = 5000,
    false_rejections: float = 0.001,
) -> LanguageIdentifier:
    """Train a model for each label with a text containing letters; null labels are ignored.

    Up to ``texts_per_language`` distinct, untruncated texts are sampled by hash, and a fifth are
    held out for calibration. At inference, a text is rejected if its excess cross-entropy is above
    both the OOD decision boundary and the ``1 - false_rejections`` quantile of in-distribution
    texts. Calibration texts that are clearly OOD are treated as mislabelled. If their fraction
    exceeds ``false_rejections``, the models are retrained without such texts. If no language has
    five texts, there is no calibration data and no text containing letters is rejected.
    """
    label = column(label_column).cast("string").alias("label")
    examples_df = docs.select(label, text_or_empty(text_column).alias("text"))
    sample_df = sample_per_label(examples_df, "text", texts_per_language)
    fold = F.col("pick") % _CALIBRATE_ONE_IN
    is_held_out = fold == _CALIBRATE_ONE_IN - 1
    training = sample_df.filter(~is_held_out)
    held_out = sample_df.filter(is_held_out)
    fit = partial(_fit, order=order, false_rejections=false_rejections)
    identifier, mislabel_rate = fit(training, held_out)
    if mislabel_rate > false_rejections:
        # Models accept even gibberish they were trained on, so filter with ones fit on other data.
        filter_model, _ = fit(held_out, sample_df.filter(fold == 0))
        has_model = F.col("label").isin(filter_model.languages)
        cleaned_df = drop_unidentified(training.filter(has_model), filter_model).union(
            training.filter(~has_model)
        )
        identifier, _ = fit(materialize(cleaned_df), held_out)
    return identifier


def _predict_languages(texts: pa.Array, shared: Broadcast) -> pa.StructArray:
    identifier: LanguageIdentifier = shared.value
    strings = _decode_texts(texts)
    has_letter = np.array([any(map(str.isalpha, text)) for text in strings], bool)
    predictions = np.full(len(strings), UNDETERMINED, object)
    scores = np.zeros(len(strings))
    is_rejected = ~has_letter
    if identifier.languages and has_letter.any():
        ngrams = extract_ngrams(strings, identifier.order)
        bits = compute_cross_entropies(identifier.models, ngrams)[has_letter]
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        odds = np.exp2((min_bits[:, None] - bits) * ngrams.per_text[has_letter, None])
        excess = min_bits - identifier.usual_bits[best_idx]
        predictions[has_letter] = np.array(identifier.languages, object)[best_idx]
        scores[has_letter] = predict_logistic(
            excess[:, None], identifier.fit_weights
        ) / odds.sum(axis=1)
        is_rejected[has_letter] = excess > identifier.max_excess
    fields = [
        pa.array(predictions, pa.string()),
        pa.array(scores),
        pa.array(is_rejected),
    ]
    return pa.StructArray.from_arrays(
        fields, ["lang_pred", "lang_score", "lang_rejected"]
    )


def _language_prediction_column(
    spark: SparkSession, identifier: LanguageIdentifier, text_column: str
) -> Column:
    return map_text_chunks(
        partial(_predict_languages, shared=share(spark, identifier)),
        text_or_empty(text_column),
        "lang_pred string, lang_score double, lang_rejected boolean",
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``lang_score`` and ``lang_rejected`` columns.

    ``lang_pred`` is the best-matching language, even for rejected texts; ties are broken by name.
    ``lang_score`` is the probability, from 0 to 1, that this language and no other matches. Rows
    are scored independently on their full text. Null texts and texts without letters get ``und``,
    score 0 and are rejected. If no language was trained, other texts get ``und`` but are accepted.
    """
    return with_struct_fields(
        docs, _language_prediction_column(docs.sparkSession, identifier, text_column)
    )


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving columns unchanged."""
    return docs.filter(
        ~_language_prediction_column(docs.sparkSession, identifier, text_column)[
            "lang_rejected"
        ]
    )
