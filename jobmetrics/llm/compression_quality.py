"""A text quality classifier based on two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad ones. A text compresses better with the
dictionary of the class it resembles. The difference of its two compressed sizes, divided by their
sum, is converted to a probability by a logistic regression fitted on held-out labelled texts.

The whole text is compressed in short, independent windows. Compressed all at once, it would soon
act as its own dictionary, and bad text would compress just as well with the good one. The
regression also uses the text's length and its unwindowed and uncompressed sizes, which identify
highly repetitive text.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.llm.arrays import as_bytes
from jobmetrics.llm.columns import column, draw, text_or_empty
from jobmetrics.llm.fitting import fit_logistic, predict_logistic, sample_per_label
from jobmetrics.llm.texts import map_chunks, map_text_chunks
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.sources.workspace import materialize, temporary_tables

BAD, GOOD = 0, 1

_COMPRESSION_LEVEL = 3
_WINDOW_BYTES = 128
_FRAME_BYTES = 9
_PIECE_BYTES = 1024
_SEGMENT_BYTES = 64
_MATCH_BYTES = 8


class QualityModel(NamedTuple):
    """The two compression dictionaries and the logistic regression weights."""

    bad_dictionary: bytes
    good_dictionary: bytes
    weights: np.ndarray


def _split_into_pieces(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts into distinct pieces; ``turn`` is a per-text hash rank to avoid position bias."""
    for chunk in chunks:
        row_indices, ranks, pieces = [], [], []
        for row, text in enumerate(as_bytes(chunk["text"])):
            text_pieces = {
                text[start : start + _PIECE_BYTES]
                for start in range(0, len(text), _PIECE_BYTES)
            }
            row_indices += [row] * len(text_pieces)
            ranks += range(len(text_pieces))
            pieces += sorted(text_pieces, key=lambda piece: (crc32(piece), piece))
        labels = chunk["label"].take(pa.array(row_indices, pa.int64()))
        columns = [labels, pa.array(ranks, pa.int32()), pa.array(pieces, pa.binary())]
        yield pa.record_batch(columns, ["label", "turn", "piece"])


def _collect_pieces(texts: DataFrame, limit: int | None) -> list[list[bytes]]:
    """Collect the distinct bad and good pieces, round-robin across texts if ``limit`` is set."""
    pieces = map_chunks(texts, _split_into_pieces, "label int, turn int, piece binary")
    pieces = pieces.groupBy("label", "piece").agg(F.min("turn").alias("turn"))
    pieces = pieces.withColumn("lot", draw("piece"))
    if limit is not None:
        ordered = materialize(pieces).orderBy("turn", "lot")
        bad, good = (
            ordered.filter(F.col("label") == n).limit(limit) for n in (BAD, GOOD)
        )
        pieces = bad.union(good)
    table = pieces.toArrow().sort_by("lot")
    labels = table["label"].to_numpy()
    return [as_bytes(table["piece"].filter(labels == label)) for label in (BAD, GOOD)]


def _build_dictionaries(
    samples: list[list[bytes]], dictionary_bytes: int
) -> list[bytes]:
    """Train the bad and good dictionaries with the same target size to avoid biasing the score."""
    size = min(dictionary_bytes, *(sum(map(len, sample)) for sample in samples))
    train = partial(
        zstandard.train_dictionary,
        k=_SEGMENT_BYTES,
        d=_MATCH_BYTES,
        level=_COMPRESSION_LEVEL,
        split_point=1.0,
    )
    try:
        return [train(size, sample).as_bytes() for sample in samples]
    except zstandard.ZstdError:
        # Too little data to select segments from, so fall back to the raw text as the dictionary.
        return [b"".join(sample)[:size] for sample in samples]


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    ).compress


def _windowed_compressed_size(text: bytes, compress: Callable[[bytes], bytes]) -> int:
    windows = [
        text[start : start + _WINDOW_BYTES]
        for start in range(0, len(text), _WINDOW_BYTES)
    ]
    return sum(map(len, map(compress, windows))) - _FRAME_BYTES * (len(windows) - 1)


def _extract_features(
    texts: pa.Array, bad_dictionary: bytes, good_dictionary: bytes
) -> np.ndarray:
    """Return three normalized differences from the good-dictionary size and log length per text."""
    compress_bad, compress_good, compress_plain = map(
        _make_compressor, (bad_dictionary, good_dictionary, b"")
    )
    contents = as_bytes(texts)
    good_sizes = np.array(
        [[_windowed_compressed_size(text, compress_good)] for text in contents]
    )
    other_sizes = np.array(
        [
            (
                _windowed_compressed_size(text, compress_bad),
                len(compress_plain(text)),
                len(text) + _FRAME_BYTES,
            )
            for text in contents
        ]
    )
    return np.column_stack(
        [
            (other_sizes - good_sizes) / (other_sizes + good_sizes),
            np.log(other_sizes[:, -1]),
        ]
    )


def _calibrate(texts: DataFrame, dictionaries: list[bytes]) -> np.ndarray:
    def featurize(chunk: pa.Array) -> pa.Array:
        return pa.array(_extract_features(chunk, *dictionaries).tolist())

    featurized = texts.select(
        "label", map_text_chunks(featurize, F.col("text"), "array<double>")
    )
    labels, features = zip(*sorted(featurized.collect()))
    return fit_logistic(np.array(features), np.array(labels) == GOOD)


def _count_labels(df: DataFrame) -> np.ndarray:
    return np.array(
        df.select([F.count_if(F.col("label") == n) for n in (BAD, GOOD)]).first()
    )


def _sample_texts(texts: DataFrame, doc_labels: DataFrame, limit: int) -> DataFrame:
    """Sample distinct labelled texts. Ids are sampled first to avoid shuffling the documents."""
    sampled_ids = sample_per_label(doc_labels, "doc_id", limit).drop("pick")
    examples = join_materialized(texts, sampled_ids, ["doc_id"]).groupBy(
        "doc_id", "label"
    )
    return sample_per_label(
        materialize(examples.agg(F.min("text").alias("text"))), "text", limit
    )


@temporary_tables()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    texts_per_label: int = 4000,
    dictionary_bytes: int = 384 * 1024,
    pieces_per_label: int | None = None,
) -> QualityModel:
    """Train a model on the documents that ``labels`` marks by id as good (1) or bad (0).

    At most ``texts_per_label`` distinct texts per class are sampled by hash. Half of them train the
    dictionaries and half calibrate the score, with a correction for each class's sampling rate.

    The dictionaries are trained on the driver, from all of their texts split into 1 KB pieces. If
    these do not fit in memory, ``pieces_per_label`` caps the number of pieces. They are then
    sampled round-robin, so that every text contributes equally until it runs out of pieces.

    Null ids and other labels are ignored, a null text is treated as empty, and duplicate rows count
    once. If either class has fewer than two texts, the model predicts the smoothed fraction of good
    texts for every input, which is 0.5 with no training data.
    """
    doc_id = column(id_column).alias("doc_id")
    label = column(label_column)
    doc_labels = labels.filter(label.isin(BAD, GOOD)).select(
        doc_id, label.cast("int").alias("label")
    )
    doc_labels = materialize(doc_labels.dropna().distinct())
    texts = docs.select(doc_id, text_or_empty(text_column).alias("text"))
    sample = _sample_texts(texts, doc_labels, texts_per_label)
    label_counts = _count_labels(sample)
    if label_counts.min() < 2:
        log_odds = np.log((label_counts[GOOD] + 1) / (label_counts[BAD] + 1))
        return QualityModel(b"", b"", np.array([0, 0, 0, 0, log_odds]))

    is_calibration = F.col("pick") % 2 == 1
    pieces = _collect_pieces(sample.filter(~is_calibration), pieces_per_label)
    dictionaries = _build_dictionaries(pieces, dictionary_bytes)
    weights = _calibrate(sample.filter(is_calibration), dictionaries)
    downsampling_factors = np.maximum(_count_labels(doc_labels) / texts_per_label, 1)
    weights[-1] += np.log(downsampling_factors[GOOD] / downsampling_factors[BAD])
    return QualityModel(*dictionaries, weights)


def quality_score(model: QualityModel, text_column: str = "text") -> Column:
    """Return the probability that the full text is good. A null text is treated as empty."""

    def score(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, model.bad_dictionary, model.good_dictionary)
        return pa.array(predict_logistic(features, model.weights))

    return map_text_chunks(score, text_or_empty(text_column), "double")


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``quality_score`` column using :func:`quality_score`."""
    return docs.withColumn("quality_score", quality_score(model, text_column))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(quality_score(model, text_column) >= min_score)
