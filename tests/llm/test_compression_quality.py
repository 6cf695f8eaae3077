"""Tests for the compression classifier: held-out accuracy, calibration and small training sets."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from jobmetrics.llm.compression_quality import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from jobmetrics.llm.fitting import fit_logistic, predict_logistic, sample_per_label
from jobmetrics.llm.queries import document_quality
from jobmetrics.sources.tables import read_table
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    documents,
    generate_long_text,
    make_edge_case_documents,
    generate_text,
    sample_rows,
)

# Synthetic spam tokens for the tests.
JUNK = "BUY$$ NOW!! ### WIN%% >>>"


def train_on_examples(spark, examples: list[tuple]):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    train_df = spark.createDataFrame(rows * 2, "doc_id long, text string, quality int")
    return train_quality_model(train_df, train_df)


def test_scores_held_out_documents_without_label_leakage(spark, larger_sample_data):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in sample_rows(larger_sample_data, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 3 == 1
    }
    data = {
        name: read_table(spark, larger_sample_data, name)
        for name in ("documents", "labels")
    }
    flipped_label = F.abs(
        F.col("doc_id").isin(held_out_ids).cast("int") - F.col("quality")
    )
    data["labels"] = data["labels"].withColumn("quality", flipped_label)

    rows = [
        row
        for row in document_quality(spark, data).collect()
        if row.doc_id in held_out_ids
    ]
    assert all(row.held_out and row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        is_correct = [
            row.predicted == label for row in rows if true_labels[row.doc_id] == label
        ]
        assert np.mean(is_correct) > min_recall
    assert np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in rows]) < 0.04


def test_drops_spam_and_scores_edge_case_rows(spark):
    rng = random.Random(0)
    examples = [
        row
        for _ in range(60)
        for row in ((generate_text(rng, 99), 1), (generate_text(rng, 60, JUNK), 0))
    ]
    examples += [
        (None, 1),
        ("unlabelled", None),
        ("other label", 2),
        *[examples[1]] * 50,
    ]
    model = train_on_examples(spark, examples)

    docs_df = documents(
        spark, enumerate([generate_text(rng, 99), generate_text(rng, 60, JUNK)])
    )
    assert_same_rows(
        drop_low_quality(docs_df, model), rows_of(docs_df.filter("doc_id = 0"))
    )
    rows = [*make_edge_case_documents(), (99, generate_long_text())]
    scored_rows = rows_of(
        score_quality(documents(spark, rows), model).select("text", "quality_score")
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[None] == dict(scored_rows)[""]


@pytest.mark.parametrize(
    ("examples", "score"),
    [
        ([], 0.5),
        ([("a", 1), ("b", 1)], 0.75),
        ([("", 1), ("a", 1), ("", 0), ("a", 0)], 0.5),
    ],
)
def test_insufficient_training_data_gives_constant_score(spark, examples, score):
    model = train_on_examples(spark, examples)
    scored_df = score_quality(documents(spark, [(1, "any"), (2, None)]), model)
    assert [row.quality_score for row in scored_df.collect()] == pytest.approx(
        [score] * 2
    )
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "options", [{}, {"pieces_per_label": 100}], ids=["whole", "bounded"]
)
def test_long_texts_do_not_exclude_others_from_dictionary_training(
    spark, monkeypatch, options
):
    # Each chunk of these synthetic texts starts with its document ID.
    chunks_per_doc = [3000] * 12 + [2] * 32
    rows = [
        (
            doc_id,
            "".join(f"{doc_id} {i} ".ljust(1024, "x") for i in range(num_chunks)),
            int(doc_id < 40),
        )
        for doc_id, num_chunks in enumerate(chunks_per_doc)
    ]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    recorded_counts = []

    def fake_train_dictionary(
        size: int, chunks: list[bytes], **_
    ) -> zstandard.ZstdCompressionDict:
        recorded_counts.append(Counter(int(chunk.split()[0]) for chunk in chunks))
        return zstandard.ZstdCompressionDict(chunks[0])

    monkeypatch.setattr(zstandard, "train_dictionary", fake_train_dictionary)
    train_quality_model(train_df, train_df, **options)
    _, positive_counts = recorded_counts
    long_doc_counts = [
        count for i, count in positive_counts.items() if chunks_per_doc[i] > 2
    ]
    assert positive_counts.total() == options.get(
        "pieces_per_label", sum(chunks_per_doc[i] for i in positive_counts)
    )
    assert len(positive_counts) == 20 and min(positive_counts.values()) == 2
    assert max(long_doc_counts) - min(long_doc_counts) <= 1


def test_sampling_caps_each_label_and_keeps_small_classes_in_full(spark):
    rows = [("big", n % 700) for n in range(900)] + [("small", n % 3) for n in range(9)]
    rows.append((None, 0))
    sample_df = sample_per_label(
        spark.createDataFrame(rows, "label string, n int"), "n", limit=100
    )
    sizes_df = sample_df.groupBy("label").agg(F.count_distinct("n"), F.max("pick"))
    assert_same_rows(sizes_df, [("big", 100, 99), ("small", 3, 2)])


def test_calibration_recovers_logistic_weights():
    rng = np.random.default_rng(0)
    weights = np.array([40.0, -0.5, -2.0])
    features = rng.normal([0.1, 3], [0.05, 2], (50_000, 2))
    outcomes = rng.random(len(features)) < predict_logistic(features, weights)
    assert fit_logistic(features, outcomes) == pytest.approx(weights, rel=0.05)
