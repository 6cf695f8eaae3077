"""Tests for the language model: token counts, gradients, normalization and held-out scores."""

import math
import random
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from jobmetrics.llm import lm_scoring
from jobmetrics.llm.lm_scoring import score_texts, train_language_model
from jobmetrics.llm.log_bilinear import LogBilinear
from jobmetrics.llm.queries import language_model_scores
from jobmetrics.llm.texts import map_chunks
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    documents,
    generate_long_text,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    tokenize_words,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 10 == 0


def expected_counts(rows: list[tuple]) -> list[tuple]:
    tokenized = [(doc_id, [*tokenize_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        t for doc_id, tokens in tokenized if not is_held_out(doc_id) for t in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(t in counts for t in tokens),
            total,
        )
        + (math.fsum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),)
        for doc_id, tokens in tokenized
    ]


def random_network(num_symbols: int) -> LogBilinear:
    rng = np.random.default_rng(3)
    network = LogBilinear.untrained(
        rng.dirichlet([1] * num_symbols), dimensions=3, seed=0
    )
    return network.with_state(rng.normal(0, 0.7, len(network.state)))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, larger_sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in sample_rows(larger_sample_data, "documents")
    ]
    scores = language_model_scores(spark, larger_sample_data)
    assert_same_rows(scores.drop("score"), expected_counts(rows))
    held_out = scores.filter("held_out").collect()
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.2 * sum(row.n_tokens for row in held_out)


def test_scores_edge_case_documents(spark):
    rows = [*make_edge_case_documents(), (99, generate_long_text())]
    scores = language_model_scores(spark, {"documents": documents(spark, rows)})
    assert_same_rows(scores.drop("score"), expected_counts(rows))
    assert all(-math.inf < score < 0 for (score,) in rows_of(scores.select("score")))


def test_learns_word_order_and_joined_counts_match_broadcast_counts(spark, as_if_huge):
    rng = random.Random(0)
    corpus = documents(
        spark,
        [(n, "the tide comes in " * 9 + generate_text(rng, 3)) for n in range(900)],
    )
    test_docs = documents(
        spark, [(1, "the tide comes in ka new"), (2, "in comes tide the ka new")]
    )
    broadcast, joined = (
        score_texts(
            test_docs,
            train_language_model(corpus, words=4, classes=8, common_one_in=limit),
        )
        for limit in (10**6, 50)
    )
    assert_same_rows(joined, rows_of(broadcast))
    in_order, backwards = joined.orderBy("doc_id").collect()
    assert (in_order.n_tokens, in_order.n_known) == (7, 6)
    assert in_order.base_score == pytest.approx(backwards.base_score)
    assert in_order.score > backwards.score + 3


def test_learns_order_of_infrequent_words_with_same_suffix(spark):
    filler = " ".join(f"filler{n}" for n in range(9000))
    phrases = [f"{n}aing {n}bing {n}cing" for n in range(20)]
    # Trailing spaces keep copies of a text from all landing in the same training split.
    rows = [(n, text + " " * n) for n, text in enumerate([filler] * 41 + phrases * 40)]
    model = train_language_model(documents(spark, rows, clashing=False).coalesce(1))
    swapped = [" ".join(reversed(phrase.split())) for phrase in phrases]
    scored = score_texts(documents(spark, enumerate(phrases + swapped)), model).orderBy(
        "doc_id"
    )
    in_order, backwards = np.reshape([row.score for row in scored.collect()], (2, -1))
    assert all(in_order > backwards + 1e-6)
    assert len(set(model.lexicon.symbols)) == 9000 + 60 + 1


@pytest.mark.parametrize("spread", [0.7, 4.0])
def test_hierarchical_softmax_probabilities_sum_to_one(spread):
    rng = np.random.default_rng(5)
    parents = np.array([-1, -1, 7, 8, 7, 7, 8, -1, -1])
    network = LogBilinear.untrained(rng.dirichlet([1] * 9), 3, 0, parents)
    network = network.with_state(rng.normal(0, spread, len(network.state)))
    trigrams = np.indices((7, 7, 7)).reshape(3, -1).T
    log_probabilities = network.log_probabilities(trigrams, network.log_normalizers())
    assert np.exp(log_probabilities).reshape(49, 7).sum(axis=1) == pytest.approx(
        1, rel=1e-3
    )


def test_handles_empty_training_corpus(spark):
    model = train_language_model(documents(spark, []), classes=4)
    assert rows_of(score_texts(documents(spark, []), model)) == []
    scored = score_texts(documents(spark, [(1, "all new")]), model).first()
    assert (scored.n_tokens, scored.n_known, scored.base_score) == (3, 0, 0)
    assert -math.inf < scored.score < 0


def test_probabilities_sum_to_one_in_every_context():
    network = random_network(9)
    trigrams = np.indices((9, 9, 9)).reshape(3, -1).T
    log_probabilities = network.log_probabilities(trigrams, network.log_normalizers())
    assert np.exp(log_probabilities).reshape(81, 9).sum(axis=1) == pytest.approx(
        1, rel=1e-5
    )


def test_contrastive_gradient_matches_finite_differences():
    network = random_network(5)
    rng = np.random.default_rng(4)
    trigrams = rng.integers(0, 5, (6, 3))
    noise = rng.integers(0, 5, (2, 4))

    def objective(weights: np.ndarray) -> float:
        embeddings, projection, bias = np.split(weights, [15, 33])
        embeddings, total = embeddings.reshape(5, 3), 0.0
        for (*context, target), negatives in zip(trigrams, noise.repeat(3, axis=0)):
            predicted = embeddings[context].ravel() @ projection.reshape(6, 3)
            odds = np.exp(embeddings @ predicted + bias) / len(negatives)
            total += (
                np.log(odds[target] / (1 + odds[target]))
                - np.log1p(odds[negatives]).sum()
            )
        return total

    weights = network.state[:38].astype(float)
    expected = [
        (objective(weights + h) - objective(weights - h)) / 2e-6
        for h in np.eye(38) * 1e-6
    ]
    assert network.gradient(trigrams, noise) == pytest.approx(expected, abs=1e-4)


def test_large_vocabulary_normalization_is_exact_with_bounded_cost_per_token(
    monkeypatch,
):
    rng = np.random.default_rng(6)
    parents = np.repeat([-1, 22_000, -1], [2000, 20_000, 1])
    unigram = rng.dirichlet([1] * 22_000)
    network = LogBilinear.untrained(
        np.append(unigram, unigram[2000:].sum()), 4, 0, parents
    )
    state = rng.normal(0, 0.5, len(network.state))
    state[4 * 10_000 : 4 * 22_000] = 0
    network = network.with_state(state)
    trigrams = np.column_stack([np.full((22_000, 2), (7, 3000)), np.arange(22_000)])
    exp, input_sizes = np.exp, []

    def spy_exp(values, **kwargs):
        input_sizes.append(values.size)
        return exp(values, **kwargs)

    monkeypatch.setattr(np, "exp", spy_exp)
    log_probabilities = network.log_probabilities(trigrams, network.log_normalizers())
    assert exp(log_probabilities).sum() == pytest.approx(1, rel=1e-5)
    assert sum(input_sizes) < 400 * len(trigrams)


def test_training_tasks_are_capped_at_default_parallelism(spark, monkeypatch):
    partition_counts = []

    def spy_map_chunks(df, func, schema):
        if "change" in schema:
            partition_counts.append(df.rdd.getNumPartitions())
        return map_chunks(df, func, schema)

    monkeypatch.setattr(lm_scoring, "map_chunks", spy_map_chunks)
    corpus = spark.range(0, 240, 1, 12).selectExpr("concat('the tide ', id) AS text")
    assert train_language_model(corpus, classes=4).train_tokens == 240 * 4
    assert partition_counts == [spark.sparkContext.defaultParallelism] * 3


def test_hierarchical_gradient_matches_finite_differences():
    rng = np.random.default_rng(7)
    parents = np.array([-1, 4, 4, 4, -1])
    network = LogBilinear.untrained(rng.dirichlet([1] * 5), 2, 0, parents)
    network = network.with_state(rng.normal(0, 0.7, len(network.state)))
    trigrams = np.array([[0, 1, 2], [3, 3, 1], [2, 0, 0], [1, 2, 0]])
    noise = np.array([[0, 4, 4], [4, 0, 0]])
    member_noise = np.array([[1, 3, 3]])
    examples = [(0, 4, noise[0]), (1, 4, noise[0]), (2, 0, noise[1]), (3, 0, noise[1])]
    examples += [(0, 2, member_noise[0]), (1, 1, member_noise[0])]

    def objective(weights: np.ndarray) -> float:
        embeddings, projection, bias = np.split(weights, [10, 18])
        embeddings, total = embeddings.reshape(5, 2), 0.0
        context_embeddings = embeddings + np.outer(parents == 4, embeddings[4])
        for row, target, negatives in examples:
            predicted = context_embeddings[
                trigrams[row, :2]
            ].ravel() @ projection.reshape(4, 2)
            odds = np.exp(embeddings @ predicted + bias) / len(negatives)
            total += (
                np.log(odds[target] / (1 + odds[target]))
                - np.log1p(odds[negatives]).sum()
            )
        return total

    weights = network.state[:23].astype(float)
    expected = [
        (objective(weights + h) - objective(weights - h)) / 2e-6
        for h in np.eye(23) * 1e-6
    ]
    assert network.gradient(trigrams, noise, member_noise) == pytest.approx(
        expected, abs=1e-4
    )


def test_tokens_are_sorted_once_for_scoring_and_not_for_training(monkeypatch):
    network = random_network(5000)
    rng = np.random.default_rng(8)
    trigrams = rng.integers(0, 5000, (20_000, 3))
    sort = np.sort
    input_sizes = []

    def spy_sort(values):
        input_sizes.append(len(values))
        return sort(values)

    monkeypatch.setattr(np, "sort", spy_sort)
    network.log_probabilities(trigrams, network.log_normalizers())
    assert sum(input_sizes) == len(trigrams)
    input_sizes.clear()
    network.with_state(np.abs(network.state)).train(trigrams, rng)
    assert sum(input_sizes) < len(trigrams) / 2


@pytest.mark.parametrize("spread", [0.7, 4.0])
def test_frequent_and_rare_classes_match_reference_softmax(spread):
    rng = np.random.default_rng(9)
    sizes = [30, 1, 2, 7, 8, 9, 25, 48]
    parents = np.repeat(np.arange(-1, 7), sizes)
    network = LogBilinear.untrained(rng.dirichlet([1] * 130), 2, 0, parents)
    network = network.with_state(rng.normal(0, spread, len(network.state)))
    members = [np.flatnonzero(parents == parent) for parent in range(-1, 7)]
    targets = np.concatenate(
        list(map(rng.choice, members, [900, 1, 3, 4, 37, 255, 256, 1500]))
    )
    trigrams = np.column_stack(
        [rng.integers(0, 130, (len(targets), 2)), rng.permutation(targets)]
    )

    embeddings, projection, bias, _ = np.split(
        network.state.astype(float), [260, 268, 398]
    )
    embeddings = embeddings.reshape(130, 2)
    context_embeddings = embeddings + (parents >= 0)[:, None] * embeddings[parents]
    predicted = context_embeddings[trigrams[:, :2]].reshape(-1, 4) @ projection.reshape(
        4, 2
    )
    log_probs = predicted @ embeddings.T + bias + np.log(network.unigram)
    for siblings in members:
        log_probs[:, siblings] -= np.logaddexp.reduce(
            log_probs[:, siblings], axis=1, keepdims=True
        )
    log_probs += (parents >= 0) * log_probs[:, parents]
    expected = log_probs[np.arange(len(log_probs)), trigrams[:, 2]]
    actual = network.log_probabilities(trigrams, network.log_normalizers())
    assert actual == pytest.approx(expected, abs=2e-5 * spread**3)


@pytest.mark.parametrize(("held", "merges"), [(2**20, 1), (16, 3)])
def test_token_counts_are_preaggregated_across_chunks_within_a_task(
    monkeypatch, held, merges
):
    monkeypatch.setattr(lm_scoring, "_TALLIES_PER_MERGE", held)
    chunks = [pa.record_batch({"text": ["the tide", "The sea"]})] * 10
    partial_counts = pa.Table.from_batches(
        lm_scoring._count_tokens(iter(chunks), classes=4)
    )
    totals = partial_counts.group_by(["token", "ending"]).aggregate([("count", "sum")])
    assert sorted(totals["count_sum"].to_pylist()) == [10, 10, 20, 20]
    assert len(partial_counts) == 4 * merges


def test_peak_driver_memory_is_bounded_during_training(spark):
    corpus = spark.range(0, 240, 1, 1).selectExpr("concat('the tide ', id) AS text")
    tracemalloc.start()
    try:
        model = train_language_model(corpus, classes=2**18)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * model.network.state.nbytes
