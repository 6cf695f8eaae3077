"""Tests for language identification: Kneser-Ney probabilities, held-out accuracy and rejection."""

import random
import string
import sys
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmetrics.llm.fitting import sample_per_label
from jobmetrics.llm.kneser_ney import estimate, compute_probabilities, extract_ngrams
from jobmetrics.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_identifier,
)
from jobmetrics.llm.queries import document_languages
from jobmetrics.sources.tables import read_table
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    documents,
    generate_long_text,
    make_edge_case_documents,
    generate_text,
    sample_rows,
)

SYLLABLES = {"aa": "ka lo mi ra tu ven", "bb": "sch ei nd ü ber gr"}


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(90)
    ]
    rows += [(1, "xyzzy qwfp", None), (2, None, "no text"), (3, "123", "no letters")]
    return train_identifier(documents(spark, rows), texts_per_language=60)


def reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = ([*counts.values()].count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_ngrams_contain_only_lowercase_letters_and_word_boundaries():
    ngrams = extract_ngrams([" Ab, 12 c", "", "?", "É"], order=3)
    decoded = [
        "".join(chr(code or 95) for code in ngram)
        for ngram in ngrams.distinct[ngrams.index]
    ]
    assert decoded == ["__a", "_ab", "ab_", "b_c", "_c_", "__é", "_é_"]
    assert list(ngrams.per_text) == [5, 0, 0, 2]


def test_probabilities_match_kneser_ney_formula():
    rng = random.Random(1)
    train_ngrams = extract_ngrams([generate_text(rng, 60)], order=4)
    counts = Counter(map(tuple, train_ngrams.distinct[train_ngrams.index]))
    query_ngrams = extract_ngrams(
        [generate_text(rng, 30, "ka lo mu en x")], order=4
    ).distinct
    (actual,) = compute_probabilities(
        [estimate(train_ngrams.distinct, np.bincount(train_ngrams.index), 10**6)],
        query_ngrams,
    )
    assert actual == pytest.approx(
        [reference_probability(counts, tuple(ngram)) for ngram in query_ngrams]
    )


@pytest.mark.parametrize("table_size", [10**6, 5])
def test_probabilities_sum_to_one_with_and_without_pruning(table_size):
    train_ngrams = extract_ngrams([generate_text(random.Random(1), 60)], order=3)
    query_ngrams = np.full((sys.maxunicode + 1, 3), [ord("k"), ord("a"), 0], np.uint32)
    query_ngrams[:, 2] = np.arange(len(query_ngrams))
    model = estimate(train_ngrams.distinct, np.bincount(train_ngrams.index), table_size)
    assert compute_probabilities([model], query_ngrams).sum() == pytest.approx(1)


def test_identifies_held_out_documents_without_label_leakage(spark, larger_sample_data):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in sample_rows(larger_sample_data, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "leak").otherwise(
        F.col("lang")
    )
    docs_df = read_table(spark, larger_sample_data, "documents").withColumn(
        "lang", corrupted_label
    )
    rows = [
        row
        for row in document_languages(spark, {"documents": docs_df}).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in rows} == held_out_ids
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.99
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_unknown_languages_are_rejected(spark, identifier):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 30, syllables)
        for syllables in (*SYLLABLES.values(), "zy pa qw oo", "да не то")
    ]
    docs_df = documents(spark, enumerate([*texts, generate_long_text()]))
    rows = identify_languages(docs_df, identifier).orderBy("doc_id").collect()
    assert identifier.languages == ["aa", "bb"]
    assert [row.lang_pred for row in rows if not row.lang_rejected] == [
        "aa",
        "bb",
        "aa",
    ]
    assert [row.lang_score > 0.5 for row in rows] == [True, True, False, False, True]
    accepted_df = docs_df.filter("doc_id IN (0, 1, 4)")
    assert_same_rows(drop_unidentified(docs_df, identifier), rows_of(accepted_df))


def test_rejection_threshold_is_robust_to_mislabelled_gibberish(spark):
    # Every twentieth text is synthetic gibberish labelled as a known language.
    rng = random.Random(4)
    letters = " ".join(string.ascii_lowercase)
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang] if n % 20 else letters), lang)
        for lang in SYLLABLES
        for n in range(500)
    ]
    docs_df = documents(spark, rows)
    accepted_rows = drop_unidentified(docs_df, train_identifier(docs_df)).collect()
    gibberish_counts = Counter(row.doc_id % 20 == 0 for row in accepted_rows)
    assert (gibberish_counts[True], gibberish_counts[False]) == (0, 950)


def test_duplicates_do_not_dominate_language_sample(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    docs_df = documents(spark, rows + [(None, "gr ei", "bb")] * 100_000, clashing=False)
    sample_df = sample_per_label(docs_df.withColumnRenamed("lang", "label"), "text", 50)
    assert_same_rows(sample_df.groupBy("label").count(), [("aa", 50), ("bb", 50)])
    assert train_identifier(docs_df, texts_per_language=50).languages == ["aa", "bb"]


def test_handles_edge_case_rows(spark, identifier):
    docs_df = documents(spark, make_edge_case_documents()).withColumn(
        "lang_pred", F.lit(7)
    )
    rows = identify_languages(docs_df, identifier).collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.lang_score <= 1 and (
            row.lang_rejected or row.lang_pred != "und"
        )


@pytest.mark.parametrize(
    ("labelled", "predicted"), [([], "und"), ([(1, "one text", "xx")], "xx")]
)
def test_insufficient_training_data_rejects_only_texts_without_letters(
    spark, labelled, predicted
):
    identifier = train_identifier(documents(spark, labelled))
    result_df = identify_languages(
        documents(spark, [(1, "zzz"), (2, "...")]), identifier
    )
    expected = [(predicted, False), ("und", True)]
    assert_same_rows(result_df.select("lang_pred", "lang_rejected"), expected)
    assert identify_languages(documents(spark, []), identifier).collect() == []
