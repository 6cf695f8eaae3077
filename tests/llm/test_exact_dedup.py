"""Tests for exact deduplication against a reference implementation that groups by full text."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from jobmetrics.llm.exact_dedup import drop_duplicates, find_duplicates
from jobmetrics.llm.queries import exact_duplicates
from tests.comparison import assert_matches_reference_sql, assert_same_rows, rows_of
from tests.llm.corpora import documents, generate_long_text, make_edge_case_documents


def expected_decisions(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


def make_near_duplicates() -> list[tuple]:
    """Build texts that differ at each candidate-filtering stage, plus duplicates tied on length."""
    prefix = "p" * 100
    long_text = generate_long_text()
    texts = [
        "abc",
        "abd",
        "a b c",
        "a\tb\nc",
        "ABC",
        "a\u00a0bc",
        f"{prefix}1",
        f"{prefix}2",
    ]
    texts += [
        f"{prefix} 2",
        f"{long_text}.",
        f"{long_text}!",
        f" {long_text}!",
        *["hot"] * 40,
    ]
    return list(enumerate(texts, 100))


def test_sample_documents_match_reference_sql(spark, larger_sample_data):
    result_df = exact_duplicates(spark, larger_sample_data)
    assert_matches_reference_sql(result_df, "exact_duplicates", larger_sample_data)


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_handles_edge_case_rows_and_near_duplicates(spark, request, route):
    request.getfixturevalue(route)
    rows = make_edge_case_documents() + make_near_duplicates()
    result_df = exact_duplicates(spark, {"documents": documents(spark, rows)})
    assert_same_rows(result_df, expected_decisions(rows))


def test_second_pass_reads_only_candidate_duplicates(spark, tmp_path):
    rows = [(1, "same"), (2, "same"), (3, "else"), (4, "alone in length")]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    normalizers = [
        lambda text: text,
        lambda text: F.when(text == "same", text).otherwise(
            F.raise_error("read again")
        ),
    ]
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    result_df = find_duplicates(
        docs_df, normalize=lambda text: normalizers.pop(0)(text)
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_drop_duplicates_keeps_one_complete_row_per_group(spark):
    rows = [(1, "a b"), (None, "d")] * 2 + [(2, "ab"), (2, "c"), (5, None), (4, "")]
    docs_df = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "my id", "text": "body"}
    )
    deduplicated_df = drop_duplicates(docs_df, "my id", "body")
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("my id", "body"),
        [(1, "a b"), (2, "c"), (None, "d"), (4, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(exact_duplicates(spark, {"documents": documents(spark, [])})) == []
