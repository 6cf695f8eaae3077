"""Tests for the Jaccard similarity join against a brute-force comparison of all shingle sets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from jobmetrics.llm import jaccard_join
from jobmetrics.llm.components import find_connected_components
from jobmetrics.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from jobmetrics.llm.queries import near_duplicate_groups
from jobmetrics.llm.shingles import frequency_grade, shingle_profiles
from jobmetrics.llm.signatures import prefix_signatures
from tests.comparison import assert_matches_reference_sql, assert_same_rows, rows_of
from tests.llm.corpora import (
    documents,
    generate_long_text,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)


def shingles_of(text: str | None, width: int) -> set[tuple]:
    words = tokenize_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def find_all_similar_pairs(shingle_sets: list[set], threshold: float) -> list[tuple]:
    pairs = combinations(
        [(i, shingles) for i, shingles in enumerate(shingle_sets) if shingles], 2
    )
    overlaps = [(i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in pairs]
    scored_pairs = [
        (i, j, overlap / (total_size - overlap))
        for i, j, overlap, total_size in overlaps
    ]
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def merged_groups(num_nodes: int, edges: list[tuple]) -> list[set]:
    groups = [{node} for node in range(num_nodes)]
    for src, dst, *_ in edges:
        merged = groups[src] | groups[dst]
        for node in merged:
            groups[node] = merged
    return groups


def expected_groups(
    rows: list[tuple], width: int = 5, threshold: float = 0.75
) -> list[tuple]:
    shingle_sets = [shingles_of(text, width) for _, text in rows]
    groups = merged_groups(len(rows), find_all_similar_pairs(shingle_sets, threshold))
    return [
        (doc_id, len(shingles), min({rows[i][0] for i in group} - {None}, default=None))
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]


def make_edited_copies(seed: int, count: int) -> list[tuple]:
    """Generate texts by successive small edits, with many pairs near the similarity threshold."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 25).split()
    texts = [
        generate_text(rng, n).split() + boilerplate * (n % 2)
        for n in (1, 6, 12, 13, 40, 90, 151)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(1, 2)
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_sample_documents_match_reference_sql(spark, larger_sample_data):
    result_df = near_duplicate_groups(spark, larger_sample_data)
    assert_matches_reference_sql(result_df, "near_duplicate_groups", larger_sample_data)


def test_handles_edge_case_rows_long_texts_and_threshold_boundary(spark):
    long_text = generate_long_text()
    texts = [
        "a b c d e f g",
        "A b c d e f g h",
        "k l m n o p",
        "k l m n o p q",
        long_text,
        f"{long_text} z",
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 100))
    result_df = near_duplicate_groups(spark, {"documents": documents(spark, rows)})
    assert_same_rows(result_df, expected_groups(rows))
    assert {(101, 4, 100), (103, 3, 103)} <= set(rows_of(result_df))


def test_groups_are_complete_with_combinations_salted_joins_and_multiple_probes(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_COMPARISONS_PER_BUCKET", 1)
    rows = make_edited_copies(seed=1, count=300)
    groups_df = similarity_groups(documents(spark, rows), class_limits=(3, 20))
    assert_same_rows(
        groups_df.select("doc_id", "n_shingles", "component_id"), expected_groups(rows)
    )


def test_similar_pairs_with_custom_width_and_threshold(spark):
    text_by_shingles = {
        frozenset(shingles_of(text, 3)): text for _, text in make_edited_copies(2, 150)
    }
    rows = list(enumerate(text_by_shingles.values()))
    docs_df = documents(spark, [*rows, (900, rows[7][1].upper())])
    pairs_df = similar_pairs(docs_df, width=3, similarity=0.6, class_limits=(2, 8))
    assert_same_rows(
        pairs_df, [*find_all_similar_pairs(list(text_by_shingles), 0.6), (7, 900, 1.0)]
    )


def test_keeps_one_row_from_large_near_duplicate_group(spark):
    rng = random.Random(4)
    base_text = generate_text(rng, 150)
    unrelated_text = generate_text(rng, 150)
    rows = [(doc_id, f"{base_text} edit{doc_id}") for doc_id in range(5, 3000)]
    docs_df = documents(
        spark, [*rows, rows[0], (1, unrelated_text), (2, None), (3, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (2,), (3,), (5,)])


def test_hot_bucket_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = generate_text(random.Random(6), 60)
    docs_df = documents(
        spark, [(doc_id, f"{base_text} edit{doc_id}") for doc_id in range(2000)]
    )
    original_verify = jaccard_join._verified
    pair_counts = []

    def count_pairs_and_reject_pivot_matches(index, candidates_df):
        pair_counts.append(candidates_df.select("node", "other").distinct().count())
        return original_verify(
            index, candidates_df if len(pair_counts) > 1 else candidates_df.limit(0)
        )

    monkeypatch.setattr(jaccard_join, "_verified", count_pairs_and_reject_pivot_matches)
    monkeypatch.setattr(jaccard_join, "_COMPARISONS_PER_BUCKET", 10_000)
    assert {row.component_id for row in similarity_groups(docs_df).collect()} == {0}
    assert sum(pair_counts) < 20 * 2000


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(near_duplicate_groups(spark, {"documents": documents(spark, [])})) == []
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(1)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(0)
    for _ in range(500):
        union_size = int(rng.integers(1, 300))
        tokens = rng.integers(0, 2**64, union_size, dtype=np.uint64)
        grades = np.sort(rng.choice([1, 2, 3], union_size, p=rng.dirichlet([0.3] * 3)))
        num_unshared = int((1 - threshold) * union_size)
        # Unshared tokens at the start are the worst case for prefix filtering.
        unshared_indices = rng.permutation(
            int(rng.integers(num_unshared, union_size + 1))
        )[:num_unshared]
        signature_sets = []
        for missing_indices in np.split(
            unshared_indices, [rng.integers(num_unshared + 1)]
        ):
            doc_tokens = np.delete(tokens, missing_indices)
            doc_grades = np.delete(grades, missing_indices)
            signatures, overlap_bounds = prefix_signatures(
                doc_tokens, doc_grades, len(doc_tokens), threshold, [1, 2]
            )
            signature_sets.append(
                set(signatures[overlap_bounds >= union_size - num_unshared])
            )
        assert set.intersection(*signature_sets)


@pytest.mark.parametrize("blocks_per_lane", [2, 1000])
def test_shingle_grades_use_document_frequency_across_all_blocks(
    spark, monkeypatch, blocks_per_lane
):
    monkeypatch.setattr("jobmetrics.llm.shingles._BLOCKS_PER_LANE", blocks_per_lane)
    rows = make_edited_copies(seed=7, count=120)
    shingle_sets = [shingles_of(text, 5) for _, text in rows]
    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    shared_freqs = [
        sorted(doc_freq[s] for s in shingles if doc_freq[s] > 1)
        for shingles in shingle_sets
    ]
    expected = [frequency_grade(np.array(freqs)).tobytes() for freqs in shared_freqs]

    docs_df = documents(spark, rows).repartition(9)
    profiles_df = shingle_profiles(docs_df, "doc_id", "text", 5, Fraction(0))
    assert [row.grades for row in profiles_df.orderBy("doc_id").collect()] == expected


def test_frequent_tokens_are_not_indexed_individually():
    tokens = np.random.default_rng(1).integers(0, 2**64, 200, dtype=np.uint64)
    rare_signatures, frequent_signatures = (
        prefix_signatures(tokens, np.full(200, grade), 200, Fraction(3, 4), [5])[0]
        for grade in (1, 9)
    )
    assert list(rare_signatures) == list(tokens[:51])
    assert len(frequent_signatures) and not set(frequent_signatures) & set(tokens)


def test_finds_connected_components_spanning_multiple_tasks(spark):
    nodes = random.Random(5).sample(range(400), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:]),
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long")
    component_by_node = dict(
        rows_of(find_connected_components(edges_df, links_per_task=150))
    )
    groups = merged_groups(400, edges)
    assert len(component_by_node) == 400 and len(set(component_by_node.values())) == 2
    assert all(
        component in groups[node] for node, component in component_by_node.items()
    )
