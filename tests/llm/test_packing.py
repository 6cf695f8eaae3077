"""Tests for sequence packing: token coverage, packing efficiency and sum-of-squares placement."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from jobmetrics.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_sum_of_squares,
    tokenize_pieces,
)
from jobmetrics.llm.queries import PACKING_TOKENIZER, packed_sequences
from jobmetrics.llm.word_cache import load_tokenizer
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    documents,
    generate_long_text,
    make_edge_case_documents,
    sample_rows,
)


def expected_pieces(rows: list[tuple]) -> list[tuple]:
    tokenizer = load_tokenizer(PACKING_TOKENIZER)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append((doc_id, piece, start, end - start, crc32(ids[start:end])))
    return pieces


def sequence_lengths(packed, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    placements = rows_of(packed.select("offset", "sequence_id", "length"))
    for offset, sequence_id, length in sorted(placements):
        assert offset == lengths[sequence_id] <= capacity - length
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_sample_documents_near_optimally(spark, larger_sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in sample_rows(larger_sample_data, "documents")
    ]
    packed = packed_sequences(spark, larger_sample_data)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected_pieces(rows))
    lengths = sequence_lengths(packed, 1024)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 1024)


def test_packs_edge_case_documents_and_boundary_lengths(spark):
    texts = [
        generate_long_text(),
        *(" a" * count for count in (1022, 1023, 1024, 2047)),
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 100))
    packed = packed_sequences(spark, {"documents": documents(spark, rows)})
    assert_same_rows(packed.drop("sequence_id", "offset"), expected_pieces(rows))
    assert sequence_lengths(packed, 1024)
    assert rows_of(packed_sequences(spark, {"documents": documents(spark, [])})) == []


def test_identical_pieces_are_distributed_across_groups(spark, as_if_huge):
    pieces = spark.createDataFrame([(3, "old")] * 900, "length int, offset string")
    packed = pack_pieces(pieces, capacity=10, pieces_per_group=100)
    lengths = sequence_lengths(packed, 10)
    assert sum(lengths) == 2700 and len(lengths) <= 300 + 9
    with pytest.raises(ValueError, match="900 pieces"):
        pack_pieces(pieces, capacity=2)


def test_assembled_sequences_contain_token_ids_at_expected_offsets(spark):
    docs = documents(spark, [(1, "a b c d e"), (2, "f")])
    packed = pack_pieces(
        tokenize_pieces(docs, PACKING_TOKENIZER, end_id=2, capacity=4), 4
    )
    decode = load_tokenizer(PACKING_TOKENIZER).decode
    sequences = [
        (decode(np.frombuffer(row.ids, "<u4").tolist()), row.doc_ids, row.offsets)
        for row in assemble_sequences(packed).collect()
    ]
    assert sorted(sequences) == [(" c d e#", [1], [0]), ("a bf#", [1, 2], [0, 2])]


def test_each_placement_minimizes_sum_of_squared_gap_counts():
    lengths = np.random.default_rng(0).integers(1, 21, 600)
    gap_counts = Counter()

    def compute_placement_cost(gap: int, length: int) -> int:
        updated_counts = gap_counts - Counter([gap]) + Counter([gap - length])
        return sum(count**2 for size, count in updated_counts.items() if size)

    for length, offset in zip(lengths, pack_sum_of_squares(lengths, 20)[1]):
        candidates = sorted(gap for gap in gap_counts if gap >= length)
        best_gap = min(
            candidates, key=lambda gap: compute_placement_cost(gap, length), default=20
        )
        assert 20 - offset == best_gap
        gap_counts = gap_counts - Counter([best_gap]) + Counter([best_gap - length])
