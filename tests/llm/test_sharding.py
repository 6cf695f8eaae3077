"""Tests for consistent-hash sharding against a sequential reference implementation."""

from bisect import bisect_left
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobmetrics.llm.queries import document_shards
from jobmetrics.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    write_shards,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import documents, generate_long_text, make_edge_case_documents
from tests.sessions import physical_plan


def assert_shards_balanced_and_contiguous(sharded, num_shards: int) -> None:
    actual = rows_of(sharded.select("shard", "slot"))
    sizes = compute_shard_capacities(len(actual), num_shards, slack=0)
    assert sorted(actual) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


@pytest.mark.parametrize("slack", [0.0, 0.1, 100.0])
def test_assigns_rows_to_next_shard_on_ring_with_capacity(spark, slack):
    keys = spark.range(1003)
    ring = build_hash_ring(spark, 7, 4)
    capacities = compute_shard_capacities(1003, 7, slack)
    loads = Counter()
    expected = []
    for position, key in sorted(rows_of(keys.select(F.xxhash64("id"), "id"))):
        start = bisect_left(ring, (position,))
        shard = next(s for _, s in ring[start:] + ring if loads[s] < capacities[s])
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
    assert_same_rows(assign_shards(keys, "id", 7, slack, virtual_nodes=4), expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    keys = spark.range(20_000)
    before, after = (
        set(rows_of(assign_shards(keys, "id", n).drop("slot"))) for n in (16, 17)
    )
    assert 1 / 17 <= len(before - after) / 20_000 < 2 / 17


def test_shards_stay_balanced_and_contiguous_with_skewed_key(spark, as_if_huge):
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("key")
    )
    assert_shards_balanced_and_contiguous(assign_shards(df, "key", 16), 16)


def test_assigns_edge_case_rows_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    sharded = assign_shards(docs.withColumn("Shard", F.lit("old")), "doc_id", 4)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows(sharded.drop("shard", "slot"), rows_of(docs))
    assert_shards_balanced_and_contiguous(sharded, 4)
    assert assign_shards(docs.limit(0), "doc_id", 4).collect() == []


def test_manifest_computes_sizes_and_checksums_without_python_udfs(spark):
    rows = [*make_edge_case_documents(), (99, generate_long_text())]
    manifest = document_shards(spark, {"documents": documents(spark, rows)})
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, crc32(text), "rows", None) for doc_id, text in contents
    ]
    assert_same_rows(manifest.drop("shard", "slot"), expected)
    assert_shards_balanced_and_contiguous(manifest, 16)
    assert "Python" not in physical_plan(manifest)


def test_shards_are_written_in_slot_order(spark, output_dir):
    write_shards(assign_shards(spark.range(90), "id", 3), output_dir)
    for shard in range(3):
        assert pq.read_table(f"{output_dir}/shard={shard}")["slot"].to_pylist() == [
            *range(30)
        ]


def test_empty_sharded_output_is_readable(spark, output_dir):
    write_shards(assign_shards(spark.range(0), "id", 3), output_dir)
    df = spark.read.parquet(output_dir)
    assert (df.columns, df.count()) == (["id", "shard", "slot"], 0)


def test_rejects_oversized_hash_ring(spark):
    with pytest.raises(ValueError, match="virtual_nodes"):
        assign_shards(spark.range(1), "id", 100_000)
