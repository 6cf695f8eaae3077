"""Build per-document shingle sets, ordered by corpus-wide document frequency.

A corpus has about as many distinct shingles as words, too many to broadcast or to shuffle as one
row each. Documents are therefore stored in compressed blocks. Each block emits counts for its
distinct shingles, packed by hash range, and the aggregated totals are joined back to it. A block
emits each shingle only once, regardless of its frequency. If there are too many blocks for one
task, they are salted and pre-aggregated per salt (the ``lane`` column).
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmetrics.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    mix_hashes,
    to_blobs,
    to_lists,
)
from jobmetrics.llm.columns import text_or_empty, get_column_type
from jobmetrics.llm.selection import identity
from jobmetrics.llm.texts import hash_strings, map_chunks, split_words
from jobmetrics.settings import shuffle_partitions
from jobmetrics.sources.workspace import materialize, stored_result

_TEXT_BYTES_PER_RANGE = 16 * 1024 * 1024
_BLOCKS_PER_LANE = 2**20
_HALF_HASH_BITS = np.uint64(32)

_COUNTS_SCHEMA = "block long, hash_range long, shingles binary, counts binary"
_GRADES_SCHEMA = "block long, hash_range long, grades binary"


class _ShingleSets(NamedTuple):
    """Sorted (text, shingle) pairs: ``owner`` indexes the texts and ``index`` indexes ``distinct``."""

    distinct: np.ndarray
    owner: np.ndarray
    index: np.ndarray


def frequency_grade(doc_counts: np.ndarray) -> np.ndarray:
    """Quantize document frequency to one byte: 0 for one document, then 8 steps per doubling."""
    return np.minimum(np.ceil(8 * np.log2(doc_counts)), 255).astype(np.uint8)


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleSets:
    words = split_words(texts)
    num_words = len(words.index)
    hashes = np.append(
        hash_strings(words.distinct)[words.index], np.zeros(width, np.uint64)
    )
    doc_index = np.repeat(np.arange(len(texts)), words.per_text)
    words_left = np.cumsum(words.per_text)[doc_index] - np.arange(num_words)

    shingles = hashes[:num_words]
    for offset in range(1, width):
        shingles = mix_hashes(shingles) + hashes[offset : offset + num_words] * (
            words_left > offset
        )
    is_shingle_start = words_left >= np.minimum(words.per_text, width)[doc_index]
    distinct, index = np.unique(shingles[is_shingle_start], return_inverse=True)

    entries = np.sort(doc_index[is_shingle_start] << 32 | index)
    entries = entries[np.diff(entries, prepend=-1) > 0]
    return _ShingleSets(distinct, entries >> 32, entries & 0xFFFFFFFF)


def _serialize_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in chunks:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {"docs": [sink.getvalue().to_pybytes()], "bytes": [chunk.nbytes]}
        )


def _deserialize_block(docs: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(docs.as_py()).read_next_batch()


def _count_block_shingles(
    batches: Iterator[pa.RecordBatch], width: int, range_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles and their document counts for each block and hash range.

    Within a range, shingles are keyed by 32 bits of their hash. The few that collide are counted
    together, which can only overestimate their frequency.
    """
    for batch in batches:
        for block, docs in zip(batch["block"], batch["docs"]):
            sets = _build_shingle_sets(_deserialize_block(docs)["text"], width)
            range_ids = (
                (sets.distinct >> _HALF_HASH_BITS) * np.uint64(range_count)
            ) >> _HALF_HASH_BITS
            hash_ranges, lengths = np.unique(
                range_ids.astype(np.int64), return_counts=True
            )
            partial_counts = {
                "block": pa.repeat(block, len(lengths)),
                "hash_range": hash_ranges,
                "shingles": to_blobs(sets.distinct.astype(np.uint32), lengths),
                "counts": to_blobs(np.bincount(sets.index).astype(np.uint32), lengths),
            }
            yield pa.record_batch(partial_counts)


def _build_grades_table(
    tallies: pa.Table, grades: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    keys = tallies.select(["block", "hash_range"])
    return keys.append_column("grades", to_blobs(grades, lengths))


def _grade_hash_range(tallies: pa.Table) -> pa.Table:
    shingles, lengths = from_blobs(tallies["shingles"], np.uint32)
    counts, _ = from_blobs(tallies["counts"], np.uint32)
    index = pa.array(shingles).dictionary_encode().indices.to_numpy()
    return _build_grades_table(
        tallies, frequency_grade(np.bincount(index, counts))[index], lengths
    )


def _sum_salted_counts(tallies: pa.Table) -> pa.Table:
    """Merge the counts of one salt and hash range into one row, using the salt as its block id."""
    distinct, index = np.unique(
        from_blobs(tallies["shingles"], np.uint32)[0], return_inverse=True
    )
    counts = np.bincount(index, from_blobs(tallies["counts"], np.uint32)[0])
    merged_counts = {
        "block": tallies["lane"][:1],
        "hash_range": tallies["hash_range"][:1],
        "shingles": [distinct.tobytes()],
        "counts": [
            np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32).tobytes()
        ],
    }
    return pa.table(merged_counts)


def _distribute_salted_grades(tallies: pa.Table, lane_answer: pa.Table) -> pa.Table:
    shingles, lengths = from_blobs(tallies["shingles"], np.uint32)
    grades, _ = from_blobs(lane_answer["grades"], np.uint8)
    return _build_grades_table(
        tallies, grades[np.unique(shingles, return_inverse=True)[1]], lengths
    )


@stored_result
def _compute_frequency_grades(tallies: DataFrame, lanes: int) -> DataFrame:
    """Compute corpus-wide frequency ``grades`` for the shingles of each block and hash range."""
    if lanes <= 1:
        return tallies.groupBy("hash_range").applyInArrow(
            _grade_hash_range, _GRADES_SCHEMA
        )
    tallies = materialize(
        tallies.withColumn("lane", F.pmod(F.xxhash64("block"), lanes))
    )
    by_salt = tallies.groupBy("hash_range", "lane")
    salted_grades_df = _compute_frequency_grades(
        by_salt.applyInArrow(_sum_salted_counts, _COUNTS_SCHEMA), lanes=1
    )
    cogrouped = by_salt.cogroup(salted_grades_df.groupBy("hash_range", "block"))
    return cogrouped.applyInArrow(_distribute_salted_grades, _GRADES_SCHEMA)


def _profile_block(
    block: pa.Table, block_grades: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    docs = _deserialize_block(block["docs"][0])
    sets = _build_shingle_sets(docs["text"], width)
    grades = from_blobs(block_grades.sort_by("hash_range")["grades"], np.uint8)[0][
        sets.index
    ]
    shingles = sets.distinct[sets.index]

    sizes = np.bincount(sets.owner, minlength=len(docs))
    shared_counts = np.bincount(sets.owner[grades > 0], minlength=len(docs))
    is_candidate = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    offsets = lengths_to_offsets(sizes)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if needs_digest else None
        for needs_digest, start, end in zip(is_candidate, offsets, offsets[1:])
    ]
    shared_indices = np.flatnonzero(is_candidate[sets.owner] & (grades > 0))
    shared_indices = shared_indices[
        np.lexsort((grades[shared_indices], sets.owner[shared_indices]))
    ]
    profiles = {
        "doc_id": docs["doc_id"],
        "text_hash": docs["text_hash"],
        "n_shingles": sizes,
        "set_digest": pa.array(digests, pa.binary()),
        "shared": to_lists(
            shingles[shared_indices].view(np.int64), shared_counts * is_candidate
        ),
        "grades": to_blobs(grades[shared_indices], shared_counts * is_candidate),
    }
    return pa.table(profiles)


@stored_result
def shingle_profiles(
    docs: DataFrame, id_column: str, text_column: str, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document with its key and ``n_shingles``, its distinct shingle count.

    A document can only reach the similarity ``threshold`` if at least that fraction of its shingles
    occurs in other documents. These candidates also get a ``set_digest``, the hashes of their
    ``shared`` shingles (rarest first, then by hash), and the corresponding :func:`frequency_grade`
    values in ``grades``.
    """
    texts_df = docs.select(
        *identity(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    blocks_df = map_chunks(texts_df, _serialize_blocks, "docs binary, bytes long")
    blocks_df = materialize(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    block_count, text_bytes = blocks_df.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    range_count = max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_RANGE),
        2 * shuffle_partitions(docs.sparkSession),
    )

    count_shingles = partial(
        _count_block_shingles, width=width, range_count=range_count
    )
    num_salts = math.ceil(block_count / _BLOCKS_PER_LANE)
    grades_df = _compute_frequency_grades(
        blocks_df.mapInArrow(count_shingles, _COUNTS_SCHEMA), num_salts
    )
    cogrouped = blocks_df.groupBy("block").cogroup(grades_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_grades: _profile_block(
            block, block_grades, width, threshold
        ),
        f"doc_id {get_column_type(docs, id_column)}, text_hash long, n_shingles long, "
        "set_digest binary, shared array<long>, grades binary",
    )
