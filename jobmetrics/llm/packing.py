"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let n(g) be the number of open sequences with room for g more tokens. Each piece is placed to
minimize the sum of n(g) squared (Csirik et al., 2006). This keeps gaps of all sizes available, so
later pieces often fit exactly. Since all pieces are known in advance, they are placed longest
first, and a new sequence is opened only when a piece does not fit in any open one.

Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from jobmetrics.llm.arrays import concat_ranges, to_blobs
from jobmetrics.llm.columns import column, text_or_empty, get_column_type, unpack_rows
from jobmetrics.llm.texts import map_chunks, share
from jobmetrics.llm.word_cache import BYTE_CHARACTERS, WordCache, load_tokenizer
from jobmetrics.operators.lookup import join_lookup
from jobmetrics.sources.workspace import materialize

PIECES_PER_GROUP = 50_000

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]*")


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a word encoder that bypasses the pre-tokenizer for words it would not split."""
    is_latin = _LATIN_WORD.fullmatch
    supports_fast_path = (
        tokenizer.normalizer is None
        and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        and not any(
            is_latin(str(token))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

    def encode_word(word: str) -> list[int]:
        if supports_fast_path and is_latin(word):
            byte_level_word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return [token.id for token in tokenizer.model.tokenize(byte_level_word)]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return encode_word


def _tokenize_and_split(
    chunks: Iterator[pa.RecordBatch], cache: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        encoded = cache.value.encode(chunk["text"])
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
        ).astype("<u4")
        num_full_pieces, remainders = np.divmod(token_counts, capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), num_full_pieces + 1)
        piece_idx = concat_ranges(np.zeros_like(num_full_pieces), num_full_pieces + 1)
        end = remainders[doc_idx] + 1 + piece_idx * capacity
        start = np.maximum(end - capacity, 0)
        pieces = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_blobs(ids, end - start),
        }
        yield pa.record_batch(pieces)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``; other columns are ignored.
    Only documents longer than ``capacity`` are split, and only the first piece can be short. A null
    or empty text yields one piece with just ``end_id``. Null ids and duplicate rows are preserved.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    cache = share(
        docs.sparkSession, WordCache(_make_word_encoder(load_tokenizer(tokenizer_file)))
    )
    texts = docs.select(
        column(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    return map_chunks(
        texts,
        partial(_tokenize_and_split, cache=cache, end_id=end_id, capacity=capacity),
        f"doc_id {get_column_type(docs, id_column)}, piece int, start long, length long, ids binary",
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces into bins (sequences) in the given order, breaking ties by smallest gap.

    Returns each piece's bin id, which is the index of that bin's first piece, and its offset.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in gap_counts]
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for piece_idx, length in enumerate(lengths.tolist()):
        gaps = length + np.flatnonzero(gap_counts[length:])
        if len(gaps):
            # Half the change in the sum of squares. Full bins are closed and no longer counted.
            delta = (
                np.where(gaps > length, gap_counts[gaps - length] + 1, 0.5)
                - gap_counts[gaps]
            )
            gap = gaps[delta.argmin()]
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, bin_id = capacity, piece_idx
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - gap
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
    return bin_ids, offsets


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("number", "ascending")])
    piece_ids = pieces["number"].to_numpy()
    bin_ids, offsets = pack_sum_of_squares(pieces["length"].to_numpy(), capacity)
    return pa.table(
        {"number": piece_ids, "sequence_id": piece_ids[bin_ids], "offset": offsets}
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Each full-length piece gets its own sequence. The rest are hash-partitioned into groups of about
    ``pieces_per_group``, and each group is packed by a task that sees only their lengths.

    Every row is packed, including duplicates; pieces of equal length are placed in input order.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and empty input produces an empty
    result. Raises ``ValueError`` if any length is null or out of range.
    """
    length = F.col("length")
    indexed_df = materialize(
        pieces_df.select(
            F.struct("*").alias("row"),
            length.cast("long"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    is_valid = F.coalesce(length.between(1, capacity), F.lit(False))
    num_invalid, num_short = indexed_df.agg(
        F.count_if(~is_valid), F.count_if(length < capacity)
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")

    short_df = indexed_df.filter(length < capacity)
    num_groups = max(1, math.ceil(num_short / pieces_per_group))
    bucketed_df = short_df.select(
        "number", length, F.pmod(F.xxhash64("number"), num_groups).alias("group")
    )
    assignments_df = bucketed_df.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity),
        "number long, sequence_id long, offset long",
    )
    full_length_df = indexed_df.filter(length == capacity).withColumns(
        {"sequence_id": F.col("number"), "offset": F.lit(0)}
    )
    packed_df = join_lookup(short_df, assignments_df, ["number"]).unionByName(
        full_length_df
    )
    return unpack_rows(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
