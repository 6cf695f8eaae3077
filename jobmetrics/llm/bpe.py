"""Byte-pair encoding (BPE) and decoding of a corpus, using a ``tokenizers`` vocabulary file.

The file's normalizer and pre-tokenizer split each word into pre-tokens. The symbols of a pre-token
form a doubly linked list, and a priority queue orders candidate merges of adjacent symbols by rank.
Entries invalidated by an earlier merge are skipped when popped. Decoding concatenates the
vocabulary strings for the token ids. Both operations are map-only and need no shuffle.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from jobmetrics.llm.arrays import lengths_to_offsets, to_lists
from jobmetrics.llm.columns import column, text_or_empty, with_struct_fields
from jobmetrics.llm.texts import map_text_chunks, share
from jobmetrics.llm.word_cache import BYTE_CHARACTERS, WordCache, load_tokenizer

_NO_SYMBOL = -1
_ROWS_PER_DECODE = 512
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class Merges:
    """BPE merge rules ``(left, right, merged)`` over symbol ids. Earlier rules take priority."""

    def __init__(self, rules: list[tuple[int, int, int]]) -> None:
        self._rules = rules
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }

    def apply(self, symbols: list[int]) -> list[int]:
        """Repeatedly apply the highest-priority merge, leftmost first, until no rule matches."""
        rules, get_rank = self._rules, self._ranks.get
        ranks = map(get_rank, pairwise(symbols))
        queue = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        # One sentinel terminates both ends of the list, since index -1 wraps to the last element.
        symbols = [*symbols, _NO_SYMBOL]
        prev_links = list(range(-1, len(symbols)))
        next_links = prev_links[2:]

        while queue:
            rank, pos = heappop(queue)
            left, right, merged = rules[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(queue, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class _WordEncoder:
    """Encodes words as token ids using a tokenizer's vocabulary and merge rules."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"Only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are read"
            )
        if config["normalizer"] and any(token["normalized"] for token in added_tokens):
            raise ValueError("Added tokens must be matched before normalizing")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._ids = vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._merges = Merges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _encode_plain(self, text: str) -> list[int]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        ids = []
        for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text):
            symbols = list(map(self._ids.get, pre_token))
            symbols[-1] = self._ids.get(pre_token[-1] + self._word_end)
            if None in symbols:
                symbols = [symbol for symbol in symbols if symbol is not None]
            ids += self._merges.apply(symbols)
        return ids

    def __call__(self, word: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(word):
            ids += (
                [self._added[part]] if part in self._added else self._encode_plain(part)
            )
        return ids


def encode_texts(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each full text.

    No special tokens are inserted, but any that appear in the text are encoded. Null or empty text
    yields an empty array. Rows are encoded independently, so duplicates are preserved and empty
    input produces empty output.
    """
    cache = share(
        docs.sparkSession, WordCache(_WordEncoder(load_tokenizer(tokenizer_file)))
    )
    text = text_or_empty(text_column)
    ids = map_text_chunks(lambda texts: cache.value.encode(texts), text, "array<int>")
    return docs.withColumn("ids", ids)


def _build_decode_table(tokenizer: Tokenizer) -> tuple[pa.Array, bytes]:
    """Return a lookup table from token id to bytes, and the separator to join tokens with."""
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    if tokenizer.decoder is None:
        return pa.array(tokens, pa.binary()), b" "
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(
            "Only tokenizers with a byte-level decoder or none can be decoded"
        )
    char_to_byte = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    return (
        pa.array([token and token_to_bytes(token) for token in tokens], pa.binary()),
        b"",
    )


def _concat_token_bytes(
    ids: pa.ListArray, id_to_bytes: pa.Array, separator: bytes
) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = id_to_bytes.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(id_to_bytes)))
    )
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    if tokens.null_count:
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens = tokens.drop_null()
        lengths = np.diff(valid_offsets[lengths_to_offsets(lengths)])
    return pc.binary_join(to_lists(tokens, lengths), separator)


def _decode_utf8(content: Column) -> Column:
    return F.make_valid_utf8(content.cast("string"))


def decode_ids(
    df: DataFrame, tokenizer_file: str, ids_column: str = "ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from each array of token ids.

    A byte-level tokenizer restores the encoded text, replacing invalid UTF-8 with U+FFFD. A
    tokenizer without a decoder joins its vocabulary strings with spaces. Special tokens are kept.
    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    decode_table = share(
        df.sparkSession, _build_decode_table(load_tokenizer(tokenizer_file))
    )

    def decode(ids: pa.Array) -> pa.Array:
        chunks = (
            ids.slice(i, _ROWS_PER_DECODE) for i in range(0, len(ids), _ROWS_PER_DECODE)
        )
        return pa.concat_arrays(
            [_concat_token_bytes(chunk, *decode_table.value) for chunk in chunks]
        )

    return df.withColumn(
        "decoded", _decode_utf8(F.arrow_udf(decode, "binary")(column(ids_column)))
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one pass through the Python workers."""
    tokenizer = load_tokenizer(tokenizer_file)
    shared = share(
        docs.sparkSession,
        (WordCache(_WordEncoder(tokenizer)), _build_decode_table(tokenizer)),
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        cache, decode_table = shared.value
        ids = cache.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _concat_token_bytes(ids, *decode_table)], ["ids", "decoded"]
        )

    result = map_text_chunks(
        round_trip, text_or_empty(text_column), "ids array<int>, decoded binary"
    )
    return with_struct_fields(docs, result).withColumn(
        "decoded", _decode_utf8(F.col("decoded"))
    )
