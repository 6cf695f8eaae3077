"""Tokenization with a per-worker word cache, to avoid re-encoding repeated words.

Texts are split where byte-level tokenizers already start a new token: before whitespace that
follows non-whitespace, and before sentence punctuation that follows an ASCII letter. The split is
lossless, so concatenating the token IDs of the words gives the token IDs of the text.
"""

import os
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from jobmetrics.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    from_blobs,
    to_blobs,
    to_lists,
)

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_CACHE_BYTES = 32 * 1024 * 1024

_OTHER, _SPACE, _LETTER, _PUNCTUATION = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,;:!?")] = _PUNCTUATION

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# A byte-level vocabulary maps these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_CHARACTERS = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)

_PROBE_TEXT = "It's 12 o'clock,  isn't it?!\n\nCafé  e.g.\tend. "


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and each text's starting word offset, plus a final end offset."""
    text_bytes, lengths = from_blobs(texts, np.uint8)
    byte_classes = _BYTE_CLASSES.take(text_bytes)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (next_class == _SPACE) & (prev_class != _SPACE)
    after_multibyte = 2 + np.flatnonzero(is_boundary[2:-1] & (text_bytes[1:-1] >= 0x80))
    is_boundary[after_multibyte] = ~np.isin(
        text_bytes[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[1:-1] |= (next_class == _PUNCTUATION) & (prev_class == _LETTER)

    text_offsets = lengths_to_offsets(lengths)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_blobs(text_bytes, np.diff(boundaries)), np.searchsorted(
        boundaries, text_offsets
    )


def load_tokenizer(file: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled.

    Relative paths are resolved against ``TOKENIZER_DIR``. Raises ``ValueError`` if the tokenizer's
    tokens can span this module's word boundaries.
    """
    path = os.path.join(os.environ.get(TOKENIZER_FOLDER_VARIABLE, ""), file)
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"Tokenizer not found: {path}; is {TOKENIZER_FOLDER_VARIABLE} set?"
        )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def split_text(text: str) -> list[str]:
        return [word.decode() for word in as_bytes(_pretokenize(pa.array([text]))[0])]

    def get_pretokens(*texts: str) -> list[str]:
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        return [pretoken for text in texts for pretoken, _ in split(text)]

    preserves_added_tokens = all(
        len(split_text(token.content)) == 1
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    splits_match = tokenizer.pre_tokenizer is not None and get_pretokens(
        _PROBE_TEXT
    ) == get_pretokens(*split_text(_PROBE_TEXT))
    if not (preserves_added_tokens and splits_match):
        raise ValueError(
            f"{path} does not split texts before white space and punctuation"
        )
    return tokenizer


class WordCache:
    """Text encoder that memoizes a word-to-token-IDs function in a size-bounded cache.

    When broadcast, one cache serves all tasks on a Python worker. Entries are stored in Arrow
    arrays, which use a fifth of the memory of a dict.
    """

    def __init__(self, encode_word: Callable[[str], list[int]]) -> None:
        self._encode_word = encode_word
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _learn(self, words: pa.Array) -> None:
        token_ids, offsets = array("i"), [0]
        for word in as_bytes(words):
            token_ids.fromlist(self._encode_word(word.decode(errors="replace")))
            offsets.append(len(token_ids))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, to_lists(np.array(token_ids, np.int32), np.diff(offsets))]
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return cache_indices

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            retained = slice(len(self._words) * 3 // 4)
            self._words, self._ids = self._words[retained], self._ids[retained]
        words, word_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids_per_word = self._ids.take(cache_indices.take(words.indices.to_numpy()))
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )
