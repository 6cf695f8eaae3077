"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) in sorted hash arrays.

Texts are normalized to lowercase letters and marks, with one separator (code 0) for each run of
other characters and at the end. N-grams are rows of code points, left-padded with separators at
the start of a text.
"""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from jobmetrics.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, lookup_sorted

_DEFAULT_DISCOUNT = 0.75


class NgramLevel(NamedTuple):
    """The probability and backoff tables of one n-gram order, each as sorted hashes and values."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams in text order, as an ``index`` into the ``distinct`` n-grams."""

    distinct: np.ndarray
    index: np.ndarray
    per_text: np.ndarray


def _normalize_code_point(code: int) -> int:
    character = chr(code)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for codes in ngrams.T:
        hashes += codes
        hashes *= GOLDEN_RATIO_64
    return hashes


def extract_ngrams(texts: Sequence[str], order: int) -> Ngrams:
    """Extract one n-gram of length ``order`` for each letter and separator in the texts."""
    padding = " " * (order - 1)
    joined = "".join(f"{padding}{text} " for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    normalization_table = np.zeros(codes.max() + 1, np.uint32)
    normalization_table[codes] = 1
    distinct_codes = np.flatnonzero(normalization_table)
    normalization_table[distinct_codes] = [
        _normalize_code_point(code) for code in distinct_codes
    ]
    codes = normalization_table[codes]

    starts = lengths_to_offsets([len(text) + order for text in texts])[:-1]
    is_target = (codes | np.roll(codes, 1)) != 0
    keep_mask = is_target.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    windows = sliding_window_view(np.append(codes[keep_mask], np.uint32(0)), order)
    window_indices = np.flatnonzero(is_target[keep_mask][order - 1 :])

    encoded = pa.array(_hash_ngrams(windows)[window_indices]).dictionary_encode()
    index = encoded.indices.to_numpy()
    distinct_indices = np.empty(len(encoded.dictionary), np.int64)
    distinct_indices[index] = window_indices
    return Ngrams(
        windows[distinct_indices],
        index,
        np.add.reduceat(is_target, starts, dtype=np.int64),
    )


def _estimate_level(
    ngrams: np.ndarray, counts: np.ndarray, table_size: int
) -> NgramLevel:
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
    contexts, context_ids = np.unique(_hash_ngrams(ngrams[:, :-1]), return_inverse=True)
    discounted = (counts - discount) / np.bincount(context_ids, counts)[context_ids]

    hashes = _hash_ngrams(ngrams)
    top_indices = np.lexsort((hashes, -counts))[:table_size]
    top_indices = top_indices[np.argsort(hashes[top_indices])]
    used_mass = np.bincount(
        context_ids[top_indices], discounted[top_indices], len(contexts)
    )
    return NgramLevel(
        hashes[top_indices],
        discounted[top_indices],
        contexts[used_mass > 0],
        1 - used_mass[used_mass > 0],
    )


def estimate(
    ngrams: np.ndarray, counts: np.ndarray, table_size: int
) -> list[NgramLevel]:
    """Estimate a model from distinct n-grams and their counts, with the lowest order first.

    Lower orders use continuation counts: the number of distinct preceding characters. If a level
    has more than ``table_size`` n-grams, the rarest are pruned and their probability mass goes to
    the lower orders.
    """
    levels = []
    while ngrams.shape[1]:
        levels.append(_estimate_level(ngrams, counts, table_size))
        suffixes = ngrams[:, 1:]
        _, distinct_indices, counts = np.unique(
            _hash_ngrams(suffixes), return_index=True, return_counts=True
        )
        ngrams = suffixes[distinct_indices]
    return levels[::-1]


def compute_probabilities(
    models: Sequence[Sequence[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, per model."""
    result = np.full((len(models), len(ngrams)), 1 / (sys.maxunicode + 1))
    for order, levels in enumerate(zip(*models), start=1):
        suffixes, suffix_ids = np.unique(
            _hash_ngrams(ngrams[:, -order:]), return_inverse=True
        )
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams[:, -order:-1]), return_inverse=True
        )
        for row, level in zip(result, levels):
            row *= lookup_sorted(level.contexts, level.backoffs, contexts, 1.0)[
                context_ids
            ]
            row += lookup_sorted(level.grams, level.discounted, suffixes, 0.0)[
                suffix_ids
            ]
    return result


def compute_cross_entropies(
    models: Sequence[Sequence[NgramLevel]], ngrams: Ngrams
) -> np.ndarray:
    """Return bits per character for each text (row) and model (column), or 0 without n-grams."""
    result = np.zeros((len(ngrams.per_text), len(models)))
    non_empty = ngrams.per_text > 0
    starts = lengths_to_offsets(ngrams.per_text)[:-1][non_empty]
    for model_index, bits in enumerate(
        -np.log2(compute_probabilities(models, ngrams.distinct))
    ):
        result[non_empty, model_index] = np.add.reduceat(
            bits.take(ngrams.index), starts
        )
    return result / np.maximum(ngrams.per_text, 1)[:, None]
