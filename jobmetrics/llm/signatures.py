"""Prefix filtering with k-wise token signatures (based on Wang, Xiao, Wang et al., 2016).

When all sets sort their tokens in the same global order, two similar sets share a token in their
prefixes. A rare token is a selective signature, but a frequent one would generate many candidate
pairs. Frequent tokens are therefore indexed only in combinations of k, with larger k for higher
frequency classes, and the prefix is extended until similar sets must share a full combination.

To limit the number of combinations, each class is hash-partitioned into groups, and tokens combine
only within a group. The first k - 1 tokens of a group complete no combination and do not count
toward the prefix length.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from jobmetrics.llm.arrays import concat_ranges, mix_hashes


def _generate_combination_signatures(
    tokens: np.ndarray, arities: np.ndarray, num_groups: int, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures and overlap bounds for ``num_groups`` groups per class (0: single tokens)."""
    if num_groups == 0:
        arities, num_groups = np.ones_like(arities), 1
    group_ids = arities * num_groups + (tokens % np.uint64(num_groups)).astype(np.int64)
    order = np.argsort(group_ids, kind="stable")
    group_start = np.searchsorted(group_ids[order], group_ids[order])

    ends_combination = np.empty(len(tokens), bool)
    ends_combination[order] = np.arange(len(tokens)) - group_start >= arities[order] - 1
    overlap_bounds = len(tokens) - np.cumsum(ends_combination) + ends_combination

    tokens, arities = tokens[order], arities[order]
    indices = np.flatnonzero(
        (ends_combination & (overlap_bounds >= min_overlap))[order]
    )
    signatures = tokens[indices]
    overlap_bounds = overlap_bounds[order][indices]
    for arity in range(1, arities.max() + 1):
        is_complete = arities[indices] == arity
        yield signatures[is_complete], overlap_bounds[is_complete]
        num_preceding = np.where(is_complete, 0, indices - group_start[indices])
        indices = concat_ranges(group_start[indices], num_preceding)
        signatures = mix_hashes(np.repeat(signatures, num_preceding)) + tokens[indices]
        overlap_bounds = np.repeat(overlap_bounds, num_preceding)


def prefix_signatures(
    tokens: np.ndarray,
    grades: np.ndarray,
    size: int,
    threshold: Fraction,
    class_grades: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set of ``size`` tokens and the overlap upper bound of each.

    ``tokens`` holds the tokens that also occur in other sets, sorted by ascending frequency
    ``grades``. A token is combined with one other token per ``class_grades`` entry below its grade.

    Two sets whose Jaccard similarity reaches ``threshold`` share a signature whose overlap bound in
    both sets is at least the size of their intersection.
    """
    min_overlap = math.ceil(threshold * size)
    arities = 1 + np.searchsorted(class_grades, grades)
    prefix_length = len(tokens) - min_overlap + 1
    if arities[prefix_length - 1] == 1:
        return tokens[:prefix_length], len(tokens) - np.arange(prefix_length)

    # Both sets must use the same groups, so the group count comes from the smaller set's size,
    # rounded down to a power of two. Tokens that complete no combination then make up at most half
    # of the intersection.
    skipped_per_group = sum(range(len(class_grades) + 1))
    group_counts = {
        math.floor(threshold * 2**power / (2 * skipped_per_group))
        for power in range(min_overlap.bit_length() - 1, size.bit_length())
    }
    parts = [
        part
        for num_groups in group_counts
        for part in _generate_combination_signatures(
            tokens, arities, num_groups, min_overlap
        )
    ]
    signatures, overlap_bounds = (np.concatenate(arrays) for arrays in zip(*parts))
    descending_order = np.argsort(-overlap_bounds)
    signatures, first_indices = np.unique(
        signatures[descending_order], return_index=True
    )
    return signatures, overlap_bounds[descending_order][first_indices]
