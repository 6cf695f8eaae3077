"""Hierarchical softmax: exact probabilities over a large vocabulary as a product of small softmaxes.

Each internal node weights its children by ``exp(predicted . embedding + bias)`` times their unigram
probability. If a node has too many children, similar ones are clustered and a cluster is selected
first, using the mean embedding and bias of its members. Each softmax sums to 1, so the whole tree
does too, and the cost per token is logarithmic in the vocabulary size.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Parent id of top-level symbols.
ROOT = -1

FAN_OUT = 48

_CLUSTERING_PASSES = 6
_TOKENS_PER_BATCH = 1024
_LOGITS_PER_BATCH = 2**17
_FLOAT32_TINY = np.finfo(np.float32).tiny

# Nodes reached by fewer tokens than this are padded to equal shapes for batched multiplication.
_SMALL_CHOICE_TOKENS = 256
_WIDTH_STEP = 8


class SoftmaxTree(NamedTuple):
    """A flattened tree in which the ``ranks`` of a node's descendants fill its range in ``spans``.

    A node vector is an embedding followed by a log prior. The child vectors of internal node ``i``
    are the columns of ``tables[widths[i]][places[i]]``, padded with zero-weight entries. ``paths``
    holds the sum of the vectors on the path to each symbol, indexed by rank.
    """

    ranks: np.ndarray
    paths: np.ndarray
    spans: np.ndarray
    widths: np.ndarray
    places: np.ndarray
    tables: dict[int, np.ndarray]


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _cluster_symbols(
    symbols: np.ndarray, vectors: np.ndarray, unigram: np.ndarray
) -> list:
    """Group symbols into at most ``FAN_OUT`` clusters with k-means, splitting oversized ones."""
    symbols = symbols[np.argsort(-unigram[symbols], kind="stable")]
    points = vectors[symbols]
    weights = unigram[symbols].astype(np.float32)
    centers = points[: min(FAN_OUT * 7 // 8, 2 * len(symbols) // FAN_OUT)]
    for _ in range(_CLUSTERING_PASSES):
        labels = np.argmax(
            points @ centers.T - np.square(centers).sum(axis=1) / 2, axis=1
        )
        member_weights = (
            labels == np.flatnonzero(np.bincount(labels))[:, None]
        ) * weights
        centers = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    max_size = max(FAN_OUT, -(-len(symbols) // (FAN_OUT - len(centers))))
    return [
        symbols[indices[start : start + max_size]]
        for _, indices in _group_indices_by_key(labels)
        for start in range(0, len(indices), max_size)
    ]


def flatten_tree(vectors: np.ndarray, parents: np.ndarray) -> SoftmaxTree:
    """Rank the nodes from :func:`build_tree` in depth-first order and lay them out for scoring."""
    children = dict(_group_indices_by_key(parents))
    padded_widths = {
        parent: len(nodes) + -len(nodes) % _WIDTH_STEP
        for parent, nodes in children.items()
    }
    free_slots = Counter(padded_widths.values())
    padding = np.float32([[0]] * (vectors.shape[1] - 1) + [[-1e30]])
    tables = {
        width: np.tile(padding, (count, 1, width))
        for width, count in free_slots.items()
    }
    ranks = np.empty(len(vectors), np.int64)
    paths = np.empty_like(vectors)
    entries = []
    end, stack = 0, [(ROOT, [])]
    while stack:
        parent, ancestors = stack.pop()
        nodes, width = children[parent], padded_widths[parent]
        start = end
        end = end + len(nodes)
        child_vectors = vectors[nodes]
        child_vectors[:, -1] -= child_vectors[:, -1].max()
        ranks[nodes] = np.arange(start, end)
        paths[start:end] = (
            child_vectors if parent == ROOT else child_vectors + paths[ranks[parent]]
        )
        free_slots[width] -= 1
        tables[width][free_slots[width], :, : len(nodes)] = child_vectors.T
        entries.append([start, end, width, free_slots[width]])
        for entry in ancestors:
            entry[1] = end
        stack += [
            (node, [*ancestors, entries[-1]])
            for node in nodes.tolist()
            if node in children
        ]
    starts, ends, widths, table_indices = np.transpose(entries)
    return SoftmaxTree(
        ranks, paths, np.stack([starts, ends]), widths, table_indices, tables
    )


def build_tree(
    embeddings: np.ndarray, bias: np.ndarray, unigram: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert cluster nodes between symbols and their ``parents`` until no node exceeds ``FAN_OUT``.

    Returns the vector and parent of every node, with symbols first and clusters after them.
    """
    vectors = np.column_stack([embeddings, bias])
    cluster_vectors = []
    children = {}
    stack = list(_group_indices_by_key(parents))
    while stack:
        parent, symbols = stack.pop()
        if len(symbols) <= FAN_OUT:
            children[parent] = symbols
            continue
        children[parent] = []
        for cluster in _cluster_symbols(symbols, vectors, unigram):
            node, weights = cluster[0], unigram[cluster]
            if len(cluster) > 1:
                node = len(vectors) + len(cluster_vectors)
                cluster_vectors.append(weights @ vectors[cluster] / weights.sum())
                cluster_vectors[-1][-1] += np.log(weights.sum())
                stack.append((node, cluster))
            children[parent].append(node)

    vectors[:, -1] += np.log(unigram)
    node_parents = np.empty(len(vectors) + len(cluster_vectors), np.int32)
    for parent, nodes in children.items():
        node_parents[nodes] = parent
    return np.vstack([vectors, *cluster_vectors], dtype=np.float32), node_parents


def _log_sum_exp(child_vectors: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of child logits per predicted vector. Both inputs may be batched."""
    logits = predicted @ child_vectors
    sums = np.exp(logits, out=logits) @ np.ones(logits.shape[-1], np.float32)
    if sums.min() >= _FLOAT32_TINY and sums.max() < np.inf:
        return np.log(sums)
    return np.logaddexp.reduce(predicted @ child_vectors, axis=-1, dtype=float)


def _batch_small_choices(
    tree: SoftmaxTree, token_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield batches of nodes reached by few tokens, with their width and padded token count."""
    small_nodes = np.flatnonzero(
        (token_counts > 0) & (token_counts < _SMALL_CHOICE_TOKENS)
    )
    for size, size_indices in _group_indices_by_key(
        1 << np.frexp(token_counts[small_nodes] - 1)[1]
    ):
        for width, width_indices in _group_indices_by_key(
            tree.widths[small_nodes[size_indices]]
        ):
            nodes = small_nodes[size_indices[width_indices]]
            batch_size = _LOGITS_PER_BATCH // (max(size, 16) * width)
            for start in range(0, len(nodes), batch_size):
                yield nodes[start : start + batch_size], width, size


def sort_by_rank(
    tree: SoftmaxTree, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ranks of the symbols and their original indices."""
    keys = np.sort(tree.ranks.take(symbols) << 32 | np.arange(len(symbols)))
    return keys >> 32, keys & 0xFFFFFFFF


def log_softmax(
    tree: SoftmaxTree, predicted: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each entry in ``ranks``, which must be sorted.

    Each row of ``predicted`` must end in 1. Rows that reach the same node are contiguous at every
    depth.
    """
    log_probs = np.empty(len(ranks))
    batch_size = _TOKENS_PER_BATCH
    for start in range(0, len(ranks), batch_size):
        rows = slice(start, start + batch_size)
        log_probs[rows] = np.einsum(
            "ij,ij->i", predicted[rows], tree.paths.take(ranks[rows], axis=0)
        )

    starts, ends = np.searchsorted(ranks, tree.spans)
    with np.errstate(over="ignore", invalid="ignore"):
        for node in np.flatnonzero(ends - starts >= _SMALL_CHOICE_TOKENS):
            child_vectors = tree.tables[tree.widths[node]][tree.places[node]]
            for start in range(starts[node], ends[node], batch_size):
                rows = slice(start, min(start + batch_size, ends[node]))
                log_probs[rows] -= _log_sum_exp(child_vectors, predicted[rows])
        for nodes, width, size in _batch_small_choices(tree, ends - starts):
            child_vectors = tree.tables[width].take(tree.places[nodes], axis=0)
            rows = starts[nodes, None] + np.arange(size)
            log_normalizers = _log_sum_exp(
                child_vectors, predicted.take(rows, axis=0, mode="clip")
            )
            in_span = rows < ends[nodes, None]
            np.subtract.at(
                log_probs, rows[in_span], log_normalizers[in_span].astype(float)
            )
    return log_probs
