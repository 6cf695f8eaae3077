"""A log-bilinear trigram model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

Each symbol has an embedding. The embeddings of the two context symbols are multiplied by
position-specific matrices and summed into a predicted vector. Among its siblings, a symbol's
probability is proportional to its unigram probability times ``exp(predicted . embedding + bias)``.

A symbol may have a parent. In that case the parent is predicted first, then the symbol among that
parent's children. When used as context, a child's embedding is added to its parent's. Both levels
are normalized with the hierarchical softmax in :mod:`jobmetrics.llm.softmax_tree`.

A trigram is a row of three symbol ids: the two context symbols in order, then the target.
"""

import math
from itertools import accumulate, pairwise

import numpy as np

from jobmetrics.llm.softmax_tree import (
    ROOT,
    build_tree,
    sort_by_rank,
    flatten_tree,
    log_softmax,
)

_STEP_TOKENS = 1024
_CONTEXTS_PER_BATCH = 1024
_TOKENS_PER_NOISE_DRAW = 32
_NOISE_SAMPLES = 8
_LEARNING_RATE = np.float32(0.1)


def _scaled_sigmoid(scale: float, neg_logits: np.ndarray) -> np.ndarray:
    """Compute ``scale / (1 + exp(neg_logits))`` in place."""
    odds = np.minimum(neg_logits, 80, out=neg_logits)
    np.exp(odds, out=odds)
    odds += 1
    return np.divide(scale, odds, out=odds)


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Set ``matrix[rows] = values``. Copying each row as one element is several times faster."""
    row_dtype = f"V{matrix.shape[1] * matrix.itemsize}"
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _shuffle_into_noise_groups(
    trigrams: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Shuffle the given rows into equal-sized groups that each share one set of noise samples."""
    num_groups = -(-len(rows) // _TOKENS_PER_NOISE_DRAW)
    order = np.resize(rng.permutation(rows), (num_groups, _TOKENS_PER_NOISE_DRAW))
    return trigrams.take(order, axis=0)


def _contrastive_gradients(
    predicted: np.ndarray,
    vectors: np.ndarray,
    biases: np.ndarray,
    target_span: slice,
    noise_span: slice,
    num_groups: int,
) -> np.ndarray:
    """Return the gradient for ``predicted``; overwrite vectors and biases with their gradients."""
    dim = predicted.shape[1]
    grouped_predicted = predicted.reshape(num_groups, -1, dim)
    true_vectors = vectors[target_span]
    noise_vectors = vectors[noise_span].reshape(num_groups, -1, dim)

    log_num_noise = np.float32(math.log(noise_vectors.shape[1]))
    true_logits = np.einsum("ij,ij->i", predicted, true_vectors) + biases[target_span]
    noise_logits = noise_vectors @ grouped_predicted.swapaxes(1, 2)
    noise_logits += (biases[noise_span] - log_num_noise).reshape(num_groups, -1, 1)
    grad_true = _scaled_sigmoid(1, true_logits - log_num_noise)
    grad_noise = _scaled_sigmoid(-1, np.negative(noise_logits, out=noise_logits))
    grad_true_expanded = grad_true.repeat(dim).reshape(-1, dim)
    grad_predicted = (grad_noise.swapaxes(1, 2) @ noise_vectors).reshape(-1, dim)
    grad_predicted += np.multiply(grad_true_expanded, true_vectors, out=true_vectors)
    np.multiply(grad_true_expanded, predicted, out=true_vectors)
    np.matmul(grad_noise, grouped_predicted, out=noise_vectors)
    biases[target_span], biases[noise_span] = (
        grad_true,
        np.einsum("ijk->ij", grad_noise).ravel(),
    )
    return grad_predicted


class NormalizedModel:
    """An inference-only model. It is cheap to broadcast and builds its layout on first use."""

    def __init__(self, nodes: tuple, parents: np.ndarray, mixing: np.ndarray) -> None:
        self._nodes = nodes
        self._parents = parents
        self._mixing = mixing
        self._layout = None

    def layout(self) -> tuple:
        """Return the context embeddings (symbol plus parent), mixing matrix and flattened tree."""
        if self._layout is None:
            embeddings = self._nodes[0][: len(self._parents), :-1]
            context_embeddings = embeddings[self._parents]
            context_embeddings[self._parents == ROOT] = 0
            context_embeddings += embeddings
            self._layout = context_embeddings, self._mixing, flatten_tree(*self._nodes)
        return self._layout


class LogBilinear:
    """A trainable model. Weights and AdaGrad accumulators are views of the flat ``state`` array."""

    def __init__(
        self,
        unigram: np.ndarray,
        dimensions: int,
        state: np.ndarray,
        parents: np.ndarray,
    ) -> None:
        self.unigram = unigram
        self.dimensions = dimensions
        self.parents = parents
        self.state = state.astype(np.float32)
        self._weights, accumulators = np.split(self.state, 2)
        self._squares = self._parts(accumulators)
        self._embeddings, self._mixing, self._bias = self._parts(self._weights)
        self._first_use = np.empty(len(unigram), np.int32)
        self._item_numbers = np.arange(0)
        self._rivals: dict[bool, tuple[np.ndarray, np.ndarray]] = {}

    def __reduce__(self):
        return LogBilinear, (self.unigram, self.dimensions, self.state, self.parents)

    @classmethod
    def untrained(
        cls,
        unigram: np.ndarray,
        dimensions: int,
        seed: int,
        parents: np.ndarray | None = None,
    ) -> "LogBilinear":
        """Initialize a model that approximates the unigram distribution in every context."""
        num_weights = (len(unigram) + 2 * dimensions) * dimensions + len(unigram)
        parents = np.full(len(unigram), ROOT) if parents is None else parents
        model = cls(
            unigram, dimensions, np.repeat(np.float32([0, 1]), num_weights), parents
        )
        top_level = np.flatnonzero(parents == ROOT)
        model._embeddings[top_level] = np.random.default_rng(seed).normal(
            0, 0.05, (len(top_level), dimensions)
        )
        model._mixing[:] = np.vstack([np.eye(dimensions)] * 2) / 2
        return model

    def with_state(self, state: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of ``state``."""
        return LogBilinear(self.unigram, self.dimensions, state, self.parents)

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        num_symbols = len(self.unigram)
        matrices = flat[:-num_symbols].reshape(-1, self.dimensions)
        return (
            matrices[:num_symbols],
            matrices[num_symbols:],
            flat[-num_symbols:].reshape(-1, 1),
        )

    def _noise(
        self, top_level: bool, num_groups: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample one row of noise per group by frequency, from top-level or all child symbols."""
        if not num_groups:
            return np.empty((0, _NOISE_SAMPLES), np.int64)
        if top_level not in self._rivals:
            candidates = np.flatnonzero((self.parents == ROOT) == top_level)
            self._rivals[top_level] = candidates, np.cumsum(self.unigram[candidates])
        candidates, cdf = self._rivals[top_level]
        samples = np.sort(rng.random(num_groups * _NOISE_SAMPLES)) * cdf[-1]
        return rng.permutation(candidates[np.searchsorted(cdf, samples)]).reshape(
            num_groups, -1
        )

    def train(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one training pass over the trigrams in random order."""
        is_child = self.parents.take(trigrams[:, 2]) != ROOT
        groups_per_step = _STEP_TOKENS // _TOKENS_PER_NOISE_DRAW
        child_groups, direct_groups = (
            _shuffle_into_noise_groups(trigrams, np.flatnonzero(mask), rng)
            for mask in (is_child, ~is_child)
        )
        top_noise = self._noise(True, len(child_groups) + len(direct_groups), rng)
        child_noise = self._noise(False, len(child_groups), rng)
        for start in range(0, len(top_noise), groups_per_step):
            end = min(start + groups_per_step, len(top_noise))
            low, high = (
                bound * len(child_groups) // len(top_noise) for bound in (start, end)
            )
            batch = np.concatenate(
                [child_groups[low:high], direct_groups[start - low : end - high]]
            )
            self._step(
                batch.reshape(-1, 3), top_noise[start:end], child_noise[low:high]
            )

    def _step(
        self, trigrams: np.ndarray, noise: np.ndarray, child_noise: np.ndarray
    ) -> None:
        params = self._parts(self._weights)
        sparse_grads = self._slopes(trigrams, noise, child_noise)
        for param, accumulator, (rows, grads) in zip(
            params, self._squares, sparse_grads
        ):
            sum_squares = accumulator.take(rows, axis=0)
            sum_squares += grads * grads
            _put_rows(accumulator, rows, sum_squares)
            grads *= _LEARNING_RATE
            grads /= np.sqrt(sum_squares, out=sum_squares)
            grads += param.take(rows, axis=0, out=sum_squares, mode="clip")
            _put_rows(param, rows, grads)

    def gradient(
        self,
        trigrams: np.ndarray,
        noise: np.ndarray,
        child_noise: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the gradient of the log-likelihood of classifying targets versus noise symbols.

        Trigrams are split evenly across the rows of ``noise``, with child targets replaced by their
        parents. The leading trigrams are also contrasted with ``child_noise`` at the child level.
        """
        gradient = np.zeros_like(self._weights)
        sparse_grads = self._slopes(
            trigrams, noise, noise[:0] if child_noise is None else child_noise
        )
        for param_grad, (rows, grads) in zip(self._parts(gradient), sparse_grads):
            param_grad[rows] = grads
        return gradient

    def _by_symbol(
        self, symbols: np.ndarray, vectors: np.ndarray, biases: np.ndarray
    ) -> tuple:
        """Sum vectors and biases per distinct symbol. Only the leading symbols have biases."""
        positions = np.arange(len(symbols))
        self._first_use.put(symbols[::-1], positions[::-1])
        first_idx = self._first_use.take(symbols).astype(np.int64)
        unique_idx = np.flatnonzero(first_idx == positions)
        duplicate_idx = np.flatnonzero(first_idx != positions)
        # View as complex numbers to add two components at a time.
        elements = vectors.view(np.float32 if self.dimensions % 2 else np.complex64)
        if len(self._item_numbers) < len(elements):
            self._item_numbers = np.arange(elements.size).reshape(elements.shape)
        scatter_idx = self._item_numbers.take(first_idx.take(duplicate_idx), axis=0)
        np.add.at(
            elements.ravel(),
            scatter_idx.ravel(),
            elements.take(duplicate_idx, axis=0).ravel(),
        )
        bias_sums = np.bincount(first_idx[: len(biases)], biases).take(
            unique_idx[unique_idx < len(biases)]
        )
        return (
            symbols.take(unique_idx),
            vectors.take(unique_idx, axis=0),
            bias_sums.astype(np.float32)[:, None],
        )

    def _slopes(
        self, trigrams: np.ndarray, noise: np.ndarray, child_noise: np.ndarray
    ) -> list:
        """Return :meth:`gradient` in sparse form, as ``(rows, values)`` per parameter array."""
        targets = trigrams[:, 2]
        context_ids = trigrams.take([0, 1], axis=1)
        dim = self.dimensions
        num_child_targets = len(child_noise) * len(trigrams) // len(noise)
        target_parents = self.parents.take(targets)
        context_parents = self.parents.take(context_ids)
        child_idx = np.flatnonzero(context_parents != ROOT)
        top_targets = np.where(target_parents == ROOT, targets, target_parents)
        id_arrays = [
            top_targets,
            noise,
            targets[:num_child_targets],
            child_noise,
            context_ids,
            context_parents.take(child_idx),
        ]
        spans = [
            slice(*bounds)
            for bounds in pairwise(accumulate([0, *(ids.size for ids in id_arrays)]))
        ]
        symbols = np.concatenate(id_arrays, axis=None)
        top_spans = spans[:2]
        child_spans = spans[2:4]

        # Copy the weights for each symbol occurrence, then overwrite the copies with gradients.
        vectors = self._embeddings.take(symbols, axis=0)
        biases = self._bias.take(symbols[: child_spans[-1].stop])
        context_vectors, parent_vectors = (vectors[span] for span in spans[4:])
        parent_vectors += context_vectors.take(child_idx, axis=0)
        _put_rows(context_vectors, child_idx, parent_vectors)
        contexts = context_vectors.reshape(len(trigrams), -1)
        predicted = contexts @ self._mixing
        grad_predicted = _contrastive_gradients(
            predicted, vectors, biases, *top_spans, len(noise)
        )
        if num_child_targets:
            grad_predicted[:num_child_targets] += _contrastive_gradients(
                predicted[:num_child_targets],
                vectors,
                biases,
                *child_spans,
                len(child_noise),
            )
        grad_mixing = contexts.T @ grad_predicted
        np.matmul(grad_predicted, self._mixing.T.copy(), out=contexts)
        context_vectors.take(child_idx, axis=0, out=parent_vectors, mode="clip")

        rows, grad_embeddings, grad_bias = self._by_symbol(symbols, vectors, biases)
        return [
            (rows, grad_embeddings),
            (np.arange(2 * dim), grad_mixing),
            (rows[: len(grad_bias)], grad_bias),
        ]

    def log_normalizers(self) -> NormalizedModel:
        """Return the current weights with the hierarchical softmax tree that normalizes them."""
        nodes = build_tree(self._embeddings, self._bias, self.unigram, self.parents)
        return NormalizedModel(nodes, self.parents, self._mixing.copy())

    @staticmethod
    def log_probabilities(
        trigrams: np.ndarray, normalized_model: NormalizedModel
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its two context symbols."""
        context_embeddings, mixing, tree = normalized_model.layout()
        ranks, order = sort_by_rank(tree, trigrams[:, 2])
        context_ids = np.stack(
            [trigrams[:, 0], trigrams[:, 1]], axis=1, dtype=np.int32
        ).take(order, 0)
        predicted = np.empty((len(trigrams), mixing.shape[1] + 1), np.float32)
        for start in range(0, len(trigrams), _CONTEXTS_PER_BATCH):
            rows = slice(start, start + _CONTEXTS_PER_BATCH)
            contexts = context_embeddings.take(context_ids[rows], axis=0)
            np.matmul(
                contexts.reshape(len(contexts), -1), mixing, out=predicted[rows, :-1]
            )
            predicted[rows, -1] = 1
        log_probs = np.empty(len(trigrams))
        log_probs[order] = log_softmax(tree, predicted, ranks)
        return log_probs
