"""Train a log-bilinear language model on a corpus and score texts with it.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an
end-of-sequence (EOS) token. Tokens are identified by 64-bit hashes.

The network (:mod:`jobmetrics.llm.log_bilinear`) predicts symbols. EOS and every word frequent
enough to train on get their own symbol, with no cap on vocabulary size. The most frequent words are
predicted directly, and the others within a class determined by their byte suffix. The remaining
words in a class share one symbol, whose probability is split by smoothed corpus count with one
share reserved for unseen words. Every word thus has a probability, and these sum to 1 per context.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmetrics.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    lookup_sorted,
    to_blobs,
    to_lists,
)
from jobmetrics.llm.columns import column, draw, text_or_empty, get_column_type
from jobmetrics.llm.log_bilinear import ROOT, LogBilinear
from jobmetrics.llm.texts import hash_strings, map_chunks, share, split_words
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.sources.workspace import materialize, stored_result, temporary_tables

SMOOTHING = 0.1

# A token is common if its relative frequency is at least 1 / COMMON_ONE_IN, which also bounds the
# number of common tokens. Their counts are broadcast, along with those of words that have an
# embedding. The remaining counts are joined, and those tokens are too rare to be hot keys.
COMMON_ONE_IN = 2**22

# Corpus split boundaries for successive training rounds. Tasks that start from a partly trained
# model preserve its structure, which makes their results suitable for averaging.
_PART_BORDERS = (0.0, 1 / 16, 1 / 4, 1.0)

# Each training task outputs an update for the whole network, so use one task per core unless that
# would exceed this many tokens per task.
_TOKENS_PER_TASK = 2**27

_END_TOKEN = 0
_END_SYMBOL = 0
_ENDING_BYTES = 3
_DIRECT_WORDS = 1024
_WEIGHTS_PER_SLICE = 2**14
_TALLIES_PER_MERGE = 2**20


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: ``index`` points into ``ids`` and ``endings``, in text order."""

    ids: np.ndarray
    endings: np.ndarray
    index: np.ndarray
    per_text: np.ndarray


class Lexicon(NamedTuple):
    """The broadcast vocabulary sorted by token id, plus each symbol's smoothed count and parent.

    Symbol 0 is EOS, and symbols 1 to ``classes`` represent the words in each class that have no
    embedding. The other words come next, followed by the classes that contain multiple symbols.
    """

    ids: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    parents: np.ndarray
    classes: int


class LanguageModel(NamedTuple):
    """A trained model. ``rare_counts`` is a materialized table of tokens not in the lexicon."""

    network: LogBilinear
    lexicon: Lexicon
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def _tokenize(texts: pa.Array, classes: int) -> _TokenBatch:
    words = split_words(texts)
    suffixes = pc.binary_slice(words.distinct.cast(pa.binary()), -_ENDING_BYTES)
    suffixes = suffixes.dictionary_encode()
    suffix_classes = 1 + (
        hash_strings(suffixes.dictionary) % np.uint64(classes)
    ).astype(np.int64)
    ids = np.append(hash_strings(words.distinct).view(np.int64), _END_TOKEN)
    # Sorting the ids makes lookups in a large lexicon much faster.
    order = np.argsort(ids)
    inverse_order = np.empty_like(ids)
    inverse_order[order] = np.arange(len(ids))
    return _TokenBatch(
        ids=ids[order],
        endings=np.append(suffix_classes[suffixes.indices.to_numpy()], _END_SYMBOL)[
            order
        ],
        index=inverse_order.take(
            np.insert(words.index, np.cumsum(words.per_text), len(words.distinct))
        ),
        per_text=words.per_text + 1,
    )


def _build_trigrams(tokens: _TokenBatch, lexicon: Lexicon) -> np.ndarray:
    """Build the symbol trigram ending at each token, left-padding each text with EOS."""
    targets = lookup_sorted(
        lexicon.ids, lexicon.symbols, tokens.ids, tokens.endings
    ).take(tokens.index)
    prev1 = np.roll(targets, 1)
    prev2 = np.where(prev1 == _END_SYMBOL, _END_SYMBOL, np.roll(targets, 2))
    return np.stack([prev2, prev1, targets], axis=1)


def _merge_token_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> list[pa.RecordBatch]:
    ids, suffix_classes, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ids, kind="stable")
    ids = ids.take(order)
    group_starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    merged_counts = {
        "token": ids.take(group_starts),
        "ending": suffix_classes.take(order.take(group_starts)),
        "count": np.add.reduceat(counts.take(order), group_starts),
    }
    return pa.table(merged_counts).to_batches(_TALLIES_PER_MERGE // 16)


def _count_tokens(
    chunks: Iterator[pa.RecordBatch], classes: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts across chunks so that Spark has far fewer rows to aggregate."""
    partial_counts = []
    for chunk in chunks:
        tokens = _tokenize(chunk["text"], classes)
        partial_counts.append((tokens.ids, tokens.endings, np.bincount(tokens.index)))
        if sum(len(ids) for ids, _, _ in partial_counts) >= _TALLIES_PER_MERGE:
            yield from _merge_token_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from _merge_token_counts(partial_counts)


def _build_lexicon(
    common_counts: pa.Table,
    class_totals: pa.Table,
    words: int | None,
    classes: int,
    min_count: int,
) -> Lexicon:
    common_counts = common_counts.sort_by("token")
    ids = common_counts["token"].to_numpy()
    counts = common_counts["count"].to_numpy()
    symbols = common_counts["ending"].to_numpy().copy()
    masses = np.full(classes + 1, SMOOTHING)
    suffix_classes, num_tokens, num_distinct = (
        class_totals[name].to_numpy() for name in class_totals.column_names
    )
    masses[suffix_classes] += num_tokens + SMOOTHING * num_distinct * (
        suffix_classes != _END_SYMBOL
    )

    freq_order = np.argsort(-counts, kind="stable")
    freq_order = freq_order[ids[freq_order] != _END_TOKEN]
    if words is None:
        words = max(np.count_nonzero(counts[freq_order] >= min_count), _DIRECT_WORDS)
    embedded_idx = freq_order[:words]
    symbol_classes = np.concatenate([np.arange(classes + 1), symbols[embedded_idx]])
    np.subtract.at(masses, symbols[embedded_idx], counts[embedded_idx] + SMOOTHING)
    symbols[embedded_idx] = len(masses) + np.arange(len(embedded_idx))
    masses = np.concatenate(
        [np.maximum(masses, SMOOTHING), counts[embedded_idx] + SMOOTHING]
    )

    parent_classes = np.unique(symbol_classes[symbols[embedded_idx[_DIRECT_WORDS:]]])
    is_child = np.isin(symbol_classes, parent_classes)
    parent_idx = np.searchsorted(parent_classes, symbol_classes)
    is_child[symbols[embedded_idx[:_DIRECT_WORDS]]] = False
    parents = np.append(
        np.where(is_child, len(masses) + parent_idx, ROOT),
        np.full(len(parent_classes), ROOT),
    )
    masses = np.append(masses, np.bincount(parent_idx[is_child], masses[is_child]))
    return Lexicon(ids, counts, symbols, masses, parents, classes)


def _train_partition(
    chunks: Iterator[pa.RecordBatch], start: Broadcast, lexicon: Broadcast, seed: int
) -> Iterator[pa.RecordBatch]:
    unigram, dimensions, initial_state, parents = start.value
    network = LogBilinear(unigram, dimensions, initial_state, parents)
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    num_tokens = 0
    for chunk in chunks:
        trigrams = _build_trigrams(
            _tokenize(chunk["text"], lexicon.value.classes), lexicon.value
        )
        network.train(trigrams, rng)
        num_tokens += len(trigrams)
    if num_tokens:
        # Deltas are zero for words this task did not see, so they compress well.
        for offset in range(0, len(initial_state), _WEIGHTS_PER_SLICE):
            span = slice(offset, offset + _WEIGHTS_PER_SLICE)
            delta = network.state[span] - initial_state[span]
            yield pa.record_batch(
                {"place": [offset], "change": [delta.tobytes()], "seen": [num_tokens]}
            )


def _average_weight_updates(changes: pa.Table) -> pa.Table:
    deltas, lengths = from_blobs(changes["change"], np.float32)
    mean = np.average(
        deltas.reshape(len(changes), -1), axis=0, weights=changes["seen"].to_numpy()
    )
    mean_blob = to_blobs(mean.astype(np.float32), lengths[:1])
    return pa.table({"place": changes["place"][:1], "change": mean_blob})


def _coalesce_by_token_count(texts: DataFrame, num_tokens: float) -> DataFrame:
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(
        num_cores * (1 + int(num_tokens) // (num_cores * _TOKENS_PER_TASK))
    )


@temporary_tables()
def _train_and_average(
    texts: DataFrame, network: LogBilinear, lexicon: Broadcast, seed: int
) -> None:
    """Train one replica per partition and apply the token-weighted mean delta to ``network``."""
    # Raw arrays can be broadcast without creating a pickled copy in memory.
    model_params = network.unigram, network.dimensions, network.state, network.parents
    params_broadcast = texts.sparkSession.sparkContext.broadcast(model_params)
    train = partial(
        _train_partition, start=params_broadcast, lexicon=lexicon, seed=seed
    )
    grouped_deltas = map_chunks(
        texts, train, "place long, change binary, seen long"
    ).groupBy("place")
    # Materialize the means to release the shuffle data before the next training round.
    means_df = materialize(
        grouped_deltas.applyInArrow(
            _average_weight_updates, "place long, change binary"
        )
    )
    params_broadcast.destroy()
    for offset, delta in means_df.toLocalIterator():
        network.state[offset : offset + _WEIGHTS_PER_SLICE] += np.frombuffer(
            delta, np.float32
        )


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    words: int | None = None,
    classes: int = 1024,
    dimensions: int = 16,
    epochs: int = 1,
    seed: int = 0,
    common_one_in: int = COMMON_ONE_IN,
    min_count: int = 16,
) -> LanguageModel:
    """Count all tokens and train the network on the full corpus for ``epochs`` epochs.

    ``words`` sets how many words get an embedding. By default, all words with at least
    ``min_count`` occurrences do, and at least the 1,024 most frequent. Each task holds the whole
    network.

    Null texts are treated as empty, and rows are not deduplicated. Empty input produces a model
    with an empty vocabulary. The counts are exact; the network weights also depend on how ``docs``
    is partitioned.
    """
    if classes < 1:
        raise ValueError("There must be a class")
    texts = docs.select(text_or_empty(text_column).alias("text"))
    partial_counts_df = map_chunks(
        texts,
        partial(_count_tokens, classes=classes),
        "token long, ending long, count long",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    class_totals = (
        counts_df.groupBy("ending").agg(F.sum("count"), F.count("*")).toArrow()
    )
    train_tokens, distinct_tokens = (
        int(col.to_numpy().sum()) for col in class_totals.columns[1:]
    )
    is_common = F.col("count") >= train_tokens / common_one_in
    if words is None:
        is_common |= F.col("count") >= min_count
    lexicon = _build_lexicon(
        counts_df.filter(is_common).toArrow(), class_totals, words, classes, min_count
    )

    unigram = lexicon.masses / lexicon.masses[lexicon.parents == ROOT].sum()
    network = LogBilinear.untrained(unigram, dimensions, seed, lexicon.parents)
    lexicon_broadcast = share(docs.sparkSession, lexicon)
    for step, (low, high) in enumerate(list(pairwise(_PART_BORDERS)) * epochs):
        split_df = texts.filter((draw("text") >= low) & (draw("text") < high))
        split_df = _coalesce_by_token_count(split_df, train_tokens * (high - low))
        _train_and_average(split_df, network, lexicon_broadcast, seed + step)
    rare_counts_df = counts_df.filter(~is_common).select("token", "count")
    return LanguageModel(
        network, lexicon, rare_counts_df, train_tokens, distinct_tokens
    )


def _score_common_tokens(
    chunks: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield per-text partial scores that treat out-of-lexicon tokens as unseen, plus their ids."""
    normalized_model, lexicon = model.value
    log_masses = np.log(lexicon.masses)
    for chunk in chunks:
        tokens = _tokenize(chunk["text"], lexicon.classes)
        trigrams = _build_trigrams(tokens, lexicon)
        log_probs = LogBilinear.log_probabilities(trigrams, normalized_model)
        counts = lookup_sorted(lexicon.ids, lexicon.counts, tokens.ids, 0)
        is_rare = (counts == 0).take(tokens.index)
        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(tokens.per_text)[:-1]
        )
        partial_scores = {
            "doc_id": chunk["doc_id"],
            "n_tokens": tokens.per_text,
            "log_counts": sum_per_text(np.log10(counts + SMOOTHING).take(tokens.index)),
            "log_rates": sum_per_text(log_probs - log_masses.take(trigrams[:, 2]))
            / np.log(10),
            "rare": to_lists(
                tokens.ids[tokens.index[is_rare]], sum_per_text(is_rare, dtype=np.int64)
            ),
        }
        yield pa.record_batch(partial_scores)


@stored_result
def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row, with the base-10 log-probability of its full text as ``score``.

    The other columns are ``doc_id``, ``n_tokens``, ``n_known`` (the number of tokens seen in
    training) and ``base_score`` (the smoothed unigram log-probability). A null or empty text is
    scored as a single EOS token. Null ids and duplicate rows are preserved, other input columns
    are ignored, and empty input produces an empty result.
    """
    model_params = model.network.log_normalizers(), model.lexicon
    texts = docs.select(
        column(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    scores_df = map_chunks(
        texts,
        partial(_score_common_tokens, model=share(docs.sparkSession, model_params)),
        f"doc_id {get_column_type(docs, id_column)}, n_tokens long, log_counts double, log_rates double, "
        "rare array<long>",
    )
    scores_df = materialize(
        scores_df.withColumn("row", F.monotonically_increasing_id())
    )

    rare_tokens_df = scores_df.select("row", F.explode("rare").alias("token"))
    correction = F.log10(1 + F.col("count") / SMOOTHING)
    rare_matches = join_materialized(
        rare_tokens_df, model.rare_counts, ["token"]
    ).groupBy("row")
    rare_matches = rare_matches.agg(
        F.count("*").alias("found"), F.sum(correction).alias("gain")
    )

    scores_df = scores_df.withColumn("common", F.col("n_tokens") - F.size("rare"))
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = float(
        np.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    return scores_df.join(rare_matches, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_rates")).alias("score"),
    )
