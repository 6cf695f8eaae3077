"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets become one node. Nodes are bucketed by prefix signature (see
:mod:`jobmetrics.llm.signatures`), and candidate pairs from each bucket are verified against their
sets. Shingles are compared by 64-bit hashes.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words
than the shingle width yields a single shingle of all its words. A null text or one without words
has an empty set and matches nothing.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.llm.arrays import as_bytes
from jobmetrics.llm.columns import draw
from jobmetrics.llm.components import find_connected_components
from jobmetrics.llm.selection import (
    IDENTITY_COLUMNS,
    filter_kept_documents,
    identity_sort_fields,
)
from jobmetrics.llm.shingles import frequency_grade, shingle_profiles
from jobmetrics.llm.signatures import prefix_signatures
from jobmetrics.operators.lookup import join_lookup, join_materialized
from jobmetrics.sources.workspace import materialize, release, stored_result

# Document frequencies above which shingles are indexed in pairs and in triples, respectively.
CLASS_LIMITS = (64, 4096)

# Comparison budget per bucket in the first probing step, and its growth factor per further step.
_COMPARISONS_PER_BUCKET = 2**18
_GROWTH_FACTOR = 16

_SETS_PER_BATCH = 1024


class _SignatureIndex(NamedTuple):
    """Materialized tables with a row per document, per distinct set, and per signature of a set."""

    profiles: DataFrame
    sets: DataFrame
    entries: DataFrame
    threshold: Fraction


def _generate_signatures(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, class_grades: np.ndarray
) -> Iterator[pa.RecordBatch]:
    compute_signatures = partial(
        prefix_signatures, threshold=threshold, class_grades=class_grades
    )
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_BATCH):
            sets = batch.slice(start, _SETS_PER_BATCH)
            tokens = (
                shared.values.to_numpy().view(np.uint64) for shared in sets["shared"]
            )
            grades = (
                np.frombuffer(blob, np.uint8) for blob in as_bytes(sets["grades"])
            )
            signatures, overlap_bounds = zip(
                *map(compute_signatures, tokens, grades, sets["size"].to_pylist())
            )
            row_indices = np.repeat(
                np.arange(len(sets)), [len(bounds) for bounds in overlap_bounds]
            )
            entries = sets.select(["node", "size", "novelty"]).take(row_indices)
            entries = entries.append_column(
                "reach", pa.array(np.concatenate(overlap_bounds))
            )
            signature = pa.array(np.concatenate(signatures).view(np.int64))
            yield entries.append_column("signature", signature)


def _build_index(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    width: int,
    similarity: float,
    class_limits: Sequence[int],
) -> _SignatureIndex:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive, and similarity above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    profiles = shingle_profiles(docs, id_column, text_column, width, threshold)
    sets = materialize(
        profiles.filter(F.isnotnull("set_digest"))
        .groupBy("set_digest")
        .agg(
            F.min(F.struct(*identity_sort_fields())).alias("first"),
            F.first("n_shingles").alias("size"),
            F.first("shared").alias("shared"),
            F.first("grades").alias("grades"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    unique_fraction = (1 - F.size("shared") / F.col("size")).alias("novelty")
    class_grades = frequency_grade(np.sort(class_limits))
    entries = sets.select(
        "node", "size", unique_fraction, "shared", "grades"
    ).mapInArrow(
        partial(_generate_signatures, threshold=threshold, class_grades=class_grades),
        "node long, size long, novelty double, reach long, signature long",
    )
    return _SignatureIndex(profiles, sets, materialize(entries), threshold)


def _meets_threshold(intersection: Column, threshold: Fraction) -> Column:
    union = F.col("size") + F.col("other_size") - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _alias_as_other() -> list[Column]:
    aliases = {"node": "other", "size": "other_size", "reach": "other_reach"}
    return [F.col(name).alias(alias) for name, alias in aliases.items()]


def _verified(index: _SignatureIndex, meetings: DataFrame) -> DataFrame:
    """Verify candidate pairs; return distinct matches as ``node``, ``other`` and ``similarity``."""
    candidates = meetings.filter(
        _meets_threshold(F.least("reach", "other_reach"), index.threshold)
    )
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    pairs = materialize(candidates.select(*endpoints).distinct())

    sets = index.sets.select("node", "size", "shared")
    pairs = join_materialized(pairs, sets, ["node"])
    pairs = join_materialized(
        pairs, sets.toDF("other", "other_size", "other_shared"), ["other"]
    )
    intersection = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    similarity = intersection / (F.col("size") + F.col("other_size") - intersection)
    matches = pairs.filter(_meets_threshold(intersection, index.threshold))
    return matches.select("node", "other", similarity.alias("similarity"))


def _join_bucket_pivots(entries: DataFrame) -> DataFrame:
    """Join each entry to its bucket's pivot as ``other``, dropping single-entry buckets.

    The pivot is the member with the lowest fraction of unique shingles, and so the most likely
    original.
    """
    pivots = (
        entries.groupBy("signature")
        .agg(
            F.count("*").alias("members"),
            F.min(F.struct("novelty", *_alias_as_other())).alias("pivot"),
        )
        .filter(F.col("members") > 1)
        .select("signature", "pivot.other", "pivot.other_size", "pivot.other_reach")
    )
    return join_lookup(entries.drop("novelty"), pivots, ["signature"])


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_materialized(nodes, components, ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


@stored_result
def _get_unresolved_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return the entries of buckets that span multiple components.

    ``outsider`` flags the entries outside their bucket's largest component.
    """
    entries = entries.select("signature", "node", "size", "reach")
    entries = materialize(_with_components(entries, components))
    buckets = (
        entries.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(F.col("outsiders") > 0)
    )
    entries = join_lookup(entries, buckets, ["signature"])
    return entries.withColumn("outsider", F.col("component") != F.col("largest")).drop(
        "largest"
    )


@stored_result
def _probe_buckets(
    index: _SignatureIndex, entries: DataFrame, is_probe: Column, components: DataFrame
) -> DataFrame:
    """Compare each probe entry with the rest of its bucket and return the updated components."""
    other_component = F.col("component").alias("other_component")
    probes = entries.filter(is_probe).select(
        "signature", *_alias_as_other(), other_component
    )
    candidates = join_materialized(entries, probes, ["signature"])
    edges = _verified(
        index, candidates.filter(F.col("component") != F.col("other_component"))
    )
    return find_connected_components(
        components.toDF("node", "other").union(edges.select("node", "other"))
    )


@stored_result
def _find_components(index: _SignatureIndex) -> DataFrame:
    """Find the ``component`` of each matched ``node``, skipping pairs known to be connected.

    Every node is first compared with the pivots of its buckets, which connects a group of near
    duplicates in linear time. Entries outside a bucket's largest component then probe all its
    members and are removed from it. Large buckets start with a sample of these entries, since the
    resulting edges may resolve the rest.
    """
    pending = entries = materialize(_join_bucket_pivots(index.entries))
    components = find_connected_components(
        _verified(index, entries.filter(F.col("node") != F.col("other")))
    )
    initial_probe_count = F.greatest(
        _COMPARISONS_PER_BUCKET / F.col("members"), F.lit(1)
    )
    for step in count():
        previous_tables = entries, components
        entries = _get_unresolved_entries(pending, components)
        probe_fraction = (
            initial_probe_count * float(_GROWTH_FACTOR**step) / F.col("outsiders")
        )
        min_probe_fraction = entries.agg(F.min(probe_fraction)).first()[0]
        if min_probe_fraction is None:
            return components
        is_probe = F.col("outsider") & (draw("node", F.lit(step)) < probe_fraction)
        components = _probe_buckets(index, entries, is_probe, components)
        if min_probe_fraction >= 1:
            return components
        pending = entries.filter(~is_probe)
        release(*previous_tables)


@stored_result
def similarity_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    similarity: float = 0.75,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Return one row per row of ``docs``, with its connected component in the similarity graph.

    The columns are ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in
    the group) and ``kept`` (true for the document with that id). Other columns of ``docs`` are
    ignored. ``class_limits`` affects performance but never the result.

    The ``similarity`` threshold is inclusive. Texts are compared in full, regardless of length.
    Identical rows get identical results, and rows that share only an id are evaluated separately.
    ``component_id`` is null only if the group has no non-null id. Empty input returns an empty
    result.
    """
    index = _build_index(docs, id_column, text_column, width, similarity, class_limits)
    sets = _with_components(
        index.sets.select("node", "set_digest", "first"), _find_components(index)
    )
    leaders = sets.groupBy("component").agg(F.min("first").alias("leader"))
    set_leaders = join_lookup(sets, leaders, ["component"]).select(
        "set_digest", "leader"
    )

    documents = index.profiles.drop("shared", "grades")
    empty_docs = documents.filter(F.isnull("set_digest"))
    grouped = join_lookup(
        documents.filter(F.isnotnull("set_digest")), set_leaders, ["set_digest"]
    )
    doc_key = F.struct(*identity_sort_fields())
    return grouped.unionByName(empty_docs.withColumn("leader", doc_key)).select(
        *IDENTITY_COLUMNS,
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == doc_key).alias("kept"),
    )


@stored_result
def similar_pairs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    similarity: float = 0.75,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, the larger ``other_id`` and their ``similarity``.

    Documents with identical sets are represented by the smallest id, and the others are paired
    only with it. The output has a row for every similar pair of distinct sets, so use
    :func:`similarity_groups` for a corpus with large groups of near duplicates.
    """
    index = _build_index(docs, id_column, text_column, width, similarity, class_limits)
    other_entries = index.entries.select("signature", *_alias_as_other())
    candidates = join_materialized(index.entries, other_entries, ["signature"])
    edges = materialize(
        _verified(index, candidates.filter(F.col("node") < F.col("other")))
    )
    ids = index.sets.select("node", "first.doc_id")
    edges = join_materialized(
        join_materialized(edges, ids, ["node"]),
        ids.toDF("other", "other_id"),
        ["other"],
    )

    documents = index.profiles.filter(F.isnotnull("set_digest")).select(
        *IDENTITY_COLUMNS, "set_digest"
    )
    duplicates = join_materialized(
        documents, index.sets.select("set_digest", "first"), ["set_digest"]
    )
    duplicates = duplicates.filter(F.col("first") != F.struct(*identity_sort_fields()))
    return (
        edges.select(
            F.least("doc_id", "other_id"),
            F.greatest("doc_id", "other_id"),
            "similarity",
        )
        .union(duplicates.select("first.doc_id", "doc_id", F.lit(1.0)))
        .toDF("doc_id", "other_id", "similarity")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    similarity: float = 0.75,
) -> DataFrame:
    """Keep one row per group from :func:`similarity_groups`, with all its columns unchanged."""
    groups = similarity_groups(docs, id_column, text_column, width, similarity)
    return filter_kept_documents(docs, groups, id_column, text_column)
