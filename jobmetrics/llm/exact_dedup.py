"""Exact deduplication by progressive refinement, using only built-in Spark functions.

A first pass computes the length and a prefix hash of every text. Rows with a unique length, and
then those with a unique length and prefix, are ruled out as duplicates. Only the remaining
candidates are read again to compute a SHA-256 of their full text. No text is shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.llm.columns import column, text_or_empty
from jobmetrics.llm.selection import (
    IDENTITY_COLUMNS,
    identity,
    filter_kept_documents,
    identity_sort_fields,
)
from jobmetrics.operators.lookup import join_lookup
from jobmetrics.sources.workspace import materialize, stored_result

Normalizer = Callable[[Column], Column]

_DECISION_COLUMNS = (*IDENTITY_COLUMNS, "keep_id", "group_size", "kept")

# Maximum number of 64-bit words in the candidate id bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 2**21


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from the text."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _filter_duplicate_keys(fingerprints: DataFrame, keys: list[str]) -> DataFrame:
    duplicate_keys = (
        fingerprints.groupBy(keys).count().filter(F.col("count") > 1).select(keys)
    )
    return join_lookup(fingerprints, duplicate_keys, keys, "left_semi")


def _prefilter_by_id_bitmap(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter to candidate ids during the scan, using a broadcast bitmap of hashed ids.

    False positives increase as the bitmap fills up, but each only costs an unnecessary digest.
    """
    id_hash = F.xxhash64("doc_id")
    word = F.pmod(F.shiftright(id_hash, 6), F.lit(_BITMAP_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = candidates.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    is_set = (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    return texts.join(F.broadcast(bitmap), is_set, "left_semi")


def _build_duplicate_groups(
    candidates: DataFrame, texts: DataFrame, normalize: Normalizer
) -> DataFrame:
    """Return the row to keep (``keeper``) and the ``group_size`` for each candidate ``row``."""
    digest = F.unhex(F.sha2(normalize(F.col("text")), 256)).alias("digest")
    digests = _prefilter_by_id_bitmap(texts, candidates).select(
        *identity("doc_id", "text"), digest
    )
    members = materialize(join_lookup(candidates, digests.distinct(), IDENTITY_COLUMNS))
    sort_key = F.struct(
        (-F.col("characters")).alias("brevity"), *identity_sort_fields(), "row"
    )
    groups = members.groupBy("digest").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["digest"]).select(
        "row", "keeper", "group_size"
    )


@stored_result
def find_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Normalizer = without_whitespace,
    prefix_length: int = 64,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Group ``docs`` by normalized text and return a deduplication decision for every row.

    The output columns are ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and the
    passthrough columns in ``carry``; any others are ignored. Each group keeps the row with the most
    characters before normalization, with ties broken by the smallest id.

    A null text is treated as empty. Null ids sort last when breaking ties. Among identical rows
    exactly one is ``kept``, and all count towards ``group_size``. Texts are compared in full,
    regardless of length. Empty input returns an empty result.
    """
    if conflicts := {name.lower() for name in carry}.intersection(_DECISION_COLUMNS):
        raise ValueError(f"The result has its own columns {sorted(conflicts)}")
    passthrough = {f"carried_{i}": name for i, name in enumerate(carry)}
    texts = docs.select(
        column(id_column).alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        *[column(name).alias(alias) for alias, name in passthrough.items()],
    )
    fingerprints = materialize(
        texts.withColumn("normalized", normalize(F.col("text"))).select(
            F.monotonically_increasing_id().alias("row"),
            *identity("doc_id", "text"),
            F.length("text").alias("characters"),
            F.octet_length("normalized").alias("length"),
            F.xxhash64(F.substring("normalized", 1, prefix_length)).alias("prefix"),
            *passthrough,
        )
    )
    same_length = _filter_duplicate_keys(fingerprints.drop(*passthrough), ["length"])
    same_prefix = materialize(_filter_duplicate_keys(same_length, ["length", "prefix"]))

    is_unique = F.isnull("keeper")
    return fingerprints.join(
        _build_duplicate_groups(same_prefix, texts, normalize), "row", "left"
    ).select(
        *IDENTITY_COLUMNS,
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keeper.row") == F.col("row"))).alias("kept"),
        *[F.col(alias).alias(name) for alias, name in passthrough.items()],
    )


def drop_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Normalizer = without_whitespace,
) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, with all their columns unchanged."""
    decisions = find_duplicates(docs, id_column, text_column, normalize)
    return filter_kept_documents(docs, decisions, id_column, text_column)
