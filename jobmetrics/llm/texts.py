"""Python text-processing helpers: size-bounded chunking, word splitting and model broadcasting."""

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.llm.arrays import as_bytes
from jobmetrics.settings import apply_defaults

CHUNK_BYTES = 2 * 1024 * 1024

# Keep Arrow batches small: the JVM and Python each hold several off-heap copies. The first
# operator that sends text to Python sets this on the session, unless it is already configured.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)}


def _release_unused_memory() -> None:
    """Return unused memory to the OS so reused Python workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _chunk_slices(texts: pa.Array) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    num_chunks = max(round(end_offsets[-1] / CHUNK_BYTES), 1)
    split_indices = (
        np.flatnonzero(np.diff(end_offsets * num_chunks // (end_offsets[-1] + 1))) + 1
    )
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``CHUNK_BYTES`` plus at most one ``text`` value."""
    for batch in batches:
        _release_unused_memory()
        if batch.num_rows:
            yield from (batch[row_slice] for row_slice in _chunk_slices(batch["text"]))


def map_chunks(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, passing each task's batches through :func:`iter_chunks` first."""
    apply_defaults(df.sparkSession, _SMALL_BATCH_CONF)
    return df.mapInArrow(lambda batches: func(iter_chunks(batches)), schema)


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to a non-null text column in chunks. It must return one result per text."""

    def convert_batch(texts: pa.Array) -> pa.Array:
        _release_unused_memory()
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _chunk_slices(texts)]
        )

    apply_defaults(SparkSession.active(), _SMALL_BATCH_CONF)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it wherever its result is used.
    return F.arrow_udf(convert_batch, result_type).asNondeterministic()(text)


class _Pickled(NamedTuple):
    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded model, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(model)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch: ``index`` points into ``distinct`` in text order."""

    distinct: pa.Array
    index: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), word_counts)
