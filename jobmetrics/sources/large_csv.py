"""Split CSV files of any size into segments of complete records, using multiple tasks per file.

A line break inside quotes does not end a record, so a task that starts mid-file cannot identify
record boundaries. The first pass therefore scans each input split for both possible start states:
inside and outside quotes. Chaining the results gives the actual start state of every split, which
the second pass uses to find the boundaries. Only the few records at split or batch boundaries are
shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmetrics.functions.csv_text import ends_inside_quotes, first_record
from jobmetrics.operators.lookup import join_lookup
from jobmetrics.sources.workspace import materialize, ship_module_to_executors

ship_module_to_executors(__name__)

_FILE_COLUMNS = ["file_id", "file_name", "delivered_at"]
_Split = tuple[int, int]


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Split, Iterator]]:
    """Yield the ``(file_id, offset)`` of each split a task reads, with its batches of lines."""

    def iter_chunks() -> Iterator[tuple[_Split, pa.RecordBatch]]:
        for batch in batches:
            splits = np.column_stack([batch["file_id"], batch["offset"]])
            boundaries = 1 + np.flatnonzero((splits[1:] != splits[:-1]).any(axis=1))
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield tuple(splits[start].tolist()), batch[start:end]

    for split, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield split, map(itemgetter(1), chunks)


def _find_record_starts(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[list[int], bool]:
    """Return the line indices where records start, and whether the batch ends inside quotes."""
    flags = (
        lines[name].to_numpy(False).tolist()
        for name in ("blank", "opens", "stays_open")
    )
    record_starts = []
    for index, (is_blank, opens_quote, stays_open) in enumerate(zip(*flags)):
        if not (in_quotes or is_blank):
            record_starts.append(index)
        in_quotes = stays_open if in_quotes else opens_quote
    return record_starts, in_quotes


def _scan_both_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file_id, offset), chunks in _group_by_split(batches):
        in_quotes, counts = [False, True], [0, 0]
        for lines in chunks:
            for start_state in (0, 1):
                record_starts, in_quotes[start_state] = _find_record_starts(
                    lines, in_quotes[start_state]
                )
                counts[start_state] += len(record_starts)
        result = {
            "file_id": file_id,
            "offset": offset,
            "quoted": in_quotes,
            "records": counts,
        }
        yield pa.RecordBatch.from_pylist([result])


def _resolve_split_start_states(lines: DataFrame) -> dict[_Split, tuple[bool, int]]:
    """Map each split to its initial quote state and the number of records that start before it.

    This collects one entry per split, comparable in size to the list Spark uses to plan the scan.
    """
    scan_results = lines.drop("line").mapInArrow(
        _scan_both_quote_states,
        "file_id long, offset long, quoted array<boolean>, records array<long>",
    )
    start_states = {}
    for file_id, splits in groupby(sorted(scan_results.collect()), itemgetter(0)):
        in_quotes, record_count = False, 0
        for split in splits:
            start_states[file_id, split.offset] = in_quotes, record_count
            in_quotes, record_count = (
                split.quoted[in_quotes],
                record_count + split.records[in_quotes],
            )
    return start_states


def _split_at_record_boundaries(
    batches: Iterator[pa.RecordBatch], start_states: dict[_Split, tuple[bool, int]]
) -> Iterator[pa.RecordBatch]:
    """Split each batch into the previous record's tail, complete records, and its last record."""
    for split, chunks in _group_by_split(batches):
        in_quotes, record_count = start_states[split]
        for chunk_no, lines in enumerate(chunks):
            record_starts, in_quotes = _find_record_starts(lines, in_quotes)
            first, last = (
                (record_starts[0], record_starts[-1])
                if record_starts
                else (len(lines),) * 2
            )
            parts = [(0, first, record_count - 1), (first, last, record_count)]
            record_count += len(record_starts)
            for part_no, (start, end, record_no) in enumerate(
                [*parts, (last, None, record_count - 1)]
            ):
                if part_lines := lines["line"][start:end].to_numpy(False).tolist():
                    fragment = {
                        "record_no": [max(record_no, 0)],
                        "is_whole": [part_no == 1 and record_no > 0],
                        "place": [[split[1], chunk_no, part_no]],
                        "text": ["\n".join([*part_lines, ""])],
                    }
                    yield pa.record_batch(
                        {name: lines[name][:1] for name in _FILE_COLUMNS} | fragment
                    )


def build_record_segments(lines: DataFrame) -> DataFrame:
    """Build segments whose ``content`` is the file's header and a subset of its records.

    ``lines`` must come directly from a text scan, with ``file_id``, ``file_name``,
    ``delivered_at``, the split ``offset`` and ``line``. Every segment after a file's first is
    flagged ``is_continued``, and ``records_before`` counts the data records in preceding segments.
    """
    line = F.col("line")
    lines = lines.withColumns(
        {
            "blank": line.isin("", "\r"),
            "opens": ends_inside_quotes(line),
            "stays_open": ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )
    start_states = _resolve_split_start_states(lines)
    fragments = lines.mapInArrow(
        lambda batches: _split_at_record_boundaries(batches, start_states),
        "file_id long, file_name string, delivered_at timestamp, "
        "record_no long, is_whole boolean, place array<long>, text string",
    )
    fragments = materialize(fragments)

    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "text")))
    reassembled = fragments.filter(~F.col("is_whole")).groupBy(
        *_FILE_COLUMNS, "record_no"
    )
    reassembled = materialize(
        reassembled.agg(F.array_join(sorted_fragments["text"], "").alias("text"))
    )
    segments = (
        fragments.filter("is_whole").select(reassembled.columns).union(reassembled)
    )

    text = F.col("text")
    is_continued = F.col("record_no") > 0
    headers = reassembled.filter(~is_continued).select(
        "file_id", first_record(text).alias("header")
    )
    content = F.when(is_continued, F.concat_ws("\r\n", "header", text)).otherwise(text)
    return join_lookup(segments, headers, ["file_id"]).select(
        *_FILE_COLUMNS,
        content.alias("content"),
        is_continued.alias("is_continued"),
        F.greatest(F.col("record_no") - 1, F.lit(0)).alias("records_before"),
    )
