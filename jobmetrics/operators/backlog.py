"""Incremental processing: find the unprocessed rows of a growing table and split them into batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmetrics.operators.lookup import join_materialized
from jobmetrics.sources.workspace import materialize


def _split_time_range(
    df: DataFrame, time_col: str, num_ranges: int
) -> list[tuple[int, int]]:
    """Return up to ``num_ranges`` inclusive epoch-microsecond ranges with similar row counts."""
    micros = F.unix_micros(time_col)
    percentiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    min_ts, max_ts, boundaries = df.select(
        F.min(micros), F.max(micros), F.percentile_approx(micros, percentiles)
    ).first()
    if min_ts is None:
        return []
    ends = sorted(
        {*(boundary for boundary in boundaries if min_ts <= boundary < max_ts), max_ts}
    )
    return list(zip([min_ts, *(end + 1 for end in ends)], ends))


def pending_batches(
    df: DataFrame,
    id_col: str,
    time_col: str,
    processed: DataFrame | None,
    num_batches: int,
) -> Iterator[DataFrame]:
    """Yield rows whose ID is not in ``processed``, oldest first, in up to ``num_batches`` batches.

    ``id_col`` and ``time_col`` must be non-null, and rows with the same ID must share a timestamp.
    Only these two columns are read to find the backlog. Each batch then filters on a time range,
    which lets the scan skip the other columns of older files.
    """
    if num_batches < 1:
        raise ValueError(f"The number of batches must be at least 1, not {num_batches}")
    pending = df.select(id_col, time_col)
    if processed is not None:
        pending = materialize(pending.distinct().join(processed, id_col, "left_anti"))
    for time_range in _split_time_range(pending, time_col, num_batches):
        in_range = F.col(time_col).between(
            *(F.timestamp_micros(F.lit(bound)) for bound in time_range)
        )
        batch = df.filter(in_range)
        pending_ids = pending.filter(in_range).select(id_col)
        yield (
            batch
            if processed is None
            else join_materialized(batch, pending_ids, [id_col], "left_semi")
        )
