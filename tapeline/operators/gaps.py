"""Gap detection for sequence numbers, such as partition offsets or exchange trade ids.

Sequence numbers are mostly consecutive, so each task collapses its rows into runs and only the runs are shuffled.
Sparse sequences give the same result but produce more runs.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    struct,
    timestamp_micros,
    try_add,
    try_subtract,
    unix_micros,
)

from tapeline.operators.batches import compute_series_ids
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.sources.storage import materialize

_NULL_TIME_SENTINEL = 2**63 - 1


def find_sequence_gaps(
    df: DataFrame, by: Sequence[str], seq_col: str, time_col: str, widest: bool = False
) -> DataFrame:
    """Return one row per gap with ``first_missing``, ``last_missing``, ``missing``, ``lower_time`` and ``upper_time``.

    A sequence number may appear in multiple rows. ``lower_time`` is the earliest timestamp of the number before the
    gap. ``upper_time`` is the earliest timestamp of the number after it, or the latest if ``widest`` is set.
    """
    # Encode timestamps so the preferred one always sorts first and nulls sort last.
    direction = -1 if widest else 1
    singleton_runs = df.filter(col(seq_col).isNotNull()).select(
        *by,
        col(seq_col).alias("first"),
        coalesce(direction * unix_micros(time_col), lit(_NULL_TIME_SENTINEL)).alias(
            "first_rank"
        ),
        col(seq_col).alias("last"),
        coalesce(unix_micros(time_col), lit(_NULL_TIME_SENTINEL)).alias("last_rank"),
    )
    runs = materialize(
        singleton_runs.mapInArrow(
            lambda batches: _merge_consecutive_runs(batches, by), singleton_runs.schema
        )
    )
    prev_run_end = Measure(
        F.max,
        struct("last", (-col("last_rank")).alias("earliness")),
        FrameExtent.BEFORE,
    )
    runs_with_prev = with_running_aggregates(
        runs, by, ["first", "first_rank"], lower=prev_run_end
    )

    prev_seq = col("lower.last")
    next_seq = col("first")
    return runs_with_prev.filter(try_add(prev_seq, lit(1)) < next_seq).select(
        *by,
        (prev_seq + 1).alias("first_missing"),
        (next_seq - 1).alias("last_missing"),
        try_subtract(next_seq - 1, prev_seq).alias("missing"),
        timestamp_micros(
            nullif(-col("lower.earliness"), lit(_NULL_TIME_SENTINEL))
        ).alias("lower_time"),
        timestamp_micros(
            direction * nullif("first_rank", lit(_NULL_TIME_SENTINEL))
        ).alias("upper_time"),
    )


def _merge_consecutive_runs(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge each batch's duplicate and consecutive numbers into runs, keeping the minimum rank at each endpoint."""
    for table in (pa.table(batch) for batch in batches if batch.num_rows):
        series_ids = compute_series_ids(table, by)
        seq_nums = table["first"].to_numpy()
        sort_indices = np.lexsort((seq_nums, series_ids))
        series_ids = series_ids[sort_indices]
        seq_nums = seq_nums[sort_indices]
        is_series_start = np.r_[True, series_ids[1:] != series_ids[:-1]]
        distinct_indices = np.flatnonzero(
            is_series_start | np.r_[True, seq_nums[1:] != seq_nums[:-1]]
        )
        seq_nums = seq_nums[distinct_indices]
        is_run_start = (
            is_series_start[distinct_indices]
            | np.r_[True, seq_nums[1:] - 1 != seq_nums[:-1]]
        )

        runs = table.select(by).take(sort_indices[distinct_indices[is_run_start]])
        for endpoint, mask in (
            ("first", is_run_start),
            ("last", np.roll(is_run_start, -1)),
        ):
            ranks = np.minimum.reduceat(
                table[f"{endpoint}_rank"].to_numpy()[sort_indices], distinct_indices
            )
            runs = runs.append_column(endpoint, [seq_nums[mask]]).append_column(
                f"{endpoint}_rank", [ranks[mask]]
            )
        yield from runs.cast(table.schema).to_batches()
