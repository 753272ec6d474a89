"""Trailing time-window aggregates without a range join.

Spark's sliding frame re-aggregates the whole window for every row and holds a series in one task. Here the timeline
is range-partitioned into slices of roughly equal size. An event is sent to the slices in which it enters and exits
the window; any slices in between receive it as part of one base total per series. No event is therefore sent more
than twice, however busy the window. Each task streams its slices in order and retains only events still in a window.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    shiftleft,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tapeline.operators.as_of import EVENT, PROBE
from tapeline.operators.batches import compute_series_ids
from tapeline.operators.ordered import Measure
from tapeline.operators.slices import SLICE_ID, find_slice_boundaries

EVENT_COUNT = "event_count"
_ROWS_AT_ONCE = 2**16

Reducer = tuple[np.ufunc, float]
# The NumPy ufunc and identity value for each Spark aggregate.
_REDUCERS = {
    F.sum: (np.add, 0.0),
    F.min: (np.minimum, np.inf),
    F.max: (np.maximum, -np.inf),
}


def trailing(
    df: DataFrame,
    by: Sequence[str],
    width: int,
    *,
    probe_id: str,
    event_id: str,
    keep: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """For each probe at time ``t``, aggregate its series' events in ``(t - width, t]``, with ``width`` in microseconds.

    A row is a probe if it has a ``probe_id``, an event if it has an ``event_id``, and may be both. Its timestamp is
    ``ts_event``. The result contains ``by``, the probe's ID and ``keep`` columns, ``EVENT_COUNT`` and the measures.
    Measure inputs are cast to double and must be non-null for every event. Measures are null for an empty window.
    """
    ts = unix_micros("ts_event")
    sort_specs = {
        "_own": (ts, PROBE, probe_id),
        "_entry": (ts, EVENT, event_id),
        "_exit": (ts + width, EVENT, event_id),
    }
    sort_orders = {name: _sort_columns(*spec) for name, spec in sort_specs.items()}
    sort_keys = df.select(
        inline(array(*[struct(*order) for order in sort_orders.values()]))
    ).dropna(subset="id")
    boundaries = find_slice_boundaries(sort_keys, sort_keys.columns)
    for name, order in sort_orders.items():
        # When the timestamp alone determines the slice, an event's entry slice is its row's own slice.
        reuse_slice = name == "_entry" and boundaries.cut_by_leading_value
        df = (
            df.withColumn(name, col("_own"))
            if reuse_slice
            else boundaries.assign(df, order, name)
        )
    df = df.withColumns(
        {
            name: when(order[-1].isNotNull(), col(name))
            for name, order in sort_orders.items()
        }
    )

    probe_cols = [*by, probe_id, *keep]
    values = {name: measure.column.cast("double") for name, measure in measures.items()}
    sliced = df.withColumn(
        SLICE_ID, explode(array_distinct(array(*sort_orders)))
    ).dropna(subset=SLICE_ID)
    sliced = sliced.select(
        SLICE_ID,
        *probe_cols,
        ts.alias("_at"),
        col(SLICE_ID).eqNullSafe(col("_own")).alias("_is_probe"),
        when(col(SLICE_ID).isin(col("_entry"), col("_exit")), 1)
        .otherwise(0)
        .cast("bigint")
        .alias(EVENT_COUNT),
        *[value.alias(name) for name, value in values.items()],
    )
    if any(
        upper - lower <= width for lower, upper in pairwise(boundaries.leading_values)
    ):
        sliced = sliced.unionByName(
            _compute_slice_base_totals(df.withColumns(values), by, measures),
            allowMissingColumns=True,
        )

    reducers = {
        name: _REDUCERS[measure.aggregate] for name, measure in measures.items()
    }
    schema = sliced.select(*probe_cols, EVENT_COUNT, *measures).schema.simpleString()
    # Spark compares an 8-byte sort key prefix before comparing full rows, so encode both series and slice in it.
    segments = sliced.withColumn(SLICE_ID, shiftleft(xxhash64(*by), 32) + col(SLICE_ID))
    sorted_df = segments.repartition(SLICE_ID).sortWithinPartitions(
        SLICE_ID, *by, "_at"
    )
    return sorted_df.mapInArrow(
        lambda batches: _aggregate_probe_batches(
            batches, [SLICE_ID, *by], probe_cols, width, reducers
        ),
        schema,
    )


def _sort_columns(ts: Column, row_type: int, id_col: str) -> list[Column]:
    return [ts.alias("at"), lit(row_type).alias("kind"), col(id_col).alias("id")]


def _compute_slice_base_totals(
    events: DataFrame, by: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate, per slice and series, the events that remain in the window for the entire slice."""
    agg_exprs = [
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    ]
    spanning_events = events.filter("_exit > _entry + 1").groupBy(
        "_entry", "_exit", *by
    )
    spanned_slices = explode(sequence(col("_entry") + 1, col("_exit") - 1))
    partials = spanning_events.agg(
        count("*").alias(EVENT_COUNT), *agg_exprs
    ).withColumn(SLICE_ID, spanned_slices)
    return partials.groupBy(SLICE_ID, *by).agg(
        F.sum(EVENT_COUNT).alias(EVENT_COUNT), *agg_exprs
    )


def _aggregate_probe_batches(
    batches: Iterable[pa.RecordBatch],
    by: Sequence[str],
    probe_cols: Sequence[str],
    width: int,
    reducers: Mapping[str, Reducer],
) -> Iterator[pa.RecordBatch]:
    """Compute each probe's window aggregates in chunks. The input must be sorted by series and time."""
    buffer, rows_until_flush = [], _ROWS_AT_ONCE
    for batch in batches:
        buffer.append(batch)
        rows_until_flush -= batch.num_rows
        if rows_until_flush > 0:
            continue
        table = pa.Table.from_batches(buffer)
        series_ids = compute_series_ids(table, by)
        ts = table["_at"].fill_null(np.iinfo(np.int64).max).to_numpy()
        is_probe = table["_is_probe"].fill_null(False).to_numpy()
        in_last_series = series_ids == series_ids[-1]
        # Defer probes at the last timestamp, since later batches may contain more events for it.
        is_deferred = is_probe & in_last_series & (ts == ts[-1])
        yield from _aggregate_probe_windows(
            table, series_ids, is_probe & ~is_deferred, probe_cols, width, reducers
        ).to_batches()
        in_window = (
            in_last_series & (ts > ts[-1] - width) & (table[EVENT_COUNT].to_numpy() > 0)
        )
        flag_idx = table.schema.get_field_index("_is_probe")
        retained = table.set_column(
            flag_idx, table.field(flag_idx), pa.array(is_deferred)
        ).filter(is_deferred | in_window)
        buffer = retained.to_batches()
        rows_until_flush = max(_ROWS_AT_ONCE, retained.num_rows)
    if buffer:
        table = pa.Table.from_batches(buffer)
        is_probe = table["_is_probe"].fill_null(False).to_numpy()
        yield from _aggregate_probe_windows(
            table, compute_series_ids(table, by), is_probe, probe_cols, width, reducers
        ).to_batches()


def _aggregate_probe_windows(
    table: pa.Table,
    series_ids: np.ndarray,
    is_probe: np.ndarray,
    probe_cols: Sequence[str],
    width: int,
    reducers: Mapping[str, Reducer],
) -> pa.Table:
    """Aggregate each probe's window as a range of events sorted by series and time. Null times mark base totals."""
    counts = table[EVENT_COUNT].to_numpy()
    is_base_total = table["_at"].is_null().to_numpy()
    unique_ts, ts_idx = np.unique(
        table["_at"].fill_null(0).to_numpy(), return_inverse=True
    )
    sort_keys = series_ids * len(unique_ts) + ts_idx
    window_start = (
        series_ids * len(unique_ts)
        + np.searchsorted(unique_ts, unique_ts - width, "right")[ts_idx]
    )

    event_idx = np.flatnonzero((counts > 0) & ~is_base_total)
    probe_idx = np.flatnonzero(is_probe)
    starts = np.searchsorted(sort_keys[event_idx], window_start[probe_idx], "left")
    lengths = (
        np.searchsorted(sort_keys[event_idx], sort_keys[probe_idx], "right") - starts
    )

    def get_base_totals(values: np.ndarray, identity: float) -> np.ndarray:
        per_series = np.full(table.num_rows, identity, values.dtype)
        per_series[series_ids[is_base_total]] = values[is_base_total]
        return per_series[series_ids[probe_idx]]

    window_counts = lengths + get_base_totals(counts, 0)
    output = (
        table.select(probe_cols)
        .take(probe_idx)
        .append_column(EVENT_COUNT, pa.array(window_counts))
    )
    for name, (combine, identity) in reducers.items():
        values = table[name].to_numpy()
        results = _reduce_ranges(
            values[event_idx],
            starts,
            lengths,
            combine,
            get_base_totals(values, identity),
        )
        output = output.append_column(name, pa.array(results, mask=window_counts == 0))
    return output


def _reduce_ranges(
    values: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    combine: np.ufunc,
    results: np.ndarray,
) -> np.ndarray:
    """Reduce each range of ``values`` into its entry in ``results``, using power-of-two blocks.

    Avoiding subtraction supports min and max and preserves the precision of sums.
    """
    starts = starts.copy()
    for block_size in (
        2**level for level in range(int(lengths.max(initial=0)).bit_length())
    ):
        range_idx = np.flatnonzero(lengths & block_size)
        results[range_idx] = combine(results[range_idx], values[starts[range_idx]])
        starts[range_idx] += block_size
        values = combine(values[:-block_size], values[block_size:])
    return results
