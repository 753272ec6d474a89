"""Running aggregates over series that are too large for one task.

``Window.partitionBy("product_id")`` sends all of a product's rows to one task. To avoid skew from a hot product or
timestamp, rows are first range-partitioned into slices of roughly equal size along the sort order. Each segment (one
series within one slice) then gets a boundary row at either end that aggregates the segments on that side, so an
ordinary window over the segment gives exactly the same result as a window over the whole series. If a sample shows
that every series is short, the series are not split.

The input is scanned several times and shuffled once, so it should be a materialized table or a projection of one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tapeline.operators.slices import SLICE_ID, find_slice_boundaries

_PIECE = "_piece"
_PLACE = "_place"
_HEAD, _BODY, _TAIL = -1, 0, 1


class FrameExtent(Enum):
    """The window frame of a measure, relative to the current row."""

    THROUGH = "all earlier rows and this one"
    BEFORE = "all earlier rows"
    AFTER = "all later rows"
    WHOLE = "all rows"


@dataclass(frozen=True)
class Measure:
    """An aggregate that can also merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    span: FrameExtent = FrameExtent.THROUGH

    @property
    def column(self) -> Column:
        return col(self.value) if isinstance(self.value, str) else self.value


def row_count(extent: FrameExtent = FrameExtent.THROUGH) -> Measure:
    return Measure(F.sum, lit(1), extent)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    skip_when: Column | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one window aggregate per measure, partitioned by ``by`` and sorted by ``order`` ascending, nulls first.

    ``skip_when`` optionally marks rows whose measure inputs are all null, so the segment totals can skip them.
    """
    boundaries = find_slice_boundaries(df, order, by)
    inputs = {f"_{name}": measure.column for name, measure in measures.items()}
    # Spark compares an 8-byte sort key prefix before comparing full rows, so the prefix should distinguish segments.
    series_hash = shiftleft(xxhash64(lit(0), *by), 32)
    segments = df.withColumns({**inputs, _PLACE: lit(_BODY), _PIECE: series_hash})
    if boundaries.has_hot_series:
        sliced = (
            boundaries.assign(segments, order)
            .withColumn(_PIECE, col(_PIECE) + col(SLICE_ID))
            .drop(SLICE_ID)
        )
        segments = sliced.unionByName(
            _build_boundary_rows(sliced, by, skip_when, measures),
            allowMissingColumns=True,
        )

    keys, sort_cols = [_PIECE, *by], [_PLACE, *order]
    results = {
        name: m.aggregate(f"_{name}").over(_build_window_spec(keys, sort_cols, m.span))
        for name, m in measures.items()
    }
    return (
        segments.withColumns(results)
        .filter(col(_PLACE) == _BODY)
        .drop(_PIECE, _PLACE, *inputs)
    )


def _build_boundary_rows(
    df: DataFrame,
    by: Sequence[str],
    skip_when: Column | None,
    measures: dict[str, Measure],
) -> DataFrame:
    """Build a head row per segment that aggregates all earlier segments, and a tail row for all later ones."""
    keys = [_PIECE, *by]
    agg_exprs = [
        m.aggregate(f"_{name}").alias(f"_{name}") for name, m in measures.items()
    ]
    if skip_when is not None:
        skipped_keys = df.filter(skip_when).select(*keys).distinct()
        df = (
            df.filter(~skip_when)
            .groupBy(*keys)
            .agg(*agg_exprs)
            .unionByName(skipped_keys, allowMissingColumns=True)
        )
    totals = df.groupBy(*keys).agg(*agg_exprs)

    def build_boundary(
        position: int, extent: FrameExtent, used_by: tuple[FrameExtent, ...]
    ) -> Column:
        window = _build_window_spec(by, [_PIECE], extent)
        partial_aggs = [
            when(lit(m.span in used_by), m.aggregate(f"_{name}").over(window)).alias(
                f"_{name}"
            )
            for name, m in measures.items()
        ]
        return struct(lit(position).alias(_PLACE), *partial_aggs)

    head = build_boundary(
        _HEAD,
        FrameExtent.BEFORE,
        (FrameExtent.THROUGH, FrameExtent.BEFORE, FrameExtent.WHOLE),
    )
    tail = build_boundary(
        _TAIL, FrameExtent.AFTER, (FrameExtent.AFTER, FrameExtent.WHOLE)
    )
    boundary_rows = totals.select(*keys, array(head, tail).alias("_ends")).select(
        *keys, inline("_ends")
    )
    return boundary_rows.filter(
        reduce(or_, [col(f"_{name}").isNotNull() for name in measures])
    )


def _build_window_spec(
    by: Sequence[str], order: Sequence[str], extent: FrameExtent
) -> WindowSpec:
    window = Window.partitionBy(*by)
    if extent is FrameExtent.AFTER:
        # Reverse the sort: Spark recomputes an unbounded-following frame per row, but a growing frame takes one pass.
        return window.orderBy(*map(desc, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    frame_end = {
        FrameExtent.THROUGH: 0,
        FrameExtent.BEFORE: -1,
        FrameExtent.WHOLE: Window.unboundedFollowing,
    }[extent]
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
