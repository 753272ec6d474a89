"""Pushdown predicates that limit a history scan to the ranges relevant to a small batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

_MAX_CELLS = 4096
_MAX_RANGES = 64


def build_pruning_predicate(
    batch: DataFrame,
    key_col: str,
    margin: int = 0,
    start_col: str | None = None,
    end_col: str | None = None,
) -> Column:
    """Build a predicate matching every stored row within ``margin`` of a value in the batch's integer ``key_col``.

    Stored rows either have the same column or span from ``start_col`` to ``end_col``. The predicate is a bounded list
    of literal ranges, so it is pushed down to the Parquet scan, which skips row groups and pages outside them. It may
    match extra rows: when the values are too scattered, the closest ranges are merged.
    """
    for shift in (0, 4, 8, 16, 32, 56):
        buckets = (
            batch.dropna(subset=key_col)
            .groupBy(shiftright(key_col, shift))
            .agg(F.min(key_col), F.max(key_col))
        )
        bounds = sorted(row[1:] for row in buckets.limit(_MAX_CELLS + 1).collect())
        if len(bounds) <= _MAX_CELLS:
            break
    if not bounds:
        return lit(False)

    gaps = sorted((bounds[i][0] - bounds[i - 1][1], i) for i in range(1, len(bounds)))
    splits = sorted(i for gap, i in gaps[1 - _MAX_RANGES :] if gap > 2 * margin + 1)
    ranges = [
        (bounds[start][0] - margin, bounds[stop - 1][1] + margin)
        for start, stop in zip([0, *splits], [*splits, 0])
    ]
    return expr(
        " OR ".join(
            f"`{end_col or key_col}` >= {low}L AND `{start_col or key_col}` <= {high}L"
            for low, high in ranges
        )
    )
