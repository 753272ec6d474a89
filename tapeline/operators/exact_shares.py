"""Bucketing by cumulative share of a series total, using exact arithmetic for amounts of any magnitude.

Amounts are fixed-point integers in units of 1e-8. The largest double needs 317 digits, far more than a Spark decimal
holds, so values are split into 18-digit limbs that are summed independently. Typical amounts need only one limb.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    greatest,
    lit,
    lpad,
    replace,
    substring,
    when,
)

from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates

_DECIMALS = 8
_LIMB_DIGITS = 18
_LIMB_BASE = 10**_LIMB_DIGITS


def with_part_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    amount_col: str,
    n_buckets: int,
    output_col: str,
) -> DataFrame:
    """Add a bucket index, computed as ``floor(n_buckets * sum of preceding amounts / series total)``.

    Amounts must be finite. They are rounded to eight decimal places and clamped to a minimum of 1e-8.
    """
    limbs = _split_into_limbs(
        col(amount_col), df.agg(F.max(amount_col)).first()[0] or 0.0
    )
    measures = {
        f"_{extent.name}_{i}": Measure(F.sum, limb.cast("decimal(28, 0)"), extent)
        for extent in (FrameExtent.BEFORE, FrameExtent.WHOLE)
        for i, limb in enumerate(limbs)
    }
    limb_sums = [coalesce(name, lit(0)) for name in measures]
    preceding = limb_sums[: len(limbs)]
    total = limb_sums[len(limbs) :]

    # Estimate the nearest integer in floating point, then subtract one if the exact remainder is negative.
    estimate = F.round(
        n_buckets * (_approximate_magnitude(preceding) / _approximate_magnitude(total))
    ).cast("int")
    bucketed = with_running_aggregates(df, by, order_by, **measures).withColumns(
        {output_col: estimate, "_rest": lit(0)}
    )
    carry = expr(f"(_rest - pmod(_rest, {_LIMB_BASE})) div {_LIMB_BASE}")
    for preceding_limb, total_limb in zip(preceding, total):
        bucketed = bucketed.withColumn(
            "_rest", preceding_limb * n_buckets - total_limb * col(output_col) + carry
        )
    return bucketed.withColumn(
        output_col, col(output_col) - (col("_rest") < 0).cast("int")
    ).drop("_rest", *measures)


def _split_into_limbs(amount: Column, max_amount: float) -> list[Column]:
    """Split an amount into enough limbs to represent ``max_amount``, least significant first."""
    fits_one_limb = amount < _LIMB_BASE // 10**_DECIMALS
    single_limb = greatest(
        (amount.cast(f"decimal(28, {_DECIMALS})") * 10**_DECIMALS).cast("bigint"),
        lit(1),
    )
    n_limbs = -(-(len(f"{max_amount:.0f}") + _DECIMALS + 1) // _LIMB_DIGITS)
    digits = lpad(
        replace(format_string(f"%.{_DECIMALS}f", amount), lit(".")),
        n_limbs * _LIMB_DIGITS,
        "0",
    )
    parsed_limbs = [
        substring(digits, -_LIMB_DIGITS * (i + 1), _LIMB_DIGITS).cast("bigint")
        for i in range(n_limbs)
    ]
    return [
        when(fits_one_limb, 0 if i else single_limb).otherwise(limb)
        for i, limb in enumerate(parsed_limbs)
    ]


def _approximate_magnitude(limbs: Sequence[Column]) -> Column:
    """Approximate the limbs' value as a double, scaled to avoid underflow and overflow."""
    return sum(
        limb.cast("double") * 10.0 ** (_LIMB_DIGITS * i - 160)
        for i, limb in enumerate(limbs)
    )
