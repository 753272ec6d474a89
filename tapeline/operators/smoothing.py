"""Exponential moving averages that avoid processing a whole series in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
)

_WIDENING_FACTOR = 4


def with_decayed_sums(
    df: DataFrame,
    by: Sequence[str],
    block: str,
    order: str,
    max_block_rows: int,
    **terms: tuple[Column, float],
) -> DataFrame:
    """For each ``name=(term, decay)``, add the column ``y[i] = decay * y[i - 1] + term[i]``, with initial state 0.

    The recurrence is linear, so each block of at most ``max_block_rows`` rows is computed from 0 and the carry-over
    from earlier blocks is added afterwards. The sequential step processes only one row per block.
    """
    block_window = Window.partitionBy(*by, block).orderBy(order)
    step = col("_step")
    local_sums = df.withColumns({name: term for name, (term, _) in terms.items()})
    local_sums = local_sums.withColumn("_step", row_number().over(block_window))
    # Each pass extends the sums over more rows. Terms are only scaled down, so a finite series cannot overflow.
    stride = 1
    while stride < max_block_rows:
        lags = range(stride, min(stride * _WIDENING_FACTOR, max_block_rows), stride)
        local_sums = local_sums.withColumns(
            {
                name: sum(
                    (
                        decay**lag * F.lag(name, lag, 0.0).over(block_window)
                        for lag in lags
                    ),
                    col(name),
                )
                for name, (_, decay) in terms.items()
            }
        )
        stride *= _WIDENING_FACTOR

    block_ends = local_sums.groupBy(*by, block).agg(
        F.max(step).alias("_step"), *[max_by(n, step).alias(n) for n in terms]
    )
    per_series = block_ends.groupBy(*by).agg(
        sort_array(collect_list(struct(block, "_step", *terms))).alias("_ends")
    )

    def compute_initial_states(name: str, decay: float) -> Column:
        def append_state(acc: Column, block_end: Column) -> Column:
            return array_append(
                acc, element_at(acc, -1) * decay ** block_end["_step"] + block_end[name]
            )

        return aggregate("_ends", array(lit(0.0)), append_state).alias(f"_{name}")

    columns = [
        col("_ends")[block].alias(block),
        *[compute_initial_states(name, decay) for name, (_, decay) in terms.items()],
    ]
    initial_states = per_series.select(*by, inline(arrays_zip(*columns)))
    totals = {
        name: col(name) + decay**step * col(f"_{name}")
        for name, (_, decay) in terms.items()
    }
    return (
        local_sums.join(initial_states, [*by, block])
        .withColumns(totals)
        .select(*df.columns, *terms)
    )
