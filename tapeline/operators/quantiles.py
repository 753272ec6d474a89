"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tapeline.operators.joins import build_lookup_table
from tapeline.operators.ordered import FrameExtent, row_count, with_running_aggregates


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value: str, id_col: str, **percentiles: int
) -> DataFrame:
    """Return each group's ``row_count`` n and nearest-rank percentiles, at rank ``max(1, ceil(n * pct / 100))``.

    Spark's built-in exact percentile holds a whole group in one task's memory. Ranking slice by slice avoids this.
    """
    ranked = with_running_aggregates(
        df.select(*by, value, id_col),
        by,
        [value, id_col],
        rank=row_count(),
        row_count=row_count(FrameExtent.WHOLE),
    )
    target_ranks = {
        name: expr(f"greatest(1, (row_count * {pct:d} + 99) div 100)")
        for name, pct in percentiles.items()
    }
    agg_exprs = [
        F.max(when(col("rank") == rank, col(value))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        ranked.filter(col("rank").isin(*target_ranks.values()))
        .groupBy(*by, "row_count")
        .agg(*agg_exprs)
    )


def with_median(
    df: DataFrame, by: Sequence[str], value: str, id_col: str, output_col: str
) -> DataFrame:
    """Add each group's ``row_count`` and median, using the lower middle value for even counts."""
    medians = exact_percentiles(df, by, value, id_col, **{output_col: 50})
    return df.drop("row_count").join(build_lookup_table(medians), list(by))
