"""Merge overlapping or nearby time spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tapeline.functions.times import micros_between


def merge_spans(
    spans: DataFrame, by: Sequence[str], max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Merge spans from ``first_time`` to ``last_time`` that overlap or are at most ``max_gap`` microseconds apart.

    Pre-aggregate events to one span per time bucket of width ``max_gap``. Events in the same bucket would be merged
    anyway, and the length of a series is then bounded by its time range rather than its event volume.
    """
    window = Window.partitionBy(*by).orderBy("first_time", "last_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_break", micros_between(prev_max_end, "first_time") > max_gap
    )
    numbered = flagged.withColumn("_span", count_if("_break").over(window))
    bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    return numbered.groupBy(*by, "_span").agg(*bounds, *agg_exprs).drop("_span")
