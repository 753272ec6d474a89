"""Range-partition ordered rows into slices of roughly equal size.

Fixed time buckets would leave a hot product's busiest minute in one task. Boundaries sampled from the data can split
a burst and, using the secondary sort columns, even a single hot timestamp.

The boundaries become literals in the query plan, so a retried task assigns every row to the same slice. They affect
only how evenly work is distributed, never the result.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    from_json,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

SLICE_ID = "_slice"
MAX_SLICES = 2**18
ROWS_PER_SLICE = 2**20

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16
_SAMPLES_PER_TASK = 2**16


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries along a sort order, stored as JSON objects with the schema ``layout``.

    ``has_hot_series`` indicates whether any series has too large a share of the rows for a single task.
    """

    layout: StructType
    cuts: Sequence[dict]
    has_hot_series: bool

    @property
    def leading_values(self) -> list:
        """The boundary values of the first sort column."""
        return [boundary.get(self.layout.names[0]) for boundary in self.cuts]

    @property
    def cut_by_leading_value(self) -> bool:
        """Whether the leading values are numeric and distinct, allowing much cheaper slicing on that column alone."""
        return len(
            {
                float(value)
                for value in self.leading_values
                if isinstance(value, int | float)
            }
        ) == len(self.cuts)

    def assign(
        self, df: DataFrame, order: Sequence[Column | str], output_col: str = SLICE_ID
    ) -> DataFrame:
        """Add a slice ID that is non-decreasing along ``order``."""
        if not self.cuts:
            return df.withColumn(output_col, lit(0))
        sort_key = _sort_key(df, order)
        if not self.cut_by_leading_value:
            return df.withColumn(output_col, self._cuts_up_to(sort_key))

        splits = [-math.inf, *map(float, self.leading_values), math.inf]
        bucketizer = Bucketizer(
            splits=splits,
            inputCol="_leading",
            outputCol=output_col,
            handleInvalid="keep",
        )
        sliced = bucketizer.transform(
            df.withColumn("_leading", sort_key[self.layout.names[0]].cast("double"))
        )
        return sliced.withColumn(
            output_col, coalesce(col(output_col).cast("int"), lit(0))
        ).drop("_leading")

    def _cuts_up_to(self, sort_key: Column) -> Column:
        """Count the boundaries at or below ``sort_key`` with a binary search that compares all sort columns."""
        boundaries = from_json(lit(json.dumps(self.cuts)), ArrayType(self.layout))
        steps = lit(
            [2**level for level in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            return when(
                try_element_at(boundaries, index + step) <= sort_key, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)


def find_slice_boundaries(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> SliceBoundaries:
    """Choose slice boundaries from a sample of bounded size. ``by`` lists the columns that identify a series."""
    sort_key = _sort_key(df, order).alias("position")
    series_hash = xxhash64(lit(0), *by).alias("series")
    key_schema = df.select(sort_key).schema[0].dataType
    num_rows = max(df.count(), 1)
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        max(num_tasks * _SLICES_PER_TASK, num_rows // ROWS_PER_SLICE),
        math.isqrt(num_rows),
        MAX_SLICES,
    )
    sample_size = min(num_slices * _SAMPLES_PER_SLICE, num_rows)
    sample = df.sample(sample_size / num_rows, seed=1).select(sort_key, series_hash)
    # Sort the sample in parallel; each task emits only the boundaries within its own range.
    sorted_sample = sample.repartitionByRange(
        -(-sample_size // _SAMPLES_PER_TASK), "position"
    ).sortWithinPartitions("position")
    flagged = sorted_sample.withColumn(
        "is_cut", (monotonically_increasing_id() + 1) % (sample_size // num_slices) == 0
    )
    per_series = flagged.groupBy("series").agg(
        count("*").alias("size"),
        collect_list(when(col("is_cut"), col("position"))).alias("cuts"),
    )
    boundaries_expr = to_json(sort_array(flatten(collect_list("cuts"))))
    boundaries_json, max_series_share = per_series.agg(
        boundaries_expr, F.max("size") / F.sum("size")
    ).first()
    # A series is hot if it alone exceeds half the average number of rows per task.
    return SliceBoundaries(
        key_schema,
        json.loads(boundaries_json),
        (max_series_share or 0) * num_tasks > 1 / 2,
    )


def with_slice_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``SLICE_ID``, which is non-decreasing along ``order`` and divides the rows into small slices."""
    return find_slice_boundaries(df, order).assign(df, order)


def _sort_key(df: DataFrame, order: Sequence[Column | str]) -> Column:
    """Combine the sort columns into one struct, converting timestamps to epoch microseconds."""
    fields = [
        unix_micros(column).alias(name) if dtype == "timestamp" else column
        for column, (name, dtype) in zip(order, df.select(*order).dtypes)
    ]
    return struct(*fields)
