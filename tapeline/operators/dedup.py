"""Row deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by`` with all of its columns.

    Spark also applies the rank limit before the shuffle, so each input task shuffles at most one row per key,
    regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")
