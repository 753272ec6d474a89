"""Approximate aggregations using bounded-size sketches. Each scans its input once and shuffles only the sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from tapeline.functions.numbers import is_positive
from tapeline.functions.times import utc_date
from tapeline.operators.ticks import TRADE_KEY, has_valid_amounts, notional
from tapeline.sources.storage import new_scratch_path, write_table
from tapeline.sources.tables import read_table

NOTIONAL_PERCENTILES = (10, 50, 90, 99)
# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Limits the error in a size's count to about 0.2% of the product's rows.
_TRACKED_SIZES = 2000


def trade_sketches(ticks: DataFrame) -> DataFrame:
    """Count ticks with a trade id and build a HyperLogLog sketch of their trade keys, per product and ingest date."""
    ticks_with_id = ticks.filter(col("trade_id").isNotNull())
    return ticks_with_id.groupBy(
        "product_id", utc_date("ts_ingest").alias("ingest_date")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*TRADE_KEY), _HLL_BITS).alias("sketch"),
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct trade counts per product and day, per product, per day and overall."""
    level = lit(["product_day", "product", "day", "total"])[grouping_id().cast("int")]
    merged = sketches.cube("product_id", "ingest_date").agg(
        level.alias("group_level"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trades"),
    )
    return merged.select(
        "group_level", "product_id", "ingest_date", "row_count", "distinct_trades"
    )


def estimate_notional_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = NOTIONAL_PERCENTILES
) -> DataFrame:
    """Estimate notional percentiles per product. Each estimate is the notional of an actual trade."""
    quantiles = percentile_approx(
        notional(), [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    products = ticks.filter(has_valid_amounts()).groupBy("product_id")
    products = products.agg(count("*").alias("row_count"), quantiles.alias("values"))
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "pct", "notional"
    )
    return products.select("product_id", "row_count", by_percentile).select(
        "product_id", "pct", "row_count", "notional"
    )


def estimate_frequent_sizes(ticks: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the trade sizes estimated to make up at least ``min_share`` of a product's ticks.

    The default threshold returns every size with a true share above 2% and none below 1%.
    """
    top_k = expr(
        f"approx_top_k(size, {int(2 / min_share)}, {max(_TRACKED_SIZES, int(20 / min_share))})"
    )
    products = ticks.filter(is_positive(col("size"))).groupBy("product_id")
    products = products.agg(count("*").alias("row_count"), top_k.alias("top"))
    sizes = products.select(
        "product_id", "row_count", inline("top").alias("size", "occurrences")
    )
    frequent_sizes = sizes.filter(col("occurrences") >= min_share * col("row_count"))
    return frequent_sizes.select("product_id", "size", "row_count", "occurrences")


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per product and day, and estimate distinct trades at each grouping level from the sketches alone."""
    sketches = trade_sketches(read_table(spark, data_dir, "trade_ticks"))
    return estimate_distinct_trades(
        write_table(sketches, new_scratch_path(spark, "trade-sketches"))
    )


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of trade notionals per product, to set thresholds for large trades."""
    return estimate_notional_quantiles(read_table(spark, data_dir, "trade_ticks"))


def approx_frequent_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent trade sizes per product, a sign of standard lots or automated trading."""
    return estimate_frequent_sizes(read_table(spark, data_dir, "trade_ticks"))
