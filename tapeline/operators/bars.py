"""OHLCV bars as partial aggregates that can be rolled up to longer intervals or merged with bars of late trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from tapeline.functions.times import floor_time
from tapeline.operators.ticks import TRADE_ORDER, notional


def bar_aggregates(order_by: Sequence[str] = TRADE_ORDER) -> list[Column]:
    """Return the aggregates that build a bar from trades. ``opening`` and ``closing`` retain the trade's sort key."""
    keyed_price = struct(*order_by, "price")
    return [
        F.min(keyed_price).alias("opening"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(keyed_price).alias("closing"),
        F.sum("size").alias("volume"),
        F.sum(notional()).alias("turnover"),
        count("*").alias("trades"),
    ]


def bar_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge multiple bars into one."""
    agg_funcs = {"opening": F.min, "high": F.max, "low": F.min, "closing": F.max}
    agg_funcs |= dict.fromkeys(["volume", "turnover", "trades"], F.sum)
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def ohlcv_columns() -> list[Column | str]:
    """Return a bar's open, high, low, close and volume columns."""
    open_price = col("opening.price").alias("open_price")
    close_price = col("closing.price").alias("close_price")
    return [open_price, "high", "low", close_price, "volume"]


def get_close_prices(
    trades: DataFrame, interval: int, *extra_aggs: Column
) -> DataFrame:
    """Return ``bar_start``, ``close_price`` and any extra aggregates for each product and interval with trades.

    The row count per product is bounded by the time range regardless of trade volume, so it is safe to apply
    a regular window partitioned by product to the result.
    """
    return trades.groupBy(
        floor_time("ts_event", interval).alias("bar_start"), "product_id"
    ).agg(max_by("price", struct(*TRADE_ORDER)).alias("close_price"), *extra_aggs)
