"""Clean archived ticks into the trades and quotes that all market metrics are computed from."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, when

from tapeline.functions.numbers import is_positive
from tapeline.operators.joins import broadcast_if_small
from tapeline.schemas import SIDES
from tapeline.sources.storage import materialize
from tapeline.sources.tables import read_table

# A market is one product at one source. Trade IDs are scoped to a market.
MARKET_KEY = ["source", "product_id"]

# Unique key of an exchange trade. The most selective column comes first to keep sorts cheap.
TRADE_KEY = ["trade_id", *MARKET_KEY]

# Sort order of a product's trades; null IDs sort first.
TRADE_ORDER = ["ts_event", "trade_id", "tick_id"]


def has_valid_amounts() -> Column:
    return is_positive(col("price")) & is_positive(col("size"))


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with an event time and a finite, positive price and size, without deduplicating."""
    return ticks.filter(col("ts_event").isNotNull() & has_valid_amounts())


def fallback_dedup_key() -> Column:
    """Return an extra key that keeps ticks without a trade ID distinct, as they cannot be identified as duplicates."""
    return when(col("trade_id").isNull(), col("tick_id"))


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Deduplicate valid ticks, keeping the one with the lowest ``tick_id`` for each exchange trade.

    ``side`` is replaced by ``is_buy``: true for buys, false for sells and null otherwise. Aggregating only
    fixed-width values lets Spark use a hash aggregate instead of a sort aggregate.
    """
    is_buy = when(col("side") == "buy", True).when(col("side") == "sell", False)
    first_values = [
        min_by(name, "tick_id").alias(name)
        for name in ("ts_event", "price", "size", "is_buy")
    ]
    return (
        filter_valid_ticks(ticks)
        .withColumns({"is_buy": is_buy, "_unnumbered": fallback_dedup_key()})
        .groupBy(*TRADE_KEY, "_unnumbered")
        .agg(F.min("tick_id").alias("tick_id"), *first_values)
        .drop("_unnumbered")
    )


def clean_trades_with_side(ticks: DataFrame) -> DataFrame:
    """Apply ``clean_trades`` and restore ``side``. Only the rare values other than buy and sell are joined back."""
    other_sides = broadcast_if_small(
        ticks.filter(~col("side").isin(*SIDES)).select("tick_id", "side")
    )
    side = coalesce("side", when(col("is_buy"), "buy").otherwise("sell"))
    return (
        clean_trades(ticks)
        .join(other_sides, "tick_id", "left")
        .withColumn("side", side)
    )


def filter_valid_quotes(ticks: DataFrame) -> DataFrame:
    """Return quotes with a product, an event time and finite ``0 < best_bid <= best_ask``, without deduplicating."""
    bid, ask = col("best_bid"), col("best_ask")
    has_required_fields = col("product_id").isNotNull() & col("ts_event").isNotNull()
    return ticks.filter(
        has_required_fields & is_positive(bid) & is_positive(ask) & (bid <= ask)
    )


def mid_price() -> Column:
    return (col("best_bid") + col("best_ask")) / 2


def notional() -> Column:
    return col("price") * col("size")


def stage_trades(trades: DataFrame, *columns: str) -> DataFrame:
    """Materialize trades for repeated scans, keeping the product, sort columns, price and the given columns."""
    return materialize(trades.select("product_id", *TRADE_ORDER, "price", *columns))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trades(read_table(spark, data_dir, "trade_ticks"))


def read_trades_with_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trades_with_side(read_table(spark, data_dir, "trade_ticks"))


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_quotes(read_table(spark, data_dir, "quote_ticks"))
