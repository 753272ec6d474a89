"""Per-trade metrics: daily running totals and trailing-window aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeline.functions.times import MINUTE, utc_date
from tapeline.operators.ordered import Measure, row_count, with_running_aggregates
from tapeline.operators.ticks import TRADE_ORDER, notional, read_trades, stage_trades
from tapeline.operators.trailing import EVENT_COUNT, trailing
from tapeline.sql_fragments import CLEAN_TRADES_SQL


def compute_daily_running_totals(trades: DataFrame) -> DataFrame:
    """Compute the running trade count, volume and VWAP per product and day, including the current trade."""
    dated_trades = stage_trades(trades, "size").withColumn(
        "trade_date", utc_date("ts_event")
    )
    measures = {
        "trade_no": row_count(),
        "cum_volume": Measure(F.sum, "size"),
        "turnover": Measure(F.sum, notional()),
    }
    running_totals = with_running_aggregates(
        dated_trades, ["product_id", "trade_date"], TRADE_ORDER, **measures
    )
    vwap = (col("turnover") / col("cum_volume")).alias("vwap")
    return running_totals.select(
        "tick_id", "product_id", "trade_date", "trade_no", "cum_volume", vwap
    )


def compute_trailing_metrics(
    trades: DataFrame, window_us: int = 5 * MINUTE
) -> DataFrame:
    """Aggregate product activity over the ``window_us`` microseconds up to and including each trade's timestamp."""
    measures = {
        "volume": Measure(F.sum, "size"),
        "turnover": Measure(F.sum, notional()),
        "high": Measure(F.max, "price"),
        "low": Measure(F.min, "price"),
    }
    trades = stage_trades(trades, "size")
    metrics = trailing(
        trades,
        ["product_id"],
        window_us,
        probe_id="tick_id",
        event_id="tick_id",
        **measures,
    )
    vwap = (col("turnover") / col("volume")).alias("vwap")
    return metrics.select(
        "tick_id",
        "product_id",
        col(EVENT_COUNT).alias("trades"),
        "volume",
        vwap,
        "high",
        "low",
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day's cumulative volume and volume-weighted average price (VWAP) as of each trade."""
    return compute_daily_running_totals(read_trades(spark, data_dir))


def trailing_trade_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trade, compute its product's activity and price range over a trailing five-minute window."""
    return compute_trailing_metrics(read_trades(spark, data_dir))


RUNNING_VWAP_SQL = f"""
    SELECT tick_id, product_id, trade_date, count(*) OVER w AS trade_no, sum(size) OVER w AS cum_volume,
        sum(price * size) OVER w / sum(size) OVER w AS vwap
    FROM ({CLEAN_TRADES_SQL}) WINDOW w AS (PARTITION BY product_id, trade_date ORDER BY seq)
"""

TRAILING_TRADE_WINDOW_SQL = f"""
    SELECT tick_id, product_id, count(*) OVER w AS trades, sum(size) OVER w AS volume,
        sum(price * size) OVER w / sum(size) OVER w AS vwap, max(price) OVER w AS high, min(price) OVER w AS low
    FROM ({CLEAN_TRADES_SQL})
    WINDOW w AS (PARTITION BY product_id ORDER BY epoch_us(ts) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
"""
