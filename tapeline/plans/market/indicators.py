"""Recursive technical indicators: exponential moving averages (EMA) and the relative strength index (RSI)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, greatest, lag, lit, row_number, try_divide, when

from tapeline.functions.times import DAY, MINUTE, utc_date
from tapeline.operators.bars import get_close_prices
from tapeline.operators.smoothing import with_decayed_sums
from tapeline.operators.ticks import read_trades
from tapeline.sources.storage import materialize


def compute_technical_indicators(trades: DataFrame) -> DataFrame:
    """Compute the close, 12- and 26-period EMAs and Wilder's 14-period RSI per product and minute with trades.

    Each EMA is seeded with its first value and is never reset. The RSI is null until the first price change.
    """
    window = Window.partitionBy("product_id").orderBy("bar_start")
    close = col("close_price")
    change = col("change")
    window_cols = {
        "row_no": row_number().over(window),
        "change": close - lag(close).over(window),
    }
    bars = materialize(
        get_close_prices(trades, MINUTE).withColumns(window_cols)
    ).withColumn("day", utc_date("bar_start"))

    def build_ema_spec(
        value: Column, alpha: float, seed_row: int
    ) -> tuple[Column, float]:
        return (
            when(col("row_no") == seed_row, value).otherwise(alpha * value),
            1 - alpha,
        )

    ema_specs = {
        "ema_12": build_ema_spec(close, 2 / 13, 1),
        "ema_26": build_ema_spec(close, 2 / 27, 1),
        "gain": build_ema_spec(greatest(change, lit(0.0)), 1 / 14, 2),
        "loss": build_ema_spec(greatest(-change, lit(0.0)), 1 / 14, 2),
    }
    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    return with_decayed_sums(
        bars, ["product_id"], "day", "bar_start", DAY // MINUTE, **ema_specs
    ).select(
        "product_id",
        col("bar_start").alias("minute_start"),
        "close_price",
        "ema_12",
        "ema_26",
        rsi.alias("rsi_14"),
    )


def ema_rsi_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two EMAs and the RSI over each product's full minute series."""
    return compute_technical_indicators(read_trades(spark, data_dir))
