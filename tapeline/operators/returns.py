"""Hourly returns on a time grid shared by all products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, log, unix_seconds

from tapeline.functions.times import HOUR
from tapeline.operators.bars import get_close_prices
from tapeline.sources.storage import materialize


def compute_hourly_returns(trades: DataFrame) -> DataFrame:
    """Materialize ``product_id``, ``hour`` (epoch seconds) and ``change`` (log return since the previous close).

    The time grid is the set of hours in which any product trades. Only the hours in which a product itself trades are
    stored. Its first hour has a null ``change``; in later omitted hours its price carries forward, so the return is 0.
    """
    prev_close = lag("close_price").over(
        Window.partitionBy("product_id").orderBy("bar_start")
    )
    log_return = log(col("close_price") / prev_close).alias("change")
    return materialize(
        get_close_prices(trades, HOUR).select(
            "product_id", unix_seconds("bar_start").alias("hour"), log_return
        )
    )
