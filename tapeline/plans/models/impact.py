"""Price impact regression of returns on net buy volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tapeline.functions.times import MINUTE
from tapeline.operators.bars import get_close_prices
from tapeline.operators.ticks import read_trades
from tapeline.sql_fragments import CLEAN_TRADES_SQL


def fit_impact_regressions(
    trades: DataFrame, interval_micros: int = 5 * MINUTE, min_points: int = 10
) -> DataFrame:
    """Fit a least-squares regression per product of each interval's log return on its net volume (buys minus sells).

    Slope, intercept and ``r_squared`` are null if net volume is constant. ``r_squared`` is also null if returns are.
    """
    is_buy = col("is_buy")
    buy_volume, sell_volume = (
        F.sum(when(side, col("size")).otherwise(0.0)) for side in (is_buy, ~is_buy)
    )
    prev_close = lag("close_price").over(
        Window.partitionBy("product_id").orderBy("bar_start")
    )
    points = get_close_prices(
        trades, interval_micros, (buy_volume - sell_volume).alias("x")
    ).withColumn("y", log(col("close_price") / prev_close))

    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("x", "y"))
    regressions = points.filter(col("y").isNotNull()).groupBy("product_id")
    regressions = regressions.agg(
        count("*").alias("points"),
        when(x_varies, regr_slope("y", "x")).alias("slope"),
        when(x_varies, regr_intercept("y", "x")).alias("intercept"),
        when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
    )
    return regressions.filter(col("points") >= min_points)


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact of net buy volume per product over five-minute intervals."""
    return fit_impact_regressions(read_trades(spark, data_dir))


PRICE_IMPACT_FIT_SQL = f"""
    WITH intervals AS (
        SELECT product_id, time_bucket(INTERVAL 5 MINUTE, ts) AS start, arg_max(price, seq) AS price,
            sum(if(side = 'buy', size, 0)) - sum(if(side = 'sell', size, 0)) AS x
        FROM ({CLEAN_TRADES_SQL}) GROUP BY ALL
    ),
    points AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY product_id ORDER BY start)) AS y FROM intervals)
    SELECT product_id, count(*) AS points, if(min(x) < max(x), covar_pop(y, x) / var_pop(x), NULL) AS slope,
        avg(y) - slope * avg(x) AS intercept,
        if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
    FROM points WHERE y IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
"""
