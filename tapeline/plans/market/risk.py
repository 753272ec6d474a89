"""Price risk metrics: realized volatility, maximum drawdown and price outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lag,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from tapeline.functions.times import HOUR, MINUTE, floor_time, utc_date
from tapeline.operators.bars import get_close_prices
from tapeline.operators.joins import build_lookup_table
from tapeline.operators.ordered import Measure, with_running_aggregates
from tapeline.operators.quantiles import with_median
from tapeline.operators.ticks import TRADE_ORDER, read_trades, stage_trades
from tapeline.sources.storage import materialize
from tapeline.sql_fragments import CLEAN_TRADES_SQL

# Scale factor and recommended threshold for the Iglewicz-Hoaglin modified z-score.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def compute_daily_volatility(
    trades: DataFrame, interval_micros: int = 5 * MINUTE
) -> DataFrame:
    """Compute volatility per product and day as the root sum of squared log returns between consecutive bars."""
    bars = get_close_prices(trades, interval_micros).withColumn(
        "trade_date", utc_date("bar_start")
    )
    prev_close = lag("close_price").over(
        Window.partitionBy("product_id", "trade_date").orderBy("bar_start")
    )
    returns = bars.withColumn("change", log(col("close_price") / prev_close))
    return returns.groupBy("product_id", "trade_date").agg(
        count("change").alias("return_count"),
        sqrt(F.sum(col("change") * col("change"))).alias("volatility"),
        F.max(F.abs("change")).alias("max_abs_return"),
    )


def compute_max_drawdowns(trades: DataFrame) -> DataFrame:
    """Compute each product's maximum drawdown, with its peak, trough and first recovery to the peak price."""
    trades = stage_trades(trades)
    price = col("price")
    peak = col("peak_price")
    sort_key = struct(*TRADE_ORDER)
    with_peak = with_running_aggregates(
        trades, ["product_id"], TRADE_ORDER, peak_price=Measure(F.max, "price")
    )
    drawdown = struct(
        (price / peak).alias("ratio"),
        *[col(name).alias(f"trough_{name}") for name in (*TRADE_ORDER, "price")],
        "peak_price",
    )
    troughs = build_lookup_table(
        with_peak.groupBy("product_id")
        .agg(F.min(drawdown).alias("fall"))
        .select("product_id", "fall.*")
    )

    after_trough = sort_key > struct(
        *[col(f"trough_{name}").alias(name) for name in TRADE_ORDER]
    )
    return (
        trades.join(troughs, "product_id")
        .filter(price >= peak)
        .groupBy("product_id", "peak_price")
        .agg(
            F.min("ts_event").alias("peak_time"),
            first("trough_price").alias("trough_price"),
            first("trough_ts_event").alias("trough_time"),
            (1 - first("ratio")).alias("drawdown"),
            F.min(when(after_trough, col("ts_event"))).alias("recovered_at"),
        )
    )


def find_price_outliers(
    trades: DataFrame, min_score: float = OUTLIER_THRESHOLD, min_trades: int = 5
) -> DataFrame:
    """Find price outliers using each product's hourly median and median absolute deviation (MAD)."""
    group_cols = ["hour_start", "product_id"]
    hourly = materialize(
        trades.select(
            "tick_id",
            "product_id",
            floor_time("ts_event", HOUR).alias(group_cols[0]),
            "price",
        )
    )
    centred = with_median(hourly, group_cols, "price", "tick_id", "median_price")
    centred = centred.withColumn("deviation", F.abs(col("price") - col("median_price")))
    with_mad = with_median(centred, group_cols, "deviation", "tick_id", "mad")

    score = try_divide(MAD_SCALE * col("deviation"), "mad")
    outliers = with_mad.filter((col("row_count") >= min_trades) & (score > min_score))
    return outliers.select(*hourly.columns, "median_price", "mad", score.alias("score"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily realized volatility from five-minute returns."""
    return compute_daily_volatility(read_trades(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's maximum drawdown and when the price recovered."""
    return compute_max_drawdowns(read_trades(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier trades priced far from their product's hourly median."""
    return find_price_outliers(read_trades(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
    WITH closes AS (
        SELECT product_id, trade_date, time_bucket(INTERVAL 5 MINUTE, ts) AS start, arg_max(price, seq) AS price
        FROM ({CLEAN_TRADES_SQL}) GROUP BY ALL
    ),
    changes AS (
        SELECT *, ln(price / lag(price) OVER (PARTITION BY product_id, trade_date ORDER BY start)) AS r FROM closes
    )
    SELECT product_id, trade_date, count(r) AS return_count, sqrt(sum(r * r)) AS volatility,
        max(abs(r)) AS max_abs_return
    FROM changes GROUP BY 1, 2
"""

MAX_DRAWDOWN_SQL = f"""
    WITH trades AS (SELECT *, max(price) OVER (PARTITION BY product_id ORDER BY seq) AS peak FROM ({CLEAN_TRADES_SQL})),
    troughs AS (FROM trades QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price / peak, seq) = 1)
    SELECT product_id, low.peak AS peak_price, min(t.ts) FILTER (t.price = low.peak) AS peak_time,
        low.price AS trough_price, low.ts AS trough_time, 1 - low.price / low.peak AS drawdown,
        min(t.ts) FILTER (t.seq > low.seq AND t.price >= low.peak) AS recovered_at
    FROM troughs AS low JOIN trades AS t USING (product_id) GROUP BY ALL
"""

PRICE_OUTLIERS_SQL = f"""
    WITH hourly AS (SELECT *, date_trunc('hour', ts) AS hour_start FROM ({CLEAN_TRADES_SQL})),
    centred AS (
        SELECT *, quantile_disc(price, 0.5) OVER w AS median_price, count(*) OVER w AS n
        FROM hourly WINDOW w AS (PARTITION BY product_id, hour_start)
    ),
    spread AS (
        SELECT *, quantile_disc(abs(price - median_price), 0.5) OVER (PARTITION BY product_id, hour_start) AS mad
        FROM centred
    )
    SELECT tick_id, product_id, hour_start, price, median_price, mad, 0.6745 * abs(price - median_price) / mad AS score
    FROM spread WHERE n >= 5 AND mad > 0 AND score > 3.5
"""
