"""Chart bars: OHLCV time bars, forward-filled close prices and volume bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tapeline.functions.times import DAY, MINUTE, floor_time, utc_date
from tapeline.operators.bars import (
    bar_aggregates,
    get_close_prices,
    bar_merge_aggregates,
    ohlcv_columns,
)
from tapeline.operators.exact_shares import with_part_number
from tapeline.operators.ticks import TRADE_ORDER, read_trades, stage_trades
from tapeline.sources.storage import materialize, new_scratch_path, write_table
from tapeline.sql_fragments import CLEAN_TRADES_SQL

BAR_MINUTES = (1, 5, 60, 1440)
VOLUME_BARS_PER_DAY = 50
_MINUTES_PER_DAY = DAY // MINUTE


def build_time_bars(
    trades: DataFrame, bar_minutes: Sequence[int] = BAR_MINUTES
) -> DataFrame:
    """Build OHLCV bars for each interval. Trades are scanned once into minute bars, which are then rolled up."""
    minute_bars = trades.groupBy(
        floor_time("ts_event", MINUTE).alias("minute"), "product_id"
    ).agg(*bar_aggregates())
    bar_start = floor_time("minute", col("bar_minutes").cast("bigint") * MINUTE).alias(
        "bar_start"
    )
    exploded_bars = minute_bars.withColumn(
        "bar_minutes", explode(lit(list(bar_minutes)))
    )
    bars = exploded_bars.groupBy(bar_start, "bar_minutes", "product_id").agg(
        *bar_merge_aggregates()
    )
    vwap = (col("turnover") / col("volume")).alias("vwap")
    return bars.select(
        "bar_minutes", "product_id", "bar_start", *ohlcv_columns(), vwap, "trades"
    )


def forward_fill_closes(trades: DataFrame) -> DataFrame:
    """Return each product's close price and its staleness for every trading-day minute since its first trade.

    A trading day is a date on which any product traded. Each close is forward-filled until the next minute with trades.
    """
    closes = get_close_prices(trades, MINUTE, count("*").alias("trades"))
    closes = materialize(
        closes.withColumn("traded", (unix_seconds("bar_start") / 60).cast("bigint"))
    )
    day = floor(col("traded") / _MINUTES_PER_DAY)
    # The set has one entry per trading day, so its size does not grow with trade volume.
    trading_days = closes.agg(collect_set(day)).scalar()

    next_trade_minute = lead("traded").over(
        Window.partitionBy("product_id").orderBy("traded")
    )
    fill_ranges = closes.withColumn("calendar", trading_days).withColumn(
        "through",
        coalesce(next_trade_minute, (array_max("calendar") + 1) * _MINUTES_PER_DAY) - 1,
    )
    last_day = floor(col("through") / _MINUTES_PER_DAY)
    days = when(day == last_day, array(day)).otherwise(
        F.filter("calendar", lambda d: d.between(day, last_day))
    )
    day_start = col("day") * _MINUTES_PER_DAY
    minutes = sequence(
        greatest("traded", day_start),
        least("through", day_start + _MINUTES_PER_DAY - 1),
    )

    filled = fill_ranges.withColumn("day", explode(days)).withColumn(
        "minute", explode(minutes)
    )
    stale_minutes = col("minute") - col("traded")
    return filled.select(
        "product_id",
        timestamp_seconds(col("minute") * 60).alias("minute_start"),
        "close_price",
        when(stale_minutes == 0, col("trades")).otherwise(0).alias("trades"),
        stale_minutes.alias("stale_minutes"),
    )


def build_volume_bars(
    trades: DataFrame, bars_per_day: int = VOLUME_BARS_PER_DAY
) -> DataFrame:
    """Bucket each product's daily trades into bars of approximately equal volume.

    Trades are not split across bars, so bar numbers may have gaps. Volume is summed exactly, in integer units of
    1e-8, so that bar assignment does not depend on summation order.
    """
    group_keys = ["product_id", "trade_date"]
    dated_trades = stage_trades(trades, "size", "is_buy").withColumn(
        "trade_date", utc_date("ts_event")
    )
    bucketed_trades = with_part_number(
        dated_trades, group_keys, TRADE_ORDER, "size", bars_per_day, "bar_no"
    )
    return bucketed_trades.groupBy(*group_keys, "bar_no").agg(
        F.min("ts_event").alias("first_time"),
        F.max("ts_event").alias("last_time"),
        max_by("price", struct(*TRADE_ORDER)).alias("close_price"),
        count("*").alias("trades"),
        F.sum("size").alias("volume"),
        (F.sum(when(col("is_buy"), col("size")).otherwise(0.0)) / F.sum("size")).alias(
            "buy_share"
        ),
    )


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-minute, five-minute, hourly and daily OHLCV bars, aggregated across all sources."""
    return write_table(
        build_time_bars(read_trades(spark, data_dir)),
        new_scratch_path(spark, "bars"),
        ["bar_minutes"],
    )


def gap_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous minute price series per product, forward-filling minutes with no trades."""
    return forward_fill_closes(read_trades(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each product's trading day into 50 bars of approximately equal volume, with each bar's buy share."""
    return build_volume_bars(read_trades(spark, data_dir))


OHLCV_BARS_SQL = f"""
    SELECT bar_minutes, product_id, time_bucket(to_minutes(bar_minutes), ts) AS bar_start,
        arg_min(price, seq) AS open_price, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close_price,
        sum(size) AS volume, sum(price * size) / sum(size) AS vwap, count(*) AS trades
    FROM (SELECT *, unnest([1, 5, 60, 1440]) AS bar_minutes FROM ({CLEAN_TRADES_SQL}))
    GROUP BY ALL
"""

GAP_FILLED_CLOSES_SQL = f"""
    WITH trades AS ({CLEAN_TRADES_SQL}),
    traded AS (
        SELECT product_id, date_trunc('minute', ts) AS minute_start, arg_max(price, seq) AS close_price, count(*) AS n
        FROM trades GROUP BY ALL
    ),
    days AS (
        SELECT product_id, unnest((SELECT list(DISTINCT trade_date) FROM trades)) AS trade_date
        FROM (SELECT DISTINCT product_id FROM trades)
    ),
    grid AS (SELECT product_id, trade_date + to_minutes(unnest(range(1440))) AS minute_start FROM days)
    SELECT g.product_id, g.minute_start, close_price, if(g.minute_start = t.minute_start, n, 0) AS trades,
        date_diff('minute', t.minute_start, g.minute_start) AS stale_minutes
    FROM grid AS g ASOF JOIN traded AS t ON g.product_id = t.product_id AND g.minute_start >= t.minute_start
"""

VOLUME_BARS_SQL = f"""
    WITH counted AS (SELECT *, greatest(1, CAST(round(size * 1e8) AS HUGEINT)) AS units FROM ({CLEAN_TRADES_SQL})),
    placed AS (
        SELECT *, 50 * (sum(units) OVER (d ORDER BY seq) - units) // sum(units) OVER d AS bar
        FROM counted WINDOW d AS (PARTITION BY product_id, trade_date)
    )
    SELECT product_id, trade_date, CAST(bar AS INT) AS bar_no, min(ts) AS first_time, max(ts) AS last_time,
        arg_max(price, seq) AS close_price, count(*) AS trades, sum(size) AS volume,
        sum(if(side = 'buy', size, 0)) / sum(size) AS buy_share
    FROM placed GROUP BY ALL
"""
