"""Volume analytics: order flow imbalance, volume profiles, market share by source and largest trades."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    log,
    row_number,
    try_divide,
    when,
)

from tapeline.functions.times import HOUR, floor_time, utc_date
from tapeline.operators.ordered import Measure, with_running_aggregates
from tapeline.operators.ticks import (
    TRADE_ORDER,
    notional,
    read_trades_with_side,
    read_trades,
    stage_trades,
)
from tapeline.sources.storage import materialize
from tapeline.sql_fragments import CLEAN_TRADES_SQL

_PRODUCT_DAY = ["product_id", "trade_date"]


def compute_order_flow_imbalance(trades: DataFrame) -> DataFrame:
    """Aggregate buy and sell activity per product and hour, including runs of consecutive same-side trades."""
    group_keys = ["product_id", "hour_start"]
    is_buy = col("is_buy")
    trades_with_side = stage_trades(trades.filter(is_buy.isNotNull()), "size", "is_buy")
    trades_with_side = trades_with_side.withColumn(
        "hour_start", floor_time("ts_event", HOUR)
    )
    counts = {
        "buys": Measure(F.sum, is_buy.cast("int")),
        "sells": Measure(F.sum, (~is_buy).cast("int")),
    }

    # Gaps and islands: the opposite side's running count only changes between runs, so it identifies the run.
    run_id = when(is_buy, col("sells")).otherwise(col("buys"))
    runs = with_running_aggregates(
        trades_with_side, group_keys, TRADE_ORDER, **counts
    ).groupBy(*group_keys, "is_buy", run_id)
    runs = runs.agg(count("*").alias("length"), F.sum("size").alias("volume"))

    buy_volume, sell_volume = (
        F.sum(when(side, col("volume")).otherwise(0.0)) for side in (is_buy, ~is_buy)
    )
    return runs.groupBy(*group_keys).agg(
        F.sum(when(is_buy, col("length")).otherwise(0)).alias("buys"),
        F.sum(when(~is_buy, col("length")).otherwise(0)).alias("sells"),
        buy_volume.alias("buy_volume"),
        sell_volume.alias("sell_volume"),
        (buy_volume / (buy_volume + sell_volume)).alias("buy_share"),
        count("*").alias("runs"),
        F.max("length").alias("longest_run"),
    )


def get_largest_trades(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest trades by notional per product and day. Each task emits only its local ``top_n``."""
    notionals = _with_trade_date(trades).select(
        *_PRODUCT_DAY, "tick_id", "source", "side", notional().alias("notional")
    )
    notionals = materialize(notionals)
    rank = row_number().over(
        Window.partitionBy(*_PRODUCT_DAY).orderBy(desc("notional"), "tick_id")
    )
    top_trades = notionals.withColumn("trade_rank", rank).filter(
        col("trade_rank") <= top_n
    )
    daily_totals = notionals.groupBy(*_PRODUCT_DAY).agg(
        F.sum("notional").alias("turnover")
    )
    day_share = try_divide("notional", "turnover").alias("day_share")
    ranked = top_trades.join(daily_totals, _PRODUCT_DAY)
    return ranked.select(
        *_PRODUCT_DAY, "trade_rank", "tick_id", "source", "side", "notional", day_share
    )


def compute_volume_profile(trades: DataFrame) -> DataFrame:
    """Aggregate each product's daily volume into price bands about 0.1% wide, with the share at or below each band."""
    band = floor(1000 * log("price")).cast("int").alias("band")
    bands = _with_trade_date(trades).groupBy(*_PRODUCT_DAY, band)
    bands = bands.agg(
        count("*").alias("trades"),
        F.sum("size").alias("volume"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    running_window = Window.partitionBy(*_PRODUCT_DAY).orderBy("band")
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bands.withColumn(
        "cum_share",
        F.sum("volume").over(running_window) / F.sum("volume").over(day_window),
    )


def compute_source_shares(trades: DataFrame) -> DataFrame:
    """Compute each source's volume share and its VWAP relative to the all-source VWAP, per product and day."""
    source_totals = _with_trade_date(trades).groupBy(*_PRODUCT_DAY, "source")
    source_totals = source_totals.agg(
        count("*").alias("trades"),
        F.sum("size").alias("volume"),
        F.sum(notional()).alias("turnover"),
    )
    day_window = Window.partitionBy(*_PRODUCT_DAY)
    vwap = col("turnover") / col("volume")
    market_volume = F.sum("volume").over(day_window)
    return source_totals.select(
        *_PRODUCT_DAY,
        "source",
        "trades",
        "volume",
        vwap.alias("vwap"),
        (col("volume") / market_volume).alias("volume_share"),
        try_divide(vwap, F.sum("turnover").over(day_window) / market_volume).alias(
            "price_ratio"
        ),
    )


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buying and selling pressure per product and hour, with the longest one-sided run of trades."""
    return compute_order_flow_imbalance(read_trades(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's ten largest trades per day, and their share of its turnover."""
    return get_largest_trades(read_trades_with_side(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each product's daily volume across price levels."""
    return compute_volume_profile(read_trades(spark, data_dir))


def source_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sources by volume share and VWAP, per product and day."""
    return compute_source_shares(read_trades(spark, data_dir))


def _with_trade_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_date", utc_date("ts_event"))


ORDER_FLOW_IMBALANCE_SQL = f"""
    WITH sided AS (
        SELECT *, date_trunc('hour', ts) AS hour_start FROM ({CLEAN_TRADES_SQL}) WHERE side IN ('buy', 'sell')
    ),
    turns AS (
        SELECT *, side IS DISTINCT FROM lag(side) OVER (PARTITION BY product_id, hour_start ORDER BY seq) AS turned
        FROM sided
    ),
    numbered AS (SELECT *, count(*) FILTER (turned) OVER (PARTITION BY product_id ORDER BY seq) AS run FROM turns)
    SELECT product_id, hour_start, count(*) FILTER (side = 'buy') AS buys, count(*) FILTER (side = 'sell') AS sells,
        sum(if(side = 'buy', size, 0)) AS buy_volume, sum(if(side = 'sell', size, 0)) AS sell_volume,
        buy_volume / sum(size) AS buy_share, count(DISTINCT run) AS runs, max(run_length) AS longest_run
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id, run) AS run_length FROM numbered)
    GROUP BY 1, 2
"""

LARGEST_TRADES_SQL = f"""
    SELECT product_id, trade_date, CAST(row_number() OVER (d ORDER BY price * size DESC, tick_id) AS INT) AS trade_rank,
        tick_id, source, side, price * size AS notional, price * size / sum(price * size) OVER d AS day_share
    FROM ({CLEAN_TRADES_SQL}) WINDOW d AS (PARTITION BY product_id, trade_date)
    QUALIFY trade_rank <= 10
"""

VOLUME_PROFILE_SQL = f"""
    SELECT *, sum(volume) OVER (d ORDER BY band) / sum(volume) OVER d AS cum_share
    FROM (
        SELECT product_id, trade_date, CAST(floor(1000 * ln(price)) AS INT) AS band, count(*) AS trades,
            sum(size) AS volume, min(price) AS low, max(price) AS high
        FROM ({CLEAN_TRADES_SQL}) GROUP BY ALL
    )
    WINDOW d AS (PARTITION BY product_id, trade_date)
"""

SOURCE_MARKET_SHARE_SQL = f"""
    SELECT *, volume / sum(volume) OVER d AS volume_share,
        vwap * sum(volume) OVER d / sum(vwap * volume) OVER d AS price_ratio
    FROM (
        SELECT product_id, trade_date, source, count(*) AS trades, sum(size) AS volume,
            sum(price * size) / sum(size) AS vwap
        FROM ({CLEAN_TRADES_SQL}) GROUP BY ALL
    )
    WINDOW d AS (PARTITION BY product_id, trade_date)
"""
