"""Execution quality metrics: effective spreads and post-trade markouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from tapeline.functions.times import MINUTE, SECOND, micros_between, add_micros
from tapeline.operators.as_of import as_of_join
from tapeline.operators.ticks import (
    MARKET_KEY,
    mid_price,
    read_quotes,
    read_trades_with_side,
    read_trades,
)
from tapeline.sources.storage import materialize
from tapeline.sql_fragments import CLEAN_TRADES_SQL, VALID_QUOTES_SQL

MARKOUT_SECONDS = (1, 10, 60, 300)


def compute_effective_spreads(
    trades: DataFrame, quotes: DataFrame, max_age_us: int = MINUTE
) -> DataFrame:
    """Compute each trade's effective spread from its market's prevailing quote, if at most ``max_age_us`` old."""
    mid_prices = quotes.select(
        *MARKET_KEY, "ts_event", "quote_id", mid_price().alias("mid")
    )
    probes = materialize(trades.select(*MARKET_KEY, "ts_event", "tick_id", "price"))
    matched = as_of_join(probes, "tick_id", mid_prices, "quote_id", MARKET_KEY)
    quote = when(
        micros_between("latest.ts_event", "ts_event") <= max_age_us, col("latest")
    )
    return matched.select(
        "tick_id",
        "product_id",
        quote["quote_id"].alias("quote_id"),
        quote["mid"].alias("mid"),
        micros_between(quote["ts_event"], "ts_event").alias("quote_age_us"),
        (20000 * F.abs(col("price") - quote["mid"]) / quote["mid"]).alias(
            "effective_spread_bps"
        ),
    )


def compute_markouts(
    trades: DataFrame, quotes: DataFrame, horizons: Sequence[int] = MARKOUT_SECONDS
) -> DataFrame:
    """Compute the size-weighted ratio of post-trade mid to trade price per product, side and horizon (in seconds)."""
    markout_ts = add_micros("ts_event", col("horizon_s").cast("bigint") * SECOND)
    staged_trades = materialize(
        trades.select("product_id", "ts_event", "tick_id", "price", "size", "side")
    )
    probes = staged_trades.withColumn("horizon_s", explode(lit(list(horizons))))
    mid_prices = quotes.select(
        "product_id", "ts_event", "quote_id", mid_price().alias("mid")
    )
    matched = as_of_join(
        probes.withColumn("ts_event", markout_ts),
        "tick_id",
        mid_prices,
        "quote_id",
        ["product_id"],
    )

    mark_price = col("latest.mid")
    size = col("size")
    return matched.groupBy("product_id", "side", "horizon_s").agg(
        count("*").alias("trades"),
        count(mark_price).alias("marked"),
        (
            F.sum(size * (mark_price / col("price")))
            / F.sum(when(mark_price.isNotNull(), size))
        ).alias("mark_ratio"),
    )


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every trade to the prevailing quote and compute the effective spread paid."""
    return compute_effective_spreads(
        read_trades(spark, data_dir), read_quotes(spark, data_dir)
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell markouts at horizons from one second to five minutes."""
    return compute_markouts(
        read_trades_with_side(spark, data_dir), read_quotes(spark, data_dir)
    )


TRADE_QUOTE_MATCH_SQL = f"""
    WITH quotes AS (FROM ({VALID_QUOTES_SQL}) QUALIFY seq = max(seq) OVER (PARTITION BY source, product_id, ts)),
    matched AS (
        SELECT t.tick_id, t.product_id, t.price, q.quote_id, q.mid, epoch_us(t.ts) - epoch_us(q.ts) AS age,
            if(age <= 60000000, 1, NULL) AS fresh
        FROM ({CLEAN_TRADES_SQL}) AS t
        ASOF LEFT JOIN quotes AS q ON t.source = q.source AND t.product_id = q.product_id AND t.ts >= q.ts
    )
    SELECT tick_id, product_id, fresh * quote_id AS quote_id, fresh * mid AS mid, fresh * age AS quote_age_us,
        fresh * 20000 * abs(price - mid) / mid AS effective_spread_bps
    FROM matched
"""

TRADE_MARKOUTS_SQL = f"""
    WITH quotes AS (FROM ({VALID_QUOTES_SQL}) QUALIFY seq = max(seq) OVER (PARTITION BY product_id, ts)),
    probes AS (SELECT *, unnest([1, 10, 60, 300]) AS horizon_s FROM ({CLEAN_TRADES_SQL}))
    SELECT t.product_id, side, horizon_s, count(*) AS trades, count(mid) AS marked,
        sum(size * mid / t.price) / sum(size) FILTER (mid IS NOT NULL) AS mark_ratio
    FROM probes AS t ASOF LEFT JOIN quotes AS q ON t.product_id = q.product_id AND t.ts + to_seconds(horizon_s) >= q.ts
    GROUP BY 1, 2, 3
"""
