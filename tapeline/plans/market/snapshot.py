"""Market snapshot of all products for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from tapeline.functions.times import DAY, add_micros
from tapeline.operators.bars import bar_aggregates
from tapeline.operators.ordered import row_count, with_running_aggregates
from tapeline.operators.ticks import read_quotes, read_trades, stage_trades
from tapeline.sources.storage import materialize
from tapeline.sql_fragments import CLEAN_TRADES_SQL, VALID_QUOTES_SQL


def build_market_snapshot(
    trades: DataFrame, quotes: DataFrame, lookback_micros: int = DAY
) -> DataFrame:
    """Summarize each product traded within ``lookback_micros`` of the latest trade overall, ranked by return."""
    trades = stage_trades(trades, "size")
    # Collect the snapshot time as a literal so the time filters are pushed down to the scans.
    snapshot_time = timestamp_micros(
        lit(trades.agg(F.max(unix_micros("ts_event"))).first()[0]).cast("bigint")
    )

    bars = (
        trades.filter(col("ts_event") > add_micros(snapshot_time, -lookback_micros))
        .groupBy("product_id")
        .agg(*bar_aggregates())
    )
    last_quote = F.max(struct("ts_event", "quote_id", "best_bid", "best_ask")).alias(
        "quote"
    )
    latest_quotes = (
        quotes.filter(col("ts_event") <= snapshot_time)
        .groupBy("product_id")
        .agg(last_quote)
    )

    price_ratio = (col("closing.price") / col("opening.price")).alias("price_ratio")
    metric_cols = [
        col("closing.price").alias("last_price"),
        price_ratio,
        "high",
        "low",
        "volume",
    ]
    products = materialize(
        bars.join(latest_quotes, "product_id", "left").select(
            "product_id", *metric_cols, "quote"
        )
    )
    ranked = with_running_aggregates(
        products.withColumn("loss", -col("price_ratio")),
        [],
        ["loss", "product_id"],
        rank=row_count(),
    )
    rank = col("rank").cast("int").alias("gain_rank")
    return ranked.select(
        *products.drop("quote").columns, rank, "quote.best_bid", "quote.best_ask"
    )


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard snapshot: 24-hour metrics, the latest quote and a ranking of gainers."""
    return build_market_snapshot(
        read_trades(spark, data_dir), read_quotes(spark, data_dir)
    )


MARKET_SNAPSHOT_SQL = f"""
    WITH trades AS ({CLEAN_TRADES_SQL}),
    recent AS (
        SELECT product_id, arg_max(price, seq) AS last_price, arg_max(price, seq) / arg_min(price, seq) AS price_ratio,
            max(price) AS high, min(price) AS low, sum(size) AS volume
        FROM trades WHERE ts > (SELECT max(ts) FROM trades) - INTERVAL 24 HOUR GROUP BY 1
    ),
    books AS (
        SELECT product_id, arg_max(best_bid, seq) AS best_bid, arg_max(best_ask, seq) AS best_ask
        FROM ({VALID_QUOTES_SQL}) WHERE ts <= (SELECT max(ts) FROM trades) GROUP BY 1
    )
    SELECT recent.*, CAST(row_number() OVER (ORDER BY price_ratio DESC, product_id) AS INT) AS gain_rank,
        best_bid, best_ask
    FROM recent LEFT JOIN books USING (product_id)
"""
