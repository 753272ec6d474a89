"""Streaming views over trades: deduplicated trades, one-minute bars, and trade bursts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from tapeline.functions.times import MINUTE, SECOND, time_bucket_index
from tapeline.operators.bars import bar_aggregates, bar_merge_aggregates, ohlcv_columns
from tapeline.operators.membership import deduplicate_against_table
from tapeline.operators.pruning import build_pruning_predicate
from tapeline.operators.spans import merge_spans
from tapeline.operators.ticks import (
    MARKET_KEY,
    TRADE_KEY,
    fallback_dedup_key,
    filter_valid_ticks,
)
from tapeline.sources.loads import LoadTable
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import stream_table
from tapeline.sql_fragments import USABLE_TICKS_SQL
from tapeline.streaming.live import LiveJob
from tapeline.streaming.runner import CATCH_UP
from tapeline.streaming.sinks import batch_sink

BURST_GAP = 30 * SECOND

_BUCKET_KEY = ["slot", "product_id"]
_ORDERED_PRICE_TYPE = "struct<ts_event: timestamp, trade_id: bigint, price: double>"
_BAR_SCHEMA = f"""
    product_id string, minute_start timestamp, open_price double, high double, low double, close_price double,
    volume double, trades bigint, slot bigint, opening {_ORDERED_PRICE_TYPE}, closing {_ORDERED_PRICE_TYPE}, turnover double
"""
_BURST_SCHEMA = """
    product_id string, first_time timestamp, last_time timestamp, trades bigint, volume double, high double, low double,
    first_slot bigint, last_slot bigint
"""


def unique_trades_job(ticks: DataFrame, root: str) -> LiveJob:
    """Build a job that appends unique trades to ``root/trades``, and ticks without a trade ID to ``root/unnumbered``.

    Duplicates can arrive arbitrarily late, so IDs can never expire. ``dropDuplicates`` would keep one state row per
    ID; this job instead deduplicates against the target table's IDs, packed into 64-bit bitmaps.
    """
    spark = ticks.sparkSession
    has_trade_id = col("trade_id").isNotNull()
    trades_table, missing_id_table = (
        LoadTable(spark, f"{root}/{name}", ticks.schema)
        for name in ("trades", "unnumbered")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        trades_table.write(
            deduplicate_against_table(
                batch_df.filter(has_trade_id),
                trades_table,
                MARKET_KEY,
                "trade_id",
                ["tick_id"],
            ),
            batch_id,
        )
        missing_id_table.write(batch_df.filter(~has_trade_id), batch_id)

    return LiveJob(
        spark,
        [batch_sink(ticks, trades_table.path, f"{root}/checkpoint", write_batch)],
        trades_table.read,
    )


def minute_bars_job(ticks: DataFrame, root: str) -> LiveJob:
    """Build a job that maintains one-minute OHLCV bars per product in ``root/table``. A late trade updates its bar."""
    table = LoadTable(
        ticks.sparkSession,
        f"{root}/table",
        _BAR_SCHEMA,
        key=_BUCKET_KEY,
        sort_by="slot",
    )
    derived_cols = {
        "minute_start": timestamp_micros(col("slot") * MINUTE),
        "open_price": col("opening.price"),
        "close_price": col("closing.price"),
    }

    def upsert_bars(trades: DataFrame, batch_id: int) -> None:
        bars = trades.groupBy(*_BUCKET_KEY).agg(
            *bar_aggregates(["ts_event", "trade_id"])
        )
        if batch_id:
            existing_bars = (
                table.read()
                .filter(build_pruning_predicate(trades, "slot"))
                .join(bars, _BUCKET_KEY, "left_semi")
            )
            bars = (
                bars.union(existing_bars.select(*bars.columns))
                .groupBy(*_BUCKET_KEY)
                .agg(*bar_merge_aggregates())
            )
        table.write(bars.withColumns(derived_cols), batch_id)
        table.consolidate()

    def read_bars() -> DataFrame:
        return table.read().select(
            "product_id", "minute_start", *ohlcv_columns(), "trades"
        )

    return LiveJob(
        ticks.sparkSession,
        [_deduplicated_trades_sink(ticks, root, MINUTE, upsert_bars)],
        read_bars,
    )


def bursts_job(ticks: DataFrame, root: str, max_gap: int = BURST_GAP) -> LiveJob:
    """Build a job that sessionizes each product's trades into bursts, stored in ``root/table``.

    Consecutive trades in a burst are at most ``max_gap`` microseconds apart. A session window would shuffle all of a
    product's trades to one task. Instead, each micro-batch is pre-aggregated into time buckets of width ``max_gap``
    and merged with the existing bursts in or next to those buckets, so a late trade can merge two bursts.
    """
    key = ["first_slot", "product_id"]
    table = LoadTable(
        ticks.sparkSession,
        f"{root}/table",
        _BURST_SCHEMA,
        key,
        required="trades",
        sort_by="last_slot",
    )
    agg_funcs = {"trades": F.sum, "volume": F.sum, "high": F.max, "low": F.min}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    bucket_cols = {
        f"{bound}_slot": time_bucket_index(f"{bound}_time", max_gap)
        for bound in ("first", "last")
    }

    def merge_bursts(trades: DataFrame, batch_id: int) -> None:
        new_spans = trades.groupBy(*_BUCKET_KEY).agg(
            F.min("ts_event").alias("first_time"),
            F.max("ts_event").alias("last_time"),
            count("*").alias("trades"),
            F.sum("size").alias("volume"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        adjacent_bursts = table.read().filter(
            build_pruning_predicate(trades, "slot", 1, *bucket_cols)
        )
        merged = merge_spans(
            new_spans.drop("slot").union(adjacent_bursts.drop(*bucket_cols)),
            ["product_id"],
            max_gap,
            *agg_exprs,
        )
        table.replace(adjacent_bursts, merged.withColumns(bucket_cols), batch_id)
        table.consolidate()

    writer = _deduplicated_trades_sink(ticks, root, max_gap, merge_bursts)
    return LiveJob(
        ticks.sparkSession, [writer], lambda: table.read().drop(*bucket_cols)
    )


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream so that each exchange trade is emitted once."""
    job = unique_trades_job(
        stream_table(spark, data_dir, "trade_ticks"),
        new_scratch_path(spark, "unique-trades"),
    )
    return job.run(CATCH_UP).select(
        "source",
        "product_id",
        "trade_id",
        "tick_id",
        "price",
        "size",
        "side",
        "ts_event",
    )


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into one-minute OHLCV bars, updating them when late trades arrive."""
    ticks = stream_table(spark, data_dir, "trade_ticks")
    return minute_bars_job(ticks, new_scratch_path(spark, "minute-bars")).run(CATCH_UP)


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the trade stream into bursts of activity per product."""
    return bursts_job(
        stream_table(spark, data_dir, "trade_ticks"), new_scratch_path(spark, "bursts")
    ).run(CATCH_UP)


def _deduplicated_trades_sink(
    ticks: DataFrame,
    root: str,
    bucket_width: int,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch's valid, deduplicated ticks, with their event-time bucket in ``slot``.

    An exact duplicate has the same event time as its original, so a batch is only compared with the matching buckets
    in ``root/prints``. Conflicting versions of a trade are all kept, making the result independent of arrival order.
    """
    dedup_cols = [
        *TRADE_KEY,
        "ts_event",
        "price",
        "size",
        fallback_dedup_key().alias("unnumbered"),
    ]
    trades = filter_valid_ticks(ticks).select(
        *dedup_cols, time_bucket_index("ts_event", bucket_width).alias("slot")
    )
    history_table = LoadTable(
        ticks.sparkSession, f"{root}/prints", trades.schema, sort_by="slot"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = batch_df.distinct()
        history_table.write(
            (
                distinct_df.subtract(
                    history_table.read().filter(
                        build_pruning_predicate(batch_df, "slot")
                    )
                )
                if batch_id
                else distinct_df
            ),
            batch_id,
        )
        process_batch(history_table.read_loads([batch_id]), batch_id)
        history_table.consolidate()

    return batch_sink(trades, history_table.path, f"{root}/checkpoint", write_batch)


_DISTINCT_PRINTS_SQL = f"""
    SELECT DISTINCT source, product_id, trade_id, if(trade_id IS NULL, tick_id, NULL) AS unnumbered,
        ts_event AT TIME ZONE 'UTC' AS ts, price, size
    FROM ({USABLE_TICKS_SQL})
"""

STREAM_MINUTE_BARS_SQL = f"""
    SELECT product_id, date_trunc('minute', ts) AS minute_start, arg_min(price, seq) AS open_price, max(price) AS high,
        min(price) AS low, arg_max(price, seq) AS close_price, sum(size) AS volume, count(*) AS trades
    FROM (SELECT *, row_number() OVER (ORDER BY ts, trade_id NULLS FIRST, price) AS seq FROM ({_DISTINCT_PRINTS_SQL}))
    GROUP BY ALL
"""

STREAM_TRADE_BURSTS_SQL = f"""
    WITH marked AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY product_id ORDER BY ts) + INTERVAL 30 SECOND AS starts
        FROM ({_DISTINCT_PRINTS_SQL})
    )
    SELECT product_id, min(ts) AS first_time, max(ts) AS last_time, count(*) AS trades, sum(size) AS volume,
        max(price) AS high, min(price) AS low
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY product_id ORDER BY ts) AS burst FROM marked)
    GROUP BY product_id, burst
"""
