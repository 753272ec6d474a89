"""Streaming views over quotes: the latest top of book, and trades validated against recent quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from tapeline.functions.times import SECOND, time_bucket_index
from tapeline.operators.joins import build_lookup_table
from tapeline.operators.ordered import Measure
from tapeline.operators.pruning import build_pruning_predicate
from tapeline.operators.ticks import MARKET_KEY, filter_valid_ticks, filter_valid_quotes
from tapeline.operators.trailing import EVENT_COUNT, trailing
from tapeline.sources.loads import LoadTable
from tapeline.sources.storage import materialize, new_scratch_path
from tapeline.sources.tables import stream_table
from tapeline.sql_fragments import USABLE_TICKS_SQL, VALID_QUOTES_SQL
from tapeline.streaming.live import LiveJob, build_upsert_job
from tapeline.streaming.runner import CATCH_UP
from tapeline.streaming.sinks import batch_sink

_QUOTE_CHECK_SCHEMA = """
    tick_id bigint, product_id string, price double,
    quotes bigint, lowest_bid double, highest_ask double, outside boolean
"""


def latest_quotes_job(ticks: DataFrame, root: str) -> LiveJob:
    """Build a job that upserts the latest valid quote per market. A late quote never overwrites a newer one."""
    value_cols = ["best_bid", "best_ask", "price", "volume_24h"]
    latest_quote = F.max(
        struct("ts_event", "sequence_no", "quote_id", *value_cols)
    ).alias("quote")
    latest_df = (
        filter_valid_quotes(ticks)
        .groupBy(*MARKET_KEY)
        .agg(latest_quote)
        .select(*MARKET_KEY, "quote.*")
    )
    return build_upsert_job(
        latest_df.select(
            *MARKET_KEY, "quote_id", "sequence_no", "ts_event", *value_cols
        ),
        MARKET_KEY,
        root,
    )


def quote_checks(ticks: DataFrame, lookback: int = SECOND) -> DataFrame:
    """Flag trades priced outside the bid-ask range of their ``lookback`` window. ``ticks`` holds trades and quotes."""
    measures = {
        "lowest_bid": Measure(F.min, "best_bid"),
        "highest_ask": Measure(F.max, "best_ask"),
    }
    # Add one microsecond to include quotes that are exactly ``lookback`` old.
    matched = trailing(
        ticks,
        MARKET_KEY,
        lookback + 1,
        probe_id="tick_id",
        event_id="quote_id",
        keep=["price"],
        **measures,
    )
    is_outside = ~col("price").between(col("lowest_bid"), col("highest_ask"))
    return (
        matched.withColumnRenamed(EVENT_COUNT, "quotes")
        .filter("quotes > 0")
        .withColumn("outside", is_outside)
    )


def quote_check_job(
    trade_ticks: DataFrame, quote_ticks: DataFrame, root: str, lookback: int = SECOND
) -> LiveJob:
    """Build a job that checks each trade against its market's quotes from the preceding ``lookback`` microseconds.

    A stream-stream join would emit one row per trade-quote pair, which is quadratic in the tick rate. Instead, both
    streams are stored in ``root/ticks``, and each micro-batch recomputes the time buckets it affects and upserts the
    results into ``root/checks``. Either side may therefore arrive first, with unbounded lateness.
    """
    spark = trade_ticks.sparkSession
    trades = filter_valid_ticks(trade_ticks).select(
        *MARKET_KEY, "ts_event", "tick_id", "price"
    )
    quotes = filter_valid_quotes(quote_ticks).select(
        *MARKET_KEY, "ts_event", "quote_id", "best_bid", "best_ask"
    )
    ticks = trades.unionByName(quotes, allowMissingColumns=True)
    ticks = ticks.withColumn("slot", time_bucket_index("ts_event", lookback))
    history_table = LoadTable(spark, f"{root}/ticks", ticks.schema, sort_by="slot")
    checks_table = LoadTable(
        spark, f"{root}/checks", _QUOTE_CHECK_SCHEMA, key=["tick_id"]
    )

    def check_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.write(batch_df, batch_id)
        new_ticks = history_table.read_loads([batch_id])
        affected_ticks = (
            new_ticks
            if batch_id == 0
            else _get_affected_ticks(new_ticks, history_table.read())
        )
        checks_table.write(quote_checks(affected_ticks, lookback), batch_id)
        history_table.consolidate()
        checks_table.consolidate()

    return LiveJob(
        spark,
        [batch_sink(ticks, history_table.path, f"{root}/checkpoint", check_batch)],
        checks_table.read,
    )


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote per source and product. An older quote never overwrites a newer one."""
    ticks = stream_table(spark, data_dir, "quote_ticks")
    return latest_quotes_job(ticks, new_scratch_path(spark, "latest-quotes")).run(
        CATCH_UP
    )


def stream_trade_quote_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trade and quote streams to flag trades priced outside the preceding second's bid-ask range."""
    trades = stream_table(spark, data_dir, "trade_ticks")
    quotes = stream_table(spark, data_dir, "quote_ticks")
    return quote_check_job(trades, quotes, new_scratch_path(spark, "quote-checks")).run(
        CATCH_UP
    )


def _get_affected_ticks(new_ticks: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the trades in each new tick's time bucket and the next one, plus the quotes needed to check them."""
    bucket_offsets = (
        new_ticks.select(*MARKET_KEY, "slot")
        .distinct()
        .withColumn("step", explode(lit([-1, 0, 1])))
    )
    buckets = bucket_offsets.groupBy(
        *MARKET_KEY, (col("slot") + col("step")).alias("slot")
    )
    buckets = build_lookup_table(buckets.agg((F.max("step") >= 0).alias("affected")))
    candidates = history_df.filter(
        build_pruning_predicate(new_ticks, "slot", margin=1)
    ).join(buckets, [*MARKET_KEY, "slot"])
    return materialize(candidates.filter("affected OR quote_id IS NOT NULL"))


STREAM_LATEST_QUOTE_SQL = f"""
    SELECT source, product_id, quote_id, sequence_no, ts AS ts_event, best_bid, best_ask, price, volume_24h
    FROM ({VALID_QUOTES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY source, product_id ORDER BY ts DESC, sequence_no DESC NULLS LAST, quote_id DESC
    ) = 1
"""

STREAM_TRADE_QUOTE_CHECK_SQL = f"""
    SELECT t.tick_id, t.product_id, t.price, count(*) AS quotes, min(best_bid) AS lowest_bid,
        max(best_ask) AS highest_ask, t.price < lowest_bid OR t.price > highest_ask AS outside
    FROM ({USABLE_TICKS_SQL}) AS t JOIN ({VALID_QUOTES_SQL}) AS q USING (source, product_id)
    WHERE epoch_us(t.ts_event) - epoch_us(q.ts_event) BETWEEN 0 AND 1000000
    GROUP BY 1, 2, 3
"""
