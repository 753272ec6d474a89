"""Maintain a table of hourly bars with daily incremental loads.

Each load processes the ticks ingested on one UTC date. Its load ID is derived from that date, so the bar table's
latest load also serves as the job's checkpoint.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tapeline.functions.times import HOUR, floor_time, time_bucket_index, utc_date
from tapeline.operators.bars import bar_aggregates, bar_merge_aggregates, ohlcv_columns
from tapeline.operators.dedup import first_per_key
from tapeline.operators.membership import (
    build_bitmaps,
    find_matching_bitmaps,
    unseen,
    open_bitmap_table,
)
from tapeline.operators.pruning import build_pruning_predicate
from tapeline.operators.ticks import MARKET_KEY, TRADE_KEY, filter_valid_ticks
from tapeline.session import default_settings
from tapeline.sources.loads import LoadTable
from tapeline.sources.storage import materialize, new_scratch_path, temporary_tables
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import USABLE_TICKS_SQL

# A task writes to this many date partitions concurrently before it falls back to sorting its rows by date.
_WRITE_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_BAR_KEY = ["hour_no", "hour_start", "product_id"]
_ORDERED_PRICE_TYPE = (
    "struct<ts_event: timestamp, trade_id: bigint, tick_id: bigint, price: double>"
)
_BAR_SCHEMA = f"""
    hour_no bigint, hour_start timestamp, product_id string, opening {_ORDERED_PRICE_TYPE}, high double, low double,
    closing {_ORDERED_PRICE_TYPE}, volume double, turnover double, trades bigint, loads bigint, last_load date
"""


def open_bar_table(spark: SparkSession, root: str) -> LoadTable:
    return LoadTable(
        spark, f"{root}/bars", _BAR_SCHEMA, key=_BAR_KEY, sort_by="hour_no"
    )


def load_day(ticks: DataFrame, root: str, day: date) -> None:
    """Aggregate the trades first ingested on ``day`` and upsert only the affected bars, regardless of their age.

    Days must be loaded in order, and reloading a day is a no-op. Processed trade IDs are stored as bitmaps in
    ``root/counted_ids``, so duplicates are detected after any delay without rescanning old ticks.
    """
    bar_table = open_bar_table(ticks.sparkSession, root)
    load_id = day.toordinal()
    if load_id <= bar_table.newest():
        return
    ingest_time = col("ts_ingest")
    has_trade_id = col("trade_id").isNotNull()
    day_ticks = filter_valid_ticks(ticks).filter(
        (ingest_time >= _start_of_day(day))
        & (ingest_time < _start_of_day(day + timedelta(days=1)))
    )
    hour_columns = {
        "hour_no": time_bucket_index("ts_event", HOUR),
        "hour_start": floor_time("ts_event", HOUR),
    }
    day_ticks = day_ticks.withColumns(hour_columns)

    day_bitmaps = build_bitmaps(
        day_ticks, MARKET_KEY, "trade_id", lit(day).alias("counted_on")
    )
    bitmap_table = open_bitmap_table(f"{root}/counted_ids", day_bitmaps)
    day_bitmaps = bitmap_table.read_loads([bitmap_table.write(day_bitmaps, load_id)])
    prior_bitmaps = find_matching_bitmaps(
        bitmap_table.read().filter(col("counted_on") < day), day_bitmaps, MARKET_KEY
    )
    deduplicated = first_per_key(
        day_ticks.filter(has_trade_id), TRADE_KEY, ["ts_ingest", "tick_id"]
    )
    new_trades = unseen(deduplicated, prior_bitmaps, MARKET_KEY, "trade_id").union(
        day_ticks.filter(~has_trade_id)
    )

    new_bars = new_trades.groupBy(*_BAR_KEY).agg(
        *bar_aggregates(), lit(1).alias("loads"), lit(day).alias("last_load")
    )
    load_aggregates = [
        F.sum("loads").alias("loads"),
        F.max("last_load").alias("last_load"),
    ]
    existing_bars = bar_table.read().filter(
        build_pruning_predicate(day_ticks, "hour_no")
    )
    merged = (
        new_bars.unionByName(existing_bars)
        .groupBy(*_BAR_KEY)
        .agg(*bar_merge_aggregates(), *load_aggregates)
    )
    bar_table.write(merged.filter(col("last_load") == lit(day)), load_id)
    for table in (bitmap_table, bar_table):
        table.consolidate()


def refresh_bars(ticks: DataFrame, root: str, through: date | None = None) -> DataFrame:
    """Load every arrival date after the last completed load, and return the bars.

    Each date is loaded only once, so while ticks are still arriving, ``through`` must be the last complete date.
    Pending ticks are first staged in date partitions, so that each load reads only its own partition.
    """
    spark, pending = ticks.sparkSession, ticks
    bar_table = open_bar_table(spark, root)
    if bar_table.newest() >= 0:
        pending = pending.filter(
            col("ts_ingest") >= _start_of_day(date.fromordinal(bar_table.newest() + 1))
        )
    if through:
        pending = pending.filter(
            col("ts_ingest") < _start_of_day(through + timedelta(days=1))
        )
    with default_settings(spark, _WRITE_WITHOUT_SORTING), temporary_tables():
        valid_ticks = filter_valid_ticks(pending).drop("schema_version", "side")
        staged = materialize(
            valid_ticks.withColumn("arrival_date", utc_date("ts_ingest")),
            ["arrival_date"],
        )
        for day in sorted(staged.agg(collect_set("arrival_date")).first()[0]):
            load_day(staged.filter(col("arrival_date") == day), root, day)
    return bar_table.read().select(
        "product_id", "hour_start", *ohlcv_columns(), "trades", "loads", "last_load"
    )


def incremental_bar_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars incrementally by arrival date, updating older bars with late-arriving trades."""
    return refresh_bars(
        read_table(spark, data_dir, "trade_ticks"),
        new_scratch_path(spark, "hourly-bars"),
    )


def _start_of_day(day: date) -> Column:
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


INCREMENTAL_BAR_REFRESH_SQL = f"""
    WITH counted AS (
        SELECT * FROM ({USABLE_TICKS_SQL})
        QUALIFY trade_id IS NULL
            OR row_number() OVER (PARTITION BY source, product_id, trade_id ORDER BY ts_ingest, tick_id) = 1
    ),
    trades AS (
        SELECT *, CAST(ts_ingest AT TIME ZONE 'UTC' AS DATE) AS load_date,
            row_number() OVER (ORDER BY ts_event, trade_id NULLS FIRST, tick_id) AS seq
        FROM counted
    )
    SELECT product_id, date_trunc('hour', ts_event AT TIME ZONE 'UTC') AS hour_start,
        arg_min(price, seq) AS open_price, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close_price,
        sum(size) AS volume, count(*) AS trades, count(DISTINCT load_date) AS loads, max(load_date) AS last_load
    FROM trades GROUP BY ALL
"""
