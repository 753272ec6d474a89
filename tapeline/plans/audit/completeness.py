"""Archive completeness checks that compare each feed against independent reference data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lead,
    struct,
)

from tapeline.functions.numbers import is_positive
from tapeline.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    micros_between,
    add_micros,
    utc_date,
)
from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.operators.ticks import MARKET_KEY, read_quotes, read_trades
from tapeline.sources.storage import materialize
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import CLEAN_TRADES_SQL, VALID_QUOTES_SQL

MIN_BLACKOUT_MINUTES = 10


def find_source_outages(
    ticks: DataFrame, min_minutes: int = MIN_BLACKOUT_MINUTES
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` consecutive clock minutes with no ticks ingested from a source.

    If a source has not recovered, its outage is ongoing: ``dark_until`` is null and the duration runs up to the
    latest ingest minute of any source. ``ticks_elsewhere`` counts ticks from other sources during the gap,
    which distinguishes an outage from a quiet market.
    """
    minute_counts = ticks.groupBy(
        floor_time("ts_ingest", MINUTE).alias("minute"), "source"
    ).agg(count("*").alias("n"))
    measures = {
        "total": Measure(F.sum, "n"),
        "all": Measure(F.sum, "n", FrameExtent.WHOLE),
    }
    running_counts = with_running_aggregates(
        materialize(minute_counts),
        [],
        ["minute", "source"],
        now=Measure(F.max, "minute", FrameExtent.WHOLE),
        **measures,
    )
    minute_window = Window.partitionBy("minute")
    source_window = Window.partitionBy("source").orderBy("minute")
    totals = {
        "before": F.min(col("total") - col("n")).over(minute_window),
        "after": F.max("total").over(minute_window),
    }
    gap_start = add_micros("minute", MINUTE)
    gap_end = lead("minute").over(source_window)
    gaps = running_counts.withColumns(totals).select(
        "source",
        gap_start.alias("dark_from"),
        gap_end.alias("dark_until"),
        (micros_between(gap_start, coalesce(gap_end, "now")) / MINUTE)
        .cast("bigint")
        .alias("minutes"),
        (coalesce(lead("before").over(source_window), "all") - col("after")).alias(
            "ticks_elsewhere"
        ),
    )
    return gaps.filter(col("minutes") >= min_minutes)


def compute_volume_coverage(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare the last reported 24-hour volume per market and date with the archived volume for the same period."""
    latest_report = F.max(struct("ts_event", "quote_id", "volume_24h")).alias("last")
    daily_quotes = quotes.filter(is_positive(col("volume_24h"))).groupBy(
        *MARKET_KEY, utc_date("ts_event").alias("quote_date")
    )
    join_keys = [*MARKET_KEY, "quote_date"]
    reported_volumes = materialize(
        daily_quotes.agg(latest_report).selectExpr(
            *join_keys,
            "last.ts_event AS reported_at",
            "last.volume_24h AS reported_volume",
        )
    )

    # A trade can only count towards the volume reported on its own date or the next.
    dates = explode(array(utc_date("ts_event"), date_add(utc_date("ts_event"), 1)))
    candidates = trades.withColumn("quote_date", dates).join(
        broadcast_if_small(reported_volumes), join_keys
    )
    trades_in_window = candidates.filter(
        micros_between("ts_event", "reported_at").between(0, DAY - 1)
    )
    archived_volumes = trades_in_window.groupBy(*join_keys).agg(
        F.sum("size").alias("archived_volume")
    )
    joined = reported_volumes.join(archived_volumes, join_keys, "left").fillna(
        0.0, "archived_volume"
    )
    return joined.withColumn(
        "captured_share", col("archived_volume") / col("reported_volume")
    )


def source_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source outages of ten minutes or more, with the tick count from other sources during each."""
    return find_source_outages(read_table(spark, data_dir, "trade_ticks"))


def volume_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each exchange's reported 24-hour volume that the archive captures."""
    return compute_volume_coverage(
        read_trades(spark, data_dir), read_quotes(spark, data_dir)
    )


SOURCE_BLACKOUTS_SQL = """
    WITH arrivals AS (SELECT source, date_trunc('minute', ts_ingest AT TIME ZONE 'UTC') AS minute FROM trade_ticks),
    gaps AS (
        SELECT source, minute + INTERVAL 1 MINUTE AS dark_from,
            lead(minute) OVER (PARTITION BY source ORDER BY minute) AS dark_until,
            date_diff('minute', dark_from, coalesce(dark_until, max(minute) OVER ())) AS minutes
        FROM (SELECT DISTINCT * FROM arrivals) QUALIFY minutes >= 10
    )
    SELECT *, (
        SELECT count(*) FROM arrivals WHERE minute >= dark_from AND (minute < dark_until OR dark_until IS NULL)
    ) AS ticks_elsewhere
    FROM gaps
"""

VOLUME_CAPTURE_SQL = f"""
    WITH figures AS (
        SELECT source, product_id, CAST(ts AS DATE) AS quote_date, max(ts) AS reported_at,
            arg_max(volume_24h, seq) AS reported_volume
        FROM ({VALID_QUOTES_SQL}) WHERE isfinite(volume_24h) AND volume_24h > 0 GROUP BY ALL
    )
    SELECT f.*, coalesce(sum(size), 0) AS archived_volume, archived_volume / reported_volume AS captured_share
    FROM figures AS f LEFT JOIN ({CLEAN_TRADES_SQL}) AS t ON t.source = f.source AND t.product_id = f.product_id
        AND t.ts <= reported_at AND t.ts > reported_at - INTERVAL 24 HOUR
    GROUP BY 1, 2, 3, 4, 5
"""
