"""Ingestion latency and out-of-order arrival metrics for trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tapeline.functions.times import HOUR, MINUTE, SECOND, floor_time, micros_between
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.operators.quantiles import exact_percentiles
from tapeline.sources.tables import read_table

_LATENESS_THRESHOLDS = {
    "late": 0,
    "late_1s": SECOND,
    "late_1m": MINUTE,
    "late_1h": HOUR,
}


def compute_latency_percentiles(ticks: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion latency, in microseconds, per source and ingestion hour."""
    latencies = ticks.filter(col("ts_event").isNotNull()).withColumns(
        {
            "hour_start": floor_time("ts_ingest", HOUR),
            "delay": micros_between("ts_event", "ts_ingest"),
        }
    )
    percentiles = {"min_us": 0, "p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    return exact_percentiles(
        latencies, ["source", "hour_start"], "delay", "tick_id", **percentiles
    )


def count_late_ticks(ticks: DataFrame) -> DataFrame:
    """Count late ticks per product and source, relative to the maximum event time previously seen for the product."""
    timestamped_ticks = ticks.filter(col("ts_event").isNotNull())
    with_prior_max = with_running_aggregates(
        timestamped_ticks,
        ["product_id"],
        ["ts_ingest", "tick_id"],
        newest=Measure(F.max, "ts_event", FrameExtent.BEFORE),
    )
    lateness = greatest(micros_between("ts_event", "newest"), lit(0))
    return with_prior_max.groupBy("product_id", "source").agg(
        count("*").alias("row_count"),
        *[
            count_if(lateness > threshold).alias(name)
            for name, threshold in _LATENESS_THRESHOLDS.items()
        ],
        F.max(lateness).alias("max_lateness_us"),
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact hourly percentiles of exchange-to-ingestion latency for each source."""
    return compute_latency_percentiles(read_table(spark, data_dir, "trade_ticks"))


def out_of_order_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far trades arrive out of event-time order, to help choose watermark delays for streaming jobs."""
    return count_late_ticks(read_table(spark, data_dir, "trade_ticks"))


INGEST_LATENCY_SQL = """
    SELECT source, hour_start, len(d) AS row_count, d[1] AS min_us, d[(50 * len(d) + 99) // 100] AS p50_us,
        d[(95 * len(d) + 99) // 100] AS p95_us, d[(99 * len(d) + 99) // 100] AS p99_us, d[-1] AS max_us
    FROM (
        SELECT source, date_trunc('hour', ts_ingest AT TIME ZONE 'UTC') AS hour_start,
            list_sort(list(epoch_us(ts_ingest) - epoch_us(ts_event))) AS d
        FROM trade_ticks WHERE ts_event IS NOT NULL GROUP BY 1, 2
    )
"""

OUT_OF_ORDER_TRADES_SQL = """
    SELECT product_id, source, count(*) AS row_count, count(*) FILTER (us > 0) AS late,
        count(*) FILTER (us > 1000000) AS late_1s, count(*) FILTER (us > 60000000) AS late_1m,
        count(*) FILTER (us > 3600000000) AS late_1h, max(us) AS max_lateness_us
    FROM (
        SELECT *, epoch_us(max(ts_event) OVER (PARTITION BY product_id ORDER BY ts_ingest, tick_id))
            - epoch_us(ts_event) AS us
        FROM trade_ticks WHERE ts_event IS NOT NULL
    )
    GROUP BY ALL
"""
