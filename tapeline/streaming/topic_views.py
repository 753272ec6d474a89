"""Streaming views computed directly from the Kafka topics: sliding-window VWAP and reject rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, window

from tapeline.functions.json_objects import with_column_evaluated_once
from tapeline.functions.times import MINUTE, floor_time
from tapeline.operators import payloads
from tapeline.operators.payloads import payload_amount, field
from tapeline.operators.ticks import notional, filter_valid_ticks
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import stream_table
from tapeline.sql_fragments import LANDED_SQL, parse_amount_sql
from tapeline.streaming.live import LiveJob, build_upsert_job, apply_watermark
from tapeline.streaming.runner import CATCH_UP

MAX_REJECT_RATE = 0.1


def sliding_vwap_job(
    messages: DataFrame,
    root: str,
    length: str = "5 minutes",
    step: str = "1 minute",
    max_lateness: str | None = None,
) -> LiveJob:
    """Build a job that maintains VWAP per product over sliding event-time windows. Messages are not deduplicated."""
    fields = ["product_id", "price", "size", *payloads.TIME_FIELDS]
    parsed = payloads.filter_by_payload_type(messages, "trade", fields).filter(
        field("product_id") != ""
    )
    trade_struct = struct(
        payloads.event_time().alias("ts_event"),
        *[payload_amount(name).alias(name) for name in ("price", "size")],
    )
    trades = filter_valid_ticks(
        with_column_evaluated_once(parsed, "trade", trade_struct).select(
            "payload.product_id", "trade.*"
        )
    )
    trades = apply_watermark(trades, "ts_event", max_lateness)
    windows = trades.groupBy("product_id", window("ts_event", length, step)).agg(
        count("*").alias("messages"),
        F.sum("size").alias("volume"),
        (F.sum(notional()) / F.sum("size")).alias("vwap"),
    )
    vwap_df = windows.select(
        "product_id",
        col("window.start").alias("window_start"),
        "messages",
        "volume",
        "vwap",
    )
    return build_upsert_job(vwap_df, ["product_id", "window_start"], root)


def reject_rate_job(
    messages: DataFrame,
    letters: DataFrame,
    root: str,
    width: int = 15 * MINUTE,
    limit: float = MAX_REJECT_RATE,
) -> LiveJob:
    """Build a job that counts parsed, corrupt and dead-lettered messages per Kafka timestamp window.

    The ``alert`` column is true when the reject rate exceeds ``limit``.
    """
    status = when(payloads.is_corrupt(), "corrupt").otherwise("parsed").alias("fate")
    status_df = payloads.with_payload(messages).select("kafka_timestamp", status)
    status_df = status_df.union(letters.select("kafka_timestamp", lit("dead")))
    reject_rate = count_if(col("fate") != "parsed") / count("*")
    metrics_df = status_df.groupBy(
        floor_time("kafka_timestamp", width).alias("window_start")
    ).agg(
        *[
            count_if(col("fate") == name).alias(name)
            for name in ("parsed", "corrupt", "dead")
        ],
        reject_rate.alias("bad_share"),
        (reject_rate > limit).alias("alert"),
    )
    return build_upsert_job(metrics_df, ["window_start"], root)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP per product from the raw topic, over five-minute windows that slide every minute."""
    messages = stream_table(spark, data_dir, "raw_messages")
    return sliding_vwap_job(messages, new_scratch_path(spark, "sliding-vwap")).run(
        CATCH_UP
    )


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the raw and dead-letter topics, and alert when over 10% of messages are corrupt or dead-lettered."""
    messages = stream_table(spark, data_dir, "raw_messages")
    dead_letters = stream_table(spark, data_dir, "dead_letters")
    return reject_rate_job(
        messages, dead_letters, new_scratch_path(spark, "reject-rate")
    ).run(CATCH_UP)


STREAM_SLIDING_VWAP_SQL = f"""
    SELECT product_id, window_start, count(*) AS messages, sum(size) AS volume, sum(price * size) / sum(size) AS vwap
    FROM (
        SELECT symbol AS product_id, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start,
            {parse_amount_sql("price")} AS price, {parse_amount_sql("size")} AS size
        FROM ({LANDED_SQL}) WHERE event_type = 'trade' AND symbol <> '' AND event_time IS NOT NULL
    )
    WHERE isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
    GROUP BY ALL
"""

STREAM_REJECT_RATE_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, ingest_time) AS window_start, count(*) FILTER (route = 'bronze') AS parsed,
        count(*) FILTER (route = 'quarantine') AS corrupt, count(*) FILTER (route = 'dead') AS dead,
        (corrupt + dead) / count(*) AS bad_share, 10 * (corrupt + dead) > count(*) AS alert
    FROM (
        SELECT ingest_time, route FROM ({LANDED_SQL})
        UNION ALL SELECT kafka_timestamp AT TIME ZONE 'UTC', 'dead' FROM dead_letters
    )
    GROUP BY 1
"""
