"""Measure consumer lag, latency and retention risk for the landing job's two sinks from their committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from tapeline.functions.times import DAY, HOUR, floor_time, micros_between, add_micros
from tapeline.operators.bronze import ROUTES
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.operators.positions import (
    SINK_PARTITION,
    is_unread,
    with_committed_offset,
)
from tapeline.schemas import PARTITION
from tapeline.sources.tables import read_table

# Kafka retention period of the raw topic.
RAW_RETENTION = 7 * DAY


def compute_batch_lag(sink_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the offset lag of each committed sink batch, relative to the topic at the batch's start time.

    Timestamps may not increase with offsets, so a partition's latest offset is a running maximum ordered by time.
    """
    topic_offsets = messages.select(
        *PARTITION, col("kafka_timestamp").alias("batch_time"), "kafka_offset"
    )
    events = (
        sink_offsets.filter("is_committed")
        .drop("is_committed")
        .unionByName(topic_offsets, allowMissingColumns=True)
    )
    # Messages have a null batch_id, so they sort before batches with the same timestamp.
    order_by = ["batch_time", "batch_id", "kafka_offset"]
    with_latest_offset = with_running_aggregates(
        events, PARTITION, order_by, newest=Measure(F.max, "kafka_offset")
    ).filter("batch_id IS NOT NULL")

    lag = greatest(col("newest") + 1 - col("end_offset"), lit(0))
    return with_latest_offset.groupBy("sink", "batch_id").agg(
        F.max("batch_time").alias("batch_time"),
        count("*").alias("partition_count"),
        F.sum(lag).alias("total_lag"),
        F.max(lag).alias("max_lag"),
        min_by("kafka_partition", struct(-lag, "kafka_partition")).alias(
            "worst_partition"
        ),
    )


def compute_landing_latency(sink_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the latency from each message to the first committed batch past its offset, per sink and hour produced.

    ``unread`` counts messages with no such batch yet. Latency is clamped at zero in case of clock skew between the
    producer and the sink.
    """
    batches = sink_offsets.filter("is_committed").select(
        *PARTITION, "sink", "batch_time", "end_offset"
    )
    events = messages.select(
        *PARTITION, "kafka_timestamp", (col("kafka_offset") + 1).alias("end_offset")
    )
    events = events.unionByName(batches, allowMissingColumns=True)
    next_batch_times = {
        route: Measure(
            F.min, when(col("sink") == route, col("batch_time")), FrameExtent.AFTER
        )
        for route in ROUTES
    }
    # Messages have a null batch_time, so they sort before batches with the same exclusive end offset.
    with_read_times = with_running_aggregates(
        events, PARTITION, ["end_offset", "batch_time"], **next_batch_times
    ).filter("batch_time IS NULL")
    per_sink = with_read_times.unpivot(
        "kafka_timestamp", list(ROUTES), "sink", "read_at"
    )

    latency_us = when(
        col("read_at").isNotNull(),
        greatest(micros_between("kafka_timestamp", "read_at"), lit(0)),
    )
    return per_sink.groupBy(
        "sink", floor_time("kafka_timestamp", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        count_if(latency_us.isNull()).alias("unread"),
        avg(latency_us).alias("mean_wait_us"),
        F.max(latency_us).alias("max_wait_us"),
    )


def compute_retention_risk(
    sink_offsets: DataFrame, messages: DataFrame, retention_us: int = RAW_RETENTION
) -> DataFrame:
    """Return the count, total size and earliest expiry of unread messages per sink and partition with a backlog."""
    backlog = with_committed_offset(messages, sink_offsets).filter(is_unread())
    return backlog.groupBy(*SINK_PARTITION).agg(
        count("*").alias("unread"),
        coalesce(F.sum(octet_length("kafka_value")), lit(0)).alias("unread_bytes"),
        F.min("kafka_offset").alias("first_unread"),
        add_micros(F.min("kafka_timestamp"), retention_us).alias("expires_at"),
    )


def sink_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing sink's consumer lag on the raw topic for every committed batch."""
    return compute_batch_lag(
        read_table(spark, data_dir, "sink_positions"),
        read_table(spark, data_dir, "raw_messages"),
    )


def landing_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion latency from the raw topic to each landing sink."""
    return compute_landing_latency(
        read_table(spark, data_dir, "sink_positions"),
        read_table(spark, data_dir, "raw_messages"),
    )


def retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing sink's backlog and when it starts to expire under the topic's retention policy."""
    return compute_retention_risk(
        read_table(spark, data_dir, "sink_positions"),
        read_table(spark, data_dir, "raw_messages"),
    )


SINK_LAG_SQL = """
    SELECT sink, batch_id, max(batch_time) AT TIME ZONE 'UTC' AS batch_time, count(*) AS partition_count,
        CAST(sum(behind) AS BIGINT) AS total_lag, max(behind) AS max_lag,
        first(kafka_partition ORDER BY behind DESC, kafka_partition) AS worst_partition
    FROM (
        SELECT *, greatest(0, 1 - end_offset + (
            SELECT max(kafka_offset) FROM raw_messages AS m
            WHERE m.kafka_topic = p.kafka_topic AND m.kafka_partition = p.kafka_partition
                AND m.kafka_timestamp <= p.batch_time
        )) AS behind
        FROM sink_positions AS p WHERE is_committed
    )
    GROUP BY sink, batch_id
"""

LANDING_WAIT_SQL = """
    WITH batches AS (
        SELECT DISTINCT sink, kafka_topic, kafka_partition, end_offset,
            min(batch_time) OVER (PARTITION BY sink, kafka_topic, kafka_partition ORDER BY end_offset DESC) AS read_at
        FROM sink_positions WHERE is_committed
    ),
    waits AS (
        SELECT m.sink, date_trunc('hour', kafka_timestamp AT TIME ZONE 'UTC') AS hour_start,
            if(read_at IS NULL, NULL, greatest(0, epoch_us(read_at) - epoch_us(kafka_timestamp))) AS us
        FROM (SELECT *, unnest(['bronze', 'quarantine']) AS sink FROM raw_messages) AS m
        ASOF LEFT JOIN batches AS b ON m.sink = b.sink AND m.kafka_topic = b.kafka_topic
            AND m.kafka_partition = b.kafka_partition AND m.kafka_offset < b.end_offset
    )
    SELECT sink, hour_start, count(*) AS messages, count(*) - count(us) AS unread, avg(us) AS mean_wait_us,
        max(us) AS max_wait_us
    FROM waits GROUP BY ALL
"""

RETENTION_RISK_SQL = """
    SELECT sink, kafka_topic, kafka_partition, count(*) AS unread,
        CAST(coalesce(sum(octet_length(kafka_value)), 0) AS BIGINT) AS unread_bytes, min(kafka_offset) AS first_unread,
        min(kafka_timestamp) AT TIME ZONE 'UTC' + INTERVAL 7 DAY AS expires_at
    FROM (SELECT *, unnest(['bronze', 'quarantine']) AS sink FROM raw_messages)
    LEFT JOIN (
        SELECT sink, kafka_topic, kafka_partition, max(end_offset) AS reached
        FROM sink_positions WHERE is_committed GROUP BY ALL
    ) USING (sink, kafka_topic, kafka_partition)
    WHERE reached IS NULL OR kafka_offset >= reached GROUP BY 1, 2, 3
"""
