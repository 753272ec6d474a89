"""Publish trades from sources other than the live feed: fetched historical records and the archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeline import schemas
from tapeline.functions.numbers import parse_amount, parse_integer
from tapeline.functions.times import iso_text, parse_instant
from tapeline.operators.validation import with_rejection_reason
from tapeline.operators.wire import (
    TradeTopics,
    build_keyed_messages,
    parse_trade_messages,
    trade_to_json,
    build_trade_messages,
)
from tapeline.sources.publishers import ParquetOutbox
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import REASON_SQL


def records_to_messages(
    records: DataFrame, topics: TradeTopics = TradeTopics(), clock: Column | None = None
) -> DataFrame:
    """Validate normalized trades and route each to a topic. Fields are passed through unchanged, valid or not."""
    return build_trade_messages(
        with_rejection_reason(records), col("line_id"), topics, clock
    )


def ticks_to_messages(ticks: DataFrame, topic: str = schemas.RAW_TOPIC) -> DataFrame:
    """Serialize archived ticks to the feed's wire format, using the original ingestion time as the message timestamp."""
    wire_columns = {
        "arrived_at": col("ts_ingest"),
        "type": lit("trade"),
        "trade_id": col("trade_id").cast("string"),
        "ts_event": iso_text("ts_event"),
        "ts_ingest": iso_text("ts_ingest"),
    }
    return build_keyed_messages(
        ticks.withColumns(wire_columns),
        lit(topic),
        trade_to_json(),
        col("tick_id"),
        col("arrived_at"),
    )


def record_validate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each producer record to the raw or dead-letter topic, and return its topic and any rejection reason."""
    published = _send_and_read_back(
        records_to_messages(read_table(spark, data_dir, "producer_records"))
    )
    return published.select(
        col("origin").cast("bigint").alias("line_id"),
        col("kafka_topic").alias("topic"),
        col("kafka_key").cast("string").alias("message_key"),
        "trade_id",
        "reason",
    )


def trade_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trade archive to a topic, and return each message with its decoded trade."""
    published = _send_and_read_back(
        ticks_to_messages(read_table(spark, data_dir, "trade_ticks"))
    )
    return published.select(
        col("kafka_key").cast("string").alias("message_key"),
        col("kafka_value").cast("string").alias("message_json"),
        "source",
        "product_id",
        parse_integer(col("trade_id")).alias("trade_id"),
        parse_amount(col("price")).alias("price"),
        parse_amount(col("size")).alias("size"),
        "side",
        parse_instant(col("ts_event")).alias("ts_event"),
        parse_instant(col("ts_ingest")).alias("ts_ingest"),
    )


def _send_and_read_back(messages: DataFrame) -> DataFrame:
    outbox = ParquetOutbox(new_scratch_path(messages.sparkSession, "outbox"))
    outbox.publish(messages, "all")
    return parse_trade_messages(outbox.topic().read(messages.sparkSession))


RECORD_VALIDATE_PUBLISH_SQL = f"""
    SELECT line_id, if(reason IS NULL, 'trades.raw', 'trades.raw.dlq') AS topic,
        nullif(product_id, '') AS message_key, trade_id, reason
    FROM (SELECT *, {REASON_SQL} AS reason FROM producer_records)
"""
