"""Replay entire topics into human-readable, queryable tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tapeline.functions.numbers import parse_amount, parse_integer
from tapeline.functions.text import utf8_text
from tapeline.operators import payloads
from tapeline.operators.membership import with_dense_rank
from tapeline.operators.payloads import payload_amount, field
from tapeline.operators.wire import parse_dead_letters
from tapeline.schemas import PARTITION, POSITION, TRADE_FIELDS
from tapeline.sources.storage import new_scratch_path, write_table
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import (
    parse_amount_sql,
    parse_integer_sql,
    payload_sql,
    utf8_text_sql,
)

_QUOTE_AMOUNTS = ["best_bid", "best_ask", "volume_24h"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8. ``replay_no`` is the offset's 1-based dense rank in its partition."""
    return with_dense_rank(messages, PARTITION, "kafka_offset", "replay_no").select(
        *POSITION,
        "replay_no",
        "kafka_timestamp",
        utf8_text(col("kafka_key")).alias("key_text"),
        utf8_text(col("kafka_value")).alias("value_text"),
        octet_length("kafka_value").cast("bigint").alias("value_bytes"),
    )


def typed_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return every dead letter with its rejection reason and rejected trade, parsed on a best-effort basis."""
    amounts = {name: parse_amount(col(name)) for name in ("price", "size")}
    parsed = parse_dead_letters(dead_letters).withColumns(amounts)
    return parsed.select(*POSITION, "readable", "reason", "rejected_at", *TRADE_FIELDS)


def parse_payloads(messages: DataFrame, value_col: str = "kafka_value") -> DataFrame:
    """Parse all trade and ticker fields, dropping corrupt payloads. For a bronze table, pass ``value_col="raw_json"``."""
    fields = [
        "type",
        "product_id",
        "time",
        "price",
        "size",
        "side",
        "trade_id",
        *_QUOTE_AMOUNTS,
        "sequence",
    ]
    parsed = payloads.with_payload(messages, fields, value_col).filter(
        ~payloads.is_corrupt()
    )
    return parsed.select(
        *POSITION,
        field("type").alias("event_type"),
        field("product_id").alias("product_id"),
        field("time").alias("time_text"),
        payload_amount("price").alias("price"),
        payload_amount("size").alias("size"),
        field("side").alias("side"),
        parse_integer(field("trade_id")).alias("trade_id"),
        *[payload_amount(name).alias(name) for name in _QUOTE_AMOUNTS],
        parse_integer(field("sequence")).alias("sequence_no"),
    )


def raw_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entire raw topic to a table of decoded messages, numbered in offset order within each partition."""
    messages = read_table(spark, data_dir, "raw_messages")
    return write_table(decode_messages(messages), new_scratch_path(spark, "raw-replay"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entire dead-letter topic to a typed table of rejection reasons and rejected trades."""
    dead_letters = read_table(spark, data_dir, "dead_letters")
    return write_table(
        typed_dead_letters(dead_letters), new_scratch_path(spark, "dead-letter-replay")
    )


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every trade and ticker field of the raw topic, including the id and quote fields that bronze omits."""
    return parse_payloads(read_table(spark, data_dir, "raw_messages"))


RAW_TOPIC_REPLAY_SQL = f"""
    SELECT kafka_topic, kafka_partition, kafka_offset,
        row_number() OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) AS replay_no,
        kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp, {utf8_text_sql("kafka_key")} AS key_text,
        {utf8_text_sql("kafka_value")} AS value_text, octet_length(kafka_value) AS value_bytes
    FROM raw_messages
"""

DEAD_LETTER_REPLAY_SQL = f"""
    SELECT kafka_topic, kafka_partition, kafka_offset, payload IS NOT NULL AS readable,
        payload->>'reason' AS reason, payload->>'ts_ingest' AS rejected_at,
        trade->>'schema_version' AS schema_version, trade->>'source' AS source, trade->>'type' AS type,
        trade->>'product_id' AS product_id, trade->>'trade_id' AS trade_id,
        {parse_amount_sql("(trade->>'price')")} AS price, {parse_amount_sql("(trade->>'size')")} AS size,
        trade->>'side' AS side, trade->>'ts_event' AS ts_event, trade->>'ts_ingest' AS ts_ingest
    FROM (SELECT *, payload->'original' AS trade FROM ({payload_sql("dead_letters")}))
"""

PAYLOAD_PARSE_SQL = f"""
    SELECT kafka_topic, kafka_partition, kafka_offset, payload->>'type' AS event_type,
        payload->>'product_id' AS product_id, payload->>'time' AS time_text,
        {parse_amount_sql("(payload->>'price')")} AS price, {parse_amount_sql("(payload->>'size')")} AS size,
        payload->>'side' AS side, {parse_integer_sql("(payload->>'trade_id')")} AS trade_id,
        {parse_amount_sql("(payload->>'best_bid')")} AS best_bid, {parse_amount_sql("(payload->>'best_ask')")} AS best_ask,
        {parse_amount_sql("(payload->>'volume_24h')")} AS volume_24h, {parse_integer_sql("(payload->>'sequence')")} AS sequence_no
    FROM ({payload_sql("raw_messages")}) WHERE payload IS NOT NULL
"""
