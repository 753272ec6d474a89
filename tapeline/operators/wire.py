"""Serialize and parse the two message formats: normalized trades and dead-letter envelopes for rejected trades."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    exists,
    lit,
    struct,
    when,
)

from tapeline import schemas
from tapeline.functions.json_objects import (
    CORRUPT_RECORD_FIELD,
    to_compact_json,
    is_intact,
    parse_leading_object,
    parse_object,
    string_struct_type,
    with_column_evaluated_once,
)
from tapeline.functions.text import empty_as_null
from tapeline.functions.times import iso_text
from tapeline.schemas import TRADE_FIELDS
from tapeline.settings import require_settings


@dataclass(frozen=True)
class TradeTopics:
    """Topic names for valid and rejected trades."""

    raw: str = schemas.RAW_TOPIC
    dead_letter: str = schemas.DEAD_LETTER_TOPIC

    def __post_init__(self):
        require_settings(raw_topic=self.raw, dead_letter_topic=self.dead_letter)


def build_keyed_messages(
    df: DataFrame, topic: Column, payload: Column, origin: Column, timestamp: Column
) -> DataFrame:
    """Build one message per row, keyed by product so that a product's messages share a partition."""
    return df.select(
        topic.alias("kafka_topic"),
        empty_as_null(col("product_id")).cast("binary").alias("kafka_key"),
        payload.cast("binary").alias("kafka_value"),
        timestamp.alias("kafka_timestamp"),
        origin.cast("string").alias("origin"),
    )


def trade_to_json() -> Column:
    return to_compact_json(struct(*TRADE_FIELDS))


def build_trade_messages(
    trades: DataFrame,
    origin: Column,
    topics: TradeTopics = TradeTopics(),
    timestamp: Column | None = None,
) -> DataFrame:
    """Route each trade to the raw topic if its ``reason`` is null, otherwise to the dead-letter topic in an envelope."""
    timestamp = current_timestamp() if timestamp is None else timestamp
    envelope = struct(
        lit(schemas.SCHEMA_VERSION).alias("schema_version"),
        "reason",
        struct(*TRADE_FIELDS).alias("original"),
        iso_text(timestamp).alias("ts_ingest"),
    )
    is_valid = col("reason").isNull()
    topic = when(is_valid, topics.raw).otherwise(topics.dead_letter)
    return build_keyed_messages(
        trades,
        topic,
        when(is_valid, trade_to_json()).otherwise(to_compact_json(envelope)),
        origin,
        timestamp,
    )


def parse_trade_messages(
    messages: DataFrame, topics: TradeTopics = TradeTopics()
) -> DataFrame:
    """Parse ``build_trade_messages`` output from either topic, adding ``reason`` and the trade fields as strings."""
    schema = ", ".join(
        f"`{name}` string" for name in [*TRADE_FIELDS, "reason", CORRUPT_RECORD_FIELD]
    )
    parse_expr = parse_object(
        col("kafka_value").cast("string"),
        f"{schema}, original {string_struct_type(TRADE_FIELDS)}",
    )
    body = col("_body")
    is_rejected = col("kafka_topic") == topics.dead_letter
    fields = {
        name: when(is_rejected, body["original"][name]).otherwise(body[name])
        for name in TRADE_FIELDS
    }
    return (
        with_column_evaluated_once(messages, "_body", parse_expr)
        .withColumns({"reason": body["reason"], **fields})
        .drop("_body")
    )


def parse_dead_letters(messages: DataFrame) -> DataFrame:
    """Parse dead-letter messages from any producer, tolerating malformed values.

    Adds ``readable`` (the value starts with a well-formed object), ``has_original`` (it contains a trade object),
    ``reason``, ``rejected_at`` and the trade fields as strings. Missing fields are null.
    """
    raw_json = col("kafka_value").cast("string")
    schema = f"reason string, ts_ingest string, original {string_struct_type(TRADE_FIELDS)}, {CORRUPT_RECORD_FIELD} string"
    parsed = with_column_evaluated_once(
        messages, "_envelope", parse_object(raw_json, schema)
    )
    # The parse above also flags a non-object ``original`` as malformed, so reparse the few values that fail.
    is_readable = is_intact(col("_envelope")) | exists(
        array(parse_leading_object(raw_json)), is_intact
    )
    envelope = when(col("readable"), col("_envelope"))
    fields = {
        "has_original": envelope["original"].isNotNull(),
        "reason": envelope["reason"],
        "rejected_at": envelope["ts_ingest"],
        **{name: envelope["original"][name] for name in TRADE_FIELDS},
    }
    return (
        with_column_evaluated_once(parsed, "readable", is_readable)
        .withColumns(fields)
        .drop("_envelope")
    )
