"""Parse the JSON payloads of Kafka messages.

A message has a payload if its value, ignoring leading whitespace, starts with a well-formed JSON object (unquoted NaN
and Infinity are allowed). Any other value, including null, is corrupt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tapeline.functions.json_objects import (
    is_intact,
    parse_leading_object,
    with_column_evaluated_once,
)
from tapeline.functions.numbers import parse_amount
from tapeline.functions.times import parse_instant

# Exchanges call the event time ``time``; normalized trades call it ``ts_event``.
TIME_FIELDS = ["time", "ts_event"]


def with_payload(
    messages: DataFrame, fields: Sequence[str] = (), value: str = "kafka_value"
) -> DataFrame:
    """Add ``payload``: a struct with the given fields as strings, or null if the value is corrupt."""
    parsed = with_column_evaluated_once(
        messages, "payload", parse_leading_object(col(value).cast("string"), fields)
    )
    return parsed.withColumn("payload", when(is_intact(col("payload")), col("payload")))


def filter_by_payload_type(
    messages: DataFrame,
    payload_type: str,
    fields: Sequence[str],
    value: str = "kafka_value",
) -> DataFrame:
    """Return the messages whose payload ``type`` equals ``payload_type``, with the given fields parsed.

    Values that contain neither the type name nor an escape sequence that could encode it are skipped before parsing.
    """
    raw_json = col(value).cast("string")
    candidates = messages.filter(
        raw_json.contains(f'"{payload_type}"') | raw_json.contains("\\")
    )
    return with_payload(candidates, ["type", *fields], value).filter(
        field("type") == payload_type
    )


def is_corrupt() -> Column:
    return col("payload").isNull()


def field(name: str) -> Column:
    return col("payload")[name]


def payload_amount(name: str) -> Column:
    """Parse a payload field as a double, whether it was sent as a number or a string."""
    return parse_amount(field(name))


def event_time() -> Column:
    """Return the first valid timestamp among ``TIME_FIELDS``."""
    return coalesce(*[parse_instant(field(name)) for name in TIME_FIELDS])
