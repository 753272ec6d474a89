"""Bronze layer records: the raw message, its lineage and a few fields extracted from the payload.

Parsed messages are routed to ``bronze`` and corrupt ones to ``quarantine``. Both tables have the sixteen
columns of ``schemas.BRONZE`` and are partitioned by ingest date, so late data is never rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, when

from tapeline import schemas
from tapeline.functions.text import utf8_text
from tapeline.functions.times import utc_date
from tapeline.operators import payloads
from tapeline.operators.membership import bitmap_cardinality, build_bitmaps

BRONZE = "bronze"
QUARANTINE = "quarantine"
ROUTES = (BRONZE, QUARANTINE)

# Maps bronze columns to the payload fields they are copied from, without validation.
_LIFTED = {
    "symbol": "product_id",
    "event_type": "type",
    "price": "price",
    "size": "size",
    "side": "side",
}


def with_lineage(
    messages: DataFrame,
    source_name: str = schemas.DEFAULT_SOURCE,
    clock: Column | None = None,
) -> DataFrame:
    """Decode messages as UTF-8 and add the ingest time and source. ``clock`` defaults to the current timestamp."""
    clock = current_timestamp() if clock is None else clock
    return messages.select(
        clock.alias("ingest_time"),
        utc_date(clock).alias("ingest_date"),
        lit(source_name).alias("source"),
        *schemas.POSITION,
        "kafka_timestamp",
        utf8_text(col("kafka_key")).alias("kafka_key"),
        utf8_text(col("kafka_value")).alias("raw_json"),
    )


def route_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``route``, the bronze columns and those in ``keep``, recomputing payload columns from ``raw_json``."""
    parsed = payloads.with_payload(
        messages, [*_LIFTED.values(), *payloads.TIME_FIELDS], "raw_json"
    )
    derived_cols = {
        "route": when(payloads.is_corrupt(), QUARANTINE).otherwise(BRONZE),
        "event_time": payloads.event_time(),
        **{column: payloads.field(name) for column, name in _LIFTED.items()},
        "_corrupt_record": when(payloads.is_corrupt(), col("raw_json")),
    }
    return parsed.withColumns(derived_cols).select(
        "route", *schemas.BRONZE.names, *keep
    )


def rows_for(
    messages: DataFrame,
    route: str,
    source_name: str = schemas.DEFAULT_SOURCE,
    clock: Column | None = None,
) -> DataFrame:
    """Build the rows for the bronze or quarantine table, as selected by ``route``."""
    if route == QUARANTINE:
        # Filter to the few corrupt messages first: parsing is cheaper without field extraction or lineage.
        messages = payloads.with_payload(messages).filter(payloads.is_corrupt())
    return (
        route_messages(with_lineage(messages, source_name, clock))
        .filter(col("route") == route)
        .drop("route")
    )


def select_landing_keys(landed: DataFrame) -> DataFrame:
    """Select the columns that identify a landed row. The remaining columns are immutable."""
    return landed.select(*schemas.POSITION, "ingest_time")


def summarize_table(landed: DataFrame, *by: str) -> DataFrame:
    """Count landed rows per group and topic partition. ``timed`` counts those with an event time."""
    group_cols = [*by, *schemas.PARTITION]
    bitmaps = build_bitmaps(
        landed,
        group_cols,
        "kafka_offset",
        count("*").alias("messages"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        count("event_time").alias("timed"),
    )
    return bitmaps.groupBy(*group_cols).agg(
        F.sum("messages").alias("messages"),
        bitmap_cardinality().alias("offsets"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("timed").alias("timed"),
    )
