"""Parsing of exchange frames into normalized trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode,
    transform,
    when,
    zip_with,
)

from tapeline import schemas
from tapeline.functions.json_objects import (
    STRING_MARKER,
    mark_strings,
    parse_json,
    parse_single_value,
    string_struct_type,
    with_column_evaluated_once,
)
from tapeline.functions.numbers import parse_amount
from tapeline.functions.text import empty_as_null
from tapeline.functions.times import iso_text
from tapeline.operators.joins import broadcast_if_small

# Trade frames contain trades; control frames only maintain the connection.
TRADE_FRAME_TYPE = "market_trades"
CONTROL_FRAME_TYPES = ["subscriptions", "heartbeat", "status"]

_TRADE_ELEMENT_SCHEMA = string_struct_type(
    ["trade_id", "price", "size", "side", "time"]
)


def with_frame(frames: DataFrame) -> DataFrame:
    """Add a ``frame`` struct of ``type``, ``product_id`` and ``trades``, or null if the text is not one JSON object.

    ``trades`` is null if it is not an array. Non-object elements yield no field values and do not affect the others.
    Only the few malformed frames are parsed more than once.
    """
    text = col("frame_text")

    def parse_frame(trades_type: str) -> Column:
        return parse_single_value(
            text,
            f"struct<type: string, product_id: string, trades: {trades_type}>",
            "type",
        )

    well_formed = parse_frame(f"array<{_TRADE_ELEMENT_SCHEMA}>")
    per_element_fallback = transform(
        parse_frame("array<string>"),
        lambda frame: frame.withField(
            "trades", _parse_trade_elements(frame["trades"], text)
        ),
    )
    non_array_fallback = transform(
        parse_frame("string"),
        lambda frame: frame.withField(
            "trades", lit(None).cast(f"array<{_TRADE_ELEMENT_SCHEMA}>")
        ),
    )
    return with_column_evaluated_once(
        frames,
        "frame",
        coalesce(
            *[
                get(parsed, 0)
                for parsed in (well_formed, per_element_fallback, non_array_fallback)
            ]
        ),
    )


def select_trade_frames(frames: DataFrame) -> DataFrame:
    """Filter to trade frames and add their ``product_id`` and ``trades`` columns."""
    decoded = with_frame(frames).filter(col("frame.type") == TRADE_FRAME_TYPE)
    return decoded.select(*frames.columns, "frame.product_id", "frame.trades")


def filter_subscribed(frames: DataFrame, listings: DataFrame) -> DataFrame:
    """Drop trade frames for unlisted products. Frames with no product id are kept so they can be dead-lettered."""
    listed = broadcast_if_small(listings.distinct().withColumn("_listed", lit(True)))
    is_product_missing = empty_as_null(col("product_id")).isNull()
    return (
        frames.join(listed, "product_id", "left")
        .filter(col("_listed") | is_product_missing)
        .drop("_listed")
    )


def normalize_trades(frames: DataFrame, source_name: str, clock: Column) -> DataFrame:
    """Explode frames into one normalized row per trade, with a zero-based ``trade_pos`` and the frame's columns."""
    passthrough_cols = [
        name
        for name in frames.columns
        if name not in ("frame_text", "trades", "product_id")
    ]
    exploded = frames.withColumn("ts_ingest", iso_text(clock)).select(
        *passthrough_cols,
        "product_id",
        "ts_ingest",
        posexplode("trades").alias("trade_pos", "_trade"),
    )
    trade = col("_trade")
    return exploded.select(
        *passthrough_cols,
        "trade_pos",
        lit(schemas.SCHEMA_VERSION).alias("schema_version"),
        lit(source_name).alias("source"),
        lit("trade").alias("type"),
        "product_id",
        trade["trade_id"].alias("trade_id"),
        parse_amount(trade["price"]).alias("price"),
        parse_amount(trade["size"]).alias("size"),
        lower(empty_as_null(trade["side"])).alias("side"),
        coalesce(empty_as_null(trade["time"]), col("ts_ingest")).alias("ts_event"),
        "ts_ingest",
    )


def _parse_trade_elements(elements: Column, frame_text: Column) -> Column:
    """Parse each array element separately. JSON strings yield null, even if their content looks like a trade."""
    marked_name = f"{STRING_MARKER}trades"
    marked_elements = parse_json(
        mark_strings(frame_text), f"{marked_name} array<string>"
    )[marked_name]

    def parse_element(text: Column, marked_text: Column) -> Column:
        return when(
            marked_text.startswith("{"), parse_json(text, _TRADE_ELEMENT_SCHEMA)
        )

    return zip_with(elements, marked_elements, parse_element)
