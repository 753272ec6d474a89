"""Constants and schemas shared by all jobs. Every input is read with an explicit schema; none is inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_TOPIC = "trades.raw"
DEAD_LETTER_TOPIC = "trades.raw.dlq"
PARKING_TOPIC = "trades.raw.parked"
RESTORED_TOPIC = "trades.raw.restored"
SILVER_TOPIC = "trades.silver"
SCHEMA_VERSION = "1.0.0"
DEFAULT_SOURCE = "exchange-ws"
SIDES = ("buy", "sell")

# Producer log events for delivery reports, connection state changes and shutdown.
DELIVERED = "delivery_ok"
FAILED = "delivery_failed"
CONNECTION_ERROR = "ws_error_retrying"
CONNECTION_OPEN = "ws_open"
RUN_EXIT = "ingestion_exit"

# Key columns that identify a topic partition and a message within it.
PARTITION = ["kafka_topic", "kafka_partition"]
POSITION = [*PARTITION, "kafka_offset"]

# The fields of a normalized trade, in serialization order.
TRADE_FIELDS = [
    "schema_version",
    "source",
    "type",
    "product_id",
    "trade_id",
    "price",
    "size",
    "side",
    "ts_event",
    "ts_ingest",
]

_TEXT = StringType()
_BYTES = BinaryType()
_FLAG = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME, _DATE = TimestampType(), DateType()


def _layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE = _layout(
    kafka_topic=_TEXT,
    kafka_partition=_INT,
    kafka_offset=_LONG,
    kafka_timestamp=_TIME,
    kafka_key=_BYTES,
    kafka_value=_BYTES,
    # Optional lineage set by the producer: the input this message was derived from. On Kafka this is a header.
    origin=_TEXT,
)

BRONZE = _layout(
    ingest_time=_TIME,
    ingest_date=_DATE,
    source=_TEXT,
    kafka_topic=_TEXT,
    kafka_partition=_INT,
    kafka_offset=_LONG,
    kafka_timestamp=_TIME,
    kafka_key=_TEXT,
    raw_json=_TEXT,
    event_time=_TIME,
    symbol=_TEXT,
    event_type=_TEXT,
    price=_TEXT,
    size=_TEXT,
    side=_TEXT,
    _corrupt_record=_TEXT,
)

FRAME = _layout(frame_id=_LONG, received_at=_TIME, frame_text=_TEXT)

PRODUCT_LIST = _layout(symbol=_TEXT)

PRODUCER_RECORD = _layout(line_id=_LONG, **dict.fromkeys(TRADE_FIELDS, _TEXT))

PRODUCER_LOG = _layout(
    run_id=_LONG,
    logged_at=_TIME,
    log_level=_TEXT,
    msg=_TEXT,
    kafka_topic=_TEXT,
    kafka_partition=_INT,
    kafka_offset=_LONG,
    attempt=_INT,
    sleep_ms=_INT,
    error_text=_TEXT,
)

SINK_POSITION = _layout(
    batch_id=_LONG,
    sink=_TEXT,
    batch_time=_TIME,
    kafka_topic=_TEXT,
    kafka_partition=_INT,
    end_offset=_LONG,
    is_committed=_FLAG,
)

START_OFFSET = _layout(kafka_topic=_TEXT, kafka_partition=_INT, start_offset=_LONG)

TRADE_TICK = _layout(
    tick_id=_LONG,
    schema_version=_TEXT,
    source=_TEXT,
    product_id=_TEXT,
    trade_id=_LONG,
    price=_DOUBLE,
    size=_DOUBLE,
    side=_TEXT,
    ts_event=_TIME,
    ts_ingest=_TIME,
)

QUOTE_TICK = _layout(
    quote_id=_LONG,
    source=_TEXT,
    product_id=_TEXT,
    sequence_no=_LONG,
    price=_DOUBLE,
    best_bid=_DOUBLE,
    best_ask=_DOUBLE,
    volume_24h=_DOUBLE,
    ts_event=_TIME,
    ts_ingest=_TIME,
)

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "raw_messages": MESSAGE,
    "dead_letters": MESSAGE,
    "feed_frames": FRAME,
    "product_list": PRODUCT_LIST,
    "producer_records": PRODUCER_RECORD,
    "producer_log": PRODUCER_LOG,
    "sink_positions": SINK_POSITION,
    "bronze_history": BRONZE,
    "trade_ticks": TRADE_TICK,
    "quote_ticks": QUOTE_TICK,
}
