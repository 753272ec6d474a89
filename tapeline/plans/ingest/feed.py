"""Run the feed over captured frames, using each frame's arrival time as the processing time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from tapeline import schemas
from tapeline.functions.numbers import parse_amount
from tapeline.operators import payloads
from tapeline.operators.bronze import BRONZE
from tapeline.operators.wire import parse_trade_messages
from tapeline.sources.publishers import ParquetOutbox
from tapeline.sources.storage import make_folder, new_scratch_path
from tapeline.sources.tables import read_table, stream_table
from tapeline.sources.topics import EARLIEST
from tapeline.sql_fragments import (
    DECODED_FRAMES_SQL,
    LISTINGS_SQL,
    parse_amount_sql,
    parse_timestamp_sql,
)
from tapeline.streaming.feed import run_feed
from tapeline.streaming.landing import LandingPaths, land, read_landed
from tapeline.streaming.runner import CATCH_UP


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize, validate and publish the captured frames, and return every trade as read back from its topic."""
    outbox = _publish_frames(spark, data_dir, new_scratch_path(spark, "feed"))
    origin_parts = split("origin", ":")
    return parse_trade_messages(outbox.topic().read(spark)).select(
        origin_parts[0].cast("bigint").alias("frame_id"),
        origin_parts[1].cast("int").alias("trade_pos"),
        col("kafka_topic").alias("topic"),
        "reason",
        "product_id",
        "trade_id",
        parse_amount(col("price")).alias("price"),
        parse_amount(col("size")).alias("size"),
        "side",
        "ts_event",
        "ts_ingest",
    )


def feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed, then run the landing job on its output, and return the trades written to bronze."""
    root = new_scratch_path(spark, "feed-to-bronze")
    raw_topic = _publish_frames(spark, data_dir, f"{root}/feed").topic(
        schemas.RAW_TOPIC
    )
    paths = LandingPaths.under(f"{root}/landing")
    land(
        spark,
        raw_topic,
        paths,
        start=EARLIEST,
        interval=CATCH_UP,
        clock=col("kafka_timestamp"),
    )

    landed = read_landed(spark, paths).filter(col("route") == BRONZE)
    return payloads.with_payload(landed, ["trade_id"], "raw_json").select(
        "ingest_date",
        "kafka_key",
        "symbol",
        "payload.trade_id",
        "event_time",
        parse_amount(col("price")).alias("price"),
        parse_amount(col("size")).alias("size"),
        "side",
    )


def _publish_frames(spark: SparkSession, data_dir: str, root: str) -> ParquetOutbox:
    outbox = ParquetOutbox(f"{root}/outbox")
    make_folder(spark, outbox.path)
    frames = stream_table(spark, data_dir, "feed_frames")
    products = read_table(spark, data_dir, "product_list")
    run_feed(
        frames,
        products,
        outbox,
        f"{root}/checkpoint",
        clock=col("received_at"),
        interval=CATCH_UP,
    )
    return outbox


FEED_INGEST_SQL = f"""
    WITH listings AS ({LISTINGS_SQL}),
    elements AS (
        SELECT *, unnest(trades) AS trade, generate_subscripts(trades, 1) - 1 AS trade_pos
        FROM ({DECODED_FRAMES_SQL})
        WHERE type = 'market_trades' AND (coalesce(product_id, '') = '' OR product_id IN (FROM listings))
    ),
    normalized AS (
        SELECT frame_id, trade_pos, product_id, trade->>'trade_id' AS trade_id,
            {parse_amount_sql("(trade->>'price')")} AS price, {parse_amount_sql("(trade->>'size')")} AS size,
            lower(nullif(trade->>'side', '')) AS side,
            strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ts_ingest,
            coalesce(nullif(trade->>'time', ''), ts_ingest) AS ts_event,
            CASE WHEN coalesce(product_id, '') = '' THEN 'missing_field:product_id'
                WHEN price IS NULL THEN 'missing_field:price'
                WHEN size IS NULL THEN 'missing_field:size'
                WHEN side IS NULL THEN 'missing_field:side'
                WHEN side NOT IN ('buy', 'sell') THEN 'bad_side' END AS reason
        FROM elements
    )
    SELECT frame_id, CAST(trade_pos AS INT) AS trade_pos, if(reason IS NULL, 'trades.raw', 'trades.raw.dlq') AS topic,
        reason, product_id, trade_id, price, size, side, ts_event, ts_ingest
    FROM normalized
"""

FEED_TO_BRONZE_SQL = f"""
    SELECT CAST({parse_timestamp_sql("ts_ingest")} AS DATE) AS ingest_date, product_id AS kafka_key, product_id AS symbol,
        trade_id, {parse_timestamp_sql("ts_event")} AS event_time, price, size, side
    FROM ({FEED_INGEST_SQL}) WHERE reason IS NULL
"""
