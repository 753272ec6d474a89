"""Audit the frames received from the exchange, including those that the feed job silently drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit, when

from tapeline.functions.times import utc_date
from tapeline.operators.frames import (
    CONTROL_FRAME_TYPES,
    TRADE_FRAME_TYPE,
    select_trade_frames,
    with_frame,
)
from tapeline.sources.products import require_listings
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import DECODED_FRAMES_SQL, LISTINGS_SQL


def summarize_frame_outcomes(frames: DataFrame) -> DataFrame:
    """Count frames per day and outcome, with the total and maximum size of their trade arrays."""
    frame_type = col("frame.type")
    trade_array_size = array_size("frame.trades")
    outcome = (
        when(col("frame").isNull(), "undecodable")
        .when(frame_type.isin(CONTROL_FRAME_TYPES), "control")
        .when(~frame_type.eqNullSafe(TRADE_FRAME_TYPE), "other_type")
        .when(trade_array_size > 0, "trades")
        .otherwise("no_trades")
    )
    trade_count = (
        when(outcome == "trades", trade_array_size).otherwise(0).cast("bigint")
    )
    return (
        with_frame(frames)
        .groupBy(
            utc_date("received_at").alias("received_date"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("frames"),
            F.sum(trade_count).alias("elements"),
            F.max(trade_count).alias("largest_frame"),
        )
    )


def compute_subscription_coverage(
    product_list: DataFrame, frames: DataFrame
) -> DataFrame:
    """Classify each product as ``active``, ``silent`` (listed, no trade frames) or ``unlisted`` (in the feed only)."""
    trade_frames = select_trade_frames(frames).filter(col("product_id") != "")
    frames_and_listings = trade_frames.select(
        "product_id", "received_at", array_size("trades").alias("elements")
    ).unionByName(
        require_listings(product_list).withColumn("listed", lit(True)),
        allowMissingColumns=True,
    )
    listing_count = count("listed")
    frame_count = count_if(col("listed").isNull())
    return frames_and_listings.groupBy("product_id").agg(
        listing_count.alias("listings"),
        frame_count.alias("frames"),
        coalesce(F.sum("elements"), lit(0)).alias("elements"),
        when(listing_count == 0, "unlisted")
        .when(frame_count == 0, "silent")
        .otherwise("active")
        .alias("status"),
        F.max("received_at").alias("last_frame_at"),
    )


def frame_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured frames by outcome: undecodable, control, other type, without trades or with trades."""
    return summarize_frame_outcomes(read_table(spark, data_dir, "feed_frames"))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product list with the feed to identify products with no trade frames or no subscription."""
    return compute_subscription_coverage(
        read_table(spark, data_dir, "product_list"),
        read_table(spark, data_dir, "feed_frames"),
    )


FRAME_TRIAGE_SQL = f"""
    SELECT received_date, outcome, count(*) AS frames, CAST(sum(n) AS BIGINT) AS elements, max(n) AS largest_frame
    FROM (
        SELECT CAST(received_at AS DATE) AS received_date,
            CASE WHEN NOT decoded THEN 'undecodable'
                WHEN type IN ('subscriptions', 'heartbeat', 'status') THEN 'control'
                WHEN type IS DISTINCT FROM 'market_trades' THEN 'other_type'
                WHEN len(trades) > 0 THEN 'trades' ELSE 'no_trades' END AS outcome,
            if(outcome = 'trades', len(trades), 0) AS n
        FROM ({DECODED_FRAMES_SQL})
    )
    GROUP BY received_date, outcome
"""

SUBSCRIPTION_COVERAGE_SQL = f"""
    SELECT product_id, coalesce(l.n, 0) AS listings, coalesce(f.n, 0) AS frames,
        CAST(coalesce(f.elements, 0) AS BIGINT) AS elements,
        CASE WHEN l.n IS NULL THEN 'unlisted' WHEN f.n IS NULL THEN 'silent' ELSE 'active' END AS status, last_frame_at
    FROM (SELECT product_id, count(*) AS n FROM ({LISTINGS_SQL}) GROUP BY ALL) AS l
    FULL JOIN (
        SELECT product_id, count(*) AS n, sum(len(trades)) AS elements, max(received_at) AS last_frame_at
        FROM ({DECODED_FRAMES_SQL}) WHERE type = 'market_trades' AND product_id <> '' GROUP BY ALL
    ) AS f USING (product_id)
"""
