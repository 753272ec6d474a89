"""Verify that messages published by Tapeline jobs can be read back unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex, when

from tapeline import schemas
from tapeline.plans.ingest.feed import FEED_INGEST_SQL
from tapeline.plans.ingest.publishing import (
    RECORD_VALIDATE_PUBLISH_SQL,
    records_to_messages,
)
from tapeline.plans.lake.redrive import DEAD_LETTER_REDRIVE_SQL, redrive_dead_letters
from tapeline.sources.publishers import JournaledPublisher, ParquetOutbox, read_journal
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import read_table, stream_table
from tapeline.streaming.feed import run_feed
from tapeline.streaming.runner import CATCH_UP

MISSING = "missing"


def reconcile_publishes(journal: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """Compare message counts in the journal (``sent``) and on the topic (``found``) per job and origin.

    A match requires an identical key and value. Values are compared by SHA-256 digest to avoid shuffling the
    payloads. ``status`` is ``missing``, ``repeated`` or ``delivered``.
    """
    join_keys = ["origin", "kafka_topic", "kafka_key", "digest"]
    digest = unhex(sha2("kafka_value", 256))
    sent_counts = (
        journal.withColumn("digest", digest)
        .groupBy("job", *join_keys)
        .count()
        .alias("sent")
    )
    found_counts = (
        topic_messages.withColumn("digest", digest)
        .groupBy(*join_keys)
        .count()
        .alias("found")
    )
    join_conditions = [
        col(f"sent.{name}").eqNullSafe(col(f"found.{name}")) for name in join_keys
    ]
    totals = (
        sent_counts.join(found_counts, join_conditions, "left")
        .groupBy("job", "sent.origin")
        .agg(
            F.min("sent.kafka_topic").alias("topic"),
            F.min("sent.kafka_key").cast("string").alias("message_key"),
            F.sum("sent.count").alias("sent"),
            coalesce(F.sum("found.count"), lit(0)).alias("found"),
        )
    )
    status = when(col("found") < col("sent"), MISSING).when(
        col("found") > col("sent"), "repeated"
    )
    return totals.withColumn("status", status.otherwise("delivered"))


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed, record and redrive jobs, and check that every message they sent can be read back unchanged."""
    scratch_dir = new_scratch_path(spark, "publishes")
    outbox = ParquetOutbox(f"{scratch_dir}/topics")
    journal_path = f"{scratch_dir}/journal"
    feed_publisher, records_publisher, redrive_publisher = (
        JournaledPublisher(outbox, journal_path, job)
        for job in ("feed", "records", "redrive")
    )

    frames = stream_table(spark, data_dir, "feed_frames")
    products = read_table(spark, data_dir, "product_list")
    run_feed(
        frames,
        products,
        feed_publisher,
        f"{scratch_dir}/checkpoint",
        clock=col("received_at"),
        interval=CATCH_UP,
    )
    records_publisher.publish(
        records_to_messages(read_table(spark, data_dir, "producer_records")), "records"
    )
    redrive_dead_letters(
        read_table(spark, data_dir, "dead_letters"),
        f"{scratch_dir}/ledger",
        redrive_publisher,
    )

    is_trade_topic = col("kafka_topic").isin(
        schemas.RAW_TOPIC, schemas.DEAD_LETTER_TOPIC
    )
    journal = read_journal(spark, journal_path)
    topic_messages = outbox.topic().read(spark)
    return reconcile_publishes(
        journal.filter(is_trade_topic), topic_messages.filter(is_trade_topic)
    )


PUBLISH_RECONCILIATION_SQL = f"""
    SELECT *, count(*) AS sent, count(*) AS found, 'delivered' AS status
    FROM (
        SELECT 'feed' AS job, frame_id || ':' || trade_pos AS origin, topic, nullif(product_id, '') AS message_key
        FROM ({FEED_INGEST_SQL})
        UNION ALL
        SELECT 'records', CAST(line_id AS VARCHAR), topic, message_key FROM ({RECORD_VALIDATE_PUBLISH_SQL})
        UNION ALL
        SELECT 'redrive', concat_ws(':', kafka_topic, kafka_partition, kafka_offset), 'trades.raw', product_id
        FROM ({DEAD_LETTER_REDRIVE_SQL}) WHERE outcome = 'republished'
    )
    GROUP BY 1, 2, 3, 4
"""
