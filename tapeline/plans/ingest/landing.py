"""Land an archived raw topic, using each message's Kafka timestamp as the ingestion time for deterministic results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tapeline.operators import bronze
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import table_path
from tapeline.sources.topics import EARLIEST, ParquetTopic
from tapeline.sql_fragments import LANDED_SQL
from tapeline.streaming.landing import LandingPaths, backfill, land, read_landed
from tapeline.streaming.runner import CATCH_UP


def bronze_stream_ingest(
    spark: SparkSession, data_dir: str, batch_cap: int | None = None
) -> DataFrame:
    """Stream the raw topic into the bronze and quarantine tables and return their contents, one row per message."""
    paths = LandingPaths.under(new_scratch_path(spark, "landing"))
    topic = ParquetTopic(table_path(data_dir, "raw_messages"))
    land(
        spark,
        topic,
        paths,
        start=EARLIEST,
        batch_cap=batch_cap,
        interval=CATCH_UP,
        clock=col("kafka_timestamp"),
    )
    return read_landed(spark, paths)


def bronze_backfill(
    spark: SparkSession, data_dir: str, batch_cap: int | None = None
) -> DataFrame:
    """Rebuild bronze and quarantine from the earliest offset with rate limiting, and summarize the new tables."""
    paths = LandingPaths.under(new_scratch_path(spark, "backfill"))
    topic = ParquetTopic(table_path(data_dir, "raw_messages"))
    backfill(spark, topic, paths, batch_cap=batch_cap, clock=col("kafka_timestamp"))
    return bronze.summarize_table(
        read_landed(spark, paths), "route", "ingest_date"
    ).drop("offsets")


def count_by_symbol(landed: DataFrame) -> DataFrame:
    """Count messages per route and symbol. Symbols are not normalized, so misspellings appear as separate rows."""
    return landed.groupBy("route", "symbol").agg(count("*").alias("messages"))


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw topic and count the messages written to bronze and quarantine, per symbol."""
    return count_by_symbol(bronze_stream_ingest(spark, data_dir))


LANDING_SUMMARY_SQL = (
    f"SELECT route, symbol, count(*) AS messages FROM ({LANDED_SQL}) GROUP BY ALL"
)

BRONZE_BACKFILL_SQL = f"""
    SELECT route, ingest_date, kafka_topic, kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset,
        max(kafka_offset) AS last_offset, count(event_time) AS timed
    FROM ({LANDED_SQL}) GROUP BY ALL
"""
