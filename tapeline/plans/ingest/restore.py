"""Restore expired or lost topic messages by replaying them from bronze."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    from_json,
    inline,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from tapeline import schemas
from tapeline.operators.dedup import first_per_key
from tapeline.operators.membership import filter_new_offsets, with_dense_rank
from tapeline.schemas import PARTITION, POSITION
from tapeline.settings import require_settings
from tapeline.sources.publishers import ParquetOutbox, Publisher
from tapeline.sources.storage import make_folder, materialize, new_scratch_path
from tapeline.sources.tables import read_table

_ORIGIN_SCHEMA = (
    "kafka_topic string, kafka_partition int, kafka_offset bigint, micros bigint"
)
_FIRST_LANDING_ORDER = ["ingest_time", "kafka_timestamp", "raw_json", "kafka_key"]


def restore_messages(
    landed: DataFrame,
    retained: DataFrame,
    publisher: Publisher,
    topic: str = schemas.RESTORED_TOPIC,
) -> DataFrame:
    """Publish landed messages whose offsets are missing from ``retained`` to a separate topic, and read it back.

    Messages keep their original partition number and offset order, and ``origin`` holds the original topic, partition,
    offset and timestamp. Messages landed more than once are deduplicated to the earliest copy. The restored topic
    itself tracks what has been published, so a rerun, even after a crash, publishes only the messages still missing.
    """
    require_settings(topic=topic)
    spark = landed.sparkSession
    if isinstance(publisher, ParquetOutbox):
        make_folder(spark, publisher.path)
    existing_offsets = retained.select(*POSITION).union(
        _decode_restored_messages(publisher.topic(topic).read(spark)).select(*POSITION)
    )
    missing = filter_new_offsets(
        landed.select(*POSITION, *_FIRST_LANDING_ORDER), existing_offsets
    )
    deduplicated = materialize(
        first_per_key(
            missing,
            POSITION[::-1],
            [asc_nulls_last(name) for name in _FIRST_LANDING_ORDER],
        )
    )
    messages = deduplicated.select(
        lit(topic).alias("kafka_topic"),
        "kafka_partition",
        col("kafka_offset").alias("old_offset"),
        col("kafka_key").cast("binary"),
        col("raw_json").cast("binary").alias("kafka_value"),
        "kafka_timestamp",
        to_json(
            struct(*POSITION, unix_micros("kafka_timestamp").alias("micros"))
        ).alias("origin"),
    )
    if not deduplicated.isEmpty():
        publisher.publish(messages, uuid.uuid4().hex, order=["old_offset"])

    restored = with_dense_rank(
        _decode_restored_messages(publisher.topic(topic).read(spark)),
        PARTITION,
        "new_offset",
        "replay_no",
    )
    return restored.select(
        *POSITION, "replay_no", "kafka_timestamp", "key_text", "value_text"
    )


def topic_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bronze history messages that the raw topic no longer retains, deduplicated and in offset order."""
    history, retained = (
        read_table(spark, data_dir, name) for name in ("bronze_history", "raw_messages")
    )
    return restore_messages(
        history, retained, ParquetOutbox(new_scratch_path(spark, "restored"))
    )


def _decode_restored_messages(restored: DataFrame) -> DataFrame:
    """Decode restored messages, recovering the original topic, partition, offset and timestamp from ``origin``."""
    return restored.select(
        inline(array(from_json("origin", _ORIGIN_SCHEMA))),
        col("kafka_offset").alias("new_offset"),
        col("kafka_key").cast("string").alias("key_text"),
        col("kafka_value").cast("string").alias("value_text"),
    ).withColumn("kafka_timestamp", timestamp_micros("micros"))


TOPIC_RESTORE_SQL = """
    SELECT kafka_topic, kafka_partition, kafka_offset,
        row_number() OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) AS replay_no,
        kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp, kafka_key AS key_text, raw_json AS value_text
    FROM (
        SELECT * FROM bronze_history ANTI JOIN raw_messages USING (kafka_topic, kafka_partition, kafka_offset)
        QUALIFY row_number() OVER (
            PARTITION BY kafka_topic, kafka_partition, kafka_offset
            ORDER BY ingest_time, kafka_timestamp, raw_json NULLS LAST, kafka_key NULLS LAST
        ) = 1
    )
"""
