"""Kafka topic audits: offset gaps and partition skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    when,
)

from tapeline.functions.text import utf8_text
from tapeline.operators.gaps import find_sequence_gaps
from tapeline.schemas import PARTITION
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import utf8_text_sql


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset gaps in each partition, with the timestamps of the messages before and after each gap."""
    gaps = find_sequence_gaps(messages, PARTITION, "kafka_offset", "kafka_timestamp")
    return gaps.withColumnsRenamed(
        {"lower_time": "before_time", "upper_time": "after_time"}
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count relative to the topic mean, and its most frequent key."""
    key = when(octet_length("kafka_key") > 0, col("kafka_key")).alias("key")
    per_key = messages.groupBy(*PARTITION, key).agg(
        count("*").alias("n"), F.sum(octet_length("kafka_value")).alias("bytes")
    )
    has_key = col("key").isNotNull()
    per_partition = per_key.groupBy(*PARTITION).agg(
        F.sum("n").alias("messages"),
        coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
        F.sum(when(has_key, 0).otherwise(col("n"))).alias("keyless"),
        count("key").alias("distinct_keys"),
        utf8_text(F.min(when(has_key, struct(-col("n"), "key")))["key"]).alias(
            "top_key"
        ),
        F.max(when(has_key, col("n")).otherwise(0)).alias("top_key_messages"),
    )
    topic_mean = avg("messages").over(Window.partitionBy("kafka_topic"))
    return per_partition.withColumn("load_ratio", col("messages") / topic_mean)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition of the raw and dead-letter topics. The landing job skips such gaps."""
    raw_messages = read_table(spark, data_dir, "raw_messages")
    dead_letters = read_table(spark, data_dir, "dead_letters")
    return find_offset_gaps(raw_messages.union(dead_letters))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw topic's partition skew from keying by product, and each partition's most frequent key."""
    return compute_partition_skew(read_table(spark, data_dir, "raw_messages"))


OFFSET_GAPS_SQL = """
    SELECT kafka_topic, kafka_partition, lag(kafka_offset) OVER w + 1 AS first_missing,
        kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing,
        lag(seen) OVER w AS before_time, seen AS after_time
    FROM (
        SELECT kafka_topic, kafka_partition, kafka_offset, min(kafka_timestamp) AT TIME ZONE 'UTC' AS seen
        FROM (FROM raw_messages UNION ALL FROM dead_letters) GROUP BY 1, 2, 3
    )
    WINDOW w AS (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset)
    QUALIFY missing > 0
"""

PARTITION_SKEW_SQL = f"""
    WITH keys AS (
        SELECT kafka_topic, kafka_partition, count(*) AS distinct_keys, max(n) AS most,
            first(kafka_key ORDER BY n DESC, kafka_key) AS top
        FROM (SELECT kafka_topic, kafka_partition, kafka_key, count(*) AS n FROM raw_messages GROUP BY ALL)
        WHERE octet_length(kafka_key) > 0 GROUP BY ALL
    ),
    totals AS (
        SELECT kafka_topic, kafka_partition, count(*) AS messages,
            CAST(coalesce(sum(octet_length(kafka_value)), 0) AS BIGINT) AS value_bytes,
            count(*) FILTER (coalesce(octet_length(kafka_key), 0) = 0) AS keyless
        FROM raw_messages GROUP BY 1, 2
    )
    SELECT totals.*, coalesce(distinct_keys, 0) AS distinct_keys, {utf8_text_sql("top")} AS top_key,
        coalesce(most, 0) AS top_key_messages, messages / avg(messages) OVER (PARTITION BY kafka_topic) AS load_ratio
    FROM totals LEFT JOIN keys USING (kafka_topic, kafka_partition)
"""
