"""Report rejection reasons for dead-lettered trades and quarantined messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    is_valid_utf8,
    lit,
    octet_length,
    when,
)

from tapeline.functions.json_objects import parse_single_value
from tapeline.functions.text import empty_as_null, stripped
from tapeline.functions.times import utc_date
from tapeline.operators import payloads
from tapeline.operators.wire import parse_dead_letters
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import payload_sql


def count_rejections(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per day, source, product and reason, with each group's share of the daily total.

    The reason defaults to ``invalid`` if the envelope has none, and is ``unreadable`` if the envelope cannot be parsed.
    """
    envelope_reason = coalesce(empty_as_null(col("reason")), lit("invalid"))
    reason = when(col("readable"), envelope_reason).otherwise("unreadable")
    rejection_date = utc_date("kafka_timestamp").alias("letter_date")
    counts = (
        parse_dead_letters(dead_letters)
        .groupBy(rejection_date, "source", "product_id", reason.alias("reason"))
        .agg(
            count("*").alias("letters"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    with_totals = counts.join(
        dead_letters.groupBy(rejection_date).agg(count("*").alias("day_total")),
        "letter_date",
    )
    return with_totals.select(
        *counts.columns, (col("letters") / col("day_total")).alias("day_share")
    )


def classify_corruption(value: Column) -> Column:
    """Return the corruption type of a message value that is known to be corrupt."""
    text = value.cast("string")
    return (
        when(value.isNull(), "null_value")
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(stripped(text) == "", "blank")
        .when(stripped(text).startswith("{"), "broken_object")
        .when(array_size(parse_single_value(text, "string")) == 1, "not_object")
        .otherwise("not_json")
    )


def count_corrupt_messages(messages: DataFrame) -> DataFrame:
    """Count corrupt messages per day and corruption type, with their total and maximum size in bytes."""
    corrupt_messages = payloads.with_payload(messages).filter(payloads.is_corrupt())
    size_bytes = coalesce(octet_length("kafka_value"), lit(0)).cast("bigint")
    return corrupt_messages.groupBy(
        utc_date("kafka_timestamp").alias("ingest_date"),
        classify_corruption(col("kafka_value")).alias("cause"),
    ).agg(
        count("*").alias("messages"),
        F.sum(size_bytes).alias("total_bytes"),
        F.max(size_bytes).alias("max_bytes"),
    )


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trade rejection reasons by source and product."""
    return count_rejections(read_table(spark, data_dir, "dead_letters"))


def quarantine_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrupt messages by day and corruption type, since the quarantine table does not store a reason."""
    return count_corrupt_messages(read_table(spark, data_dir, "raw_messages"))


DEAD_LETTER_REASONS_SQL = f"""
    SELECT *, letters / sum(letters) OVER (PARTITION BY letter_date) AS day_share
    FROM (
        SELECT CAST(seen AS DATE) AS letter_date, payload->>'$.original.source' AS source,
            payload->>'$.original.product_id' AS product_id,
            if(payload IS NULL, 'unreadable', coalesce(nullif(payload->>'reason', ''), 'invalid')) AS reason,
            count(*) AS letters, min(seen) AS first_seen, max(seen) AS last_seen
        FROM (SELECT *, kafka_timestamp AT TIME ZONE 'UTC' AS seen FROM ({payload_sql("dead_letters")}))
        GROUP BY ALL
    )
"""

QUARANTINE_CAUSES_SQL = rf"""
    SELECT CAST(kafka_timestamp AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
        CASE WHEN kafka_value IS NULL THEN 'null_value'
            WHEN trim(value_text, e' \t\r\n') = '' THEN 'blank'
            WHEN try(decode(kafka_value)) IS NULL THEN 'bad_encoding'
            WHEN prefix(trim(value_text, e' \t\r\n'), '{{') THEN 'broken_object'
            WHEN json_valid(value_text) THEN 'not_object' ELSE 'not_json' END AS cause,
        count(*) AS messages, CAST(sum(coalesce(octet_length(kafka_value), 0)) AS BIGINT) AS total_bytes,
        max(coalesce(octet_length(kafka_value), 0)) AS max_bytes
    FROM ({payload_sql("raw_messages")}) WHERE payload IS NULL GROUP BY ALL
"""
