"""Reconcile message delivery from producers to Kafka, and from Kafka to the bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tapeline.operators import payloads
from tapeline.operators.joins import build_lookup_table
from tapeline.operators.membership import (
    filter_new_offsets,
    bitmap_cardinality,
    build_bitmaps,
)
from tapeline.schemas import DELIVERED, FAILED, PARTITION, POSITION
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import LANDED_SQL


def summarize_deliveries(producer_log: DataFrame) -> DataFrame:
    """Count acknowledged and failed deliveries per Kafka partition.

    Log lines are deduplicated first. Reports with a null partition form their own group.
    """
    reports = producer_log.filter(col("msg").isin(DELIVERED, FAILED)).distinct()
    is_delivered = col("msg") == DELIVERED
    offset_bitmaps = build_bitmaps(
        reports.withColumn("offset", when(is_delivered, col("kafka_offset"))),
        PARTITION,
        "offset",
        count_if(is_delivered).alias("delivered"),
        count_if(~is_delivered).alias("failed"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.max("logged_at").alias("last_report"),
    )
    return offset_bitmaps.groupBy(*PARTITION).agg(
        F.sum("delivered").alias("delivered"),
        F.sum("failed").alias("failed"),
        bitmap_cardinality().alias("offsets"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max("last_report").alias("last_report"),
    )


def find_lost_messages(producer_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return acknowledged offsets that are missing from ``messages``, each with its earliest acknowledgement."""
    acknowledged = producer_log.filter(col("msg") == DELIVERED).dropna(subset=POSITION)
    first_ack = F.min(struct("logged_at", "run_id")).alias("line")
    lost_offsets = (
        filter_new_offsets(acknowledged, messages).groupBy(*POSITION).agg(first_ack)
    )
    return lost_offsets.select(
        *POSITION, col("line.logged_at").alias("acknowledged_at"), "line.run_id"
    )


def find_landing_discrepancies(
    messages: DataFrame, bronze_table: DataFrame
) -> DataFrame:
    """Find valid messages that are missing or duplicated in a bronze table, and corrupt ones misrouted to it.

    Only offsets up to the table's maximum offset in each Kafka partition are checked.
    """
    max_offsets = build_lookup_table(
        bronze_table.groupBy(*PARTITION).agg(F.max("kafka_offset").alias("reached"))
    )
    in_range = messages.join(max_offsets, PARTITION).filter(
        col("kafka_offset") <= col("reached")
    )
    flagged = payloads.with_payload(in_range).select(
        *POSITION, payloads.is_corrupt().alias("corrupt")
    )
    bronze_counts = bronze_table.groupBy(*POSITION).agg(count("*").alias("copies"))

    copies = coalesce("copies", lit(0))
    is_corrupt = col("corrupt")
    discrepancy = (
        when(is_corrupt & (copies > 0), "misrouted")
        .when(~is_corrupt & (copies == 0), "missing")
        .when(~is_corrupt & (copies > 1), "repeated")
    )
    joined = flagged.join(bronze_counts, POSITION, "left")
    return joined.select(
        *POSITION, discrepancy.alias("problem"), copies.alias("copies")
    ).dropna(subset="problem")


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the producers' delivery reports: acknowledged and failed messages, and offsets per partition."""
    return summarize_deliveries(read_table(spark, data_dir, "producer_log"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List acknowledged messages that are missing from both the raw and dead-letter topics."""
    messages = read_table(spark, data_dir, "raw_messages").union(
        read_table(spark, data_dir, "dead_letters")
    )
    return find_lost_messages(read_table(spark, data_dir, "producer_log"), messages)


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the bronze history against the raw topic for missing, duplicate and misrouted messages."""
    return find_landing_discrepancies(
        read_table(spark, data_dir, "raw_messages"),
        read_table(spark, data_dir, "bronze_history"),
    )


DELIVERY_REPORT_SQL = """
    SELECT kafka_topic, kafka_partition, count(*) FILTER (ok) AS delivered, count(*) FILTER (NOT ok) AS failed,
        count(DISTINCT kafka_offset) FILTER (ok) AS offsets, min(kafka_offset) FILTER (ok) AS first_offset,
        max(kafka_offset) FILTER (ok) AS last_offset, max(logged_at) AT TIME ZONE 'UTC' AS last_report
    FROM (SELECT DISTINCT *, msg = 'delivery_ok' AS ok FROM producer_log)
    WHERE msg IN ('delivery_ok', 'delivery_failed')
    GROUP BY kafka_topic, kafka_partition
"""

DELIVERY_RECONCILIATION_SQL = """
    SELECT kafka_topic, kafka_partition, kafka_offset, min(logged_at) AT TIME ZONE 'UTC' AS acknowledged_at,
        first(run_id ORDER BY logged_at, run_id) AS run_id
    FROM producer_log
    ANTI JOIN (FROM raw_messages UNION ALL FROM dead_letters) USING (kafka_topic, kafka_partition, kafka_offset)
    WHERE msg = 'delivery_ok' AND kafka_topic IS NOT NULL AND kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
    GROUP BY kafka_topic, kafka_partition, kafka_offset
"""

LANDING_RECONCILIATION_SQL = f"""
    SELECT kafka_topic, kafka_partition, kafka_offset,
        CASE WHEN route = 'quarantine' THEN 'misrouted' WHEN n IS NULL THEN 'missing' ELSE 'repeated' END AS problem,
        coalesce(n, 0) AS copies
    FROM ({LANDED_SQL})
    JOIN (SELECT kafka_topic, kafka_partition, max(kafka_offset) AS reached FROM bronze_history GROUP BY ALL)
        USING (kafka_topic, kafka_partition)
    LEFT JOIN (SELECT kafka_topic, kafka_partition, kafka_offset, count(*) AS n FROM bronze_history GROUP BY ALL)
        USING (kafka_topic, kafka_partition, kafka_offset)
    WHERE kafka_offset <= reached AND coalesce(n, 0) <> if(route = 'bronze', 1, 0)
"""
