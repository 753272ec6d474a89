"""Validate bronze and quarantine tables from their own rows, for when Kafka is unavailable or messages have expired."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tapeline.operators import payloads
from tapeline.operators.bronze import QUARANTINE, ROUTES
from tapeline.operators.joins import build_lookup_table
from tapeline.operators.membership import build_duplicate_bitmaps, seen
from tapeline.plans.ingest.landing import bronze_stream_ingest
from tapeline.schemas import PARTITION, POSITION
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import LANDED_SQL, payload_sql


def check_landed_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, ``misrouted`` and ``repeated`` rows per table, stored ingest date and stored symbol.

    The ``quarantine`` table should contain only corrupt values, and other tables should contain none. A row counts as
    ``repeated`` if another row in its table has the same topic, partition and offset, regardless of date.
    """
    labeled_tables = [
        table.withColumn("table_name", lit(name)) for name, table in tables.items()
    ]
    all_rows = reduce(DataFrame.unionByName, labeled_tables)
    partition_key = ["table_name", *PARTITION]
    offset_key = ["table_name", *POSITION]
    duplicate_candidates = seen(
        all_rows,
        build_lookup_table(
            build_duplicate_bitmaps(all_rows, partition_key, "kafka_offset")
        ),
        partition_key,
        "kafka_offset",
    )
    duplicates = build_lookup_table(
        duplicate_candidates.groupBy(*offset_key)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )

    is_misrouted = (payloads.is_corrupt() != (col("table_name") == QUARANTINE)).alias(
        "is_misrouted"
    )
    flagged = payloads.with_payload(all_rows, value="raw_json").select(
        *offset_key, "ingest_date", "symbol", is_misrouted
    )
    grouped = flagged.join(duplicates, offset_key, "left").groupBy(
        "table_name", "ingest_date", "symbol"
    )
    counts = grouped.agg(
        count("*").alias("row_count"),
        count_if("is_misrouted").alias("misrouted"),
        count("copies").alias("repeated"),
    )
    return counts.withColumn("passed", col("misrouted") + col("repeated") == 0)


def landed_table_check(
    spark: SparkSession, data_dir: str, max_batch_size: int | None = None
) -> DataFrame:
    """Ingest the raw topic, then check both output tables and the bronze history for misrouted and duplicate rows."""
    landed = bronze_stream_ingest(spark, data_dir, max_batch_size)
    tables_by_route = {
        route: landed.filter(col("route") == route).drop("route") for route in ROUTES
    }
    return check_landed_tables(
        tables_by_route | {"history": read_table(spark, data_dir, "bronze_history")}
    )


LANDED_TABLE_CHECK_SQL = f"""
    WITH stored AS (
        SELECT route AS table_name, ingest_date, symbol, kafka_topic, kafka_partition, kafka_offset, false AS astray
        FROM ({LANDED_SQL})
        UNION ALL
        SELECT 'history', ingest_date, symbol, kafka_topic, kafka_partition, kafka_offset, payload IS NULL
        FROM ({payload_sql("bronze_history", "raw_json")})
    )
    SELECT table_name, ingest_date, symbol, count(*) AS row_count, count(*) FILTER (astray) AS misrouted,
        count(*) FILTER (copies > 1) AS repeated, misrouted + repeated = 0 AS passed
    FROM (
        SELECT *, count(*) OVER (PARTITION BY table_name, kafka_topic, kafka_partition, kafka_offset) AS copies
        FROM stored
    )
    GROUP BY 1, 2, 3
"""
