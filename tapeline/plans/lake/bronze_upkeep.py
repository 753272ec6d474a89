"""Bronze table maintenance: replay merges, reprocessing from raw JSON, and file compaction."""

import math
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tapeline import schemas
from tapeline.operators import bronze
from tapeline.operators.bronze import BRONZE, QUARANTINE
from tapeline.operators.dedup import first_per_key
from tapeline.operators.joins import build_lookup_table
from tapeline.operators.membership import (
    filter_new_offsets,
    build_duplicate_bitmaps,
    seen,
    unseen,
)
from tapeline.schemas import PARTITION, POSITION
from tapeline.settings import SettingError
from tapeline.sources import storage
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import merged_path, read_bronze, read_table, table_path
from tapeline.sql_fragments import EVENT_TIME_SQL, LANDED_SQL, payload_sql

TARGET_FILE_BYTES = 256 * 2**20
# Extra tasks reduce hash collisions, which would merge two of a date's output files into one.
_TASKS_PER_FILE = 2


def merge_replay(
    messages: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    source_name: str = schemas.DEFAULT_SOURCE,
    clock: Column | None = None,
) -> None:
    """Ingest messages not yet in the bronze or quarantine table. Both tables must be on the same file system.

    Only complete files are appended, so existing rows are untouched and a rerun finishes an interrupted merge.
    Any ingestion job that writes to these tables must be stopped during the merge.
    """
    spark = messages.sparkSession
    paths_by_route = {BRONZE: bronze_path, QUARANTINE: quarantine_path}
    existing_tables = [
        read_bronze(spark, path)
        for path in paths_by_route.values()
        if storage.exists(spark, path)
    ]
    new_messages = (
        _filter_new_messages(messages, reduce(DataFrame.union, existing_tables))
        if existing_tables
        else messages
    )
    routed = bronze.route_messages(
        bronze.with_lineage(new_messages, source_name, clock)
    )
    # Stage both tables in one parsing pass. Readers ignore the directory because its name starts with "_".
    staging_path = f"{bronze_path}/_pending-{uuid.uuid4().hex}"
    routed.write.partitionBy("route", "ingest_date").parquet(staging_path)
    for route, path in paths_by_route.items():
        target_path = (
            merged_path(path)
            if storage.exists(spark, f"{path}/_spark_metadata")
            else path
        )
        storage.make_folder(spark, target_path)
        storage.add_partition_files(spark, f"{staging_path}/route={route}", target_path)


def reprocess(history: DataFrame, target_path: str) -> DataFrame:
    """Recompute the payload columns and write ``route=bronze`` and ``route=quarantine`` under ``target_path``.

    Both tables are written in one pass and committed together, only if the row count matches the input. An extra
    ``changed`` column flags rows whose route, symbol or event time changed. Fails if the target already exists and
    was built from different input rows.
    """
    with_originals = history.withColumn("stored", struct("symbol", "event_time"))
    has_changed = (col("route") == QUARANTINE) | (
        struct("symbol", "event_time") != col("stored")
    )
    repaired = (
        bronze.route_messages(with_originals, keep=["stored"])
        .withColumn("changed", has_changed)
        .drop("stored")
    )
    reader = history.sparkSession.read.schema(repaired.schema)

    def check_row_count(path: str) -> None:
        written = reader.parquet(path).count()
        expected = history.count()
        if written != expected:
            raise RuntimeError(
                f"reprocessing wrote {written} rows, but its input has {expected}"
            )

    storage.write_derived(
        repaired,
        target_path,
        bronze.select_landing_keys(history),
        ["route", "ingest_date"],
        check_row_count,
    )
    return reader.parquet(target_path).select(*repaired.columns)


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a bronze table into a few large files per date, keeping the earliest ingested copy of each message.

    The source is not modified, and the target only becomes visible once complete. Each date's file count is
    proportional to its estimated size, so a large date is written by many tasks. Duplicates are detected with offset
    bitmaps, so unique rows are shuffled only for the write. Fails if the target was built from different input rows.
    """
    if target_file_bytes < 1:
        raise SettingError("target_file_bytes must be positive")
    if source_path.rstrip("/") == target_path.rstrip("/"):
        raise SettingError("a table cannot be compacted onto itself")
    source_df = read_bronze(spark, source_path)
    total_files = storage.get_size_bytes(spark, source_path) / target_file_bytes
    file_count = ceil(count("*") * total_files / max(1, source_df.count())).alias(
        "files"
    )
    files_per_date = build_lookup_table(
        source_df.groupBy("ingest_date").agg(file_count)
    )

    duplicate_bitmaps = build_lookup_table(
        build_duplicate_bitmaps(source_df, PARTITION, "kafka_offset")
    )
    duplicates, unique = (
        filter_fn(source_df, duplicate_bitmaps, PARTITION, "kafka_offset")
        for filter_fn in (seen, unseen)
    )
    first_copies = first_per_key(
        duplicates, POSITION[::-1], ["ingest_time", "ingest_date"]
    )
    deduplicated = unique.union(first_copies).join(files_per_date, "ingest_date")
    num_partitions = _TASKS_PER_FILE * (
        math.ceil(total_files) + spark.sparkContext.defaultParallelism
    )
    repartitioned = deduplicated.repartition(
        num_partitions, "ingest_date", pmod(xxhash64(*POSITION), "files")
    )
    sorted_df = repartitioned.select(*schemas.BRONZE.names).sortWithinPartitions(
        "ingest_date", *POSITION
    )
    storage.write_derived(
        sorted_df, target_path, bronze.select_landing_keys(source_df), ["ingest_date"]
    )
    return read_bronze(spark, target_path)


def bronze_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw topic into a copy of the bronze history, skipping existing messages, and summarize the table."""
    root = new_scratch_path(spark, "replay-merge")
    bronze_path = f"{root}/{BRONZE}"
    quarantine_path = f"{root}/{QUARANTINE}"
    storage.write_once(
        read_table(spark, data_dir, "bronze_history"), bronze_path, ["ingest_date"]
    )
    merge_replay(
        read_table(spark, data_dir, "raw_messages"),
        bronze_path,
        quarantine_path,
        clock=col("kafka_timestamp"),
    )
    summary = bronze.summarize_table(
        read_bronze(spark, bronze_path), "ingest_date", "source"
    )
    return summary.withColumnRenamed("messages", "row_count").drop("timed")


def bronze_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the bronze history from its raw JSON to recover event times and quarantine malformed rows."""
    target_path = f"{new_scratch_path(spark, 'reprocess')}/repaired"
    repaired = reprocess(read_table(spark, data_dir, "bronze_history"), target_path)
    return repaired.select(
        "ingest_date", *POSITION, "route", "symbol", "event_time", "changed"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate the bronze history, and compare each date's row counts before and after."""
    compacted = compact(
        spark,
        table_path(data_dir, "bronze_history"),
        f"{new_scratch_path(spark, 'compact')}/{BRONZE}",
    )
    original = read_table(spark, data_dir, "bronze_history").select(
        "ingest_date", lit(True).alias("is_input")
    )
    combined = original.unionByName(
        compacted.select("ingest_date", "kafka_offset"), allowMissingColumns=True
    )
    return combined.groupBy("ingest_date").agg(
        count("is_input").alias("rows_before"),
        count("kafka_offset").alias("rows_after"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def _filter_new_messages(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Return messages not yet stored. Offsets above a partition's high-water mark are new and skip the lookup."""
    max_offsets = build_lookup_table(
        existing.groupBy(*PARTITION).agg(F.max("kafka_offset").alias("reached"))
    )
    joined = messages.join(max_offsets, PARTITION, "left")
    needs_lookup = coalesce(col("kafka_offset") <= col("reached"), lit(False))
    return joined.filter(~needs_lookup).union(
        filter_new_offsets(joined.filter(needs_lookup), existing)
    )


BRONZE_REPLAY_MERGE_SQL = f"""
    SELECT ingest_date, source, kafka_topic, kafka_partition, count(*) AS row_count,
        count(DISTINCT kafka_offset) AS offsets, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
    FROM (
        SELECT ingest_date, source, kafka_topic, kafka_partition, kafka_offset FROM bronze_history
        UNION ALL
        SELECT ingest_date, source, kafka_topic, kafka_partition, kafka_offset
        FROM ({LANDED_SQL}) ANTI JOIN bronze_history USING (kafka_topic, kafka_partition, kafka_offset)
        WHERE route = 'bronze'
    )
    GROUP BY ALL
"""

BRONZE_REPROCESS_SQL = f"""
    SELECT ingest_date, kafka_topic, kafka_partition, kafka_offset,
        if(payload IS NULL, 'quarantine', 'bronze') AS route, new_symbol AS symbol, new_time AS event_time,
        payload IS NULL OR new_symbol IS DISTINCT FROM stored.symbol
            OR new_time IS DISTINCT FROM (stored.event_time AT TIME ZONE 'UTC') AS changed
    FROM (
        SELECT *, payload->>'product_id' AS new_symbol, {EVENT_TIME_SQL} AS new_time
        FROM ({payload_sql("bronze_history", "raw_json")})
    ) AS stored
"""

BRONZE_COMPACTION_SQL = """
    SELECT ingest_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
        min(kafka_offset) FILTER (kept) AS first_offset, max(kafka_offset) FILTER (kept) AS last_offset
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY kafka_topic, kafka_partition, kafka_offset ORDER BY ingest_time, ingest_date
        ) = 1 AS kept
        FROM bronze_history
    )
    GROUP BY ingest_date
"""
