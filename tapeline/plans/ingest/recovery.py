"""Restart the landing job from recorded offsets after its checkpoints are lost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tapeline import schemas
from tapeline.operators.bronze import BRONZE, ROUTES
from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.ordered import (
    Measure,
    FrameExtent,
    row_count,
    with_running_aggregates,
)
from tapeline.operators.positions import SINK_PARTITION, get_committed_offsets
from tapeline.schemas import PARTITION, POSITION
from tapeline.sources.loads import LoadTable
from tapeline.sources.storage import materialize, new_scratch_path
from tapeline.sources.tables import read_table, table_path
from tapeline.sources.topics import ParquetTopic, Topic
from tapeline.sql_fragments import LANDED_SQL
from tapeline.streaming.landing import LandingPaths, land, read_landed
from tapeline.streaming.runner import CATCH_UP


def infer_sink_positions(landed: DataFrame) -> DataFrame:
    """Infer each sink's end offsets per batch from landed rows and their ``route``.

    Rows with the same ingestion time form one batch, whose id is that time. Each batch lists every partition its sink
    has read so far, and offsets never decrease, even if old messages were re-ingested. A sink may have read further,
    but only past messages routed to the other sink, so resuming from these offsets causes no data loss or duplicates.
    """
    batch_offsets = landed.groupBy(
        col("route").alias("sink"), col("ingest_time").alias("batch_time"), *PARTITION
    )
    batch_offsets = materialize(
        batch_offsets.agg((F.max("kafka_offset") + 1).alias("batch_end"))
    )
    batches = materialize(batch_offsets.select("sink", "batch_time").distinct())
    batches = materialize(
        with_running_aggregates(
            batches,
            ["sink"],
            ["batch_time"],
            turn=row_count(),
            turns=row_count(FrameExtent.WHOLE),
        )
    )

    measures = {
        "end_offset": Measure(F.max, "batch_end"),
        "next_turn": Measure(F.min, "turn", FrameExtent.AFTER),
    }
    running_offsets = with_running_aggregates(
        materialize(batch_offsets.join(batches, ["sink", "batch_time"])),
        SINK_PARTITION,
        ["turn"],
        **measures,
    )
    batch_number = explode(
        sequence("turn", coalesce(col("next_turn") - 1, "turns"))
    ).alias("turn")
    forward_filled = running_offsets.select(
        *SINK_PARTITION, "end_offset", batch_number
    ).join(batches, ["sink", "turn"])
    batch_id = unix_micros("batch_time").alias("batch_id")
    is_committed = lit(True).alias("is_committed")
    return forward_filled.select(
        batch_id, "sink", "batch_time", *PARTITION, "end_offset", is_committed
    )


def get_pending_offset_ranges(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the unread offset range and its retained message count for each sink and partition.

    A sink starts at its last committed offset, falling back to the partition's earliest offset. Partitions with a
    committed offset but no remaining messages are included with ``is_retained`` false. ``messages`` is scanned once.
    """
    offsets_by_sink = [
        F.max(when(col("sink") == sink, col("committed"))).alias(sink)
        for sink in ROUTES
    ]
    committed = materialize(
        get_committed_offsets(positions).groupBy(*PARTITION).agg(*offsets_by_sink)
    )
    offset = col("kafka_offset")
    unread_counts = [
        count_if(offset >= coalesce(sink, offset)).alias(f"unread_by_{sink}")
        for sink in ROUTES
    ]
    retained = messages.join(broadcast_if_small(committed), PARTITION, "left").groupBy(
        *PARTITION
    )
    retained = retained.agg(
        F.min(offset).alias("first"), (F.max(offset) + 1).alias("end"), *unread_counts
    )

    def build_pending_range(sink: str) -> Column:
        start = coalesce(sink, "first")
        count = coalesce(f"unread_by_{sink}", lit(0))
        columns = {
            "start_offset": start,
            "next_offset": greatest(start, "end"),
            "messages_read": count,
        }
        return struct(
            lit(sink).alias("sink"),
            *[column.alias(name) for name, column in columns.items()],
        )

    partitions = retained.join(committed, PARTITION, "full").withColumn(
        "is_retained", col("first").isNotNull()
    )
    ranges = partitions.select(
        *PARTITION, inline(array(*map(build_pending_range, ROUTES))), "is_retained"
    )
    return ranges.dropna(subset="start_offset")


def resume_landing(
    spark: SparkSession,
    topic: Topic,
    positions: DataFrame,
    paths: LandingPaths,
    new_positions_path: str,
    *,
    source_name: str = schemas.DEFAULT_SOURCE,
    batch_cap: int | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Catch each sink up from its own committed offsets, record its new end offsets, and report lost offsets.

    Offsets that the broker no longer retains are skipped. The live job can resume from the new checkpoints.
    """
    common_start_offset = when(F.count("*") == len(ROUTES), F.min("committed")).alias(
        "start_offset"
    )
    min_committed = (
        get_committed_offsets(positions)
        .groupBy(*PARTITION)
        .agg(common_start_offset)
        .dropna()
    )
    ranges = materialize(
        get_pending_offset_ranges(topic.positions(spark, min_committed), positions)
    )
    start_offsets = {route: ranges.filter(col("sink") == route) for route in ROUTES}
    settings = {"source_name": source_name, "batch_cap": batch_cap, "clock": clock}
    land(spark, topic, paths, start=start_offsets, interval=CATCH_UP, **settings)

    commit_columns = {
        "batch_id": coalesce(positions.agg(F.max("batch_id")).scalar() + 1, lit(0)),
        "batch_time": current_timestamp(),
        "end_offset": col("next_offset"),
        "is_committed": lit(True),
    }
    LoadTable(spark, new_positions_path, schemas.SINK_POSITION).write(
        ranges.withColumns(commit_columns)
    )

    # Messages that arrived during the run are also landed, but fall outside the reported offset range.
    written = read_landed(spark, paths).select(col("route").alias("sink"), *POSITION)
    in_range = written.join(broadcast_if_small(ranges), SINK_PARTITION).filter(
        "kafka_offset < next_offset"
    )
    landed_counts = in_range.groupBy(*SINK_PARTITION).agg(F.count("*").alias("landed"))
    lost_count = col("next_offset") - col("start_offset") - col("messages_read")
    report = (
        ranges.filter("is_retained")
        .drop("is_retained")
        .join(landed_counts, SINK_PARTITION, "left")
    )
    return report.withColumns(
        {"landed": coalesce("landed", lit(0)), "lost_offsets": lost_count}
    )


def bronze_resume_after_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume both landing sinks from their recorded offsets, and report counts of landed messages and lost offsets."""
    root = new_scratch_path(spark, "resume")
    topic = ParquetTopic(table_path(data_dir, "raw_messages"))
    positions = read_table(spark, data_dir, "sink_positions")
    clock = col("kafka_timestamp")
    return resume_landing(
        spark,
        topic,
        positions,
        LandingPaths.under(root),
        f"{root}/positions",
        clock=clock,
    )


def landed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the bronze sink's end offsets for each batch from the bronze history."""
    return infer_sink_positions(
        read_table(spark, data_dir, "bronze_history").withColumn("route", lit(BRONZE))
    )


LANDED_POSITIONS_SQL = """
    SELECT epoch_us(batch) AS batch_id, 'bronze' AS sink, batch AT TIME ZONE 'UTC' AS batch_time,
        kafka_topic, kafka_partition, max(kafka_offset) + 1 AS end_offset, true AS is_committed
    FROM bronze_history JOIN (SELECT DISTINCT ingest_time AS batch FROM bronze_history) ON ingest_time <= batch
    GROUP BY batch, kafka_topic, kafka_partition
"""

BRONZE_RESUME_AFTER_LOSS_SQL = f"""
    WITH landed AS ({LANDED_SQL}),
    committed AS (
        SELECT sink, kafka_topic, kafka_partition, max(end_offset) AS end_offset
        FROM sink_positions WHERE is_committed GROUP BY ALL
    ),
    offered AS (
        SELECT *, coalesce(end_offset, min(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition))
            AS start_offset
        FROM (SELECT *, unnest(['bronze', 'quarantine']) AS sink FROM landed)
        LEFT JOIN committed USING (sink, kafka_topic, kafka_partition)
    )
    SELECT sink, kafka_topic, kafka_partition, start_offset,
        greatest(start_offset, max(kafka_offset) + 1) AS next_offset,
        count(*) FILTER (kafka_offset >= start_offset) AS messages_read,
        count(*) FILTER (kafka_offset >= start_offset AND route = sink) AS landed,
        next_offset - start_offset - messages_read AS lost_offsets
    FROM offered GROUP BY sink, kafka_topic, kafka_partition, start_offset
"""
