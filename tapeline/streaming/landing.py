"""The landing job: ingest the raw topic into the bronze and quarantine tables.

Each table has its own stream and checkpoint, so each processes every message exactly once. Neither stream shuffles.
"""

import threading
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tapeline import schemas
from tapeline.operators import bronze
from tapeline.operators.bronze import BRONZE, QUARANTINE, ROUTES
from tapeline.operators.membership import filter_new_offsets
from tapeline.settings import SettingError, require_settings
from tapeline.sources import storage
from tapeline.sources.tables import merged_path, read_bronze
from tapeline.sources.topics import EARLIEST, LATEST, Start, Topic
from tapeline.streaming.runner import CATCH_UP, DEFAULT_INTERVAL, run_streams
from tapeline.streaming.sinks import append_sink


@dataclass(frozen=True)
class LandingPaths:
    """Output and checkpoint directories for a landing job."""

    bronze: str
    quarantine: str
    checkpoints: str

    def __post_init__(self):
        require_settings(
            bronze=self.bronze, quarantine=self.quarantine, checkpoints=self.checkpoints
        )
        if len({self.bronze, self.quarantine, self.checkpoints}) < 3:
            raise SettingError(
                "the bronze table, the quarantine table and the checkpoints each need their own folder"
            )

    @classmethod
    def under(cls, root: str) -> "LandingPaths":
        require_settings(root=root)
        return cls(f"{root}/{BRONZE}", f"{root}/{QUARANTINE}", f"{root}/checkpoints")

    def table(self, route: str) -> str:
        return {BRONZE: self.bronze, QUARANTINE: self.quarantine}[route]

    def checkpoint(self, route: str) -> str:
        return f"{self.checkpoints}/{route}"


def land(
    spark: SparkSession,
    topic: Topic,
    paths: LandingPaths,
    *,
    source_name: str = schemas.DEFAULT_SOURCE,
    start: Start | Mapping[str, DataFrame] = LATEST,
    batch_cap: int | None = None,
    interval: str = DEFAULT_INTERVAL,
    clock: Column | None = None,
    stop: threading.Event | None = None,
) -> list[StreamingQuery]:
    """Ingest a topic until either query stops or fails, or with ``interval=CATCH_UP`` until caught up.

    ``start`` applies only to the first run and may specify offsets per route; later runs resume from the checkpoints.
    ``batch_cap`` limits the micro-batch size, in messages for Kafka and bytes for Parquet. ``clock`` is an expression
    for each message's ingest time and defaults to the batch timestamp. Messages that were merged into the tables
    while the job was stopped are skipped.
    """
    require_settings(source_name=source_name)
    if isinstance(start, str) and start not in (EARLIEST, LATEST):
        raise SettingError(
            f"start must be '{EARLIEST}', '{LATEST}' or a table of offsets, not {start!r}"
        )
    if batch_cap is not None and batch_cap < 1:
        raise SettingError("batch_cap must be positive")

    writers = []
    for route, start_offsets in _resolve_starting_offsets(
        spark, topic, paths, start
    ).items():
        route_df = bronze.rows_for(
            topic.stream(spark, start_offsets, batch_cap), route, source_name, clock
        )
        if storage.exists(spark, merged_dir := merged_path(paths.table(route))):
            route_df = filter_new_offsets(route_df, read_bronze(spark, merged_dir))
        writers.append(
            append_sink(
                route_df, paths.table(route), paths.checkpoint(route), ["ingest_date"]
            )
        )
    return run_streams(spark, writers, interval, stop)


def backfill(
    spark: SparkSession,
    topic: Topic,
    paths: LandingPaths,
    *,
    batch_cap: int | None = None,
    source_name: str = schemas.DEFAULT_SOURCE,
    clock: Column | None = None,
    stop: threading.Event | None = None,
) -> list[StreamingQuery]:
    """Ingest all of the topic's retained messages in size-limited batches, and stop when caught up.

    The directories must be new or belong to an interrupted backfill. A live job's directories are rejected because
    its checkpoints would override starting from the earliest offset. ``batch_cap`` defaults to the topic's fixed
    ``backfill_cap``, so a larger backlog produces more batches rather than larger ones.
    """
    marker_path = f"{paths.checkpoints}/backfill"
    directories = (paths.bronze, paths.quarantine, paths.checkpoints)
    if not storage.exists(spark, marker_path) and any(
        storage.entry_names(spark, path) for path in directories
    ):
        raise SettingError("a backfill needs folders of its own, but these are in use")
    storage.make_folder(spark, marker_path)
    effective_cap = topic.backfill_cap if batch_cap is None else batch_cap
    settings = {
        "source_name": source_name,
        "batch_cap": effective_cap,
        "clock": clock,
        "stop": stop,
    }
    return land(spark, topic, paths, start=EARLIEST, interval=CATCH_UP, **settings)


def read_bronze_and_quarantine(
    spark: SparkSession, bronze_path: str, quarantine_path: str
) -> DataFrame:
    """Union a bronze and a quarantine table, tagging each row with its ``route``."""
    bronze_df = read_bronze(spark, bronze_path).select(lit(BRONZE).alias("route"), "*")
    return bronze_df.union(
        read_bronze(spark, quarantine_path).select(lit(QUARANTINE), "*")
    )


def read_landed(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """Read a landing job's full output, tagging each row with its ``route``."""
    return read_bronze_and_quarantine(spark, paths.bronze, paths.quarantine)


def _resolve_starting_offsets(
    spark: SparkSession,
    topic: Topic,
    paths: LandingPaths,
    start: Start | Mapping[str, DataFrame],
) -> dict[str, Start]:
    """Return each route's starting offsets. They are persisted on the first run so a restart cannot skip messages."""
    offsets_path = f"{paths.checkpoints}/start_offsets"
    if not storage.exists(spark, offsets_path):
        if any(
            storage.entry_names(spark, f"{paths.checkpoint(route)}/offsets")
            for route in ROUTES
        ):
            return dict.fromkeys(ROUTES, EARLIEST)
        offsets = (
            dict(start)
            if isinstance(start, Mapping)
            else dict.fromkeys(ROUTES, topic.pin(spark, start))
        )
        if isinstance(offsets[BRONZE], str):
            return offsets
        bronze_df, quarantine_df = (
            offsets[r].to(schemas.START_OFFSET).withColumn("route", lit(r))
            for r in ROUTES
        )
        storage.write_once(bronze_df.union(quarantine_df), offsets_path)
    offsets_df = spark.read.parquet(offsets_path)
    return {
        route: offsets_df.filter(col("route") == route).drop("route")
        for route in ROUTES
    }
