"""Topic sources backed by Kafka or a Parquet archive. Both return rows matching ``schemas.MESSAGE``.

A stream's ``start`` is ``EARLIEST``, ``LATEST`` or a ``schemas.START_OFFSET`` DataFrame with one row per partition.
It only applies to streams that have no checkpoint.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from tapeline import schemas
from tapeline.operators.joins import broadcast_if_small
from tapeline.schemas import PARTITION, POSITION
from tapeline.settings import require_settings
from tapeline.sources.storage import materialize
from tapeline.sources.tables import stream_parquet

EARLIEST = "earliest"
LATEST = "latest"
KAFKA_SCHEME = "kafka://"
ORIGIN_HEADER = "origin"
# Kafka's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2

Start = str | DataFrame


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    Explicit starting offsets must cover every partition, so missing partitions default to their earliest offset.
    If the highest-numbered partitions may be missing, set ``partitions`` to the topic's partition count.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1
    backfill_cap: ClassVar[int] = 10_000_000

    def __post_init__(self):
        require_settings(servers=self.servers, topic=self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a materialized snapshot of all retained messages without changing any consumer offsets.

        The topic can change between scans, so a plan that read it more than once would see inconsistent data.
        """
        return materialize(self._scan(spark, EARLIEST))

    def positions(self, spark: SparkSession, start: Start = EARLIEST) -> DataFrame:
        """Return the positions of retained messages from ``start``. The result is not materialized, so scan it once."""
        return self._scan(spark, start).select(*POSITION)

    def stream(
        self, spark: SparkSession, start: Start = EARLIEST, batch_cap: int | None = None
    ) -> DataFrame:
        """Stream messages from ``start``, with at most ``batch_cap`` messages per micro-batch."""
        options = self.reader_options(spark, start, batch_cap)
        return kafka_rows_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def pin(self, spark: SparkSession, start: Start) -> Start:
        """Return ``start`` unchanged, since the Kafka source resolves ``LATEST`` and checkpoints the offsets itself."""
        return start

    def reader_options(
        self, spark: SparkSession, start: Start, batch_cap: int | None = None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                start if isinstance(start, str) else self._offsets_json(start)
            ),
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            # Keying by product skews the partitions, so split the large ones across several tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        if batch_cap:
            options["maxOffsetsPerTrigger"] = str(batch_cap)
        return options | dict(self.options)

    def _scan(self, spark: SparkSession, start: Start) -> DataFrame:
        return kafka_rows_to_messages(
            spark.read.format("kafka")
            .options(**self.reader_options(spark, start))
            .load()
        )

    def _offsets_json(self, start: DataFrame) -> str:
        known = dict(
            start.filter(col("kafka_topic") == self.name)
            .select("kafka_partition", "start_offset")
            .collect()
        )
        partition_ids = range(max(self.partitions, max(known, default=0) + 1))
        offsets = {
            partition: known.get(partition, _EARLIEST_OFFSET)
            for partition in partition_ids
        }
        return json.dumps({self.name: offsets}) if known else EARLIEST


@dataclass(frozen=True)
class ParquetTopic:
    """Messages archived in a Parquet file or directory. ``name`` filters a multi-topic archive to one topic."""

    path: str
    name: str | None = None
    backfill_cap: ClassVar[int] = 256 * 2**20

    def __post_init__(self):
        require_settings(path=self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._own(
            spark.read.schema(schemas.MESSAGE).parquet(
                self.path, recursiveFileLookup=True
            )
        )

    def positions(self, spark: SparkSession, start: Start = EARLIEST) -> DataFrame:
        """Return the positions of all messages, ignoring ``start``. Column pruning keeps the full scan cheap."""
        return self.read(spark).select(*POSITION)

    def stream(
        self, spark: SparkSession, start: Start = EARLIEST, batch_cap: int | None = None
    ) -> DataFrame:
        """Stream messages from ``start`` in micro-batches of up to ``batch_cap`` bytes, skipping expired files."""
        options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
        messages_df = self._own(
            stream_parquet(spark, self.path, schemas.MESSAGE, batch_cap, **options)
        )
        start = self.pin(spark, start)
        if isinstance(start, str):
            return messages_df
        in_range = col("start_offset").isNull() | (
            col("kafka_offset") >= col("start_offset")
        )
        return (
            messages_df.join(broadcast_if_small(start), PARTITION, "left")
            .filter(in_range)
            .drop("start_offset")
        )

    def pin(self, spark: SparkSession, start: Start) -> Start:
        """Resolve ``LATEST`` to the current end offset of each partition."""
        if isinstance(start, str) and start == LATEST:
            return (
                self.read(spark)
                .groupBy(*PARTITION)
                .agg((F.max("kafka_offset") + 1).alias("start_offset"))
            )
        return start

    def _own(self, messages_df: DataFrame) -> DataFrame:
        return (
            messages_df.filter(col("kafka_topic") == self.name)
            if self.name
            else messages_df
        )


Topic = KafkaTopic | ParquetTopic


def open_topic(location: str, name: str, num_partitions: int = 1) -> Topic:
    """Create a source for the named topic at a ``kafka://host:port`` URI or in a Parquet directory."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            location.removeprefix(KAFKA_SCHEME), name, partitions=num_partitions
        )
    return ParquetTopic(location, name)


def kafka_rows_to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    origin_headers = F.filter("headers", lambda header: header["key"] == ORIGIN_HEADER)
    kafka_columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    return kafka_df.select(
        *[col(name).alias(f"kafka_{name}") for name in kafka_columns],
        get(origin_headers, 0)["value"].cast("string").alias("origin"),
    )
