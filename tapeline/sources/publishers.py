"""Message publishers that write to Kafka, or to a Parquet directory when no cluster is available.

Publishers take rows of ``kafka_topic``, ``kafka_key``, ``kafka_value``, ``kafka_timestamp`` and ``origin``,
as built by ``operators.wire``. One write may target several topics. Messages are partitioned by key unless ``order``
is given, in which case rows must include ``kafka_partition`` and are written to each partition in that order.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)

from tapeline import schemas
from tapeline.operators.joins import broadcast_if_small
from tapeline.schemas import PARTITION
from tapeline.settings import require_settings
from tapeline.sources import storage
from tapeline.sources.loads import LoadTable
from tapeline.sources.topics import (
    KAFKA_SCHEME,
    ORIGIN_HEADER,
    KafkaTopic,
    ParquetTopic,
)

# Producer settings: acks from all replicas, idempotent retries and compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.retries": "5",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "zstd",
}

# monotonically_increasing_id() stores the task's partition ID above this many low-order bits.
_ROW_BITS = 33
_END_OFFSETS_SCHEMA = "kafka_topic string, kafka_partition int, end_offset bigint"


@dataclass(frozen=True)
class KafkaPublisher:
    """An at-least-once publisher. A retried task or batch resends its messages with the same ``origin`` header."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        require_settings(servers=self.servers)

    def publish(
        self, messages_df: DataFrame, name: str, order: Sequence[str] = ()
    ) -> None:
        to_kafka_rows(messages_df, order).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def topic(self, name: str) -> KafkaTopic:
        return KafkaTopic(self.servers, name, self.options)

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **PRODUCER_OPTIONS,
            **self.options,
        }


@dataclass(frozen=True)
class ParquetOutbox:
    """A single-writer outbox directory. Batch writes are atomic and idempotent by batch name.

    As in Kafka, each key maps to one of a fixed number of ``partitions``, each with contiguous offsets starting at 0.
    """

    path: str
    partitions: int = 12

    def __post_init__(self):
        require_settings(path=self.path)

    def publish(
        self, messages_df: DataFrame, name: str, order: Sequence[str] = ()
    ) -> None:
        """Write a batch. Each task assigns its own offset range per partition, so only the counts are shuffled."""
        spark = messages_df.sparkSession
        batches = [
            entry.split("-", 3)
            for entry in storage.entry_names(spark, self.path)
            if entry.startswith("batch-")
        ]
        if any(existing_name == name for *_, existing_name in batches):
            return
        with storage.temporary_tables():
            df = self._lined_up(messages_df, order).withColumn(
                "row", monotonically_increasing_id()
            )
            df = storage.materialize(df).withColumn(
                "task", shiftright("row", _ROW_BITS)
            )
            ranges = df.groupBy(*PARTITION, "task").agg(
                count("*").alias("size"), F.max("row").alias("last_row")
            )
            if batches:
                prev_df = spark.read.schema(_END_OFFSETS_SCHEMA).parquet(
                    f"{self.path}/_runs/{max(batches)[2]}"
                )
                ranges = ranges.unionByName(
                    prev_df.groupBy(*PARTITION).agg(F.max("end_offset").alias("size")),
                    True,
                )
            ranges = ranges.withColumn(
                "end_offset",
                F.sum("size").over(Window.partitionBy(*PARTITION).orderBy("task")),
            )
            attempt_id = uuid.uuid4().hex
            ranges = broadcast_if_small(
                storage.write_table(ranges, f"{self.path}/_runs/{attempt_id}")
            )
            offset = col("end_offset") - 1 - (col("last_row") - col("row"))
            output_df = df.join(ranges, [*PARTITION, "task"]).withColumn(
                "kafka_offset", offset
            )
            batch_path = f"{self.path}/batch-{len(batches):010d}-{attempt_id}-{name}"
            storage.write_once(output_df.select(*schemas.MESSAGE.names), batch_path)

    def topic(self, name: str | None = None) -> ParquetTopic:
        """Return a source for the messages published to the given topic, or to all topics by default."""
        return ParquetTopic(self.path, name)

    def _lined_up(self, messages_df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Assign Kafka partitions if needed, and sort so each partition's messages are contiguous within a task."""
        if order:
            return messages_df.orderBy(*PARTITION, *order)
        partition = pmod(
            F.hash(coalesce("kafka_key", "kafka_value")), lit(self.partitions)
        )
        partitioned_df = messages_df.withColumns(
            {"kafka_partition": partition, "row": monotonically_increasing_id()}
        )
        return partitioned_df.sortWithinPartitions(*PARTITION, "row")


@dataclass(frozen=True)
class JournaledPublisher:
    """Writes each of a job's batches to a journal directory and publishes from it, leaving an audit trail."""

    publisher: KafkaPublisher | ParquetOutbox
    journal: str
    job: str

    def __post_init__(self):
        require_settings(journal=self.journal, job=self.job)

    def publish(
        self, messages_df: DataFrame, name: str, order: Sequence[str] = ()
    ) -> None:
        path = f"{self.journal}/job={self.job}/batch={name}"
        storage.write_once(messages_df, path)
        self.publisher.publish(
            messages_df.sparkSession.read.schema(messages_df.schema).parquet(path),
            name,
            order,
        )

    def topic(self, name: str) -> KafkaTopic | ParquetTopic:
        return self.publisher.topic(name)


Publisher = KafkaPublisher | ParquetOutbox | JournaledPublisher


def read_journal(spark: SparkSession, journal_path: str) -> DataFrame:
    """Read every message sent through a ``JournaledPublisher``, with its ``job`` and ``batch``."""
    schema = "kafka_topic string, kafka_key binary, kafka_value binary, origin string, job string, batch string"
    return spark.read.schema(schema).parquet(journal_path)


def open_publisher(location: str) -> Publisher:
    """Create a publisher for a ``kafka://host:port`` URI or a Parquet directory."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaPublisher(location.removeprefix(KAFKA_SCHEME))
    return ParquetOutbox(location)


def batch_name(*inputs: str) -> str:
    """Return a deterministic batch name for the given inputs, regardless of their order."""
    return uuid.uuid5(uuid.NAMESPACE_URL, "\n".join(sorted(inputs))).hex


def publish_new_loads(
    table: LoadTable,
    publisher: Publisher,
    to_messages: Callable[[DataFrame], DataFrame],
) -> None:
    """Publish loads not yet marked as published, so a job interrupted between writing and publishing catches up."""
    marker_dir = f"{table.path}/_published"
    pending = takewhile(
        lambda load: not storage.exists(table.spark, f"{marker_dir}/{load}"),
        reversed(table.loads()),
    )
    for load in sorted(pending):
        publisher.publish(
            to_messages(table.read_loads([load])), batch_name(table.path, str(load))
        )
        storage.make_folder(table.spark, f"{marker_dir}/{load}")


def to_kafka_rows(messages_df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Convert messages to the Kafka sink schema. Order is preserved only if one task writes the whole partition."""
    if order:
        messages_df = messages_df.repartition(*PARTITION).sortWithinPartitions(*order)
    origin_header = struct(
        lit(ORIGIN_HEADER).alias("key"), col("origin").cast("binary").alias("value")
    )
    return messages_df.select(
        col("kafka_topic").alias("topic"),
        col("kafka_key").alias("key"),
        col("kafka_value").alias("value"),
        array(origin_header).alias("headers"),
        *([col("kafka_partition").alias("partition")] if order else []),
    )
