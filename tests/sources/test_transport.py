"""Test topics, publishers and product lists. No Kafka broker is needed; the address is a placeholder."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tapeline import schemas
from tapeline.operators.gaps import find_sequence_gaps
from tapeline.settings import SettingError
from tapeline.sources.products import read_product_list, require_listings
from tapeline.sources.publishers import (
    KafkaPublisher,
    ParquetOutbox,
    open_publisher,
    to_kafka_rows,
)
from tapeline.sources.topics import (
    LATEST,
    KafkaTopic,
    ParquetTopic,
    kafka_rows_to_messages,
    open_topic,
)
from tests.compare import assert_same_rows, collect_rows
from tests.rows import message, messages, table, create_df

BOOTSTRAP_SERVERS = "broker.invalid:9092"


def test_transport_is_selected_by_uri_scheme():
    assert open_topic(f"kafka://{BOOTSTRAP_SERVERS}", "raw") == KafkaTopic(
        BOOTSTRAP_SERVERS, "raw"
    )
    assert open_topic("/archive", "raw") == ParquetTopic("/archive", "raw")
    assert open_publisher(f"kafka://{BOOTSTRAP_SERVERS}") == KafkaPublisher(
        BOOTSTRAP_SERVERS
    )
    with pytest.raises(SettingError, match="servers"):
        open_topic("kafka://", "raw")


def test_kafka_stream_is_rate_limited_and_tolerates_data_loss(spark):
    options = KafkaTopic(
        BOOTSTRAP_SERVERS, "raw", {"minPartitions": "64"}
    ).reader_options(spark, LATEST, 500)
    expected = {
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "subscribe": "raw",
        "startingOffsets": "latest",
    }
    expected |= {
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert expected.items() <= options.items()


def test_kafka_stream_starts_from_recorded_offsets(spark):
    start = create_df(
        spark, schemas.START_OFFSET.simpleString(), [("raw", 1, 70), ("raw", 0, 5)]
    )
    assert (
        KafkaTopic(BOOTSTRAP_SERVERS, "raw").reader_options(spark, start)[
            "startingOffsets"
        ]
        == '{"raw": {"0": 5, "1": 70}}'
    )


def test_kafka_partitions_without_recorded_offsets_start_from_earliest(spark):
    start = create_df(
        spark,
        schemas.START_OFFSET.simpleString(),
        [("raw", 0, 3), ("raw", 2, 3), ("other", 1, 9)],
    )
    offsets = KafkaTopic(BOOTSTRAP_SERVERS, "raw", partitions=4).reader_options(
        spark, start
    )["startingOffsets"]
    assert offsets == '{"raw": {"0": 3, "1": -2, "2": 3, "3": -2}}'
    assert (
        KafkaTopic(BOOTSTRAP_SERVERS, "new").reader_options(spark, start)[
            "startingOffsets"
        ]
        == "earliest"
    )


def test_kafka_producer_enables_idempotence_and_acks_all():
    options = KafkaPublisher(BOOTSTRAP_SERVERS).writer_options()
    assert {
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }.items() <= options.items()


def test_kafka_row_round_trip_preserves_origin(spark):
    messages_df = table(spark, "raw_messages", [message(4, "{}", origin="12:0")])
    metadata = {
        "partition": lit(0),
        "offset": lit(4),
        "timestamp": lit("2024-02-28T00:00:00Z").cast("timestamp"),
    }
    assert collect_rows(
        kafka_rows_to_messages(to_kafka_rows(messages_df).withColumns(metadata))
    ) == collect_rows(messages_df)


def test_outbox_publish_is_idempotent_and_assigns_unique_positions(spark, tmp_path):
    outbox = ParquetOutbox(str(tmp_path))
    batch = table(
        spark,
        "raw_messages",
        messages(["a", "b"]) + messages(["c"], kafka_topic="other"),
    )
    for batch_name in ("one", "two", "one"):
        outbox.publish(batch, batch_name)
    assert len(set(collect_rows(outbox.topic().read(spark), *schemas.POSITION))) == 6
    assert collect_rows(outbox.topic("other").read(spark), "kafka_value") == [
        (b"c",),
        (b"c",),
    ]


def test_outbox_partitions_by_key_with_contiguous_ordered_offsets_across_batches_and_tasks(
    spark, tmp_path
):
    outbox = ParquetOutbox(str(tmp_path), partitions=3)
    for batch_id, (start, stop, num_keys) in enumerate(
        [(0, 40, 7), (40, 41, 1), (41, 41, 1), (41, 80, 7)]
    ):
        batch = spark.range(start, stop, 1, 3).selectExpr(
            "'raw' AS kafka_topic",
            f"CAST(CAST(id % {num_keys} AS STRING) AS BINARY) AS kafka_key",
            "CAST('{}' AS BINARY) AS kafka_value",
            "timestamp_seconds(id) AS kafka_timestamp",
            "CAST(id AS STRING) AS origin",
        )
        outbox.publish(batch, f"part-{batch_id}")
    published = outbox.topic().read(spark)
    assert (
        collect_rows(
            find_sequence_gaps(
                published, schemas.PARTITION, "kafka_offset", "kafka_timestamp", False
            )
        )
        == []
    )
    assert len(set(collect_rows(published, "kafka_key", "kafka_partition"))) == 7
    rows = sorted(
        collect_rows(published, "kafka_partition", "kafka_timestamp", "kafka_offset")
    )
    assert [row[2] for row in rows] == [
        n for part in range(3) for n in range(sum(row[0] == part for row in rows))
    ]
    assert len(rows) == 80


def test_ordered_kafka_write_sets_partition_and_uses_one_task_per_partition(spark):
    messages_df = table(
        spark,
        "raw_messages",
        [message(n, str(n), kafka_partition=5) for n in (3, 1, 2)],
    )
    rows = (
        to_kafka_rows(messages_df, order=["kafka_offset"])
        .select("partition", "value", spark_partition_id())
        .collect()
    )
    assert [row[:2] for row in rows] == [(5, b"1"), (5, b"2"), (5, b"3")] and len(
        {row[2] for row in rows}
    ) == 1


def test_product_list_trims_whitespace_drops_blanks_and_keeps_duplicates(
    spark, tmp_path
):
    path = tmp_path / "products.yml"
    path.write_text('products: [" AAA-USD\\t", AAA-USD, "", null, 7]')
    products_df = require_listings(read_product_list(spark, str(path)))
    assert_same_rows(collect_rows(products_df), [("AAA-USD",), ("AAA-USD",), ("7",)])


@pytest.mark.parametrize(
    "content", ["", "products: AAA-USD", "products: []", 'products: [" "]']
)
def test_rejects_empty_or_malformed_product_list(spark, tmp_path, content):
    path = tmp_path / "products.yml"
    path.write_text(content)
    with pytest.raises(SettingError):
        require_listings(read_product_list(spark, str(path)))
