"""Tests for table maintenance jobs: output, idempotency and recovery from interruption."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tapeline import schemas
from tapeline.operators import bronze
from tapeline.plans.lake import archive, bronze_upkeep, corrections, hourly_bars, silver
from tapeline.plans.lake.redrive import redrive_dead_letters
from tapeline.plans.lake.salvage import salvage_quarantine
from tapeline.schemas import POSITION
from tapeline.settings import SettingError
from tapeline.sources import storage
from tapeline.sources.publishers import ParquetOutbox
from tapeline.sources.tables import read_bronze, read_table, table_path
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import (
    DAY,
    HOUR,
    at,
    dead_letter_envelope,
    iso_timestamp,
    corrupt_parquet_files,
    message,
    messages,
    normalized_trade,
    table,
    tick,
)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_merge_inserts_each_message_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    def merge(rows: list[dict]) -> None:
        paths = f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
        bronze_upkeep.merge_replay(
            table(spark, "raw_messages", rows), *paths, clock=col("kafka_timestamp")
        )

    def add_files_then_fail(*args, add_files=storage.add_partition_files) -> None:
        add_files(*args)
        raise InterruptedError

    first_day = messages(["{}", "broken"], 5)
    second_day = [message(2, "{}", DAY), message(9, None, DAY)]
    merge(first_day)
    original_files = list_data_files(tmp_path / "bronze/ingest_date=2024-02-28")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "add_partition_files", add_files_then_fail)
        merge(first_day + second_day)
    merge(first_day + second_day)

    assert sorted(
        collect_rows(read_bronze(spark, f"{tmp_path}/bronze"), "kafka_offset")
    ) == [(2,), (5,)]
    assert sorted(
        collect_rows(read_bronze(spark, f"{tmp_path}/quarantine"), "kafka_offset")
    ) == [(6,), (9,)]
    assert (
        list_data_files(tmp_path / "bronze/ingest_date=2024-02-28")
        == original_files
        != set()
    )


def test_reprocessing_preserves_lineage_and_is_idempotent(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "bronze_history")
    lineage_columns = schemas.BRONZE.names[:9]
    reprocessed_df = bronze_upkeep.reprocess(history_df, f"{tmp_path}/once")
    assert_same_rows(
        collect_rows(reprocessed_df, *lineage_columns),
        collect_rows(history_df, *lineage_columns),
    )
    quarantined_rows = collect_rows(
        read_bronze(spark, f"{tmp_path}/once/route=quarantine"),
        "raw_json",
        "_corrupt_record",
    )
    assert quarantined_rows and all(
        raw_json == corrupt_record for raw_json, corrupt_record in quarantined_rows
    )

    rerun_df = bronze_upkeep.reprocess(
        read_bronze(spark, f"{tmp_path}/once/route=bronze"), f"{tmp_path}/twice"
    )
    assert set(collect_rows(rerun_df, "changed")) == {(False,)}


def test_compaction_respects_target_file_size_and_removes_only_duplicates(
    spark, awkward_dir, tmp_path
):
    source = table_path(awkward_dir, "bronze_history")
    small_files_df = bronze_upkeep.compact(
        spark, source, f"{tmp_path}/small", target_file_bytes=3000
    )
    large_files_df = bronze_upkeep.compact(
        spark, f"{tmp_path}/small", f"{tmp_path}/large"
    )

    assert sorted(collect_rows(small_files_df, *POSITION)) == sorted(
        set(collect_rows(read_bronze(spark, source), *POSITION))
    )
    assert_same_rows(collect_rows(large_files_df), collect_rows(small_files_df))
    num_dates = len(set(collect_rows(large_files_df, "ingest_date")))
    assert (
        len(list_data_files(tmp_path / "small"))
        > len(list_data_files(tmp_path / "large"))
        == num_dates
    )


@pytest.mark.parametrize("job", ["archive", "compact", "reprocess"])
def test_rerun_into_existing_target_requires_unchanged_input(spark, tmp_path, job):
    source = f"{tmp_path}/bronze"
    target = f"{tmp_path}/target"
    run_job = {
        "archive": lambda: archive.write_archives(read_bronze(spark, source), target),
        "compact": lambda: bronze_upkeep.compact(spark, source, target),
        "reprocess": lambda: bronze_upkeep.reprocess(
            read_bronze(spark, source), target
        ),
    }[job]

    def append_to_bronze(offset: int) -> None:
        bronze_df = bronze.rows_for(
            table(spark, "raw_messages", [message(offset, normalized_trade())]),
            bronze.BRONZE,
        )
        bronze_df.write.parquet(source, "append", "ingest_date")

    append_to_bronze(0)
    run_job()
    run_job()
    append_to_bronze(1)
    with pytest.raises(SettingError, match="made from other rows"):
        run_job()


def test_silver_writes_rejected_rows_once_with_reason(spark, tmp_path):
    row_overrides = [
        {},
        {"product_id": ""},
        {"side": "BUY"},
        {"price": "nan"},
        {"size": 0},
        {"ts_event": "noon"},
    ]
    ticker = {
        "type": "ticker",
        "product_id": "AAA-USD",
        "best_bid": "2",
        "best_ask": "1",
        "time": iso_timestamp(0),
    }
    messages_df = table(
        spark,
        "raw_messages",
        messages(
            [*[normalized_trade(**overrides) for overrides in row_overrides], ticker]
        ),
    )
    outbox = ParquetOutbox(f"{tmp_path}/outbox")
    for _ in range(2):
        assert silver.build_trades(messages_df, str(tmp_path), outbox).count() == 1
    silver.build_quotes(messages_df, str(tmp_path))

    reasons = ["no_product", "bad_side", "bad_price", "bad_size", "no_event_time"]
    rejected_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected_trades"), "kafka_offset", "reason"
    )
    assert sorted(rejected_rows) == list(enumerate(reasons, 1))
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected_quotes"), "reason"
    ) == [("crossed",)]
    assert list_data_files(tmp_path / "trades/load=0/event_date=2024-02-28")
    ((key, value),) = collect_rows(
        outbox.topic(schemas.SILVER_TOPIC).read(spark), "kafka_key", "kafka_value"
    )
    assert (key, json.loads(value)["event_time"]) == (b"AAA-USD", iso_timestamp(0))


def test_apply_corrections_is_idempotent(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "producer_records")
    corrections.load_archive(
        read_table(spark, awkward_dir, "trade_ticks"), str(tmp_path)
    )
    corrections.apply_corrections(records_df, str(tmp_path))
    trades_df = corrections.apply_corrections(records_df, str(tmp_path))
    assert_matches_sql(trades_df, corrections.TRADE_CORRECTIONS_UPSERT_SQL, awkward_dir)
    rejected_ids = collect_rows(
        spark.read.parquet(f"{tmp_path}/unusable_records"), "line_id"
    )
    assert len(rejected_ids) == len(set(rejected_ids)) > 0


@pytest.mark.parametrize(
    "parts", [[[0, 1, 2, 3]], [[0, 2], [1, 3], [0, 2]], [[3, 1], [2], [0]]]
)
def test_corrections_are_independent_of_batching_and_order(spark, tmp_path, parts):
    updates = [("1", "90"), ("1", "100"), ("2", "10"), ("2", "20")]
    corrections.load_archive(
        table(spark, "trade_ticks", [tick(1, size=2.0)]), str(tmp_path)
    )
    for batch in parts:
        records = [
            {
                "line_id": i,
                **normalized_trade(trade_id=updates[i][0], price=updates[i][1]),
            }
            for i in batch
        ]
        trades_df = corrections.apply_corrections(
            table(spark, "producer_records", records), str(tmp_path)
        )
    assert sorted(collect_rows(trades_df, "trade_id", "price", "outcome")) == [
        (1, 100.0, "unchanged"),
        (2, 20.0, "inserted"),
    ]


def test_daily_load_does_not_read_ids_or_bars_of_unrelated_days(spark, tmp_path):
    ticks_df = table(
        spark, "trade_ticks", [tick(1000 * day, day * DAY) for day in range(3)]
    )
    hourly_bars.refresh_bars(ticks_df, str(tmp_path), through=date(2024, 2, 28))
    corrupt_parquet_files(tmp_path)
    hourly_bars.refresh_bars(ticks_df, str(tmp_path))
    bar_table = hourly_bars.open_bar_table(spark, str(tmp_path))
    assert sorted(
        collect_rows(bar_table.read_loads(bar_table.loads()[1:]), "hour_start")
    ) == [(at(DAY),), (at(2 * DAY),)]


def test_daily_load_updates_only_affected_bars(spark, tmp_path):
    late_arrival = {"ts_ingest": at(DAY)}
    first_day = [tick(1, 10), tick(2, HOUR)]
    ticks_df = table(
        spark,
        "trade_ticks",
        [
            *first_day,
            tick(3, 5, price=90.0, **late_arrival),
            tick(4, HOUR, trade_id=2, **late_arrival),
        ],
    )
    columns = ["hour_start", "open_price", "trades", "loads"]

    bars_df = hourly_bars.refresh_bars(
        ticks_df, str(tmp_path), through=date(2024, 2, 28)
    )
    assert sorted(collect_rows(bars_df, *columns)) == [
        (at(0), 100.0, 1, 1),
        (at(HOUR), 100.0, 1, 1),
    ]
    hourly_bars.refresh_bars(ticks_df, str(tmp_path))
    hourly_bars.load_day(ticks_df, str(tmp_path), date(2024, 2, 29))
    bar_table = hourly_bars.open_bar_table(spark, str(tmp_path))
    assert sorted(
        collect_rows(bar_table.read(), "opening.price", "trades", "loads")
    ) == [(90.0, 2, 2), (100.0, 1, 1)]
    assert collect_rows(bar_table.read_loads(bar_table.loads()[1:]), "hour_start") == [
        (at(0),)
    ]


def test_redrive_recovers_from_publish_failure_without_duplicates(spark, tmp_path):
    class FailingPublisher:
        def publish(self, *_batch) -> None:
            raise ConnectionError

    payloads = [
        dead_letter_envelope(normalized_trade(side=" SELL\n")),
        dead_letter_envelope(normalized_trade(side="BUY", price="3d")),
        None,
    ]
    dead_letters_df = table(spark, "dead_letters", messages(payloads))
    outbox = ParquetOutbox(f"{tmp_path}/outbox")
    with pytest.raises(ConnectionError):
        redrive_dead_letters(dead_letters_df, f"{tmp_path}/ledger", FailingPublisher())
    for _ in range(2):
        redrive_dead_letters(dead_letters_df, f"{tmp_path}/ledger", outbox)

    (raw_topic, trade), (parking_topic, dead_letter) = sorted(
        collect_rows(outbox.topic().read(spark), "kafka_topic", "kafka_value")
    )
    assert (raw_topic, json.loads(trade)) == (
        schemas.RAW_TOPIC,
        normalized_trade(side="sell", price=100.5, size=2.0),
    )
    assert (parking_topic, json.loads(dead_letter)["reason"]) == (
        schemas.PARKING_TOPIC,
        "bad_numeric",
    )


def salvaged(spark, path: Path, payloads: list, *columns: str) -> list[tuple]:
    quarantine_df = bronze.rows_for(
        table(spark, "raw_messages", messages(payloads)), bronze.QUARANTINE
    )
    return collect_rows(salvage_quarantine(quarantine_df, str(path)), *columns)


def test_salvage_repairs_and_labels_each_corruption_type(spark, tmp_path):
    # One synthetic trade, deliberately corrupted in six ways.
    text = json.dumps(normalized_trade())
    corrupt_payloads = {
        "cut": text[:-9],
        "headless": text[9:],
        "single_quoted": text.replace('"', "'"),
        "unquoted_value": text.replace('"AAA-USD"', "AAA-USD"),
        "wrapped_in_array": f"[{text}]",
        "double_encoded": json.dumps(text),
    }
    for _ in range(2):
        rows = salvaged(
            spark,
            tmp_path,
            [*corrupt_payloads.values(), None, "words"],
            "repair",
            "product_id",
            "event_time",
        )
        assert_same_rows(
            rows, [(repair, "AAA-USD", at(0)) for repair in corrupt_payloads]
        )


def test_salvage_never_returns_truncated_values(spark, tmp_path):
    # One synthetic trade, deliberately truncated at every position from either end.
    text = '{"type":"trade","product_id":"AAA-USD","side":"buy","price":"100.25","size":12.5,"trade_id":4711,"x":1}'
    fragments = [
        fragment for pos in range(1, len(text)) for fragment in (text[:pos], text[pos:])
    ]
    rows = salvaged(
        spark,
        tmp_path,
        fragments,
        "product_id",
        "price",
        "size",
        "trade_id",
        "time_estimated",
    )
    assert set(rows) == {
        ("AAA-USD", 100.25, 12.5, trade_id, True) for trade_id in (None, 4711)
    }
