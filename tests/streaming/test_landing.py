"""Tests for the landing job's starting offsets, recovery and shutdown."""

import logging
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tapeline.operators import bronze
from tapeline.plans.ingest.landing import bronze_stream_ingest, landing_summary
from tapeline.plans.ingest.recovery import (
    get_pending_offset_ranges,
    infer_sink_positions,
    resume_landing,
)
from tapeline.plans.lake.bronze_upkeep import merge_replay
from tapeline.settings import SettingError
from tapeline.sources.tables import table_path
from tapeline.sources.topics import EARLIEST, ParquetTopic
from tapeline.sql_fragments import LANDED_SQL
from tapeline.streaming.landing import LandingPaths, backfill, land, read_landed
from tapeline.streaming.runner import CATCH_UP, run_streams
from tapeline.streaming.sinks import append_sink
from tests.compare import assert_same_rows, connect, collect_rows
from tests.rows import (
    add_file,
    at,
    delete_last_commit,
    delete_last_log_entry,
    messages,
    table,
    create_df,
)

# The malformed message is synthetic test data.
GOOD = '{"product_id": "AAA-USD"}'
BROKEN = '{"product_id": AAA-USD}'
FIRST_TWO = [(0, "bronze"), (1, "quarantine")]
NEXT_TWO = [(2, "bronze"), (3, "quarantine")]


@pytest.fixture
def append(tmp_path):
    """Return a function that appends one valid and one malformed message to the topic at a given offset."""
    return lambda start_offset: add_file(
        tmp_path, "raw_messages", messages([GOOD, BROKEN], start_offset)
    )


@pytest.fixture
def topic(tmp_path, append):
    append(0)
    return ParquetTopic(table_path(tmp_path, "raw_messages"))


@pytest.fixture
def paths(tmp_path):
    return LandingPaths.under(f"{tmp_path}/lake")


def landed(spark, paths) -> list[tuple]:
    return sorted(collect_rows(read_landed(spark, paths), "kafka_offset", "route"))


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_bronze_and_quarantine_match_sql_ignoring_number_format(spark, folder, request):
    def try_parse_float(value):
        try:
            return float(value) if isinstance(value, str) else value
        except ValueError:
            return value

    def parse_amounts(rows: list[tuple]) -> list[tuple]:
        return [
            (*head, *map(try_parse_float, (price, size)), side, text)
            for *head, price, size, side, text in rows
        ]

    data_dir = request.getfixturevalue(folder)
    expected = connect(data_dir).execute(LANDED_SQL).fetchall()
    assert_same_rows(
        parse_amounts(collect_rows(bronze_stream_ingest(spark, data_dir))),
        parse_amounts(expected),
    )


def test_replaying_uncommitted_batch_writes_no_duplicates(spark, topic, paths, append):
    land(spark, topic, paths, start=EARLIEST, interval=CATCH_UP)
    delete_last_commit(paths.checkpoint("bronze"))
    append(2)
    for _ in range(2):
        land(spark, topic, paths, interval=CATCH_UP)
        assert landed(spark, paths) == FIRST_TWO + NEXT_TWO


def test_each_run_ingests_only_new_messages(spark, topic, paths, append):
    def run_and_count() -> list[int]:
        queries = land(spark, topic, paths, start=EARLIEST, interval=CATCH_UP)
        return [
            sum(batch["numInputRows"] for batch in query.recentProgress)
            for query in queries
        ]

    assert (run_and_count(), landed(spark, paths)) == ([2, 2], FIRST_TWO)
    append(2)
    assert (run_and_count(), landed(spark, paths)) == ([2, 2], FIRST_TWO + NEXT_TWO)
    assert (run_and_count(), landed(spark, paths)) == ([0, 0], FIRST_TWO + NEXT_TWO)


def test_summary_counts_rows_written_by_sinks(spark, tmp_path, monkeypatch):
    add_file(tmp_path, "raw_messages", messages([GOOD] * 5 + [BROKEN]))
    assert sorted(collect_rows(landing_summary(spark, tmp_path))) == [
        ("bronze", "AAA-USD", 5),
        ("quarantine", None, 1),
    ]
    monkeypatch.setattr(
        bronze,
        "rows_for",
        lambda *args, orig=bronze.rows_for: orig(*args).filter("kafka_offset < 4"),
    )
    assert collect_rows(landing_summary(spark, tmp_path)) == [("bronze", "AAA-USD", 4)]


def test_rows_merged_between_runs_are_visible_and_not_duplicated(
    spark, topic, paths, append
):
    land(spark, topic, paths, interval=CATCH_UP)
    append(2)
    merge_replay(topic.read(spark), paths.bronze, paths.quarantine)
    append(4)
    land(spark, topic, paths, interval=CATCH_UP)
    assert landed(spark, paths) == [
        *FIRST_TWO,
        *NEXT_TWO,
        (4, "bronze"),
        (5, "quarantine"),
    ]


def test_new_job_skips_backlog_on_first_run_only(spark, topic, paths, append, tmp_path):
    land(spark, topic, paths, interval=CATCH_UP)
    assert landed(spark, paths) == []
    append(2)
    add_file(tmp_path, "raw_messages", messages([GOOD], kafka_partition=1))
    land(spark, topic, paths, interval=CATCH_UP)
    assert landed(spark, paths) == [(0, "bronze"), *NEXT_TWO]


def test_crash_recovery_tolerates_expired_input(spark, topic, paths, append):
    expiring_file = append(10)
    land(spark, topic, paths, start=EARLIEST, interval=CATCH_UP)
    delete_last_commit(paths.checkpoint("bronze"))
    delete_last_log_entry(Path(paths.bronze, "_spark_metadata"))
    expiring_file.unlink()
    append(2)
    land(spark, topic, paths, interval=CATCH_UP)
    assert landed(spark, paths) == [*FIRST_TWO, *NEXT_TWO, (11, "quarantine")]


def test_backfill_respects_batch_cap(spark, topic, paths, append, caplog):
    caplog.set_level(logging.INFO, "tapeline")
    append(2)
    for query in backfill(spark, topic, paths, batch_cap=1):
        assert [batch["numInputRows"] for batch in query.recentProgress] == [2, 2]
    assert landed(spark, paths) == FIRST_TWO + NEXT_TWO
    assert caplog.text.count("batch 1 read 2 rows") == 2


@pytest.mark.parametrize("files", [4, 8])
def test_batch_count_scales_linearly_with_backlog(
    spark, topic, paths, append, monkeypatch, files
):
    file_sizes = [append(2 * i).stat().st_size for i in range(1, files)]
    monkeypatch.setattr(ParquetTopic, "backfill_cap", 5 * max(file_sizes) // 2)
    for query in backfill(spark, topic, paths):
        assert [batch["numInputRows"] for batch in query.recentProgress] == [4] * (
            files // 2
        )


def test_other_jobs_cannot_reuse_live_job_tables(spark, topic, paths, tmp_path):
    land(spark, topic, paths, start=EARLIEST, interval=CATCH_UP)
    with pytest.raises(SettingError, match="folders of its own"):
        backfill(spark, topic, paths, batch_cap=1)
    with pytest.raises(SettingError, match="is in use"):
        land(
            spark,
            topic,
            LandingPaths(paths.bronze, paths.quarantine, f"{tmp_path}/new"),
            start=EARLIEST,
        )


def test_each_sink_resumes_from_its_committed_offset(
    spark, topic, paths, append, tmp_path
):
    append(6)
    base = {
        "sink": "bronze",
        "kafka_topic": "trades.raw",
        "kafka_partition": 0,
        "batch_time": at(0),
    }
    batches = [
        {**base, "batch_id": n, "end_offset": end, "is_committed": n == 1}
        for n, end in ((1, 2), (2, 8))
    ]
    report = resume_landing(
        spark,
        topic,
        table(spark, "sink_positions", batches),
        paths,
        f"{tmp_path}/positions",
    )

    assert sorted(collect_rows(report, "sink", "start_offset", "lost_offsets")) == [
        ("bronze", 2, 4),
        ("quarantine", 0, 4),
    ]
    assert landed(spark, paths) == [(1, "quarantine"), (6, "bronze"), (7, "quarantine")]
    positions_df = spark.read.parquet(f"{tmp_path}/positions")
    assert set(
        collect_rows(positions_df, "batch_id", "end_offset", "is_committed")
    ) == {(3, 8, True)}


def test_empty_partition_keeps_its_committed_offset(spark):
    base = {
        "sink": "bronze",
        "kafka_topic": "trades.raw",
        "batch_id": 0,
        "is_committed": True,
    }
    positions_df = table(
        spark,
        "sink_positions",
        [{**base, "kafka_partition": n, "end_offset": 3} for n in (0, 1)],
    )
    ranges_df = get_pending_offset_ranges(
        table(spark, "raw_messages", messages([GOOD] * 3, 2)), positions_df
    )
    assert sorted(
        collect_rows(
            ranges_df,
            "sink",
            "kafka_partition",
            "start_offset",
            "next_offset",
            "messages_read",
        )
    ) == [
        ("bronze", 0, 3, 5, 2),
        ("bronze", 1, 3, 3, 0),
        ("quarantine", 0, 2, 5, 3),
    ]


def test_inferred_offsets_are_monotonic_and_include_idle_partitions(spark):
    schema = "route string, kafka_topic string, ingest_time timestamp, kafka_partition int, kafka_offset bigint"
    rows = [(at(1), 0, 9), (at(2), 0, 4), (at(2), 1, 0), (at(3), 1, 6)]
    positions_df = infer_sink_positions(
        create_df(spark, schema, [("bronze", "raw", *row) for row in rows])
    )
    expected = [
        (at(1), 0, 10),
        (at(2), 0, 10),
        (at(2), 1, 1),
        (at(3), 0, 10),
        (at(3), 1, 7),
    ]
    assert (
        sorted(
            collect_rows(positions_df, "batch_time", "kafka_partition", "end_offset")
        )
        == expected
    )


@pytest.mark.parametrize(
    "setting",
    [{"source_name": " "}, {"start": "middle"}, {"batch_cap": 0}, {"interval": ""}],
)
def test_rejects_invalid_settings(spark, topic, paths, setting):
    with pytest.raises(SettingError, match=next(iter(setting))):
        land(spark, topic, paths, **{"start": EARLIEST} | setting)


@pytest.mark.parametrize("ending", ["stop request", "one write ends"])
def test_live_job_ingests_new_messages_until_stopped(
    spark, topic, paths, append, ending
):
    def get_input_counts() -> list[int]:
        return [
            sum(batch["numInputRows"] for batch in query.recentProgress)
            for query in spark.streams.active
        ]

    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            land,
            spark,
            topic,
            paths,
            start=EARLIEST,
            interval="100 milliseconds",
            stop=stop_event,
        )
        try:
            wait_until(lambda: get_input_counts() == [2, 2])
            append(2)
            wait_until(lambda: get_input_counts() == [4, 4])
            if ending == "one write ends":
                spark.streams.active[0].stop()
                wait_until(future.done)
        finally:
            stop_event.set()
    assert not any(query.isActive for query in future.result())
    assert landed(spark, paths) == FIRST_TWO + NEXT_TWO


def test_query_failure_stops_all_streams(spark, topic, paths):
    streams = {
        "bronze": topic.stream(spark),
        "quarantine": topic.stream(spark).filter(raise_error("full").isNull()),
    }
    writers = [
        append_sink(df, paths.table(route), paths.checkpoint(route))
        for route, df in streams.items()
    ]
    with pytest.raises(StreamingQueryException):
        run_streams(spark, writers)
    assert spark.streams.active == []
