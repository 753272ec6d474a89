"""Tests that live view results are independent of arrival order, micro-batch boundaries and crashes."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.plans.lake.silver import SILVER_QUOTES_BUILD_SQL, SILVER_TRADES_BUILD_SQL
from tapeline.sources.publishers import ParquetOutbox
from tapeline.sources.tables import stream_table
from tapeline.streaming import quote_views, silence, topic_views, trade_views
from tapeline.streaming.runner import CATCH_UP
from tapeline.streaming.silver import run_silver
from tests.awkward import TABLES
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import (
    HOUR,
    add_file,
    at,
    delete_last_commit,
    iso_timestamp,
    corrupt_parquet_files,
    message,
    normalized_trade,
    quote,
    tick,
)

TRADES = "trade_ticks"
QUOTES = "quote_ticks"
RAW = "raw_messages"
VIEWS = {
    trade_views.minute_bars_job: ([TRADES], trade_views.STREAM_MINUTE_BARS_SQL),
    trade_views.bursts_job: ([TRADES], trade_views.STREAM_TRADE_BURSTS_SQL),
    silence.silence_job: ([TRADES], silence.STREAM_FEED_SILENCE_SQL),
    quote_views.latest_quotes_job: ([QUOTES], quote_views.STREAM_LATEST_QUOTE_SQL),
    quote_views.quote_check_job: (
        [TRADES, QUOTES],
        quote_views.STREAM_TRADE_QUOTE_CHECK_SQL,
    ),
    topic_views.sliding_vwap_job: ([RAW], topic_views.STREAM_SLIDING_VWAP_SQL),
    topic_views.reject_rate_job: (
        [RAW, "dead_letters"],
        topic_views.STREAM_REJECT_RATE_SQL,
    ),
}


def run_with_crash(spark, job, table_names: list[str], data_dir: Path):
    """Stream the edge-case tables in three shuffled chunks, simulating a crash before the second is committed."""
    shuffled = {
        name: random.Random(4).sample(TABLES[name], len(TABLES[name]))
        for name in table_names
    }
    for chunk_ids in ([0, 1], [2]):
        for commits_dir in data_dir.glob("view/**/commits"):
            delete_last_commit(commits_dir.parent)
        for name in table_names:
            for chunk_id in chunk_ids:
                add_file(data_dir, name, shuffled[name][chunk_id::3])
        streams = [
            stream_table(spark, data_dir, name, bytes_per_batch=1)
            for name in table_names
        ]
        result_df = job(*streams, f"{data_dir}/view").run(CATCH_UP)
    return result_df


@pytest.mark.parametrize("job", VIEWS)
def test_view_matches_batch_sql_after_crash_recovery(spark, job, tmp_path, awkward_dir):
    table_names, sql = VIEWS[job]
    assert_matches_sql(
        run_with_crash(spark, job, table_names, tmp_path), sql, awkward_dir
    )


def test_deduplication_keeps_one_input_tick_per_trade(spark, tmp_path):
    deduped_df = run_with_crash(
        spark, trade_views.unique_trades_job, [TRADES], tmp_path
    )
    ticks_by_id = {row["tick_id"]: row for row in TABLES[TRADES]}
    trade_keys = {
        (row["source"], row["product_id"], row["trade_id"])
        for row in ticks_by_id.values()
    }

    rows = collect_rows(deduped_df)
    assert_same_rows(
        rows,
        [
            tuple(ticks_by_id[row[0]][column] for column in deduped_df.columns)
            for row in rows
        ],
    )
    assert_same_rows(
        collect_rows(deduped_df, "source", "product_id", "trade_id"),
        [key for key in trade_keys if key[2] is not None],
    )
    null_key_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/view/unnumbered"), "tick_id"
    )
    assert_same_rows(
        null_key_rows,
        [(tick_id,) for tick_id, row in ticks_by_id.items() if row["trade_id"] is None],
    )


def test_silence_table_is_updated_after_each_batch(spark, tmp_path):
    def run_batch(*ticks: dict) -> list[tuple]:
        add_file(tmp_path, TRADES, ticks)
        silence.silence_job(
            stream_table(spark, tmp_path, TRADES), f"{tmp_path}/view"
        ).run(CATCH_UP)
        gaps_df = silence.silence_table(spark, f"{tmp_path}/view").read()
        return sorted(
            collect_rows(gaps_df, "source", "silent_from", "resumed_at", "duration_us")
        )

    closed_gap = ("north", at(1), at(601), 600_000_000)
    open_gap = ("south", at(1), None, 600_000_000)
    assert run_batch(tick(1, 0), tick(2, 600), tick(3, 0, source="south")) == [
        closed_gap,
        open_gap,
    ]
    assert run_batch(tick(4, 300)) == [open_gap]
    assert set(
        collect_rows(spark.read.parquet(f"{tmp_path}/view/silences/load=1"), "source")
    ) == {("north",)}
    assert run_batch(tick(5, 700)) == [("south", at(1), None, 700_000_000)]


@pytest.mark.parametrize(
    "job, table",
    [
        (trade_views.minute_bars_job, "table"),
        (trade_views.bursts_job, "table"),
        (trade_views.unique_trades_job, "trades"),
        (quote_views.quote_check_job, "checks"),
    ],
)
def test_sparse_batch_does_not_scan_unaffected_history(spark, tmp_path, job, table):
    def run_batch(*hours: int) -> None:
        add_file(tmp_path, TRADES, [tick(1000 * hour, hour * HOUR) for hour in hours])
        add_file(tmp_path, QUOTES, [quote(hour, hour * HOUR) for hour in hours])
        table_names = (
            [TRADES, QUOTES] if job is quote_views.quote_check_job else [TRADES]
        )
        job(
            *[stream_table(spark, tmp_path, name) for name in table_names],
            f"{tmp_path}/view",
        ).run(CATCH_UP)

    run_batch(5, 6)
    run_batch(8)
    for first_load_dir in tmp_path.glob("view/**/load=0"):
        corrupt_parquet_files(first_load_dir)
    run_batch(1, 9)
    assert spark.read.parquet(f"{tmp_path}/view/{table}/load=2").count() == 2
    with pytest.raises(StreamingQueryException):
        run_batch(5)


def test_late_trade_merges_two_existing_bursts(spark, tmp_path):
    for ticks in (
        [tick(1, 0), tick(2, 60), tick(3, 500)],
        [tick(4, 30), tick(5, 0, trade_id=1)],
    ):
        add_file(tmp_path, TRADES, ticks)
        bursts = trade_views.bursts_job(
            stream_table(spark, tmp_path, TRADES), f"{tmp_path}/view"
        ).run(CATCH_UP)
    assert sorted(collect_rows(bursts, "first_time", "last_time", "trades")) == [
        (at(0), at(60), 3),
        (at(500), at(500), 1),
    ]


def test_drops_only_rows_exceeding_max_lateness(spark, tmp_path):
    for times in ([5 * HOUR], [5 * HOUR + 600], [0, 4.5 * HOUR]):
        add_file(
            tmp_path,
            RAW,
            [
                message(int(time), normalized_trade(ts_event=iso_timestamp(time)))
                for time in times
            ],
        )
        stream = stream_table(spark, tmp_path, RAW)
        result_df = topic_views.sliding_vwap_job(
            stream, f"{tmp_path}/view", max_lateness="1 hour"
        ).run(CATCH_UP)
    assert result_df.count() == 3 * 5


def test_silver_stream_matches_batch_build_and_publishes_exactly_once(
    spark, tmp_path, awkward_dir
):
    root = f"{tmp_path}/silver"
    outbox = ParquetOutbox(f"{tmp_path}/outbox")
    rows = sorted(
        TABLES[RAW],
        key=lambda row: (
            row["kafka_timestamp"],
            row["kafka_partition"],
            row["kafka_offset"],
        ),
    )
    for batch in (rows[:300], rows[300:]):
        add_file(tmp_path, RAW, batch)
        run_silver(stream_table(spark, tmp_path, RAW), root, outbox, interval=CATCH_UP)
        delete_last_commit(f"{root}/checkpoint")

    trades, quotes = (
        spark.read.parquet(f"{root}/{name}").drop("load", "event_date")
        for name in ("trades", "quotes")
    )
    assert_matches_sql(trades, SILVER_TRADES_BUILD_SQL, awkward_dir)
    assert_matches_sql(quotes, SILVER_QUOTES_BUILD_SQL, awkward_dir)
    assert outbox.topic("trades.silver").read(spark).count() == trades.count()
