"""Test queries on small inputs against results calculated by hand from their intended behavior."""

import pytest

from tapeline.catalog import get_queries
from tapeline.schemas import (
    CONNECTION_ERROR,
    CONNECTION_OPEN,
    DEAD_LETTER_TOPIC,
    DELIVERED,
    FAILED,
    RUN_EXIT,
)
from tapeline.schemas import RAW_TOPIC as RAW
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    DAY,
    HOUR,
    START,
    add_file,
    at,
    iso_timestamp,
    message,
    messages,
    normalized_trade,
    quote,
    tick,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given tables, runs a named query and collects its rows."""

    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        for table_name, rows in tables.items():
            add_file(tmp_path, table_name, rows)
        return collect_rows(get_queries()[query_name](spark, str(tmp_path)))

    return run_query


def log_line(msg: str, seconds: int, **fields) -> dict:
    return {
        "run_id": 1,
        "logged_at": at(seconds),
        "log_level": "info",
        "msg": msg,
        **fields,
    }


def acknowledgement(
    seconds: int, offset: int | None, topic: str = RAW, **fields
) -> dict:
    return log_line(
        DELIVERED,
        seconds,
        kafka_topic=topic,
        kafka_partition=0,
        kafka_offset=offset,
        **fields,
    )


def position(batch_id: int, seconds: int, end_offset: int, **fields) -> dict:
    defaults = {
        "sink": "bronze",
        "kafka_topic": RAW,
        "kafka_partition": 0,
        "is_committed": True,
    }
    return {
        "batch_id": batch_id,
        "batch_time": at(seconds),
        "end_offset": end_offset,
        **defaults,
        **fields,
    }


# Five messages, ten seconds apart. The bronze sink has consumed the first three; the quarantine sink has consumed none.
TOPIC = [message(offset, "{}", 10 * offset) for offset in range(5)]
POSITIONS = [
    position(1, 25, 1),
    position(2, 30, 3),
    position(3, 50, 5, is_committed=False),
]


def test_delivery_report_deduplicates_log_lines_but_counts_resent_offsets(answer):
    log = [
        acknowledgement(1, 5),
        acknowledgement(1, 5),
        acknowledgement(2, 5),
        acknowledgement(3, 9),
    ]
    log += [log_line(FAILED, 4, kafka_topic=RAW), log_line(CONNECTION_OPEN, 5)]
    expected = [(RAW, 0, 3, 0, 2, 5, 9, at(3)), (RAW, None, 0, 1, 0, None, None, at(4))]
    assert_same_rows(answer("delivery_report", producer_log=log), expected)


def test_reconciliation_reports_only_acknowledged_offsets_missing_from_their_topic(
    answer,
):
    log = [
        acknowledgement(1, 4),
        acknowledgement(2, None),
        acknowledgement(9, 7),
        acknowledgement(3, 7, run_id=2),
    ]
    log += [acknowledgement(4, offset, DEAD_LETTER_TOPIC) for offset in (4, 7)]
    dead_letters = [message(7, "{}", kafka_topic=DEAD_LETTER_TOPIC)]
    lost = answer(
        "delivery_reconciliation",
        producer_log=log,
        raw_messages=TOPIC,
        dead_letters=dead_letters,
    )
    assert_same_rows(lost, [(RAW, 0, 7, at(3), 2), (DEAD_LETTER_TOPIC, 0, 4, at(4), 1)])


def test_replay_orders_by_offset_not_timestamp(answer):
    records = [
        message(70, "é", 1),
        message(3, None, 2, kafka_key=None),
        message(9, b"\xff", 3, kafka_partition=1),
    ]
    assert sorted(answer("raw_topic_replay", raw_messages=records)) == [
        (RAW, 0, 3, 1, at(2), None, None, None),
        (RAW, 0, 70, 2, at(1), "AAA-USD", "é", 2),
        (RAW, 1, 9, 1, at(3), "AAA-USD", "\ufffd", 1),
    ]


def test_sink_lag_counts_offsets_available_at_committed_batch_start(answer):
    lag = answer("sink_lag", raw_messages=TOPIC, sink_positions=POSITIONS)
    assert sorted(lag) == [
        ("bronze", 1, at(25), 1, 2, 2, 0),
        ("bronze", 2, at(30), 1, 1, 1, 0),
    ]


def test_landing_wait_ends_at_first_committed_batch_covering_offset(answer):
    waits = answer("landing_wait", raw_messages=TOPIC, sink_positions=POSITIONS)
    bronze = ("bronze", at(0), 5, 2, (25 + 20 + 10) / 3 * 1e6, 25_000_000)
    assert_same_rows(waits, [bronze, ("quarantine", at(0), 5, 5, None, None)])


def test_backlog_expires_one_week_after_oldest_message(answer):
    risks = answer("retention_risk", raw_messages=TOPIC, sink_positions=POSITIONS)
    bronze = ("bronze", RAW, 0, 2, 4, 3, at(7 * DAY + 30))
    assert sorted(risks) == [bronze, ("quarantine", RAW, 0, 5, 10, 0, at(7 * DAY))]


def test_key_consistency_counts_missing_keys_mismatched_keys_and_partitions_per_product(
    answer,
):
    overrides = [
        {},
        {"kafka_key": b""},
        {"kafka_key": None},
        {"kafka_key": b"BBB-USD", "kafka_partition": 1},
    ]
    records = [
        message(n, normalized_trade(), **fields) for n, fields in enumerate(overrides)
    ]
    assert answer("key_consistency", raw_messages=[*records, message(9, "{}")]) == [
        ("AAA-USD", 4, 2, 1, 2, 0.75)
    ]


def test_unlisted_symbols_match_only_on_normalized_spelling(answer):
    symbols = ["AAA-USD", " aaa/usd", " aaa/usd", "AAB-USD"]
    records = [
        message(n, {"product_id": symbol}, n) for n, symbol in enumerate(symbols)
    ]
    actual = answer(
        "misspelt_symbols", raw_messages=records, product_list=[{"symbol": "AAA-USD\t"}]
    )
    assert sorted(actual) == [
        (" aaa/usd", "AAA-USD", 2, at(1), at(2)),
        ("AAB-USD", None, 1, at(3), at(3)),
    ]


def test_quote_quality_report_counts_each_issue_type(answer):
    issues = [
        {},
        {"product_id": None},
        {"ts_event": None},
        {"best_bid": 0.0},
        {"best_bid": 102.0},
        {"sequence_no": 2},
    ]
    quotes = [
        quote(n, n, **fields) for n, fields in enumerate([*issues, {"best_bid": 101.0}])
    ]
    assert answer("quote_quality_report", quote_ticks=quotes) == [
        ("north", START.date(), 7, 1, 1, 1, 1, 1, 2)
    ]


def test_producer_runs_report_totals_and_final_state(answer):
    errors = [
        log_line(CONNECTION_ERROR, 1 + n, attempt=n, sleep_ms=backoff_ms)
        for n, backoff_ms in ((1, 250), (2, 9))
    ]
    log = [
        log_line(CONNECTION_OPEN, 0),
        acknowledgement(1, 0),
        *errors,
        *errors,
        log_line(FAILED, 4),
    ]
    assert sorted(
        answer("producer_runs", producer_log=[*log, log_line(RUN_EXIT, 9, run_id=2)])
    ) == [
        (1, at(0), at(4), "disconnected", 1, 1, 2, 259, 1),
        (2, at(9), at(9), "exited", 0, 0, 0, 0, 0),
    ]


def test_blackout_is_open_ended_when_source_never_recovers(answer):
    healthy_ticks = [tick(minute, 60 * minute) for minute in range(121)]
    intermittent_ticks = [
        tick(200 + minute, 60 * minute, source="south") for minute in (0, 10, 21)
    ]
    assert sorted(
        answer("source_blackouts", trade_ticks=healthy_ticks + intermittent_ticks)
    ) == [
        ("south", at(11 * 60), at(21 * 60), 10, 10),
        ("south", at(22 * 60), None, 98, 99),
    ]


def test_volume_capture_covers_24_hours_before_latest_quote(answer):
    trades = [
        tick(1, HOUR, size=7.0),
        tick(2, 2 * HOUR, size=50.0),
        tick(3, DAY, size=75.0),
        tick(4, DAY, trade_id=3),
    ]
    quotes = [quote(1, DAY, volume_24h=9.0), quote(2, DAY + HOUR)]
    captured = answer(
        "volume_capture",
        trade_ticks=[*trades, tick(5, DAY + 2 * HOUR)],
        quote_ticks=quotes,
    )
    assert captured == [
        ("north", "AAA-USD", at(DAY).date(), at(DAY + HOUR), 500.0, 125.0, 0.25)
    ]


def test_archives_assign_ids_in_ingest_order_and_retain_anomalous_ticks(answer):
    ticker = {
        "type": "ticker",
        "sequence": 8,
        "best_bid": "3",
        "best_ask": "2",
        "time": iso_timestamp(0),
    }
    late = normalized_trade(ts_ingest=iso_timestamp(9))
    anomalous = normalized_trade(price="-1", trade_id="x", source="")
    records = messages(
        [late, anomalous, normalized_trade(side="BUY"), ticker, "broken"], seconds=5
    )
    assert sorted(answer("trade_archive_build", raw_messages=records)) == [
        (1, "1.0.0", "exchange-ws", "AAA-USD", None, -1.0, 2.0, "buy", at(0), at(1)),
        (2, "1.0.0", "north", "AAA-USD", 1, 100.5, 2.0, "buy", at(0), at(9)),
    ]
    assert answer("quote_archive_build") == [
        (1, "exchange-ws", None, 8, None, 3.0, 2.0, None, at(0), at(5))
    ]
