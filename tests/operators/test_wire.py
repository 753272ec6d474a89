"""Tests for trade validation and the trade and dead-letter message formats."""

import json

import pytest
from pyspark.sql.functions import lit

from tapeline.operators.validation import REQUIRED_FIELDS, with_rejection_reason
from tapeline.operators.wire import TradeTopics, parse_dead_letters
from tapeline.plans.ingest.publishing import records_to_messages, trade_republish
from tapeline.schemas import TRADE_FIELDS
from tapeline.settings import SettingError
from tapeline.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    dead_letter_envelope,
    iso_timestamp,
    messages,
    normalized_trade,
    table,
)


def records(spark, row_overrides):
    rows = [
        {"line_id": line_id, **normalized_trade(**overrides)}
        for line_id, overrides in enumerate(row_overrides)
    ]
    return table(spark, "producer_records", rows)


def compact(record: dict) -> bytes:
    return json.dumps(record, separators=(",", ":"), ensure_ascii=False).encode()


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (dict.fromkeys(REQUIRED_FIELDS[start:], blank), f"missing_field:{name}")
        for start, name in enumerate(REQUIRED_FIELDS)
        for blank in (None, "")
    ]
    cases += [
        ({"type": "Trade", "side": "hold", "ts_ingest": ""}, "missing_field:ts_ingest"),
        ({"type": "Trade", "side": "hold", "price": "3d"}, "bad_type"),
        ({"side": " buy", "price": "3d"}, "bad_side"),
        ({"price": "3d"}, "bad_numeric"),
        ({"size": " "}, "bad_numeric"),
        (
            {
                "price": "-1",
                "size": "nan",
                "trade_id": None,
                "schema_version": "",
                "ts_event": " ",
            },
            None,
        ),
    ]
    reasons = collect_rows(
        with_rejection_reason(records(spark, [overrides for overrides, _ in cases])),
        "line_id",
        "reason",
    )
    assert sorted(reasons) == [
        (line_id, reason) for line_id, (_, reason) in enumerate(cases)
    ]


def test_serializes_valid_trades_unchanged_and_rejects_as_dead_letters(spark):
    valid = {"product_id": "Å-USD", "trade_id": None}
    missing_product = {"product_id": ""}
    clock = lit(iso_timestamp(2)).cast("timestamp")
    messages_df = records_to_messages(
        records(spark, [valid, missing_product]), TradeTopics("good", "bad"), clock
    )
    assert collect_rows(
        messages_df.orderBy("origin"), "kafka_topic", "kafka_key", "kafka_value"
    ) == [
        ("good", "Å-USD".encode(), compact(normalized_trade(**valid))),
        (
            "bad",
            None,
            compact(
                dead_letter_envelope(
                    normalized_trade(**missing_product), "missing_field:product_id"
                )
            ),
        ),
    ]


def test_rejects_blank_topic_name():
    with pytest.raises(SettingError, match="dead_letter_topic"):
        TradeTopics("good", " ")


def test_parses_readable_fields_from_malformed_envelopes(spark):
    # The last dead letter is deliberately truncated.
    payloads = [
        dead_letter_envelope({"trade_id": 12, "price": float("nan")}),
        dead_letter_envelope("text"),
        {},
        '{"reason": "bad_side", "orig',
    ]
    parsed_df = parse_dead_letters(
        table(spark, "dead_letters", messages(payloads))
    ).orderBy("kafka_offset")
    assert collect_rows(
        parsed_df, "readable", "has_original", "reason", "trade_id", "price"
    ) == [
        (True, True, "bad_side", "12", "NaN"),
        (True, False, "bad_side", None, None),
        (True, False, None, None, None),
        (False, False, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_republished_ticks_round_trip(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    result_df = trade_republish(spark, data_dir)
    rows = collect_rows(result_df)
    archived_rows = collect_rows(
        read_table(spark, data_dir, "trade_ticks"), *result_df.columns[2:]
    )
    assert_same_rows([row[2:] for row in rows], archived_rows)
    for key, text, _, product_id, trade_id, *_ in rows:
        assert key == (product_id or None)
        assert list(json.loads(text)) == TRADE_FIELDS
        assert json.loads(text)["trade_id"] == (
            None if trade_id is None else str(trade_id)
        )
