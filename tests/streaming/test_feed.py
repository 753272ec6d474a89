"""Test the feed pipeline from exchange frames to published trades. The malformed frames are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import col

from tapeline.schemas import DEAD_LETTER_TOPIC, RAW_TOPIC
from tapeline.sources.publishers import ParquetOutbox
from tapeline.sources.tables import stream_table
from tapeline.streaming.feed import build_feed_messages, run_feed
from tapeline.streaming.runner import CATCH_UP
from tests.compare import collect_rows
from tests.rows import (
    add_file,
    exchange_trade,
    delete_last_commit,
    frame,
    iso_timestamp,
    normalized_trade,
    table,
    trade_frame,
)


@pytest.fixture
def products(spark):
    return table(
        spark, "product_list", [{"symbol": "AAA-USD"}, {"symbol": " AAA-USD\n"}]
    )


@pytest.fixture
def published(spark, products):
    """Return a function that converts frame payloads to (topic, decoded value) pairs, ordered by origin."""

    def publish(*payloads) -> list[tuple[str, dict]]:
        frames = table(
            spark,
            "feed_frames",
            [frame(frame_id, payload) for frame_id, payload in enumerate(payloads)],
        )
        messages_df = build_feed_messages(
            frames, products, source_name="north", clock=col("received_at")
        ).orderBy("origin")
        return [
            (topic, json.loads(value))
            for topic, value in collect_rows(messages_df, "kafka_topic", "kafka_value")
        ]

    return publish


def test_trade_gets_ingest_metadata_and_inherits_frame_product_id(published):
    trade = normalized_trade(
        trade_id="7",
        price=100.5,
        size=2.0,
        ts_event="2024-02-28T00:00:00Z",
        ts_ingest=iso_timestamp(5),
    )
    assert published(trade_frame([exchange_trade(product_id="other", trade_id=7)])) == [
        (RAW_TOPIC, trade)
    ]


def test_frames_without_subscribed_trades_are_dropped(published):
    trades = [exchange_trade()]
    undecodable = [
        None,
        "",
        "7",
        json.dumps([trade_frame(trades)]),
        json.dumps(trade_frame(trades)) + "}",
    ]
    unsubscribed = [
        trade_frame(trades, type="heartbeat"),
        trade_frame(trades, product_id="aaa-usd"),
    ]
    assert (
        published(
            *undecodable,
            *unsubscribed,
            *map(trade_frame, [None, [], exchange_trade(), json.dumps(trades)]),
        )
        == []
    )


def test_event_time_falls_back_to_ingest_time_only_when_missing(published):
    trades = published(
        trade_frame(
            [
                exchange_trade(time=None),
                exchange_trade(time=""),
                exchange_trade(time="noon"),
            ]
        )
    )
    assert [trade["ts_event"] for _, trade in trades] == [
        iso_timestamp(5),
        iso_timestamp(5),
        "noon",
    ]


@pytest.mark.parametrize(
    "neighbours", [[], [5]], ids=["regular frame", "frame with a scalar"]
)
def test_accepts_non_positive_and_non_finite_prices_as_numbers_or_strings(
    published, neighbours
):
    prices = [0, "-1", math.nan, "nan", -math.inf, " Inf "]
    trades = published(
        trade_frame([*[exchange_trade(price=price) for price in prices], *neighbours])
    )
    accepted_prices = [trade["price"] for topic, trade in trades if topic == RAW_TOPIC]
    assert accepted_prices == [0, -1, "NaN", "NaN", "-Infinity", "Infinity"]


def test_invalid_elements_are_dead_lettered_without_affecting_valid_trades(published):
    elements = [7, None, json.dumps(exchange_trade())]
    elements += [
        exchange_trade(size="n/a", side="hold"),
        exchange_trade(side=""),
        exchange_trade(side=" buy"),
    ]
    *rejected, accepted = published(trade_frame([*elements, exchange_trade()]))
    reasons = [
        *3 * ["missing_field:price"],
        "missing_field:size",
        "missing_field:side",
        "bad_side",
    ]
    assert [(topic, value["reason"]) for topic, value in rejected] == [
        (DEAD_LETTER_TOPIC, reason) for reason in reasons
    ]
    assert accepted[0] == RAW_TOPIC


def test_frame_without_product_id_is_dead_lettered(published):
    dead_letters = published(
        *[trade_frame([exchange_trade()], product_id=blank) for blank in (None, "")]
    )
    assert [value["reason"] for _, value in dead_letters] == 2 * [
        "missing_field:product_id"
    ]


def test_feed_publishes_exactly_once_after_crash(spark, products, tmp_path):
    outbox = ParquetOutbox(f"{tmp_path}/outbox")
    checkpoint = f"{tmp_path}/checkpoint"
    for frame_id in (1, 2):
        add_file(
            tmp_path,
            "feed_frames",
            [
                frame(
                    frame_id,
                    trade_frame([exchange_trade(), exchange_trade(side="hold")]),
                )
            ],
        )
        run_feed(
            stream_table(spark, tmp_path, "feed_frames"),
            products,
            outbox,
            checkpoint,
            interval=CATCH_UP,
        )
        delete_last_commit(checkpoint)
    assert sorted(collect_rows(outbox.topic().read(spark), "origin")) == [
        ("1:0",),
        ("1:1",),
        ("2:0",),
        ("2:1",),
    ]
