"""A small synthetic dataset of edge cases: ties, duplicates, gaps and corrupt records.

The data is skewed: one product has half of the ticks, a quarter of all ticks share one timestamp, and the second day
has no trades.
"""

import json
import math
import random
from datetime import timedelta

from tapeline import schemas
from tests import rows
from tests.rows import (
    DAY,
    HOUR,
    at,
    exchange_trade,
    dead_letter_envelope,
    iso_timestamp,
    normalized_trade,
    trade_frame,
)

PRODUCTS = [
    "AAA-USD",
    "BBB-USD",
    "AAA-BBB",
    "AAA-EUR",
    "EUR-USD",
    "CCC-BBB",
    "XXX-YYY",
    "aaa-usd",
    "ÅÅÅ‐USD",
    "",
]
SOURCES = ["north", "south", "Östlich", "west"]
INVALID_AMOUNTS = [0.0, -1.0, math.nan, math.inf]

# Deliberately corrupted message values.
CORRUPT_VALUES = [
    None,
    "",
    " \t\r\n",
    "null",
    "7",
    '"text"',
    '[{"type": "trade"}]',
    "plain words",
    '{"type": "trade", "product_id": AAA-USD}',
    "{'type': 'trade'}",
    '{"type": "trade", "product_id": "AAA',
    json.dumps(normalized_trade())[:-9],
    b"\xff\xfe{}",
]

# Edge-case payloads that still start with a well-formed JSON object.
EDGE_CASE_PAYLOADS = [
    "{}",
    '\n {"type": "trade", "product_id": " AAA-USD"} and more',
    '{"Type": "trade", "extra": {"a": [1, "}"]}, "flag": true, "list": [], "schema_version": 2}',
    json.dumps(normalized_trade(trade_id=901)).replace('"trade"', '"tr\\u0061de"'),
    normalized_trade(trade_id=None),
    normalized_trade(trade_id=None),
    normalized_trade(trade_id=str(2**63), source=""),
    normalized_trade(
        trade_id=902,
        price=" 1e2 ",
        time="yesterday",
        schema_version="1.1.0",
        note="x" * 40_000,
    ),
    normalized_trade(trade_id=903, time="2024-02-28T02:00:00.123456789+02:00"),
    normalized_trade(
        price="3d",
        size=None,
        side="BUY",
        ts_event="2024-02-30T00:00:00Z",
        product_id="aaa_usd",
    ),
]

_rng = random.Random(7)


def make_mutated_json_cases(text: str, count: int) -> dict[str, dict | None]:
    """Map random single-edit mutations of ``text`` to the leading JSON object that Python parses from each, or None."""
    rng, cases = random.Random(10), {}
    for index in rng.choices(range(len(text)), k=count):
        mutated = (
            text[:index]
            + rng.choice(["", *'"\\,:{}0 7.-e'])
            + text[index + rng.randint(0, 2) :]
        )
        try:
            value, _ = json.JSONDecoder().raw_decode(mutated.lstrip())
        except ValueError:
            value = None
        cases[mutated] = value if isinstance(value, dict) else None
    return cases


def _random_product() -> str:
    return _rng.choice(PRODUCTS) if _rng.random() < 0.55 else PRODUCTS[0]


def _random_event_time() -> float:
    """Return a time in seconds, usually a multiple of 0.5 near the hour, so ages and gaps often hit boundary values."""
    if _rng.random() < 0.25:
        return 2 * DAY + HOUR
    hour = _rng.choice([1, 2, 3, 23, 49, 50, 51, 71, 72, 73])
    return (
        hour * HOUR + 30 * _rng.randint(-14, 14) + _rng.choice([0, 0, 0.5, 1, 0.000001])
    )


def _maybe_edge_case(default: object, edge_cases: list) -> object:
    return _rng.choice(edge_cases) if _rng.random() < 0.05 else default


def _random_arrival_time(seconds: float) -> float:
    return seconds + _maybe_edge_case(_rng.choice([0, 0.25, 2]), [-3, 90, DAY])


def _make_ticks() -> list[dict]:
    ticks = []
    for tick_id in _rng.sample(range(-50, 5000), 1500):
        seconds = _random_event_time()
        tick = rows.tick(
            tick_id,
            _maybe_edge_case(seconds, [None]),
            source=_rng.choice(SOURCES),
            product_id=_random_product(),
            trade_id=_maybe_edge_case(_rng.randint(-20, 400), [None, None, 2**62]),
            price=_maybe_edge_case(
                _rng.randint(390, 410) / 4, [*INVALID_AMOUNTS, 250.0, 0.5]
            ),
            size=_maybe_edge_case(
                _rng.randint(1, 40) / 8, [*INVALID_AMOUNTS, 1e-10, 1e6]
            ),
            side=_maybe_edge_case(_rng.choice(schemas.SIDES), ["BUY", "", "hold"]),
            ts_ingest=at(_random_arrival_time(seconds)),
        )
        ticks.append(
            _maybe_edge_case(
                tick, [{**_rng.choice(ticks or [tick]), "tick_id": tick_id}]
            )
        )
    return ticks


def _make_quotes() -> list[dict]:
    quotes = []
    for quote_id in _rng.sample(range(5000), 900):
        seconds = _random_event_time()
        bid = _rng.randint(390, 408) / 4
        fields = {
            "source": _rng.choice(SOURCES),
            "product_id": _maybe_edge_case(_random_product(), [None]),
            "sequence_no": _maybe_edge_case(_rng.randint(1, 300), [None]),
            "best_bid": _maybe_edge_case(bid, [*INVALID_AMOUNTS, None]),
            "best_ask": _maybe_edge_case(
                bid + _rng.randint(0, 3) / 4, [*INVALID_AMOUNTS, None, 1.0]
            ),
            "volume_24h": _maybe_edge_case(float(quote_id), [None, math.nan]),
            "ts_ingest": at(_random_arrival_time(seconds)),
        }
        quotes.append(rows.quote(quote_id, _maybe_edge_case(seconds, [None]), **fields))
    return quotes


def _make_payload() -> dict:
    event_id = _rng.randint(1, 150)
    price = _rng.randint(390, 410) / 4
    time = iso_timestamp(_random_event_time())
    common_fields = {
        "product_id": _random_product(),
        "price": _maybe_edge_case(price, ["n/a", "0", "inf", None]),
    }
    if _rng.random() < 0.3:
        quote_fields = {
            "best_bid": _maybe_edge_case(str(price), ["0", "999"]),
            "best_ask": str(price + 1),
            "volume_24h": "nan",
        }
        return {
            "type": "ticker",
            "sequence": _maybe_edge_case(event_id, [None, "12", 1.5]),
            **common_fields,
            **quote_fields,
            "time": time,
        }
    return normalized_trade(
        trade_id=_rng.choice([event_id, str(event_id)]), ts_event=time, **common_fields
    )


def _make_topic_messages(topic: str, values: list) -> list[dict]:
    """Build Kafka messages with offset gaps and out-of-order timestamps."""
    last_offsets, messages = [10, 2**40, 0], []
    for value in _rng.sample(values, len(values)):
        partition = _rng.choice([0, 0, 1, 2])
        last_offsets[partition] += _maybe_edge_case(1, [2, 70])
        key = _maybe_edge_case(_random_product().encode(), [None, b"\xff"])
        kafka_fields = {
            "kafka_topic": topic,
            "kafka_partition": partition,
            "kafka_key": key,
        }
        messages.append(
            rows.message(
                last_offsets[partition],
                value,
                round(_random_event_time()),
                **kafka_fields,
            )
        )
    return messages


def _make_invalid_trade() -> dict:
    overrides = [(name, blank) for name in schemas.TRADE_FIELDS for blank in (None, "")]
    overrides += 4 * [
        ("side", " SELL\t"),
        ("type", "Trade"),
        ("price", "0x1p4"),
        ("size", " -inf"),
        ("side", "hold"),
    ]
    return normalized_trade(**dict(_rng.sample(overrides, _rng.randint(1, 2))))


def _make_records(ticks: list[dict]) -> list[dict]:
    trades = [_make_invalid_trade() for _ in range(60)]
    for tick in _rng.choices(ticks, k=200):
        fields = {
            name: str(tick[name])
            for name in ("source", "product_id", "trade_id", "price", "size", "side")
        }
        fields["ts_event"] = tick["ts_event"] and f"{tick['ts_event'].isoformat()}Z"
        overrides = _rng.choice(
            [{}, {}, {"price": "7"}, {"source": "fourth"}, {"trade_id": "0042"}]
        )
        trades.append(normalized_trade(**fields | overrides))
    records = [{"line_id": line_id, **trade} for line_id, trade in enumerate(trades)]
    return records + records[::9]


def _make_frames() -> list[dict]:
    edge_cases = [
        None,
        5,
        "text",
        [exchange_trade()],
        {},
        exchange_trade(price="n/a"),
        exchange_trade(side=""),
        exchange_trade(side=" buy"),
    ]
    edge_cases += [
        exchange_trade(time=""),
        exchange_trade(time="noon", trade_id=12),
        exchange_trade(price=0.0004, size="-INF"),
    ]
    payloads = [value for value in CORRUPT_VALUES if not isinstance(value, bytes)]
    payloads += [
        {"type": "heartbeat"},
        {"type": "status"},
        {"type": "error", "trades": [exchange_trade()]},
        {},
    ]
    payloads += [
        trade_frame(trades)
        for trades in (None, [], "none", exchange_trade(), edge_cases)
    ]
    payloads += [
        json.dumps(trade_frame([exchange_trade()])) + " and more",
        trade_frame([exchange_trade()], product_id=None),
    ]
    for _ in range(80):
        trades = [
            _maybe_edge_case(exchange_trade(trade_id=str(n)), edge_cases)
            for n in range(_rng.randint(1, 5))
        ]
        payloads.append(trade_frame(trades, product_id=_random_product()))
    return [
        rows.frame(frame_id, payload, _random_event_time())
        for frame_id, payload in enumerate(payloads)
    ]


def _make_log_lines(messages: list[dict]) -> list[dict]:
    lines = [
        {"msg": schemas.DELIVERED, **{name: message[name] for name in schemas.POSITION}}
        for message in messages[::2]
    ]
    lines += [
        line | {"kafka_offset": _rng.choice([None, 5, 999])} for line in lines[:30]
    ]
    lines += 5 * [
        {"msg": schemas.FAILED, "kafka_topic": schemas.RAW_TOPIC},
        {"msg": schemas.RUN_EXIT},
    ]
    lines += 30 * [{"msg": schemas.CONNECTION_OPEN}]
    lines += 15 * [
        {"msg": schemas.CONNECTION_ERROR, "attempt": n, "sleep_ms": 500}
        for n in (1, 2, 3, None)
    ]
    lines = [
        {
            "run_id": _rng.randint(1, 4),
            "logged_at": at(_random_event_time()),
            "log_level": "info",
            **line,
        }
        for line in lines
    ]
    return lines + lines[::7]


def _make_positions(raw_messages: list[dict]) -> list[dict]:
    positions = []
    for sink, partitions in (
        ("bronze", (0, 1, 2)),
        ("quarantine", (0, 1)),
        ("Bronze", (2,)),
    ):
        for batch_id in range(8):
            for partition in partitions:
                offsets = [
                    message["kafka_offset"]
                    for message in raw_messages
                    if message["kafka_partition"] == partition
                ]
                offset_fields = {
                    "kafka_partition": partition,
                    "end_offset": offsets[batch_id * 9] + batch_id % 2,
                }
                batch_fields = {
                    "sink": sink,
                    "batch_id": batch_id,
                    "batch_time": at(round(_random_event_time())),
                }
                positions.append(
                    {
                        **batch_fields,
                        "kafka_topic": schemas.RAW_TOPIC,
                        **offset_fields,
                        "is_committed": batch_id < 7,
                    }
                )
    return positions


def _make_history(raw_messages: list[dict]) -> list[dict]:
    bronze_rows = []
    for message in raw_messages[:300]:
        for _ in range(_rng.choice([0, 1, 1, 1, 2, 3])):
            time = message["kafka_timestamp"] + timedelta(days=_rng.randint(0, 1))
            value = message["kafka_value"]
            decoded_fields = {
                "kafka_key": "AAA-USD",
                "raw_json": None if value is None else value.decode(errors="replace"),
            }
            metadata = {
                "ingest_time": time,
                "ingest_date": time.date(),
                "source": "old-job",
                "symbol": "AAA-USD",
            }
            bronze_rows.append(
                {
                    **message,
                    **decoded_fields,
                    **metadata,
                    "event_time": _rng.choice([None, at(2 * DAY + HOUR)]),
                }
            )
    # Messages past the topic's retention, some of them re-ingested with a different or null key.
    expired_rows = [
        {**row, "kafka_offset": row["kafka_offset"] - 10**6} for row in bronze_rows[:40]
    ]
    return [
        *bronze_rows,
        *expired_rows,
        *(
            {**row, "kafka_key": key}
            for row in expired_rows[::3]
            for key in (None, "", "é")
        ),
    ]


def _make_tables() -> dict[str, list[dict]]:
    ticks = _make_ticks()
    raw_messages = _make_topic_messages(
        schemas.RAW_TOPIC,
        [
            *2 * CORRUPT_VALUES,
            *EDGE_CASE_PAYLOADS,
            *[_make_payload() for _ in range(500)],
        ],
    )
    envelopes = [
        dead_letter_envelope(_make_invalid_trade(), _rng.choice(["bad_side", "", None]))
        for _ in range(90)
    ]
    dead_letters = _make_topic_messages(
        schemas.DEAD_LETTER_TOPIC,
        [
            *CORRUPT_VALUES,
            *envelopes,
            dead_letter_envelope(None),
            dead_letter_envelope("text"),
            {},
        ],
    )
    return {
        "raw_messages": raw_messages,
        "dead_letters": dead_letters,
        "feed_frames": _make_frames(),
        "product_list": [
            {"symbol": symbol}
            for symbol in ("AAA-USD", "\tBBB-USD\n", "AAA-USD", "ZZZ-USD", " ", None)
        ],
        "producer_records": _make_records(ticks),
        "producer_log": _make_log_lines(raw_messages + dead_letters),
        "sink_positions": _make_positions(raw_messages),
        "bronze_history": _make_history(raw_messages),
        "trade_ticks": ticks,
        "quote_ticks": _make_quotes(),
    }


TABLES = _make_tables()
