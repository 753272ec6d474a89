"""Tests for audit cases that the reference SQL cannot verify. The edge-case payloads are synthetic."""

import math
from collections import Counter

from tapeline.plans.audit.payloads import build_field_inventory
from tapeline.plans.ingest.replay import parse_payloads
from tests.awkward import make_mutated_json_cases
from tests.compare import assert_same_rows, collect_rows
from tests.rows import messages, table

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def test_field_inventory_matches_json_parser_on_mutated_payloads(spark):
    base_json = '{"schema_version":"1.0","a":"12","a": 3,"b":-0.50,"c\\"d":"e:","f":{"g":10},"h":[1],"i":NaN,"j":null}'
    payloads = make_mutated_json_cases(base_json, 1500)
    payloads['{"schema_version":"1","schema_version":2,"":true,"k":"{}"}'] = {
        "schema_version": 2,
        "": True,
        "k": "{}",
    }

    expected = Counter()
    for payload in filter(None, payloads.values()):
        version = (
            payload["schema_version"]
            if isinstance(payload.get("schema_version"), str)
            else None
        )
        expected.update(
            (version, name, JSON_TYPES.get(type(value), "null"))
            for name, value in payload.items()
        )
    rows = collect_rows(
        build_field_inventory(table(spark, "raw_messages", messages(list(payloads))))
    )
    assert {row[:3]: row[3] for row in rows} == expected


def test_failed_cast_does_not_affect_other_fields(spark):
    text = '{"trade_id":1.5,"price":NaN,"size":{"a":1},"best_bid":-Infinity,"best_ask":" 2e1 ","sequence":"7"}'
    parsed_df = parse_payloads(table(spark, "raw_messages", messages([text])))
    rows = collect_rows(
        parsed_df, "trade_id", "price", "size", "best_bid", "best_ask", "sequence_no"
    )
    assert_same_rows(rows, [(None, math.nan, None, -math.inf, 20.0, 7)])
