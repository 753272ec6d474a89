"""Tests for bronze message routing and row contents. The malformed messages are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tapeline import schemas
from tapeline.operators import bronze
from tapeline.sources.tables import read_table
from tests.awkward import CORRUPT_VALUES, EDGE_CASE_PAYLOADS, make_mutated_json_cases
from tests.compare import get_physical_plan, collect_rows
from tests.rows import DAY, at, iso_timestamp, message, messages, table


def landed(spark, rows):
    lineage_df = bronze.with_lineage(
        table(spark, "raw_messages", rows), "job", col("kafka_timestamp")
    )
    return bronze.route_messages(lineage_df).orderBy("kafka_offset")


def test_row_contains_raw_message_lineage_and_extracted_fields(spark):
    text = '{"type":"trade","source":"own","product_id":"A-B","time":"2024-02-28T00:00:07Z","price":"1.50","size":2}'
    bronze_df = landed(spark, [message(9, text, DAY - 1, kafka_key=b"\xff")]).drop(
        "route"
    )
    lineage = (
        at(DAY - 1),
        date(2024, 2, 28),
        "job",
        "trades.raw",
        0,
        9,
        at(DAY - 1),
        "�",
        text,
    )
    assert collect_rows(bronze_df) == [
        (*lineage, at(7), "A-B", "trade", "1.50", "2", None, None)
    ]
    assert bronze_df.schema.simpleString() == schemas.BRONZE.simpleString()


def test_ingest_time_defaults_to_current_time(spark):
    ((ingest_time,),) = collect_rows(
        bronze.with_lineage(table(spark, "raw_messages", messages(["{}"]))),
        "ingest_time",
    )
    assert abs(ingest_time.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


def test_payloads_starting_with_json_object_route_to_bronze(spark):
    assert set(
        collect_rows(
            landed(spark, messages(EDGE_CASE_PAYLOADS)), "route", "_corrupt_record"
        )
    ) == {("bronze", None)}


def test_corrupt_payloads_are_quarantined_intact_without_partially_parsed_fields(spark):
    texts = [
        value.decode(errors="replace") if isinstance(value, bytes) else value
        for value in CORRUPT_VALUES
    ]
    rows = collect_rows(
        landed(spark, messages(CORRUPT_VALUES)),
        "route",
        "raw_json",
        "_corrupt_record",
        "event_type",
    )
    assert rows == [("quarantine", text, text, None) for text in texts]


def test_routing_matches_json_parser_on_mutated_payloads(spark):
    payloads = make_mutated_json_cases(
        '{"a":"x\\ty\\u00e5","product_id":"A-B","n":-10.5e+3,"o":{"p":[true,null,NaN]}}',
        1500,
    )
    expected = [
        ("quarantine", None) if parsed is None else ("bronze", parsed.get("product_id"))
        for parsed in payloads.values()
    ]
    assert (
        collect_rows(landed(spark, messages(list(payloads))), "route", "symbol")
        == expected
    )


def test_extracted_fields_are_not_validated(spark):
    prices = ['"n/a"', '""', "NaN", "-Infinity", "true", '{"a":1}', "null"]
    bronze_df = landed(spark, messages([f'{{"price":{price}}}' for price in prices]))
    assert [price for (price,) in collect_rows(bronze_df, "price")] == [
        "n/a",
        "",
        "NaN",
        "-Infinity",
        "true",
        '{"a":1}',
        None,
    ]


def test_event_time_uses_first_valid_timestamp_field(spark):
    payloads = [
        {"ts_event": iso_timestamp(2), "time": iso_timestamp(1)},
        {"time": "noon", "ts_event": iso_timestamp(2)},
        {"time": 1709078400},
    ]
    assert collect_rows(landed(spark, messages(payloads)), "event_time") == [
        (at(1),),
        (at(2),),
        (None,),
    ]


@pytest.mark.parametrize("route", bronze.ROUTES)
def test_ingestion_plan_has_no_shuffle_or_python_udf(spark, sample_dir, route):
    plan = get_physical_plan(
        bronze.rows_for(read_table(spark, sample_dir, "raw_messages"), route)
    )
    assert "Exchange" not in plan and "Python" not in plan
    initial_parses = plan.count("array(from_json")
    fallback_parses = plan.count("ELSE from_json")
    assert route == bronze.QUARANTINE or (
        initial_parses,
        fallback_parses,
        plan.count("from_json"),
    ) == (1, 1, 2)
