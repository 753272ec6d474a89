"""Recover trades from quarantined messages.

Repairs only restore JSON structure and never infer values. Any member that may be truncated is dropped,
and the trade is discarded unless its product, price, size and side are all intact.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from tapeline.functions.json_objects import with_column_evaluated_once
from tapeline.functions.numbers import parse_integer
from tapeline.functions.text import empty_as_null, stripped
from tapeline.operators import bronze, payloads
from tapeline.operators.membership import filter_new_offsets
from tapeline.operators.payloads import payload_amount, field
from tapeline.operators.ticks import has_valid_amounts
from tapeline.schemas import POSITION, SIDES
from tapeline.sources.loads import LoadTable
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import read_table

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# A JSON member is known to be complete if its value has a closing quote or bracket, or is followed by a comma.
_COMPLETE_MEMBER = rf"\s*+{_STRING}\s*+:\s*+(?:{_STRING}|\[[^\[\]]*+\]|\{{[^{{}}]*+\}}|[\w.+-]++(?=\s*+,))"
_COMPLETE_MEMBERS = rf"\A\{{{_COMPLETE_MEMBER}(?:\s*+,{_COMPLETE_MEMBER})*+"
_FROM_FIRST_KEY = r'(?s)(?:\A|,)\s*+("\w++"\s*+:.*)'
_UNQUOTED_VALUE = r'("\w++"\s*+:\s*+)(?!(?:true|false|null|NaN|Infinity)\s*+[,}])([A-Za-z_][\w.-]*+)(?=\s*+[,}])'

_FIELDS = [
    "type",
    "source",
    "product_id",
    "trade_id",
    "price",
    "size",
    "side",
    *payloads.TIME_FIELDS,
]


def attempt_repair(text: Column) -> Column:
    """Try to repair malformed JSON, returning a struct of ``repair`` (the suspected defect) and ``repaired_json``."""

    def build_result(repair_type: str, repaired_json: Column) -> Column:
        return struct(
            lit(repair_type).alias("repair"), repaired_json.alias("repaired_json")
        )

    unescaped = get(from_json(concat(lit("["), text, lit("]")), "array<string>"), 0)
    elements = from_json(text, "array<string>")
    with_opening_brace = concat(lit("{"), regexp_extract(text, _FROM_FIRST_KEY, 1))
    with_closing_brace = concat(regexp_extract(text, _COMPLETE_MEMBERS, 0), lit("}"))
    return (
        when(text.startswith('"{'), build_result("double_encoded", unescaped))
        .when(
            text.startswith("["),
            build_result(
                "wrapped_in_array", when(array_size(elements) == 1, elements[0])
            ),
        )
        .when(~text.startswith("{"), build_result("headless", with_opening_brace))
        .when(
            ~text.contains('"'),
            build_result("single_quoted", translate(text, "'", '"')),
        )
        .when(
            text.rlike(_UNQUOTED_VALUE),
            build_result(
                "unquoted_value", regexp_replace(text, _UNQUOTED_VALUE, '$1"$2"')
            ),
        )
        .otherwise(build_result("cut", with_closing_brace))
    )


def recover_trades(quarantine: DataFrame) -> DataFrame:
    """Return the trades that can be parsed from repaired quarantine rows, each tagged with its repair type.

    ``source`` and ``trade_id`` are null if missing. A missing event time falls back to the producer's timestamp,
    with ``time_estimated`` set to true.
    """
    attempts = with_column_evaluated_once(
        quarantine, "attempt", attempt_repair(stripped(col("raw_json")))
    )
    parsed = payloads.with_payload(attempts, _FIELDS, "attempt.repaired_json")
    # A payload truncated at the start may lack its type. Size and side still identify it, since only trades have both.
    is_trade = coalesce(field("type") == "trade", col("attempt.repair") == "headless")
    trades = parsed.filter(is_trade).select(
        "ingest_date",
        *POSITION,
        "attempt.repair",
        empty_as_null(field("source")).alias("source"),
        field("product_id").alias("product_id"),
        parse_integer(field("trade_id")).alias("trade_id"),
        coalesce(payloads.event_time(), "kafka_timestamp").alias("event_time"),
        payloads.event_time().isNull().alias("time_estimated"),
        payload_amount("price").alias("price"),
        payload_amount("size").alias("size"),
        field("side").alias("side"),
        "attempt.repaired_json",
    )
    return trades.filter(
        (col("product_id") != "") & col("side").isin(*SIDES) & has_valid_amounts()
    )


def salvage_quarantine(quarantine: DataFrame, path: str) -> DataFrame:
    """Append newly recovered trades to the table at ``path`` and return it. Quarantine rows are kept for auditing."""
    trades = recover_trades(quarantine)
    table = LoadTable(
        quarantine.sparkSession, path, trades.schema, partition_by=["ingest_date"]
    )
    table.write(filter_new_offsets(trades, table.read()))
    return table.read()


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trades from the raw topic's truncated, misquoted or wrapped messages, tagged with the repair type."""
    messages = read_table(spark, data_dir, "raw_messages")
    quarantine = bronze.rows_for(
        messages, bronze.QUARANTINE, clock=col("kafka_timestamp")
    )
    return salvage_quarantine(quarantine, new_scratch_path(spark, "salvage"))
