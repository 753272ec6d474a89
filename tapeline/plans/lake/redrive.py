"""Repair and redrive messages from the dead-letter queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lower, when

from tapeline import schemas
from tapeline.functions.numbers import parse_amount
from tapeline.functions.text import stripped
from tapeline.operators.membership import filter_new_offsets
from tapeline.operators.validation import with_rejection_reason
from tapeline.operators.wire import (
    TradeTopics,
    parse_dead_letters,
    build_trade_messages,
)
from tapeline.schemas import POSITION, TRADE_FIELDS
from tapeline.sources.loads import LoadTable
from tapeline.sources.publishers import ParquetOutbox, Publisher, publish_new_loads
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import REASON_SQL, payload_sql


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Trim and lowercase each rejected trade's type and side, then revalidate the trade.

    The original rejection reason is ignored because it may mask a second error. ``outcome`` is ``republished``,
    ``rejected`` with a new ``reason``, or ``unreadable`` if the dead letter contains no trade.
    """
    normalized_columns = {name: lower(stripped(col(name))) for name in ("type", "side")}
    validated = with_rejection_reason(
        parse_dead_letters(dead_letters).withColumns(normalized_columns)
    )
    outcome = when(~col("has_original"), "unreadable").when(
        col("reason").isNull(), "republished"
    )
    return validated.select(
        *POSITION,
        outcome.otherwise("rejected").alias("outcome"),
        when(col("has_original"), col("reason")).alias("reason"),
        *TRADE_FIELDS,
    )


def redrive_dead_letters(
    dead_letters: DataFrame,
    ledger_path: str,
    publisher: Publisher,
    topics: TradeTopics = TradeTopics(dead_letter=schemas.PARKING_TOPIC),
    clock: Column | None = None,
) -> DataFrame:
    """Redrive the dead letters not yet recorded in the ledger, and return the ledger.

    Repaired trades go to the raw topic. Trades that are still invalid go to a parking topic in new envelopes,
    because the next run would consume them again if they returned to the original dead-letter topic.
    """
    repaired = repair_dead_letters(dead_letters)
    ledger = LoadTable(dead_letters.sparkSession, ledger_path, repaired.schema)
    ledger.write(filter_new_offsets(repaired, ledger.read()))

    def to_messages(entries: DataFrame) -> DataFrame:
        parsed_amounts = {name: parse_amount(col(name)) for name in ("price", "size")}
        valid = entries.filter(col("outcome") == "republished").withColumns(
            parsed_amounts
        )
        invalid = entries.filter(col("outcome") == "rejected")
        origin = concat_ws(":", *POSITION)
        return build_trade_messages(valid, origin, topics, clock).union(
            build_trade_messages(invalid, origin, topics, clock)
        )

    publish_new_loads(ledger, publisher, to_messages)
    return ledger.read()


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish dead letters with only case or whitespace errors, and report every message's outcome."""
    root = new_scratch_path(spark, "redrive")
    dead_letters = read_table(spark, data_dir, "dead_letters")
    ledger = redrive_dead_letters(
        dead_letters, f"{root}/ledger", ParquetOutbox(f"{root}/outbox")
    )
    return ledger.select(
        *POSITION, "outcome", col("reason").alias("new_reason"), "product_id", "side"
    )


DEAD_LETTER_REDRIVE_SQL = rf"""
    WITH letters AS (SELECT *, payload->'original' AS trade FROM ({payload_sql("dead_letters")})),
    repaired AS (
        SELECT kafka_topic, kafka_partition, kafka_offset, coalesce(json_type(trade) = 'OBJECT', false) AS has_trade,
            trade->>'source' AS source, trade->>'product_id' AS product_id, trade->>'price' AS price,
            trade->>'size' AS size, trade->>'ts_event' AS ts_event, trade->>'ts_ingest' AS ts_ingest,
            lower(trim(trade->>'type', e' \t\r\n')) AS type, lower(trim(trade->>'side', e' \t\r\n')) AS side
        FROM letters
    )
    SELECT kafka_topic, kafka_partition, kafka_offset,
        CASE WHEN NOT has_trade THEN 'unreadable' WHEN new_reason IS NULL THEN 'republished' ELSE 'rejected' END
            AS outcome,
        new_reason, product_id, side
    FROM (SELECT *, CASE WHEN has_trade THEN {REASON_SQL} END AS new_reason FROM repaired)
"""
