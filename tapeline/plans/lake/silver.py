"""Build the silver tables: typed, validated and deduplicated trades and quotes from the raw topic.

Builds only append rows that are not already stored, so the input can be new messages or a full replay of the topic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lit,
    struct,
    when,
)

from tapeline import schemas
from tapeline.functions.json_objects import to_compact_json
from tapeline.functions.numbers import is_finite, is_positive, parse_integer
from tapeline.functions.text import empty_as_null, utf8_text
from tapeline.functions.times import iso_text, utc_date
from tapeline.operators import payloads
from tapeline.operators.membership import filter_new_offsets, deduplicate_against_table
from tapeline.operators.payloads import payload_amount, field
from tapeline.operators.pruning import build_pruning_predicate
from tapeline.operators.validation import first_failed_rule
from tapeline.operators.wire import build_keyed_messages
from tapeline.schemas import POSITION
from tapeline.sources.loads import LoadTable
from tapeline.sources.publishers import ParquetOutbox, Publisher, publish_new_loads
from tapeline.sources.storage import materialize, new_scratch_path
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import (
    EVENT_TIME_SQL,
    parse_amount_sql,
    parse_integer_sql,
    payload_sql,
)

TRADE_COLUMNS = [
    "source",
    "product_id",
    "trade_id",
    "event_time",
    "price",
    "size",
    "side",
]


def validate_trades(
    messages: DataFrame, default_source: str = schemas.DEFAULT_SOURCE
) -> DataFrame:
    """Parse and validate trade payloads from all producers. ``reason`` is the first failed rule, or null if valid."""
    columns = {
        "source": coalesce(empty_as_null(field("source")), lit(default_source)),
        "product_id": field("product_id"),
        "trade_id": parse_integer(field("trade_id")),
        "event_time": payloads.event_time(),
        "price": payload_amount("price"),
        "size": payload_amount("size"),
        "side": field("side"),
    }
    rules = {
        "no_product": col("product_id") != "",
        "bad_side": col("side").isin(*schemas.SIDES),
        "bad_price": is_positive(col("price")),
        "bad_size": is_positive(col("size")),
        "no_event_time": col("event_time").isNotNull(),
    }
    return _validate_payloads(
        messages,
        "trade",
        ["source", "trade_id", "price", "size", "side"],
        columns,
        rules,
    )


def validate_quotes(messages: DataFrame) -> DataFrame:
    """Parse and validate ticker payloads. ``reason`` is the first failed rule, or null if valid."""
    amount_fields = ["best_bid", "best_ask", "price", "volume_24h"]
    columns = {
        "product_id": field("product_id"),
        "sequence_no": parse_integer(field("sequence")),
        "event_time": payloads.event_time(),
        **{name: payload_amount(name) for name in amount_fields},
    }
    rules = {
        "no_product": col("product_id") != "",
        "bad_bid": is_positive(col("best_bid")),
        "bad_ask": is_positive(col("best_ask")),
        "crossed": col("best_bid") <= col("best_ask"),
        "no_event_time": col("event_time").isNotNull(),
    }
    finite_amounts = {
        name: when(is_finite(col(name)), col(name)) for name in amount_fields
    }
    return _validate_payloads(
        messages, "ticker", ["sequence", *amount_fields], columns, rules
    ).withColumns(finite_amounts)


def build_trades(
    messages: DataFrame,
    root: str,
    publisher: Publisher,
    topic: str = schemas.SILVER_TOPIC,
) -> DataFrame:
    """Bring ``root/trades`` and ``root/rejected_trades`` up to date, publish the new trades, and return all."""
    table = _store(
        validate_trades(messages), root, "trades", "trade_id", ["source", "product_id"]
    )

    def to_messages(trades: DataFrame) -> DataFrame:
        record = struct(*TRADE_COLUMNS).withField("event_time", iso_text("event_time"))
        origin = concat_ws(":", *POSITION)
        return build_keyed_messages(
            trades, lit(topic), to_compact_json(record), origin, current_timestamp()
        )

    publish_new_loads(table, publisher, to_messages)
    return table.read()


def build_quotes(messages: DataFrame, root: str) -> DataFrame:
    """Bring ``root/quotes`` and ``root/rejected_quotes`` up to date, and return all quotes."""
    return _store(
        validate_quotes(messages), root, "quotes", "sequence_no", ["product_id"]
    ).read()


def silver_trades_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver trade table and topic from the raw topic: typed, validated and deduplicated."""
    root = new_scratch_path(spark, "silver")
    messages = read_table(spark, data_dir, "raw_messages")
    return build_trades(messages, root, ParquetOutbox(f"{root}/outbox")).drop(
        "event_date"
    )


def silver_quotes_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated silver table of best bids and asks from the raw topic's tickers."""
    return build_quotes(
        read_table(spark, data_dir, "raw_messages"), new_scratch_path(spark, "silver")
    ).drop("event_date")


def _validate_payloads(
    messages: DataFrame,
    payload_type: str,
    fields: Sequence[str],
    columns: dict[str, Column],
    rules: dict[str, Column],
) -> DataFrame:
    parsed = payloads.filter_by_payload_type(
        messages, payload_type, ["product_id", *payloads.TIME_FIELDS, *fields]
    )
    validated = parsed.withColumns(columns).withColumn(
        "reason", first_failed_rule(rules)
    )
    rejected_json = when(
        col("reason").isNotNull(), utf8_text(col("kafka_value"))
    ).alias("raw_json")
    return validated.select(
        *POSITION, *columns, "kafka_timestamp", "reason", rejected_json
    )


def _store(
    validated: DataFrame,
    root: str,
    table_name: str,
    id_column: str,
    id_scope: Sequence[str],
) -> LoadTable:
    """Store the earliest valid row per ID, and write invalid rows to a reject table. Rows with no ID are all kept."""
    spark = validated.sparkSession
    validated = materialize(validated)

    invalid = validated.filter(col("reason").isNotNull()).select(
        *POSITION, "kafka_timestamp", "reason", "raw_json"
    )
    reject_table = LoadTable(
        spark, f"{root}/rejected_{table_name}", invalid.schema, sort_by="kafka_offset"
    )
    if reject_table.newest() >= 0:
        invalid = filter_new_offsets(
            invalid,
            reject_table.read().filter(
                build_pruning_predicate(invalid, "kafka_offset")
            ),
        )
    reject_table.write(invalid)

    # Rows with no ID are keyed by their Kafka position instead, which also avoids null-key skew.
    fallback_scope = when(
        col(id_column).isNull(), concat_ws(":", *schemas.PARTITION)
    ).otherwise("")
    dedup_columns = {
        "_number": coalesce(id_column, "kafka_offset"),
        "_unnumbered": fallback_scope,
    }
    dedup_scope = ["_unnumbered", *id_scope]
    valid = (
        validated.filter(col("reason").isNull())
        .drop("reason", "raw_json")
        .withColumns(dedup_columns)
    )
    valid = valid.withColumn("event_date", utc_date("event_time"))

    schema = valid.drop("kafka_timestamp", *dedup_columns).schema
    table = LoadTable(
        spark, f"{root}/{table_name}", schema, partition_by=["event_date"]
    )
    table.write(
        deduplicate_against_table(
            valid,
            table,
            dedup_scope,
            "_number",
            ["kafka_timestamp", *POSITION],
            dedup_columns,
        )
    )
    for output_table in (reject_table, table):
        output_table.consolidate()
    return table


SILVER_TRADES_BUILD_SQL = f"""
    SELECT * EXCLUDE (kafka_timestamp)
    FROM (
        SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
            coalesce(nullif(payload->>'source', ''), 'exchange-ws') AS source, payload->>'product_id' AS product_id,
            {parse_integer_sql("(payload->>'trade_id')")} AS trade_id, {EVENT_TIME_SQL} AS event_time,
            {parse_amount_sql("(payload->>'price')")} AS price, {parse_amount_sql("(payload->>'size')")} AS size,
            payload->>'side' AS side
        FROM ({payload_sql("raw_messages")}) WHERE (payload->>'type') = 'trade'
    )
    WHERE product_id <> '' AND side IN ('buy', 'sell') AND event_time IS NOT NULL
        AND isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
    QUALIFY trade_id IS NULL OR row_number() OVER (
        PARTITION BY source, product_id, trade_id ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset
    ) = 1
"""

SILVER_QUOTES_BUILD_SQL = f"""
    SELECT * EXCLUDE (kafka_timestamp)
        REPLACE (if(isfinite(price), price, NULL) AS price, if(isfinite(volume_24h), volume_24h, NULL) AS volume_24h)
    FROM (
        SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, payload->>'product_id' AS product_id,
            {parse_integer_sql("(payload->>'sequence')")} AS sequence_no, {EVENT_TIME_SQL} AS event_time,
            {parse_amount_sql("(payload->>'best_bid')")} AS best_bid, {parse_amount_sql("(payload->>'best_ask')")} AS best_ask,
            {parse_amount_sql("(payload->>'price')")} AS price, {parse_amount_sql("(payload->>'volume_24h')")} AS volume_24h
        FROM ({payload_sql("raw_messages")}) WHERE (payload->>'type') = 'ticker'
    )
    WHERE product_id <> '' AND event_time IS NOT NULL AND isfinite(best_ask) AND best_bid > 0 AND best_bid <= best_ask
    QUALIFY sequence_no IS NULL OR row_number() OVER (
        PARTITION BY product_id, sequence_no ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset
    ) = 1
"""
