"""Build the tick archives: every landed trade and quote, typed and assigned a sequential id in ingestion order.

Unlike silver, they keep duplicate, late and anomalous rows, which the audits count and the market queries filter.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from tapeline import schemas
from tapeline.functions.numbers import parse_integer
from tapeline.functions.text import empty_as_null
from tapeline.functions.times import parse_instant
from tapeline.operators import bronze, payloads
from tapeline.operators.ordered import row_count, with_running_aggregates
from tapeline.operators.payloads import payload_amount, field
from tapeline.schemas import POSITION, SIDES
from tapeline.sources.storage import (
    materialize,
    new_scratch_path,
    write_derived,
    write_table,
)
from tapeline.sources.tables import read_table, table_path
from tapeline.sql_fragments import (
    EVENT_TIME_SQL,
    parse_amount_sql,
    parse_timestamp_sql,
    parse_integer_sql,
    payload_sql,
)

_QUOTE_AMOUNTS = ["price", "best_bid", "best_ask", "volume_24h"]


def archived_trades(landed: DataFrame) -> DataFrame:
    """Convert bronze rows to trade ticks, requiring a product, a valid side, and a numeric price and size of any value."""
    trade_columns = {
        "schema_version": field("schema_version"),
        "trade_id": parse_integer(field("trade_id")),
        "price": payload_amount("price"),
        "size": payload_amount("size"),
        "side": field("side"),
    }
    trades = _extract_ticks(landed, "trade", trade_columns).filter(
        "product_id <> '' AND price IS NOT NULL AND size IS NOT NULL"
    )
    return _assign_sequential_ids(
        trades.filter(col("side").isin(*SIDES)), "tick_id", schemas.TRADE_TICK
    )


def archived_quotes(landed: DataFrame) -> DataFrame:
    """Convert bronze rows to quote ticks without validation."""
    quote_columns = {
        "sequence": parse_integer(field("sequence")),
        **{name: payload_amount(name) for name in _QUOTE_AMOUNTS},
    }
    quotes = _extract_ticks(landed, "ticker", quote_columns).withColumnRenamed(
        "sequence", "sequence_no"
    )
    return _assign_sequential_ids(quotes, "quote_id", schemas.QUOTE_TICK)


def write_archives(landed: DataFrame, data_dir: str) -> None:
    """Write both archives into a data folder. Each appears whole, and one that was made from other rows is refused."""
    for name, build_archive in (
        ("trade_ticks", archived_trades),
        ("quote_ticks", archived_quotes),
    ):
        write_derived(
            build_archive(landed),
            table_path(data_dir, name),
            bronze.select_landing_keys(landed),
        )


def trade_archive_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic's trades in the typed schema that the market queries read."""
    landed = bronze.with_lineage(read_table(spark, data_dir, "raw_messages"))
    return write_table(
        archived_trades(landed), new_scratch_path(spark, "trade-archive")
    )


def quote_archive_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic's tickers in the typed schema that the market queries read."""
    landed = bronze.with_lineage(read_table(spark, data_dir, "raw_messages"))
    return write_table(
        archived_quotes(landed), new_scratch_path(spark, "quote-archive")
    )


def _extract_ticks(
    landed: DataFrame, payload_type: str, extra_columns: dict[str, Column]
) -> DataFrame:
    """Parse and materialize payloads of one type. A missing source or ingestion time falls back to the lineage columns."""
    common_columns = {
        "source": coalesce(empty_as_null(field("source")), "source"),
        "product_id": field("product_id"),
        "ts_event": payloads.event_time(),
        "ts_ingest": coalesce(parse_instant(field("ts_ingest")), "kafka_timestamp"),
    }
    parsed = payloads.filter_by_payload_type(
        landed, payload_type, ["time", *common_columns, *extra_columns], "raw_json"
    )
    return materialize(
        parsed.withColumns(common_columns | extra_columns).select(
            *POSITION, *common_columns, *extra_columns
        )
    )


def _assign_sequential_ids(
    ticks: DataFrame, id_col: str, schema: StructType
) -> DataFrame:
    return with_running_aggregates(
        ticks, [], ["ts_ingest", *POSITION], **{id_col: row_count()}
    ).select(*schema.names)


_TICKS_SQL = f"""
    SELECT *, coalesce(nullif(payload->>'source', ''), 'exchange-ws') AS source, payload->>'product_id' AS product_id,
        {", ".join(parse_amount_sql(f"(payload->>'{name}')") + f" AS {name}" for name in [*_QUOTE_AMOUNTS, "size"])},
        payload->>'side' AS side, {EVENT_TIME_SQL} AS ts_event,
        coalesce({parse_timestamp_sql("(payload->>'ts_ingest')")}, kafka_timestamp AT TIME ZONE 'UTC') AS ts_ingest
    FROM ({payload_sql("raw_messages")})
"""

TRADE_ARCHIVE_BUILD_SQL = f"""
    SELECT row_number() OVER (ORDER BY ts_ingest, kafka_topic, kafka_partition, kafka_offset) AS tick_id,
        payload->>'schema_version' AS schema_version, source, product_id,
        {parse_integer_sql("(payload->>'trade_id')")} AS trade_id, price, size, side, ts_event, ts_ingest
    FROM ({_TICKS_SQL})
    WHERE (payload->>'type') = 'trade' AND product_id <> '' AND side IN ('buy', 'sell') AND price + size IS NOT NULL
"""

QUOTE_ARCHIVE_BUILD_SQL = f"""
    SELECT row_number() OVER (ORDER BY ts_ingest, kafka_topic, kafka_partition, kafka_offset) AS quote_id, source,
        product_id, {parse_integer_sql("(payload->>'sequence')")} AS sequence_no, price, best_bid, best_ask, volume_24h,
        ts_event, ts_ingest
    FROM ({_TICKS_SQL}) WHERE (payload->>'type') = 'ticker'
"""
