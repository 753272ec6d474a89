"""Maintain a table with one row per exchange trade, and upsert corrections from backfilled history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.types import StructType

from tapeline.functions.json_objects import with_column_evaluated_once
from tapeline.functions.numbers import is_positive, parse_amount, parse_integer
from tapeline.functions.times import parse_instant
from tapeline.operators.dedup import first_per_key
from tapeline.operators.joins import build_lookup_table
from tapeline.operators.membership import build_bitmaps, seen
from tapeline.operators.ticks import MARKET_KEY, TRADE_KEY
from tapeline.operators.validation import first_failed_rule
from tapeline.schemas import SIDES
from tapeline.sources.loads import LoadTable
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import parse_amount_sql, parse_timestamp_sql

_CORRECTABLE_COLUMNS = ["price", "size", "side", "ts_event"]
_TRADE_SCHEMA = """
    source string, product_id string, trade_id bigint,
    price double, size double, side string, ts_event timestamp, outcome string,
    line_id bigint, archived struct<price: double, size: double, side: string, ts_event: timestamp>
"""


def open_trade_table(spark: SparkSession, root: str) -> LoadTable:
    """Open the trade table. ``outcome`` is ``unchanged``, ``updated`` or ``inserted``, relative to the archive.

    A restated trade also stores the correction's ``line_id`` and its original ``archived`` values, if any.
    """
    return LoadTable(spark, f"{root}/trades", _TRADE_SCHEMA, key=TRADE_KEY)


def load_archive(ticks: DataFrame, root: str) -> None:
    """Initialize the table with the first tick of each trade that has an ID. No-op if already initialized."""
    ticks_with_id = ticks.filter(col("trade_id").isNotNull()).select(
        "tick_id", *TRADE_KEY, *_CORRECTABLE_COLUMNS
    )
    deduplicated = first_per_key(ticks_with_id, TRADE_KEY, ["tick_id"])
    trades = deduplicated.withColumn("outcome", lit("unchanged")).to(
        StructType.fromDDL(_TRADE_SCHEMA)
    )
    open_trade_table(ticks.sparkSession, root).write(trades, load=0)


def apply_corrections(records: DataFrame, root: str) -> DataFrame:
    """Upsert the latest valid producer record for each trade and return the table.

    A record is applied only if its ``line_id`` exceeds the stored one, so the upsert is idempotent and independent of
    ordering and batching. Invalid records are written to ``root/unusable_records`` with the rejection reason.
    """
    spark = records.sparkSession
    validated = _validate_records(records)

    invalid = (
        validated.filter(col("reason").isNotNull())
        .select(*records.columns, "reason")
        .distinct()
    )
    reject_table = LoadTable(spark, f"{root}/unusable_records", invalid.schema)
    reject_table.write(invalid.join(reject_table.read(), "line_id", "left_anti"))

    valid = validated.filter(col("reason").isNull()).select(
        "line_id", "source", "product_id", "side", "typed.*"
    )
    table = open_trade_table(spark, root)
    # The ID bitmaps are usually small enough to find the restated trades without shuffling the table.
    restated = seen(
        table.read(),
        build_lookup_table(build_bitmaps(valid, MARKET_KEY, "trade_id")),
        MARKET_KEY,
        "trade_id",
    )
    values = struct(*_CORRECTABLE_COLUMNS)
    archived = (
        when(col("line_id").isNull(), values)
        .otherwise(col("archived"))
        .alias("archived")
    )
    existing = restated.select(
        *TRADE_KEY, archived, col("line_id").alias("stored_line")
    )
    joined = first_per_key(valid, TRADE_KEY, [desc("line_id")]).join(
        existing, TRADE_KEY, "left"
    )
    upserts = joined.filter(
        col("stored_line").isNull() | (col("line_id") > col("stored_line"))
    )
    outcome = when(col("archived").isNull(), "inserted").when(
        values == col("archived"), "unchanged"
    )
    table.write(upserts.withColumn("outcome", outcome.otherwise("updated")))
    table.consolidate()
    return table.read().drop("line_id", "archived")


def trade_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the producer records into the archived trades, backfilling gaps and applying corrections."""
    root = new_scratch_path(spark, "corrections")
    load_archive(read_table(spark, data_dir, "trade_ticks"), root)
    return apply_corrections(read_table(spark, data_dir, "producer_records"), root)


def _validate_records(records: DataFrame) -> DataFrame:
    typed_fields = struct(
        when(~col("trade_id").startswith("-"), parse_integer(col("trade_id"))).alias(
            "trade_id"
        ),
        parse_amount(col("price")).alias("price"),
        parse_amount(col("size")).alias("size"),
        parse_instant(col("ts_event")).alias("ts_event"),
    )
    rules = {
        "bad_type": col("type") == "trade",
        **{
            f"missing_field:{name}": col(name) != ""
            for name in ("source", "product_id", "ts_ingest")
        },
        "bad_side": col("side").isin(*SIDES),
        "bad_trade_id": col("typed.trade_id").isNotNull(),
        "bad_price": is_positive(col("typed.price")),
        "bad_size": is_positive(col("typed.size")),
        "no_event_time": col("typed.ts_event").isNotNull(),
    }
    return with_column_evaluated_once(records, "typed", typed_fields).withColumn(
        "reason", first_failed_rule(rules)
    )


TRADE_CORRECTIONS_UPSERT_SQL = f"""
    WITH stored AS (
        SELECT source, product_id, trade_id, price, size, side, ts_event AT TIME ZONE 'UTC' AS ts_event
        FROM trade_ticks WHERE trade_id IS NOT NULL
        QUALIFY tick_id = min(tick_id) OVER (PARTITION BY source, product_id, trade_id)
    ),
    typed AS (
        SELECT line_id, source, product_id, try_cast(trade_id AS BIGINT) AS trade_id, {parse_amount_sql("price")} AS price,
            {parse_amount_sql("size")} AS size, side, {parse_timestamp_sql("ts_event")} AS ts_event
        FROM producer_records
        WHERE type = 'trade' AND source <> '' AND product_id <> '' AND ts_ingest <> '' AND side IN ('buy', 'sell')
            AND regexp_full_match(trade_id, '[0-9]+')
    ),
    fetched AS (
        SELECT * FROM typed
        WHERE trade_id IS NOT NULL AND ts_event IS NOT NULL
            AND isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
        QUALIFY row_number() OVER (PARTITION BY source, product_id, trade_id ORDER BY line_id DESC) = 1
    )
    SELECT source, product_id, trade_id, coalesce(f.price, s.price) AS price, coalesce(f.size, s.size) AS size,
        coalesce(f.side, s.side) AS side, coalesce(f.ts_event, s.ts_event) AS ts_event,
        CASE WHEN s.side IS NULL THEN 'inserted'
            WHEN f.side IS NULL
                OR (f.price = s.price AND f.size = s.size AND f.side = s.side AND f.ts_event = s.ts_event)
                THEN 'unchanged'
            ELSE 'updated' END AS outcome
    FROM stored AS s FULL JOIN fetched AS f USING (source, product_id, trade_id)
"""
