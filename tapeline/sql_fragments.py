"""DuckDB SQL that several queries' ``_SQL`` constants share. Only the tests run it, to compare two engines."""

from tapeline.operators.payloads import TIME_FIELDS
from tapeline.operators.validation import REQUIRED_FIELDS

_OBJECT_PATTERN = r'\{(?:[^{}"]|"(?:[^"\\]|\\.)*"%s)*\}'
_NESTED_OBJECT_PATTERN = _OBJECT_PATTERN % (
    "|" + _OBJECT_PATTERN % ("|" + _OBJECT_PATTERN % "")
)


def utf8_text_sql(data: str) -> str:
    """DuckDB's version of ``utf8_text``, exact unless a value has both invalid bytes and question marks."""
    return f"coalesce(try(decode({data})), replace(decode({data}, 'replace'), '?', chr(65533)))"


def payload_sql(table: str, text: str = utf8_text_sql("kafka_value")) -> str:
    """DuckDB's version of ``with_payload``, for objects nested up to three deep. Also adds ``value_text``."""
    return rf"""
        SELECT * EXCLUDE (head), CASE WHEN json_valid(head) THEN head::JSON END AS payload
        FROM (
            SELECT *, regexp_extract(value_text, '^[ \t\r\n]*({_NESTED_OBJECT_PATTERN})', 1) AS head
            FROM (SELECT *, {text} AS value_text FROM {table})
        )
    """


def parse_timestamp_sql(text: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)"
    )
    instant = f"try_cast({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {instant} END"


def parse_amount_sql(text: str) -> str:
    pattern = r"(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def parse_integer_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '-?\d+') THEN try_cast({text} AS BIGINT) END"


EVENT_TIME_SQL = "coalesce({}, {})".format(
    *[parse_timestamp_sql(f"(payload->>'{name}')") for name in TIME_FIELDS]
)

# The raw topic as it is landed when each message's own timestamp serves as the clock.
LANDED_SQL = f"""
    SELECT CASE WHEN payload IS NULL THEN 'quarantine' ELSE 'bronze' END AS route,
        kafka_timestamp AT TIME ZONE 'UTC' AS ingest_time, CAST(ingest_time AS DATE) AS ingest_date,
        'exchange-ws' AS source, kafka_topic, kafka_partition, kafka_offset, ingest_time AS kafka_timestamp,
        {utf8_text_sql("kafka_key")} AS kafka_key, value_text AS raw_json,
        {EVENT_TIME_SQL} AS event_time, payload->>'product_id' AS symbol, payload->>'type' AS event_type,
        payload->>'price' AS price, payload->>'size' AS size, payload->>'side' AS side,
        CASE WHEN payload IS NULL THEN value_text END AS _corrupt_record
    FROM ({payload_sql("raw_messages")})
"""

DECODED_FRAMES_SQL = """
    SELECT frame_id, received_at AT TIME ZONE 'UTC' AS received_at, frame IS NOT NULL AS decoded,
        frame->>'type' AS type, frame->>'product_id' AS product_id,
        CASE WHEN json_type(frame, 'trades') = 'ARRAY' THEN frame->'$.trades[*]' END AS trades
    FROM (
        SELECT *, CASE WHEN try(json_type(frame_text)) = 'OBJECT' THEN frame_text::JSON END AS frame FROM feed_frames
    )
"""

LISTINGS_SQL = r"""
    SELECT trim(symbol, e' \t\r\n') AS product_id FROM product_list WHERE product_id <> ''
"""

REASON_SQL = f"""
    CASE {" ".join(f"WHEN coalesce({name}, '') = '' THEN 'missing_field:{name}'" for name in REQUIRED_FIELDS)}
        WHEN type <> 'trade' THEN 'bad_type'
        WHEN side NOT IN ('buy', 'sell') THEN 'bad_side'
        WHEN {parse_amount_sql("price")} IS NULL OR {parse_amount_sql("size")} IS NULL THEN 'bad_numeric'
    END
"""

USABLE_TICKS_SQL = """
    SELECT * FROM trade_ticks
    WHERE ts_event IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
"""

# ``seq`` numbers the trades in trade order.
CLEAN_TRADES_SQL = f"""
    SELECT *, ts_event AT TIME ZONE 'UTC' AS ts, CAST(ts_event AT TIME ZONE 'UTC' AS DATE) AS trade_date,
        row_number() OVER (ORDER BY ts_event, trade_id NULLS FIRST, tick_id) AS seq
    FROM (
        SELECT * FROM ({USABLE_TICKS_SQL})
        QUALIFY trade_id IS NULL OR tick_id = min(tick_id) OVER (PARTITION BY source, product_id, trade_id)
    )
"""

VALID_QUOTES_SQL = """
    SELECT *, ts_event AT TIME ZONE 'UTC' AS ts, (best_bid + best_ask) / 2 AS mid,
        row_number() OVER (ORDER BY ts_event, quote_id) AS seq
    FROM quote_ticks
    WHERE product_id IS NOT NULL AND ts_event IS NOT NULL
        AND isfinite(best_bid) AND isfinite(best_ask) AND best_bid > 0 AND best_bid <= best_ask
"""
