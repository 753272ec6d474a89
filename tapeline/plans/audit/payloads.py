"""Profile the fields, JSON types and timestamp formats in producer payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    explode,
    length,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from tapeline.functions.json_objects import (
    STRING_MARKER,
    mark_strings,
    parse_json,
    with_column_evaluated_once,
)
from tapeline.functions.times import ISO_INSTANT_PATTERN, parse_instant
from tapeline.operators import payloads
from tapeline.operators.payloads import TIME_FIELDS, field
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import parse_timestamp_sql, payload_sql

# Matches a JSON member, other than schema_version, with a simple string or numeric value. The groups capture its key
# and the string's quotes or the number's first digit. Keeping only these preserves JSON validity and value types.
_PLAIN_MEMBER = (
    r'("(?!schema_version")\w++": ?)'
    r'(?:(")\w[\w.:+-]*+(")|-?(?:(0)|([1-9])\d*+)(?:\.\d++)?(?:e[+-]\d++)?(?=[,}]))'
)


def count_time_formats(messages: DataFrame) -> DataFrame:
    """Count payloads by source, timestamp field, time zone and fractional-second precision.

    ``time_field`` is ``none`` if no field contains a valid timestamp.
    """
    parsed = payloads.with_payload(messages, ["source", *TIME_FIELDS]).filter(
        ~payloads.is_corrupt()
    )
    with_timestamps = with_column_evaluated_once(
        parsed,
        "instants",
        struct(*[parse_instant(field(name)).alias(name) for name in TIME_FIELDS]),
    )
    timestamps = {name: col("instants")[name] for name in TIME_FIELDS}
    time_field = coalesce(
        *[when(ts.isNotNull(), name) for name, ts in timestamps.items()], lit("none")
    )
    raw_timestamp = coalesce(
        *[when(ts.isNotNull(), field(name)) for name, ts in timestamps.items()]
    )
    event_time = coalesce(*timestamps.values())
    return with_timestamps.groupBy(
        field("source").alias("source"),
        time_field.alias("time_field"),
        regexp_extract(raw_timestamp, ISO_INSTANT_PATTERN, 2).alias("zone_text"),
        length(regexp_extract(raw_timestamp, ISO_INSTANT_PATTERN, 1)).alias(
            "fraction_digits"
        ),
    ).agg(
        count("*").alias("messages"),
        F.min(event_time).alias("first_event"),
        F.max(event_time).alias("last_event"),
    )


def build_field_inventory(messages: DataFrame) -> DataFrame:
    """Count messages by schema version, top-level field and JSON type, with first and last seen timestamps."""
    # There are few distinct payload structures, so strip the values, aggregate, and parse only the resulting templates.
    template = regexp_replace(
        col("kafka_value").cast("string"), _PLAIN_MEMBER, "$1$2$3$4$5"
    )
    template_counts = messages.groupBy(template.alias("outline")).agg(
        count("*").alias("n"),
        F.min("kafka_timestamp").alias("first"),
        F.max("kafka_timestamp").alias("last"),
    )
    members = parse_json(mark_strings(col("outline")), "map<string, string>")
    parsed = with_column_evaluated_once(
        template_counts, "members", map_entries(members)
    )
    version_entries = F.filter(
        "members", lambda member: member["key"] == f"{STRING_MARKER}schema_version"
    )
    version = try_element_at(version_entries, lit(-1))["value"]
    json_types = transform("members.value", _json_type)
    payload_schemas = parsed.withColumns(
        {"version": version, "names": col("members.key"), "types": json_types}
    )

    # For duplicate JSON keys, use the type of the last value.
    fields = payload_schemas.withColumn("name", explode(array_distinct("names")))
    index_from_end = array_position(reverse("names"), col("name")).cast("int")
    return fields.groupBy(
        _strip_string_marker(col("version")).alias("schema_version"),
        _strip_string_marker(col("name")).alias("field_name"),
        element_at("types", -index_from_end).alias("json_type"),
    ).agg(
        F.sum("n").alias("messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's timestamp fields and formats, and how many messages have no valid event time."""
    return count_time_formats(read_table(spark, data_dir, "raw_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed under each schema version, and when they first appeared."""
    return build_field_inventory(read_table(spark, data_dir, "raw_messages"))


def _json_type(marked: Column) -> Column:
    first_char = substring(marked, 1, 1)
    return (
        when(first_char == STRING_MARKER, "string")
        .when(marked.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _strip_string_marker(marked: Column) -> Column:
    """Remove the marker prefix from a string value, or return null for any other JSON type."""
    return when(
        marked.startswith(STRING_MARKER), substr(marked, lit(len(STRING_MARKER) + 1))
    )


EVENT_TIME_AUDIT_SQL = rf"""
    WITH timed AS (
        SELECT payload, {parse_timestamp_sql("(payload->>'time')")} AS a, {parse_timestamp_sql("(payload->>'ts_event')")} AS b,
            CASE WHEN a IS NOT NULL THEN 'time' WHEN b IS NOT NULL THEN 'ts_event' END AS used,
            payload->>used AS text
        FROM ({payload_sql("raw_messages")}) WHERE payload IS NOT NULL
    )
    SELECT payload->>'source' AS source, coalesce(used, 'none') AS time_field,
        if(suffix(text, 'Z'), 'Z', right(text, 6)) AS zone_text,
        CAST(length(regexp_extract(text, '\.(\d+)', 1)) AS INT) AS fraction_digits,
        count(*) AS messages, min(coalesce(a, b)) AS first_event, max(coalesce(a, b)) AS last_event
    FROM timed GROUP BY ALL
"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
    SELECT if(json_type(payload, 'schema_version') = 'VARCHAR', payload->>'schema_version', NULL) AS schema_version,
        field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS messages, min(seen) AS first_seen, max(seen) AS last_seen
    FROM (
        SELECT *, json_type(payload, '/' || field_name) AS kind, kafka_timestamp AT TIME ZONE 'UTC' AS seen
        FROM (SELECT *, unnest(json_keys(payload)) AS field_name FROM ({payload_sql("raw_messages")}))
    )
    GROUP BY ALL
"""
