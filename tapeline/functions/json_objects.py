"""JSON object parsing and serialization.

Fields are parsed as strings, so a type mismatch in one field does not affect the others.
"""

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    transform,
    when,
)

CORRUPT_RECORD_FIELD = "_malformed"
STRING_MARKER = "s"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_TOKEN_PATTERN = rf'(?s)"({_STRING_CONTENT_PATTERN})"'
# Group 1 captures everything before the next unquoted NaN or Infinity value, group 2 the literal itself.
_NON_FINITE_PATTERN = rf'(?s)\G((?:"{_STRING_CONTENT_PATTERN}"|[^"NI-]++|-(?!I))*+)(NaN|-?Infinity)(?!\s*:)'
# The sentinel is random so that input cannot forge it to close its own wrapper or inject another.
_END_SENTINEL = secrets.token_hex(8)


def parse_json(text: Column, schema: str) -> Column:
    """Parse standard JSON, also accepting unquoted NaN, Infinity and -Infinity, which are read verbatim.

    These literals are quoted before parsing because Spark's ``allowNonNumericNumbers`` also accepts other tokens, and
    returns them with quotes that a real string value could contain too.
    """
    has_non_finite = text.contains("NaN") | text.contains("Infinity")
    quoted = when(
        has_non_finite, regexp_replace(text, _NON_FINITE_PATTERN, '$1"$2"')
    ).otherwise(text)
    return from_json(quoted, schema, _STRICT_JSON_OPTIONS)


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object strictly, falling back to ``parse_json`` and its regex scan only for corrupt records.

    ``schema`` must be a struct that includes ``CORRUPT_RECORD_FIELD``.
    """

    def reparse_if_corrupt(parsed: Column) -> Column:
        return when(parsed[CORRUPT_RECORD_FIELD].isNull(), parsed).otherwise(
            parse_json(parsed[CORRUPT_RECORD_FIELD], schema)
        )

    return transform(
        array(from_json(text, schema, _STRICT_JSON_OPTIONS)), reparse_if_corrupt
    )[0]


def string_struct_type(field_names: Sequence[str]) -> str:
    """Return the DDL for a struct with one string field per name."""
    return "struct<" + ", ".join(f"`{name}`: string" for name in field_names) + ">"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines an ordinary column's expression into every filter that it pushes down. It cannot push
    a filter through a generator, so a one-element ``explode`` keeps a single evaluation in the plan.
    """
    return df.select("*", explode(array(expr)).alias(name))


def parse_leading_object(text: Column, fields: Sequence[str] = ()) -> Column:
    """Parse the object at the start of ``text``, ignoring trailing content. Check the result with ``is_intact``."""
    return parse_object(text, string_struct_type([*fields, CORRUPT_RECORD_FIELD]))


def is_intact(parsed: Column) -> Column:
    """Return whether ``parse_leading_object`` found a well-formed object. Never null."""
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_FIELD].isNull()


def parse_single_value(
    text: Column, data_type: str, string_field: str | None = None
) -> Column:
    """Parse ``text`` as exactly one JSON value. Return a one-element array, or an empty array on failure.

    ``data_type`` must be ``string`` or a struct that includes ``string_field``. Spark ignores anything after the first
    value, so the input is wrapped in a JSON array and followed by a sentinel. Trailing content then either makes the
    array malformed or displaces the sentinel from the second position.
    """

    def is_single_value(wrapper: Column) -> Column:
        second_item = get(wrapper[_END_SENTINEL], 1)
        return is_intact(wrapper) & (
            (second_item[string_field] if string_field else second_item)
            == _END_SENTINEL
        )

    sentinel_json = json.dumps(
        {string_field: _END_SENTINEL} if string_field else _END_SENTINEL
    )
    wrapped = concat(lit(f'{{"{_END_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    parsed = parse_object(
        wrapped, f"`{_END_SENTINEL}` array<{data_type}>, {CORRUPT_RECORD_FIELD} string"
    )
    return transform(
        F.filter(array(parsed), is_single_value),
        lambda wrapper: get(wrapper[_END_SENTINEL], 0),
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including object keys, with ``STRING_MARKER``.

    This keeps strings distinguishable from numbers, objects and arrays once all values are parsed as text.
    """
    return regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{STRING_MARKER}$1"')


def to_compact_json(record: Column) -> Column:
    """Serialize a struct to compact JSON, preserving null fields."""
    return to_json(record, {"ignoreNullFields": "false"})
