"""Text cleaning helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, make_valid_utf8, when

WHITESPACE = " \t\r\n"


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def stripped(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)
