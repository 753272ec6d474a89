"""Strict numeric parsing. A plain cast would also accept Java literals such as ``3d`` or ``0x1p4``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_AMOUNT_PATTERN = r"(?i)\A\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)|nan)\s*+\z"
_INTEGER_PATTERN = r"\A-?\d++\z"


def parse_amount(text: Column) -> Column:
    """Parse a double from decimal or scientific notation, ``inf``, ``infinity`` or ``nan``.

    Case and surrounding whitespace are ignored.
    """
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a bigint from ASCII digits with an optional minus sign. Return null on 64-bit overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_finite(amount: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(amount) < math.inf


def is_positive(amount: Column) -> Column:
    """Return whether ``amount`` is positive and finite, using two comparisons that push down to the Parquet scan."""
    return (amount > 0) & (amount < math.inf)
