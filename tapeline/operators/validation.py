"""Validation rules that a normalized trade must pass before it is published."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tapeline.functions.numbers import parse_amount
from tapeline.schemas import SIDES

# Fields that must not be null or empty, in the order failures are reported.
REQUIRED_FIELDS = [
    "source",
    "type",
    "product_id",
    "price",
    "size",
    "side",
    "ts_event",
    "ts_ingest",
]


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    return coalesce(
        *[
            when(~condition.eqNullSafe(True), lit(name))
            for name, condition in rules.items()
        ]
    )


def with_rejection_reason(trades: DataFrame) -> DataFrame:
    """Add the rejection ``reason``, which is null for valid trades. Amounts may be strings or numbers.

    Only presence and format are checked. Zero, negative and non-finite amounts pass, as does any non-empty timestamp.
    """
    is_string = {name: dtype == "string" for name, dtype in trades.dtypes}

    def is_present(name: str) -> Column:
        return col(name) != "" if is_string[name] else col(name).isNotNull()

    def is_numeric(name: str) -> Column:
        return parse_amount(col(name)).isNotNull() if is_string[name] else lit(True)

    rules = {
        **{f"missing_field:{name}": is_present(name) for name in REQUIRED_FIELDS},
        "bad_type": col("type") == "trade",
        "bad_side": col("side").isin(*SIDES),
        "bad_numeric": is_numeric("price") & is_numeric("size"),
    }
    return trades.withColumn("reason", first_failed_rule(rules))
