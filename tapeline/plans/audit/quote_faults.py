"""Data quality checks for archived quotes, which are not validated at ingestion."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tapeline.functions.numbers import is_positive
from tapeline.functions.times import utc_date
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.operators.ticks import MARKET_KEY
from tapeline.sources.tables import read_table


def count_quote_quality_issues(ticks: DataFrame) -> DataFrame:
    """Count the quotes that fail each quality check, and those that pass all five, per source and ingest date.

    A quote is ``stale_sequence`` if an earlier-ingested quote in its market has an equal or higher sequence number.
    """
    prev_max_sequence = Measure(F.max, "sequence_no", FrameExtent.BEFORE)
    with_prev_max = with_running_aggregates(
        ticks, MARKET_KEY, ["ts_ingest", "quote_id"], highest=prev_max_sequence
    )
    has_valid_prices = coalesce(
        is_positive(col("best_bid")) & is_positive(col("best_ask")), lit(False)
    )
    is_stale = col("product_id").isNotNull() & (col("sequence_no") <= col("highest"))
    issue_conditions = {
        "no_product": col("product_id").isNull(),
        "no_event_time": col("ts_event").isNull(),
        "bad_price": ~has_valid_prices,
        "crossed": has_valid_prices & (col("best_bid") > col("best_ask")),
        "stale_sequence": coalesce(is_stale, lit(False)),
    }
    return with_prev_max.groupBy(
        "source", utc_date("ts_ingest").alias("ingest_date")
    ).agg(
        count("*").alias("row_count"),
        *[
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ],
        count_if(~reduce(or_, issue_conditions.values())).alias("clean"),
    )


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalidly priced, crossed, and duplicate or out-of-order quotes per source and day."""
    return count_quote_quality_issues(read_table(spark, data_dir, "quote_ticks"))


QUOTE_QUALITY_REPORT_SQL = """
    SELECT source, CAST(ts_ingest AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS row_count,
        count(*) FILTER (a) AS no_product, count(*) FILTER (b) AS no_event_time, count(*) FILTER (c) AS bad_price,
        count(*) FILTER (d) AS crossed, count(*) FILTER (e) AS stale_sequence,
        count(*) FILTER (NOT (a OR b OR c OR d OR e)) AS clean
    FROM (
        SELECT *, product_id IS NULL AS a, ts_event IS NULL AS b,
            (isfinite(best_bid) AND best_bid > 0 AND isfinite(best_ask) AND best_ask > 0) IS NOT TRUE AS c,
            NOT c AND best_bid > best_ask AS d,
            NOT a AND (sequence_no <= max(sequence_no) OVER earlier) IS TRUE AS e
        FROM quote_ticks
        WINDOW earlier AS (
            PARTITION BY source, product_id ORDER BY ts_ingest, quote_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    GROUP BY ALL
"""
