"""Data quality issues in archived trades that feed validation does not catch: duplicates, id gaps and invalid values."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tapeline.functions.numbers import is_positive
from tapeline.functions.times import utc_date
from tapeline.operators.gaps import find_sequence_gaps
from tapeline.operators.joins import broadcast_if_small, build_lookup_table
from tapeline.operators.membership import build_duplicate_bitmaps, seen
from tapeline.operators.ticks import MARKET_KEY, TRADE_KEY
from tapeline.sources.products import listings
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import LISTINGS_SQL


def find_duplicate_trades(ticks: DataFrame) -> DataFrame:
    """Find trades that were received more than once. ``versions`` > 1 means the duplicates have conflicting values."""
    versions = (
        seen(
            ticks,
            build_lookup_table(build_duplicate_bitmaps(ticks, MARKET_KEY, "trade_id")),
            MARKET_KEY,
            "trade_id",
        )
        .groupBy(*TRADE_KEY, "price", "size", "side", "ts_event")
        .agg(
            count("*").alias("copies"),
            F.min("tick_id").alias("first_tick_id"),
            F.min("ts_ingest").alias("first_seen"),
            F.max("ts_ingest").alias("last_seen"),
        )
    )
    trades = versions.groupBy("source", "product_id", "trade_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_tick_id").alias("first_tick_id"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return trades.filter(col("copies") > 1)


def find_trade_id_gaps(ticks: DataFrame) -> DataFrame:
    """Find the gaps in each market's trade ids, with the event-time range to backfill for each gap."""
    gaps = find_sequence_gaps(ticks, MARKET_KEY, "trade_id", "ts_event", widest=True)
    return gaps.withColumnsRenamed({"lower_time": "from_time", "upper_time": "to_time"})


def count_trade_quality_issues(ticks: DataFrame, product_list: DataFrame) -> DataFrame:
    """Count the ticks with each of six quality issues, and those with none, per source and ingestion date."""
    listed_products = broadcast_if_small(
        listings(product_list).distinct().withColumn("listed", lit(True))
    )
    issue_conditions = {
        "no_trade_id": col("trade_id").isNull(),
        "no_event_time": col("ts_event").isNull(),
        "bad_price": ~is_positive(col("price")),
        "bad_size": ~is_positive(col("size")),
        "future_event": col("ts_event") > col("ts_ingest"),
        "unlisted": col("listed").isNull(),
    }
    return (
        ticks.join(listed_products, "product_id", "left")
        .groupBy("source", utc_date("ts_ingest").alias("ingest_date"))
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ],
            count_if(~reduce(or_, issue_conditions.values())).alias("clean"),
        )
    )


def resent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades received more than once, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_trades(read_table(spark, data_dir, "trade_ticks"))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of exchange trade ids that the feed missed, with the time ranges to backfill."""
    return find_trade_id_gaps(read_table(spark, data_dir, "trade_ticks"))


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that feed validation does not catch, per source and day."""
    return count_trade_quality_issues(
        read_table(spark, data_dir, "trade_ticks"),
        read_table(spark, data_dir, "product_list"),
    )


RESENT_TRADES_SQL = """
    SELECT source, product_id, trade_id, count(*) AS copies, count(DISTINCT (price, size, side, ts_event)) AS versions,
        min(tick_id) AS first_tick_id, min(ts_ingest) AT TIME ZONE 'UTC' AS first_seen,
        max(ts_ingest) AT TIME ZONE 'UTC' AS last_seen
    FROM trade_ticks WHERE trade_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

TRADE_ID_GAPS_SQL = """
    SELECT source, product_id, lag(trade_id) OVER w + 1 AS first_missing, trade_id - 1 AS last_missing,
        trade_id - first_missing AS missing, lag(earliest) OVER w AS from_time, latest AS to_time
    FROM (
        SELECT source, product_id, trade_id, min(ts_event) AT TIME ZONE 'UTC' AS earliest,
            max(ts_event) AT TIME ZONE 'UTC' AS latest
        FROM trade_ticks WHERE trade_id IS NOT NULL GROUP BY 1, 2, 3
    )
    WINDOW w AS (PARTITION BY source, product_id ORDER BY trade_id)
    QUALIFY missing > 0
"""

TRADE_QUALITY_REPORT_SQL = f"""
    SELECT source, CAST(ts_ingest AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS row_count,
        count(*) FILTER (a) AS no_trade_id, count(*) FILTER (b) AS no_event_time, count(*) FILTER (c) AS bad_price,
        count(*) FILTER (d) AS bad_size, count(*) FILTER (e) AS future_event, count(*) FILTER (f) AS unlisted,
        count(*) FILTER (NOT (a OR b OR c OR d OR e OR f)) AS clean
    FROM (
        SELECT *, trade_id IS NULL AS a, ts_event IS NULL AS b, price <= 0 OR NOT isfinite(price) AS c,
            size <= 0 OR NOT isfinite(size) AS d, coalesce(ts_event > ts_ingest, false) AS e, l.product_id IS NULL AS f
        FROM trade_ticks LEFT JOIN (SELECT DISTINCT * FROM ({LISTINGS_SQL})) AS l USING (product_id)
    )
    GROUP BY ALL
"""
