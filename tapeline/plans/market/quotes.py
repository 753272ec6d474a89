"""Quote analytics: time-weighted spreads and the consolidated best bid and ask across sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tapeline.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    add_micros,
)
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.operators.slices import SLICE_ID, with_slice_id
from tapeline.operators.ticks import MARKET_KEY, mid_price, read_quotes
from tapeline.sql_fragments import VALID_QUOTES_SQL

_QUOTE_ORDER = ["ts_event", "quote_id"]


def compute_hourly_spreads(
    quotes: DataFrame, max_age_us: int = 5 * MINUTE
) -> DataFrame:
    """Compute each market's hourly time-weighted average mid price and spread.

    A quote is valid until the next one, for at most ``max_age_us`` microseconds. Its validity interval is split at
    hour boundaries.
    """
    intervals = with_running_aggregates(
        quotes,
        MARKET_KEY,
        _QUOTE_ORDER,
        replaced_at=Measure(F.min, "ts_event", FrameExtent.AFTER),
    )
    intervals = intervals.withColumn(
        "held_until", least("replaced_at", add_micros("ts_event", max_age_us))
    )

    hours = sequence(
        unix_micros(floor_time("ts_event", HOUR)), unix_micros("held_until"), lit(HOUR)
    )
    start = greatest(unix_micros("ts_event"), "hour")
    end = least(unix_micros("held_until"), col("hour") + HOUR)
    segments = (
        intervals.withColumn("hour", explode(hours))
        .withColumn("weight", end - start)
        .filter("weight > 0")
    )

    spread_bps = 10000 * (col("best_ask") - col("best_bid")) / mid_price()
    return segments.groupBy(
        *MARKET_KEY, timestamp_micros("hour").alias("hour_start")
    ).agg(
        F.sum("weight").alias("covered_us"),
        (F.sum(mid_price() * col("weight")) / F.sum("weight")).alias("twap"),
        (F.sum(spread_bps * col("weight")) / F.sum("weight")).alias("spread_bps"),
    )


def consolidate_quotes(quotes: DataFrame, max_age_us: int = MINUTE) -> DataFrame:
    """Compute the best bid and ask after every quote, using each source's latest quote if at most ``max_age_us`` old.

    Each product's quotes are partitioned into slices, each seeded with the preceding book state. One shuffle
    co-locates a slice's rows; forward-filling each source and selecting the best prices need no further shuffle.
    """
    quote = struct(*_QUOTE_ORDER, "best_bid", "best_ask").alias("quote")
    sliced_quotes = with_slice_id(quotes, _QUOTE_ORDER).select(
        SLICE_ID, "product_id", "source", quote
    )
    updates = sliced_quotes.withColumns(
        {"ts_event": col("quote.ts_event"), "quote_id": col("quote.quote_id")}
    )
    seeded_quotes = updates.unionByName(
        _get_slice_opening_quotes(sliced_quotes), allowMissingColumns=True
    )

    sources = collect_set("source").over(Window.partitionBy(SLICE_ID, "product_id"))
    exploded = (
        seeded_quotes.withColumn("sources", sources)
        .withColumn("watched", explode("sources"))
        .drop("sources")
    )
    source_window = Window.partitionBy(SLICE_ID, "product_id", "watched").orderBy(
        *_QUOTE_ORDER
    )
    latest_quote = last(
        when(col("source") == col("watched"), col("quote")), ignorenulls=True
    )
    books = exploded.withColumn(
        "standing",
        latest_quote.over(source_window.rowsBetween(Window.unboundedPreceding, 0)),
    )

    bid = col("standing.best_bid")
    ask = col("standing.best_ask")
    return (
        books.filter(micros_between("standing.ts_event", "ts_event") <= max_age_us)
        .groupBy("quote_id", "product_id", SLICE_ID)
        .agg(
            count("*").cast("int").alias("sources"),
            F.max(bid).alias("top_bid"),
            F.min(struct(-bid, "watched"))["watched"].alias("bid_source"),
            F.min(ask).alias("top_ask"),
            F.min(struct(ask, "watched"))["watched"].alias("ask_source"),
            (F.max(bid) > F.min(ask)).alias("crossed"),
        )
        .drop(SLICE_ID)
    )


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted mid price and bid-ask spread per product and source."""
    return compute_hourly_spreads(read_quotes(spark, data_dir))


def consolidated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all sources into one best bid and ask after every quote, and flag markets crossed between sources."""
    return consolidate_quotes(read_quotes(spark, data_dir))


def _get_slice_opening_quotes(sliced_quotes: DataFrame) -> DataFrame:
    """For each product and slice, return every source's latest quote from the preceding slices."""
    closing_quotes = sliced_quotes.groupBy(SLICE_ID, "product_id", "source").agg(
        F.max("quote").alias("quote")
    )
    next_source_slice = lead(SLICE_ID).over(
        Window.partitionBy("product_id", "source").orderBy(SLICE_ID)
    )
    last_slice = F.max(SLICE_ID).over(Window.partitionBy("product_id"))
    ranges = closing_quotes.withColumn("last", last_slice).withColumn(
        "reach", coalesce(next_source_slice, "last")
    )
    later_slices = explode(sequence(col(SLICE_ID) + 1, "reach")).alias(SLICE_ID)
    return ranges.filter(col("reach") > col(SLICE_ID)).select(
        later_slices, "product_id", "source", "quote"
    )


TIME_WEIGHTED_SPREAD_SQL = f"""
    WITH held AS (
        SELECT *, least(lead(ts) OVER (PARTITION BY source, product_id ORDER BY seq), ts + INTERVAL 300 SECOND) AS stop
        FROM ({VALID_QUOTES_SQL})
    ),
    pieces AS (
        SELECT *, epoch_us(least(stop, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start)) AS us
        FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_start FROM held)
    )
    SELECT source, product_id, hour_start, CAST(sum(us) AS BIGINT) AS covered_us, sum(mid * us) / sum(us) AS twap,
        sum(10000 * (best_ask - best_bid) / mid * us) / sum(us) AS spread_bps
    FROM pieces WHERE us > 0 GROUP BY 1, 2, 3
"""

CONSOLIDATED_QUOTES_SQL = f"""
    WITH quotes AS ({VALID_QUOTES_SQL}),
    views AS (
        SELECT *, unnest(sources) AS watched
        FROM quotes JOIN (SELECT product_id, list(DISTINCT source) AS sources FROM quotes GROUP BY 1) USING (product_id)
    )
    SELECT v.quote_id, v.product_id, CAST(count(*) AS INT) AS sources,
        max(b.best_bid) AS top_bid, first(b.source ORDER BY b.best_bid DESC, b.source) AS bid_source,
        min(b.best_ask) AS top_ask, first(b.source ORDER BY b.best_ask, b.source) AS ask_source,
        top_bid > top_ask AS crossed
    FROM views AS v ASOF JOIN quotes AS b ON v.product_id = b.product_id AND v.watched = b.source AND v.seq >= b.seq
    WHERE b.ts >= v.ts - INTERVAL 60 SECOND
    GROUP BY 1, 2
"""
