"""Streaming gap detection: when a market's feed goes silent and when it resumes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead

from tapeline.functions.times import MINUTE, floor_time, micros_between
from tapeline.operators.spans import merge_spans
from tapeline.operators.ticks import MARKET_KEY
from tapeline.sources.loads import LoadTable
from tapeline.sources.storage import new_scratch_path
from tapeline.sources.tables import stream_table
from tapeline.streaming.live import LiveJob
from tapeline.streaming.runner import CATCH_UP
from tapeline.streaming.sinks import batch_sink

SILENCE_THRESHOLD = 5 * MINUTE

_SESSION_SCHEMA = (
    "source string, product_id string, first_time timestamp, last_time timestamp"
)
_SILENCE_SCHEMA = "source string, product_id string, silent_from timestamp, resumed_at timestamp, duration_us bigint"


def silence_table(spark: SparkSession, root: str) -> LoadTable:
    return LoadTable(
        spark,
        f"{root}/silences",
        _SILENCE_SCHEMA,
        key=[*MARKET_KEY, "silent_from"],
        required="duration_us",
    )


def silence_job(
    ticks: DataFrame, root: str, max_quiet: int = SILENCE_THRESHOLD
) -> LiveJob:
    """Build a job that records each market's feed gaps longer than ``max_quiet`` microseconds in ``root/silences``.

    State is stored in ``root/stretches``, one row per activity session, and each micro-batch is merged into it. A late
    tick can therefore split or remove a gap. Each batch writes only the sessions and gaps that changed.
    """
    spark = ticks.sparkSession
    sessions = LoadTable(
        spark,
        f"{root}/stretches",
        _SESSION_SCHEMA,
        [*MARKET_KEY, "first_time"],
        required="last_time",
    )
    silences = silence_table(spark, root)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_sessions = sessions.read()
        sessions.replace(
            existing_sessions,
            _merge_sessions(batch_df, existing_sessions, max_quiet),
            batch_id,
        )
        silences.replace(
            silences.read(), _find_silences(sessions.read(), max_quiet), batch_id
        )
        for table in (sessions, silences):
            table.consolidate()

    arrivals = ticks.select(*MARKET_KEY, "ts_ingest")
    return LiveJob(
        spark,
        [batch_sink(arrivals, sessions.path, f"{root}/checkpoint", merge_batch)],
        silences.read,
    )


def stream_feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed gaps longer than five minutes per source and product, and report when the feed resumes."""
    return silence_job(
        stream_table(spark, data_dir, "trade_ticks"), new_scratch_path(spark, "silence")
    ).run(CATCH_UP)


def _merge_sessions(
    arrivals: DataFrame, existing_sessions: DataFrame, max_quiet: int
) -> DataFrame:
    """Merge new arrivals into the existing sessions, extending, combining or adding sessions as needed."""
    buckets = arrivals.groupBy(
        *MARKET_KEY, floor_time("ts_ingest", max_quiet).alias("slot")
    )
    spans = buckets.agg(
        F.min("ts_ingest").alias("first_time"), F.max("ts_ingest").alias("last_time")
    ).drop("slot")
    return merge_spans(spans.union(existing_sessions), MARKET_KEY, max_quiet)


def _find_silences(sessions: DataFrame, max_quiet: int) -> DataFrame:
    """Return the gaps between sessions. An ongoing gap is measured up to the latest arrival across all markets."""
    next_start = lead("first_time").over(
        Window.partitionBy(*MARKET_KEY).orderBy("first_time")
    )
    gaps = sessions.select(
        *MARKET_KEY,
        col("last_time").alias("silent_from"),
        next_start.alias("resumed_at"),
    )
    gap_end = coalesce("resumed_at", sessions.agg(F.max("last_time")).scalar())
    return gaps.withColumn(
        "duration_us", micros_between("silent_from", gap_end)
    ).filter(col("duration_us") > max_quiet)


STREAM_FEED_SILENCE_SQL = """
    SELECT source, product_id, ts AS silent_from,
        lead(ts) OVER (PARTITION BY source, product_id ORDER BY ts) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(ts) OVER ())) - epoch_us(ts) AS duration_us
    FROM (SELECT DISTINCT source, product_id, ts_ingest AT TIME ZONE 'UTC' AS ts FROM trade_ticks)
    QUALIFY duration_us > 300000000
"""
