"""Summarize producer runs and exchange connection outages from the producer log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tapeline.functions.times import micros_between
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.schemas import (
    CONNECTION_ERROR,
    CONNECTION_OPEN,
    DELIVERED,
    FAILED,
    RUN_EXIT,
)
from tapeline.sources.storage import materialize
from tapeline.sources.tables import read_table

# Exponential backoff for reconnects: the delay doubles from the initial value up to the maximum, with jitter.
INITIAL_BACKOFF_MS = 250
MAX_BACKOFF_MS = 10_000
BACKOFF_JITTER_PERCENT = 30


def find_connection_outages(producer_log: DataFrame) -> DataFrame:
    """Return one row per outage, grouping each run's connection errors by the next successful reconnect.

    ``ended_at`` is null if the producer never reconnected. Log lines are deduplicated first.
    """
    events = materialize(
        producer_log.filter(col("msg").isin(CONNECTION_ERROR, CONNECTION_OPEN))
        .groupBy(
            "run_id", "logged_at", (col("msg") == CONNECTION_OPEN).alias("is_open")
        )
        .agg(F.max("attempt").alias("attempt"))
    )
    next_open_time = Measure(
        F.min, when(col("is_open"), col("logged_at")), FrameExtent.AFTER
    )
    errors = with_running_aggregates(
        events, ["run_id"], ["logged_at", "is_open"], ended_at=next_open_time
    ).filter(~col("is_open"))
    outages = errors.groupBy("run_id", "ended_at").agg(
        F.min("logged_at").alias("started_at"),
        count("*").alias("retries"),
        F.max("attempt").alias("max_attempt"),
    )
    duration = micros_between("started_at", "ended_at").alias("duration_us")
    return outages.select(
        "run_id", "started_at", "ended_at", duration, "retries", "max_attempt"
    )


def summarize_producer_runs(producer_log: DataFrame) -> DataFrame:
    """Summarize deliveries, errors and ``last_state`` per producer run. Log lines are deduplicated first.

    The state is ``exited``, ``connected``, ``disconnected`` or ``unknown``. ``odd_pauses`` counts reconnect delays
    that violate the backoff policy: retrying too soon overloads the exchange, and retrying too late loses trades.
    """
    msg = col("msg")
    is_connection_error = msg == CONNECTION_ERROR
    expected_backoff_ms = least(
        INITIAL_BACKOFF_MS * 2 ** (col("attempt").cast("double") - 1),
        lit(MAX_BACKOFF_MS),
    )
    # Allow a 1 ms tolerance because delays are logged as integers.
    violates_backoff = col("attempt").isNotNull() & (
        100 * (F.abs(col("sleep_ms") - expected_backoff_ms) - 1)
        > BACKOFF_JITTER_PERCENT * expected_backoff_ms
    )
    # Order matters: when timestamps tie, the state listed first takes precedence.
    state_events = {
        "exited": RUN_EXIT,
        "connected": CONNECTION_OPEN,
        "disconnected": CONNECTION_ERROR,
    }
    last_entered_at = {
        state: F.max(when(msg == event, col("logged_at")))
        for state, event in state_events.items()
    }
    last_state_candidates = [
        when(ts == greatest(*last_entered_at.values()), state)
        for state, ts in last_entered_at.items()
    ]
    runs = producer_log.distinct().groupBy("run_id")
    return runs.agg(
        F.min("logged_at").alias("first_line_at"),
        F.max("logged_at").alias("last_line_at"),
        coalesce(*last_state_candidates, lit("unknown")).alias("last_state"),
        count_if(msg == DELIVERED).alias("delivered"),
        count_if(msg == FAILED).alias("failed"),
        count_if(is_connection_error).alias("connection_errors"),
        coalesce(F.sum(when(is_connection_error, col("sleep_ms"))), lit(0)).alias(
            "paused_ms"
        ),
        count_if(is_connection_error & violates_backoff).alias("odd_pauses"),
    )


def producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each producer run: deliveries, failures, reconnect attempts, and whether it exited cleanly."""
    return summarize_producer_runs(read_table(spark, data_dir, "producer_log"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each producer's connection outages, from the first error to the reconnect."""
    return find_connection_outages(read_table(spark, data_dir, "producer_log"))


PRODUCER_RUNS_SQL = """
    SELECT run_id, min(logged_at) AT TIME ZONE 'UTC' AS first_line_at,
        max(logged_at) AT TIME ZONE 'UTC' AS last_line_at,
        coalesce(['disconnected', 'connected', 'exited'][last(state ORDER BY logged_at, state) FILTER (state > 0)],
            'unknown') AS last_state,
        count(*) FILTER (msg = 'delivery_ok') AS delivered, count(*) FILTER (msg = 'delivery_failed') AS failed,
        count(*) FILTER (state = 1) AS connection_errors,
        CAST(coalesce(sum(sleep_ms) FILTER (state = 1), 0) AS BIGINT) AS paused_ms,
        count(*) FILTER (state = 1 AND 10.0 * sleep_ms NOT BETWEEN 7 * due - 10 AND 13 * due + 10) AS odd_pauses
    FROM (
        SELECT DISTINCT *, list_position(['ws_error_retrying', 'ws_open', 'ingestion_exit'], msg) AS state,
            if(attempt IS NULL, NULL, least(10000, 125 * 2 ** attempt)) AS due
        FROM producer_log
    )
    GROUP BY run_id
"""

FEED_OUTAGES_SQL = """
    WITH events AS (
        SELECT run_id, attempt, logged_at AT TIME ZONE 'UTC' AS ts, msg = 'ws_open' AS opened,
            count(*) FILTER (opened) OVER (
                PARTITION BY run_id ORDER BY logged_at, opened ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS earlier_opens
        FROM producer_log WHERE msg IN ('ws_error_retrying', 'ws_open')
    )
    SELECT run_id, min(ts) FILTER (NOT opened) AS started_at, min(ts) FILTER (opened) AS ended_at,
        epoch_us(ended_at) - epoch_us(started_at) AS duration_us, count(DISTINCT ts) FILTER (NOT opened) AS retries,
        max(attempt) FILTER (NOT opened) AS max_attempt
    FROM events GROUP BY run_id, earlier_opens HAVING retries > 0
"""
