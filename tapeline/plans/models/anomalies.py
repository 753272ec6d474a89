"""Anomaly detection on feed health signals in 15-minute windows.

The baseline uses each signal's median and median absolute deviation (MAD), so it is robust to past incidents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tapeline.functions.times import DAY, MINUTE, floor_time, micros_between, utc_hour
from tapeline.operators import payloads
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.schemas import CONNECTION_ERROR, FAILED
from tapeline.sources.storage import materialize, new_scratch_path, write_table
from tapeline.sources.tables import read_table

WINDOW = 15 * MINUTE
ANOMALY_THRESHOLD = 4.0
# Converts a MAD to a standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826
_COUNT_COLUMNS = ["messages", "corrupt", "dead", "reconnects", "failed_deliveries"]
_BASELINE_KEY = ["signal", "season"]


def aggregate_feed_windows(
    messages: DataFrame,
    dead_letters: DataFrame,
    producer_log: DataFrame,
    window_micros: int = WINDOW,
) -> DataFrame:
    """Aggregate counts and median delay per window, flagging those over a day from any other activity as ``isolated``.

    Gaps between the first and last activity are filled with empty windows. Each gap is split into days and
    repartitioned before being exploded into windows, so no single row or task holds all the windows of a long gap.
    """

    def window_start(time_col: str) -> Column:
        return floor_time(time_col, window_micros).alias("window_start")

    delay_ms = micros_between(payloads.event_time(), "kafka_timestamp") / 1000
    traffic = payloads.with_payload(messages, payloads.TIME_FIELDS).groupBy(
        window_start("kafka_timestamp")
    )
    traffic = traffic.agg(
        count("*").alias("messages"),
        count_if(payloads.is_corrupt()).alias("corrupt"),
        percentile_approx(delay_ms, 0.5, 1000).alias("median_delay_ms"),
    )
    dead_letter_counts = dead_letters.groupBy(window_start("kafka_timestamp")).agg(
        count("*").alias("dead")
    )
    errors = (
        producer_log.filter(col("msg").isin(CONNECTION_ERROR, FAILED))
        .distinct()
        .groupBy(window_start("logged_at"))
    )
    errors = errors.agg(
        count_if(col("msg") == CONNECTION_ERROR).alias("reconnects"),
        count_if(col("msg") == FAILED).alias("failed_deliveries"),
    )
    active_windows = materialize(
        traffic.join(dead_letter_counts, "window_start", "full").join(
            errors, "window_start", "full"
        )
    )

    neighbours = {
        "last": Measure(F.max, "at", FrameExtent.BEFORE),
        "next": Measure(F.min, "at", FrameExtent.AFTER),
    }
    active_windows = materialize(
        with_running_aggregates(
            active_windows.withColumn("at", unix_micros("window_start")),
            [],
            ["at"],
            **neighbours
        )
    )
    start_micros = col("at")
    next_within_day = col("next") - col("at") <= DAY
    is_isolated = ~coalesce(
        next_within_day | (start_micros - col("last") <= DAY), lit(False)
    )
    stride = max(DAY // window_micros, 1) * window_micros
    day_starts = sequence(
        start_micros + window_micros, col("next") - window_micros, lit(stride)
    )
    gap_days = active_windows.filter(col("next") > start_micros + window_micros).select(
        explode(day_starts).alias("at"), "next"
    )
    missing_starts = sequence(
        start_micros,
        least(start_micros + stride, "next") - window_micros,
        lit(window_micros),
    )
    empty_windows = gap_days.repartition(
        active_windows.sparkSession.sparkContext.defaultParallelism
    ).select(explode(missing_starts).alias("at"))
    windows = active_windows.withColumn("isolated", is_isolated).unionByName(
        empty_windows, allowMissingColumns=True
    )
    windows = (
        windows.withColumn("window_start", timestamp_micros("at"))
        .fillna(0, _COUNT_COLUMNS)
        .fillna(False, "isolated")
    )
    return windows.select(
        "window_start", *_COUNT_COLUMNS, "median_delay_ms", "isolated"
    )


def fit_baseline(windows: DataFrame) -> DataFrame:
    """Fit each signal's median (``centre``) and scaled MAD (``spread``). Traffic is fitted per hour of day.

    Windows that are isolated or have no messages are excluded so outages and stray messages do not bias the baseline.
    """
    signals = _unpivot_signals(windows.filter((col("messages") > 0) & ~col("isolated")))
    medians = signals.groupBy(*_BASELINE_KEY).agg(
        percentile_approx("value", 0.5).alias("centre")
    )
    scaled_mad = _MAD_TO_SIGMA * percentile_approx(
        F.abs(col("value") - col("centre")), 0.5
    )
    return (
        signals.join(medians, _BASELINE_KEY)
        .groupBy(*_BASELINE_KEY, "centre")
        .agg(scaled_mad.alias("spread"))
    )


def score_windows(
    windows: DataFrame, baseline: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add each window's highest robust z-score (``score``), the ``signal`` it came from and an ``anomalous`` flag.

    Traffic is scored in both directions; the other signals only when above the baseline.
    """
    z_score = (col("value") - col("centre")) / greatest("spread", "noise")
    signal_score = greatest(
        z_score, when(col("signal") == "traffic", -z_score), lit(0.0)
    )
    with_baseline = _unpivot_signals(windows).join(baseline, _BASELINE_KEY, "left")
    max_scores = with_baseline.groupBy(*windows.columns).agg(
        F.max(struct(signal_score.alias("score"), "signal")).alias("worst")
    )
    score = col("worst.score")
    signal = when(score > 0, col("worst.signal")).alias("signal")
    return max_scores.select(
        *windows.columns, score, signal, (score > threshold).alias("anomalous")
    )


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a baseline for feed traffic, delay, reject and reconnect rates, and score each 15-minute window."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("raw_messages", "dead_letters", "producer_log")
    )
    windows = materialize(aggregate_feed_windows(*tables))
    return score_windows(
        windows,
        write_table(fit_baseline(windows), new_scratch_path(spark, "feed-baseline")),
    )


def _unpivot_signals(windows: DataFrame) -> DataFrame:
    """Unpivot to one row per window and signal, applying a variance-stabilizing transform to each signal.

    ``noise`` is the expected sampling error. It floors the spread so low-volume windows do not get inflated scores.
    """
    message_count = col("messages")
    sent_count = col("messages") + col("dead")

    def build_signal(
        signal: str, value: Column, noise: Column, season: Column = lit(0)
    ) -> Column:
        fields = {
            "signal": lit(signal),
            "season": season,
            "value": value,
            "noise": noise,
        }
        return struct(*[column.alias(name) for name, column in fields.items()])

    def build_ratio_signal(signal: str, count_col: str, total: Column) -> Column:
        return build_signal(
            signal, 2 * asin(sqrt(try_divide(count_col, total))), 1 / sqrt(total + 1)
        )

    def build_count_signal(signal: str) -> Column:
        return build_signal(signal, 2 * sqrt(col(signal) + 3 / 8), lit(1.0))

    delay_noise = greatest(1 / sqrt(message_count + 1), lit(0.1))
    signals = array(
        build_signal(
            "traffic", log1p(message_count), lit(0.25), utc_hour("window_start")
        ),
        build_signal("delay", asinh("median_delay_ms"), delay_noise),
        build_ratio_signal("corrupt_share", "corrupt", message_count),
        build_ratio_signal("dead_share", "dead", sent_count),
        build_count_signal("reconnects"),
        build_count_signal("failed_deliveries"),
    )
    return windows.select("*", inline(signals))
