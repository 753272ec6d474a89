"""Day-ahead message volume forecast per message key, for capacity planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    timestamp_seconds,
    try_divide,
    unix_date,
    when,
)

from tapeline.functions.text import utf8_text
from tapeline.functions.times import utc_date, utc_hour
from tapeline.sources.storage import materialize
from tapeline.sources.tables import read_table

FORECAST_DAY = date(2024, 3, 1)
_HOURS = range(24)


def forecast_hourly_volume(messages: DataFrame, day: date) -> DataFrame:
    """Return hourly ``forecast``, ``baseline`` and ``actual`` counts on ``day`` for each key seen before that day.

    The baseline is the key's historical mean for that hour of day, which is noisy with only a few days of data.
    The forecast applies James-Stein shrinkage towards the topic's daily seasonality, scaled to the key's volume.
    Keys with higher day-to-day variance are shrunk more.
    """
    key = coalesce(utf8_text(col("kafka_key")), lit("")).alias("message_key")
    grouped = messages.groupBy(
        key,
        utc_date("kafka_timestamp").alias("date"),
        utc_hour("kafka_timestamp").alias("hour"),
    )
    counts = materialize(
        grouped.agg(count("*").alias("n")).filter(col("date") <= lit(day))
    )
    is_history = col("date") < lit(day)
    message_count = col("n")

    hour_totals = [
        F.sum(when(col("hour") == hour, message_count).otherwise(0)) for hour in _HOURS
    ]
    num_days, *totals = (
        counts.filter(is_history).agg(count_distinct("date"), *hour_totals).first()
    )
    num_days = max(num_days, 1)
    seasonality = _compute_daily_seasonality([total or 0 for total in totals])

    key_hour_grid = (
        counts.select("message_key")
        .distinct()
        .withColumn("hour", explode(lit(list(_HOURS))))
    )
    history_count = when(is_history, message_count).otherwise(0).cast("double")
    hourly_stats = counts.unionByName(key_hour_grid, allowMissingColumns=True).groupBy(
        "message_key", "hour"
    )
    hourly_stats = hourly_stats.agg(
        F.sum(when(~is_history, message_count).otherwise(0)).alias("actual"),
        (F.sum(history_count) / num_days).alias("baseline"),
        (F.sum(history_count * history_count) / num_days).alias("mean_square"),
    )

    key_window = Window.partitionBy("message_key")
    baseline = col("baseline")
    pooled = col("pooled")
    hourly_stats = hourly_stats.withColumn(
        "pooled", F.sum(baseline).over(key_window) * lit(seasonality)[col("hour")]
    ).filter(pooled > 0)
    # Estimate the baseline's variance from day-to-day variation, with the Poisson variance as a lower bound.
    baseline_variance = greatest(
        (col("mean_square") - baseline**2) / max(num_days - 1, 1), baseline / num_days
    )
    noise_ratio = try_divide(
        F.sum(baseline_variance).over(key_window),
        F.sum((baseline - pooled) ** 2).over(key_window),
    )
    shrinkage = least(noise_ratio, lit(1.0))
    hour_start = timestamp_seconds(
        (unix_date(lit(day)).cast("bigint") * 24 + col("hour")) * 3600
    )
    forecast = shrinkage * pooled + (1 - shrinkage) * baseline
    return hourly_stats.select(
        "message_key",
        hour_start.alias("hour_start"),
        "actual",
        "baseline",
        forecast.alias("forecast"),
    )


def message_volume_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly message counts per key from prior days, and return them with the actual counts."""
    return forecast_hourly_volume(read_table(spark, data_dir, "raw_messages"), day)


def _compute_daily_seasonality(totals: list[int]) -> list[float]:
    """Return each hour's share of daily volume, smoothed over adjacent hours to avoid overfitting to a single spike."""
    smoothed = [
        totals[hour - 1] + 2 * totals[hour] + totals[(hour + 1) % 24] + 1
        for hour in _HOURS
    ]
    return [value / sum(smoothed) for value in smoothed]
