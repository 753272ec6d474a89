"""SparkSession setup and default configuration for Tapeline jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, these timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SPLITS_PER_CORE = 3


def build_session(
    app_name: str = "tapeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings only affect performance; results are the same in any session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def get_file_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for several file splits per core, for jobs skewed towards part of their input, such as one day."""
    return {
        "spark.sql.files.minPartitionNum": str(
            _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }
