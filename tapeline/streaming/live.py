"""Building blocks for live jobs, which pair stream writers with a function that reads their current output.

A job stores its tables and checkpoints under one root directory. By default no watermark is set, so late rows are
never dropped. For jobs that accept it, setting ``max_lateness`` (e.g. ``"2 days"``) trades completeness for bounded
state: rows beyond that threshold are dropped and older state is evicted.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tapeline.sources.loads import LoadTable
from tapeline.streaming.runner import DEFAULT_INTERVAL, run_streams
from tapeline.streaming.sinks import upsert_sink


@dataclass(frozen=True)
class LiveJob:
    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def run(
        self, interval: str = DEFAULT_INTERVAL, stop: threading.Event | None = None
    ) -> DataFrame:
        """Run the job until it terminates, resuming from any existing checkpoints, and return its result."""
        run_streams(self.spark, self.writers, interval, stop)
        return self.result()


def apply_watermark(
    df: DataFrame, event_time_col: str, max_lateness: str | None
) -> DataFrame:
    """Add a watermark on ``event_time_col`` if ``max_lateness`` is set, allowing Spark to evict older state."""
    return df.withWatermark(event_time_col, max_lateness) if max_lateness else df


def build_upsert_job(agg_df: DataFrame, key: Sequence[str], root: str) -> LiveJob:
    """Build a job that upserts a streaming aggregate into ``root/table``. Each batch writes only changed rows."""
    table = LoadTable(agg_df.sparkSession, f"{root}/table", agg_df.schema, key)
    return LiveJob(
        agg_df.sparkSession,
        [upsert_sink(agg_df, table, f"{root}/checkpoint")],
        table.read,
    )
