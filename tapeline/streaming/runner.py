"""Start, monitor and stop the queries of a streaming job."""

import logging
import threading
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeline.session import default_settings, get_file_split_settings
from tapeline.settings import require_settings

DEFAULT_INTERVAL = "2 seconds"
CATCH_UP = "catch-up"

# RocksDB keeps state on disk instead of the JVM heap, and changelog checkpointing uploads only each commit's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.05

_log = logging.getLogger(__name__)


def run_streams(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    interval: str = DEFAULT_INTERVAL,
    stop: threading.Event | None = None,
) -> list[StreamingQuery]:
    """Start the writers and block until the job ends. Return the terminated queries for their progress reports.

    A processing-time job ends as soon as any query terminates; a catch-up job waits for all of them. A failure stops
    the other queries and is raised. Setting ``stop`` shuts the job down gracefully once in-flight batches commit.
    """
    require_settings(interval=interval)
    trigger = (
        {"availableNow": True} if interval == CATCH_UP else {"processingTime": interval}
    )
    is_finished = all if interval == CATCH_UP else any
    queries, logged_batch_ids = [], {}
    with default_settings(
        spark, _STATE_STORE_CONFIG | get_file_split_settings(spark)
    ), ExitStack() as stack:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
            stack.callback(queries[-1].stop)
        while not is_finished(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            _log_progress(queries, logged_batch_ids)
            if stop and stop.is_set():
                for query in queries:
                    _stop_after_batch(query)
    _log_progress(queries, logged_batch_ids)
    return queries


def _log_progress(
    queries: Sequence[StreamingQuery], logged_batch_ids: dict[str, int]
) -> None:
    """Log each query's latest micro-batch, unless it is empty or already recorded in ``logged_batch_ids``."""
    if not _log.isEnabledFor(logging.INFO):
        return
    for query in queries:
        progress = query.lastProgress
        if (
            progress
            and progress.numInputRows
            and logged_batch_ids.get(query.id) != progress.batchId
        ):
            logged_batch_ids[query.id] = progress.batchId
            metrics = progress.batchId, progress.numInputRows, progress.batchDuration
            _log.info(
                "%s: batch %d read %d rows in %d ms",
                progress.sink.description,
                *metrics
            )


def _stop_after_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_timestamp = get_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            break
    query.stop()
