"""Streaming job that loads the raw topic into the typed silver trade and quote tables."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapeline import schemas
from tapeline.plans.lake.silver import build_quotes, build_trades
from tapeline.settings import require_settings
from tapeline.sources.publishers import Publisher
from tapeline.streaming.runner import DEFAULT_INTERVAL, run_streams
from tapeline.streaming.sinks import foreach_batch_sink


def run_silver(
    messages: DataFrame,
    root: str,
    publisher: Publisher,
    *,
    topic: str = schemas.SILVER_TOPIC,
    interval: str = DEFAULT_INTERVAL,
    stop: threading.Event | None = None,
) -> list[StreamingQuery]:
    """Incrementally load a message stream into the silver tables under ``root``, and publish each new trade.

    Rows are deduplicated against the target tables, so the query is stateless, replaying a micro-batch is
    idempotent, and a batch job can backfill the same tables while the stream is stopped.
    """
    require_settings(root=root, topic=topic)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        build_trades(batch_df, root, publisher, topic)
        build_quotes(batch_df, root)

    return run_streams(
        messages.sparkSession,
        [foreach_batch_sink(messages, f"{root}/checkpoint", process_batch)],
        interval,
        stop,
    )
