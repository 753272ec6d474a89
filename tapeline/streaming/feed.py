"""The feed job: parse exchange frames, sending valid trades to the raw topic and rejects to the dead-letter topic."""

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tapeline import schemas
from tapeline.operators.frames import (
    normalize_trades,
    filter_subscribed,
    select_trade_frames,
)
from tapeline.operators.validation import with_rejection_reason
from tapeline.operators.wire import TradeTopics, build_trade_messages
from tapeline.settings import require_settings
from tapeline.sources.products import require_listings
from tapeline.sources.publishers import Publisher
from tapeline.streaming.runner import DEFAULT_INTERVAL, run_streams
from tapeline.streaming.sinks import publish_sink


def build_feed_messages(
    frames_df: DataFrame,
    products_df: DataFrame,
    topics: TradeTopics = TradeTopics(),
    source_name: str = schemas.DEFAULT_SOURCE,
    clock: Column | None = None,
) -> DataFrame:
    """Build one message per trade of a subscribed product from batch or streaming frames, without a shuffle.

    A message's ``origin`` is ``frame_id:trade_pos``. ``clock`` is a timestamp expression evaluated per frame and
    defaults to the batch timestamp.
    """
    require_settings(source_name=source_name)
    clock = current_timestamp() if clock is None else clock
    subscribed_df = filter_subscribed(
        select_trade_frames(frames_df), require_listings(products_df)
    )
    validated_df = with_rejection_reason(
        normalize_trades(subscribed_df, source_name, clock)
    )
    return build_trade_messages(
        validated_df, concat_ws(":", "frame_id", "trade_pos"), topics, clock
    )


def run_feed(
    frames_df: DataFrame,
    products_df: DataFrame,
    publisher: Publisher,
    checkpoint_path: str,
    *,
    topics: TradeTopics = TradeTopics(),
    source_name: str = schemas.DEFAULT_SOURCE,
    clock: Column | None = None,
    interval: str = DEFAULT_INTERVAL,
    stop: threading.Event | None = None,
) -> list[StreamingQuery]:
    """Publish a stream of frames. Batches are checkpointed only after publishing, so no frames are lost on restart."""
    messages_df = build_feed_messages(
        frames_df, products_df, topics, source_name, clock
    )
    return run_streams(
        frames_df.sparkSession,
        [publish_sink(messages_df, publisher, checkpoint_path)],
        interval,
        stop,
    )
