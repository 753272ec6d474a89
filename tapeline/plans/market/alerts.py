"""Alerts that fire when a price moves by at least a threshold from the anchor, the price of the previous alert.

Each alert depends on the previous one. To avoid processing a whole product in one task, its trades are split into
slices. For any starting anchor, a slice's first alert must be a running high or low of that slice, which allows us to:

1. compute each slice's final state for each of these few candidate first alerts;
2. scan only those summaries, in order, to find each slice's actual starting anchor;
3. replay each slice's trades from that anchor.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from tapeline.operators.slices import SLICE_ID, with_slice_id
from tapeline.operators.ticks import TRADE_ORDER, read_trades, stage_trades
from tapeline.settings import SettingError

MOVE_THRESHOLD = 0.01

_KEY = ["product_id", SLICE_ID]
_KEY_SCHEMA = f"product_id string, {SLICE_ID} int"


def detect_price_moves(
    trades: DataFrame, threshold: float = MOVE_THRESHOLD
) -> DataFrame:
    """Return trades whose log price is at least ``threshold`` from the anchor's. The first trade sets the anchor."""
    if not threshold > 0:
        raise SettingError("move must be positive")
    # Give each product a contiguous sort key range, so that only high-volume products span several slices.
    product_offset = pmod(xxhash64("product_id"), 2**16) * 2**36
    with_sort_key = stage_trades(trades).withColumn(
        "_line", product_offset + unix_seconds("ts_event")
    )
    slices = with_slice_id(with_sort_key, ["_line", *TRADE_ORDER]).drop("_line")
    slices = slices.withColumn("ts_event", unix_micros("ts_event"))
    summaries = slices.groupBy(*_KEY).applyInArrow(
        lambda rows: _summarize_slice(rows, threshold),
        f"{_KEY_SCHEMA}, firsts array<double>, exits array<double>, counts array<bigint>",
    )
    start_states = (
        summaries.repartition("product_id")
        .sortWithinPartitions(*_KEY)
        .mapInArrow(
            lambda batches: _compute_slice_start_states(batches, threshold),
            f"{_KEY_SCHEMA}, anchor double, earlier bigint",
        )
    )
    alerts = slices.groupBy(*_KEY).cogroup(start_states.groupBy(*_KEY))
    alerts = alerts.applyInArrow(
        lambda rows, start_state: _replay_slice(rows, start_state, threshold),
        "product_id string, alert_no bigint, tick_id bigint, ts_event bigint, price double, anchor_price double",
    )
    direction = when(col("price") > col("anchor_price"), "up").otherwise("down")
    return alerts.withColumns(
        {"ts_event": timestamp_micros("ts_event"), "direction": direction}
    )


def price_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay price alerts that fire whenever a product has moved one percent since its last alert."""
    return detect_price_moves(read_trades(spark, data_dir))


def _find_first_move(prices: np.ndarray, anchor: float, threshold: float) -> int | None:
    match_indices = np.flatnonzero(np.abs(np.log(prices / anchor)) >= threshold)
    return int(match_indices[0]) if len(match_indices) else None


class _Slice:
    """A slice's sorted trades. Searches skip blocks whose max and min prices are both within the threshold."""

    def __init__(self, rows: pa.Table, threshold: float):
        self.rows = rows.sort_by(
            [(name, "ascending") for name in TRADE_ORDER], null_placement="at_start"
        )
        self.prices = self.rows["price"].to_numpy()
        self._move, self._width = threshold, math.isqrt(len(self.prices))
        block_starts = np.arange(0, len(self.prices), self._width)
        self._extremes = np.column_stack(
            [f.reduceat(self.prices, block_starts) for f in (np.maximum, np.minimum)]
        ).ravel()

    def next_alert(self, start: int, anchor: float) -> int | None:
        next_block = start // self._width + 1
        match_idx = _find_first_move(
            self.prices[start : next_block * self._width], anchor, self._move
        )
        if match_idx is not None:
            return start + match_idx
        match_idx = _find_first_move(
            self._extremes[2 * next_block :], anchor, self._move
        )
        return (
            None
            if match_idx is None
            else self.next_alert((next_block + match_idx // 2) * self._width, anchor)
        )


def _summarize_slice(rows: pa.Table, threshold: float) -> pa.Table:
    """Compute the price, final anchor and alert count for each trade that could be the slice's first alert."""
    trade_slice = _Slice(rows, threshold)
    prices = trade_slice.prices
    highs = np.maximum.accumulate(prices)[:-1]
    lows = np.minimum.accumulate(prices)[:-1]
    # Once the log price range exceeds twice the threshold, its high or low has triggered an alert for any anchor.
    can_be_first = np.log(highs / lows) < 2.001 * threshold
    candidates = np.flatnonzero(
        np.r_[True, can_be_first & ((prices[1:] > highs) | (prices[1:] < lows))]
    ).tolist()

    end_states = {}
    for idx in candidates:
        chain = []
        while idx is not None and idx not in end_states:
            chain.append(idx)
            idx = trade_slice.next_alert(idx + 1, prices[idx])
        final_anchor, tail_count = (
            (prices[chain[-1]], 0) if idx is None else end_states[idx]
        )
        end_states.update(
            {
                alert_idx: (final_anchor, tail_count + n)
                for n, alert_idx in enumerate(reversed(chain), 1)
            }
        )
    final_anchors, counts = zip(*[end_states[idx] for idx in candidates])
    key = {name: rows[name][:1] for name in _KEY}
    return pa.table(
        {
            **key,
            "firsts": [prices[candidates]],
            "exits": [final_anchors],
            "counts": [counts],
        }
    )


def _compute_slice_start_states(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Scan sorted summaries to yield each slice's starting anchor and its product's prior alert count."""
    current_product = None
    anchor = None
    prior_count = 0
    for batch in batches:
        start_states = []
        for product, candidate_prices, final_anchors, counts in zip(
            batch["product_id"], batch["firsts"], batch["exits"], batch["counts"]
        ):
            if product != current_product:
                current_product = product
                anchor = candidate_prices[0].as_py()
                prior_count = 0
            start_states.append((anchor, prior_count))
            if (
                match_idx := _find_first_move(
                    candidate_prices.values.to_numpy(), anchor, threshold
                )
            ) is not None:
                anchor = final_anchors[match_idx].as_py()
                prior_count = prior_count + counts[match_idx].as_py()
        yield pa.record_batch(
            {name: batch[name] for name in _KEY}
            | dict(zip(["anchor", "earlier"], zip(*start_states)))
        )


def _replay_slice(rows: pa.Table, start_state: pa.Table, threshold: float) -> pa.Table:
    trade_slice = _Slice(rows, threshold)
    alert_indices = [-1]
    anchors = [start_state["anchor"][0].as_py()]
    while (
        idx := trade_slice.next_alert(alert_indices[-1] + 1, anchors[-1])
    ) is not None:
        alert_indices.append(idx)
        anchors.append(trade_slice.prices[idx])
    alerts = trade_slice.rows.select(
        ["product_id", "tick_id", "ts_event", "price"]
    ).take(pa.array(alert_indices[1:], pa.int64()))
    alert_numbers = pa.array(
        start_state["earlier"][0].as_py() + np.arange(1, len(alert_indices))
    )
    return alerts.add_column(1, "alert_no", alert_numbers).append_column(
        "anchor_price", pa.array(anchors[:-1], pa.float64())
    )
