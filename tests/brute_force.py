"""Pure-Python reference helpers for reading and grouping trades, used to verify queries with no SQL equivalent."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime

import pyarrow.parquet as pq

from tapeline.sources.tables import table_path


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return [
        {
            column: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for column, value in row.items()
        }
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def all_positive_finite(*amounts: float | None) -> bool:
    return all(amount is not None and 0 < amount < math.inf for amount in amounts)


def read_sorted_trades(data_dir: str) -> list[dict]:
    first_tick_by_key = {}
    for tick in sorted(
        read_rows(data_dir, "trade_ticks"), key=lambda tick: tick["tick_id"]
    ):
        if tick["ts_event"] and all_positive_finite(tick["price"], tick["size"]):
            trade_key = (tick["source"], tick["product_id"], tick["trade_id"])
            first_tick_by_key.setdefault(
                tick["tick_id"] if tick["trade_id"] is None else trade_key, tick
            )

    def sort_key(trade: dict) -> tuple:
        return (
            trade["ts_event"],
            -math.inf if trade["trade_id"] is None else trade["trade_id"],
            trade["tick_id"],
        )

    return sorted(first_tick_by_key.values(), key=sort_key)


def read_trades_by_product(data_dir: str) -> dict[str, list[dict]]:
    return group_by(read_sorted_trades(data_dir), lambda trade: trade["product_id"])
