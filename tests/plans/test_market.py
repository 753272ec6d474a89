"""Test recursive market metrics against brute-force loops, plus edge cases that sample data rarely covers."""

import math
import random
from itertools import accumulate, pairwise

import pytest

from tapeline.operators.ticks import clean_trades
from tapeline.plans.market.alerts import price_move_alerts
from tapeline.plans.market.bars import build_volume_bars
from tapeline.plans.market.currencies import compute_conversion_rates
from tapeline.plans.market.indicators import ema_rsi_indicators
from tapeline.plans.market.risk import (
    PRICE_OUTLIERS_SQL,
    price_outliers,
    realized_volatility,
)
from tests.brute_force import read_trades_by_product
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.rows import add_file, table, tick


@pytest.fixture(scope="module")
def drifting_dir(tmp_path_factory) -> str:
    """A random walk for one product trading every minute for three days, with steps far below the alert threshold."""
    rng = random.Random(6)
    output_dir = tmp_path_factory.mktemp("drifting")
    walk = accumulate(rng.gauss(0, 0.0008) for _ in range(5000))
    add_file(
        output_dir,
        "trade_ticks",
        [tick(n, 50 * n, price=100 * math.exp(level)) for n, level in enumerate(walk)],
    )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "drifting_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_price_move_alerts_match_brute_force(spark, data_dir):
    expected = []
    for product, trades in read_trades_by_product(data_dir).items():
        anchor, alert_no = trades[0]["price"], 0
        for trade in trades:
            price = trade["price"]
            if abs(math.log(price / anchor)) >= 0.01:
                alert_no += 1
                direction = "up" if price > anchor else "down"
                expected.append(
                    (
                        product,
                        alert_no,
                        trade["tick_id"],
                        trade["ts_event"],
                        price,
                        anchor,
                        direction,
                    )
                )
                anchor = price
    assert_same_rows(collect_rows(price_move_alerts(spark, data_dir)), expected)


def test_ema_and_rsi_match_recursive_definitions(spark, data_dir):
    def compute_ema(values, alpha: float) -> list[float]:
        return list(accumulate(values, lambda ema, value: ema + alpha * (value - ema)))

    expected = []
    for product, trades in read_trades_by_product(data_dir).items():
        by_minute = {
            trade["ts_event"].replace(second=0, microsecond=0): trade["price"]
            for trade in trades
        }
        closes = list(by_minute.values())
        gains = compute_ema(
            [max(curr - prev, 0) for prev, curr in pairwise(closes)], 1 / 14
        )
        losses = compute_ema(
            [max(prev - curr, 0) for prev, curr in pairwise(closes)], 1 / 14
        )
        rsi = [None] + [
            100 * gain / (gain + loss) if gain + loss else None
            for gain, loss in zip(gains, losses)
        ]
        columns = (
            by_minute,
            closes,
            compute_ema(closes, 2 / 13),
            compute_ema(closes, 2 / 27),
            rsi,
        )
        expected += [(product, *row) for row in zip(*columns)]
    assert_same_rows(collect_rows(ema_rsi_indicators(spark, data_dir)), expected)


def test_detects_outliers_when_all_trades_are_in_one_hour(spark, tmp_path):
    prices = (
        [100.0] * 200 + [100 + step / 100 for step in range(-150, 150)] + [1.0, 900.0]
    )
    add_file(
        tmp_path,
        "trade_ticks",
        [tick(n, price=price) for n, price in enumerate(prices)],
    )
    assert_matches_sql(price_outliers(spark, tmp_path), PRICE_OUTLIERS_SQL, tmp_path)


def test_volume_bars_have_exact_boundaries_and_handle_extreme_size(spark):
    fractional = [tick(n, n, size=0.1) for n in range(10)]
    extreme = [
        tick(n, n, product_id="BBB-USD", size=size)
        for n, size in ((10, 1.0), (11, 1e300), (12, 1.0))
    ]
    bars = build_volume_bars(
        clean_trades(table(spark, "trade_ticks", fractional + extreme)), bars_per_day=10
    )
    expected = [("AAA-USD", bar_no, 1) for bar_no in range(10)] + [
        ("BBB-USD", 0, 2),
        ("BBB-USD", 9, 1),
    ]
    assert_same_rows(collect_rows(bars, "product_id", "bar_no", "trades"), expected)


def test_volume_bars_preserve_relative_sizes_across_magnitudes(spark):
    cases = {
        "AAA-USD": ([1e20, 9e20, 1.0], [0, 4, 49]),
        "BBB-USD": ([1e300, 1e300], [0, 25]),
        "CCC-USD": ([1e300, 1e300, 1e-30], [0, 24, 49]),
        "DDD-USD": ([6e9, 6e9, 1.2e10], [0, 12, 25]),
    }
    product_sizes = [
        (product, size) for product, (sizes, _) in cases.items() for size in sizes
    ]
    ticks = [
        tick(n, n, product_id=product, size=size)
        for n, (product, size) in enumerate(product_sizes)
    ]
    bars = collect_rows(
        build_volume_bars(clean_trades(table(spark, "trade_ticks", ticks))),
        "product_id",
        "bar_no",
    )
    assert_same_rows(
        bars,
        [
            (product, bar_no)
            for product, (_, bar_numbers) in cases.items()
            for bar_no in bar_numbers
        ],
    )


def test_ema_stays_finite_and_recovers_after_extreme_price(spark, tmp_path):
    prices = [1e250 if minute == 1400 else 100.0 for minute in range(6000)]
    add_file(
        tmp_path,
        "trade_ticks",
        [tick(n, 60 * n, price=price) for n, price in enumerate(prices)],
    )
    ema_values = [
        row[1]
        for row in sorted(
            collect_rows(ema_rsi_indicators(spark, tmp_path), "minute_start", "ema_12")
        )
    ]
    assert ema_values == pytest.approx(
        list(accumulate(prices, lambda ema, price: (11 * ema + 2 * price) / 13))
    )


def test_conversion_uses_shortest_path_in_either_direction(spark):
    prices = {
        "A-USD": 2.0,
        "B-USD": 4.0,
        "B-C": 8.0,
        "C-A": 3.0,
        "D-C": 5.0,
        "X-Y": 1.0,
    }
    ticks = [
        tick(n, product_id=product, price=price)
        for n, (product, price) in enumerate(prices.items())
    ]
    rates = compute_conversion_rates(clean_trades(table(spark, "trade_ticks", ticks)))
    reachable = [
        ("USD", 0, 1.0),
        ("A", 1, 2.0),
        ("B", 1, 4.0),
        ("C", 2, 0.5),
        ("D", 3, 2.5),
    ]
    assert_same_rows(
        collect_rows(rates, "currency", "hops", "usd_rate"),
        [*reachable, ("X", None, None), ("Y", None, None)],
    )


def test_tick_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(realized_volatility(spark, sample_dir))
    assert "GreaterThan(price,0.0)" in plan and "ts_ingest" not in plan
