"""Test models and approximations against exact counts, NumPy linear algebra and holdout days."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tapeline.operators.returns import compute_hourly_returns
from tapeline.operators.ticks import read_trades
from tapeline.plans.models import sketches
from tapeline.plans.models.anomalies import (
    feed_anomaly_scores,
    aggregate_feed_windows,
    fit_baseline,
    score_windows,
)
from tapeline.plans.models.factors import compute_principal_factors, return_factors
from tapeline.plans.models.regimes import FEATURES, market_regimes
from tapeline.plans.models.sides import trade_side_classifier
from tapeline.plans.models.traffic import message_volume_forecast
from tapeline.schemas import CONNECTION_ERROR
from tapeline.sources.tables import read_table
from tests.brute_force import (
    group_by,
    all_positive_finite,
    read_rows,
    read_sorted_trades,
)
from tests.compare import assert_same_rows, collect_rows
from tests.rows import DAY, HOUR, add_file, at, iso_timestamp, message, table, tick

HOLDOUT_START = datetime(2024, 3, 1)


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def test_approx_distinct_trades_are_within_five_percent_at_every_level(spark, data_dir):
    exact = defaultdict(list)
    for trade in read_rows(data_dir, "trade_ticks"):
        product = trade["product_id"]
        day = trade["ts_ingest"].date()
        groups = [
            ("product_day", product, day),
            ("product", product, None),
            ("day", None, day),
            ("total", None, None),
        ]
        for group in groups if trade["trade_id"] is not None else []:
            exact[group].append((trade["source"], product, trade["trade_id"]))

    rows = collect_rows(sketches.approx_distinct_trades(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [(*group, len(trades)) for group, trades in exact.items()],
    )
    assert all(
        row[4] == pytest.approx(len(set(exact[row[:3]])), rel=0.05, abs=2)
        for row in rows
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    ticks = [
        row
        for row in read_rows(data_dir, "trade_ticks")
        if all_positive_finite(row["price"], row["size"])
    ]
    ticks_by_product = group_by(ticks, lambda row: row["product_id"])
    rows = collect_rows(sketches.approx_notional_quantiles(spark, data_dir))
    assert len(rows) == 4 * len(ticks_by_product)
    for product, percentile, count, value in rows:
        notionals = sorted(
            row["price"] * row["size"] for row in ticks_by_product[product]
        )
        ranks = [
            rank for rank, notional in enumerate(notionals, 1) if notional == value
        ]
        assert count == len(notionals)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 200 + 1
        )


def test_finds_frequent_sizes_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    sizes = (
        [1.0] * 400
        + [2.0] * 199
        + [3.0] * 4000
        + [10 + step / 1000 for step in range(15401)]
    )
    random.Random(8).shuffle(sizes)
    add_file(
        tmp_path,
        "trade_ticks",
        [tick(n, size=size) for n, size in enumerate(sizes + 500 * [0.0, np.nan])],
    )
    rows = sorted(
        collect_rows(
            sketches.approx_frequent_sizes(spark, tmp_path),
            "size",
            "row_count",
            "occurrences",
        )
    )
    assert rows == [
        (1.0, 20000, pytest.approx(400, abs=200)),
        (3.0, 20000, pytest.approx(4000, abs=200)),
    ]


def test_regimes_are_compact_clusters_of_hourly_features(spark, data_dir):
    groups = group_by(
        read_sorted_trades(data_dir),
        lambda trade: (trade["product_id"], truncate_to_hour(trade["ts_event"])),
    )
    expected = []
    for product_hour, trades in groups.items():
        prices = [trade["price"] for trade in trades]
        buys = [trade["side"] == "buy" for trade in trades]
        expected.append(
            (
                *product_hour,
                np.log(len(trades)),
                np.log(max(prices) / min(prices)),
                np.mean(buys),
            )
        )
    rows = collect_rows(market_regimes(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], expected)

    points, regimes = np.array([row[2 : 2 + len(FEATURES)] for row in rows]), np.array(
        [row[-1] for row in rows]
    )
    points /= points.std(axis=0)
    distances = np.array(
        [
            ((points - points[regimes == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(4)
        ]
    )
    assert set(regimes) == {0, 1, 2, 3}
    assert np.mean(distances.argmin(axis=0) == regimes) >= 0.97
    assert np.choose(regimes, distances).mean() <= 0.65 * len(FEATURES)


@pytest.mark.parametrize("guesses", [40, 128])
def test_factors_are_leading_eigenvectors_of_correlation_matrix(
    spark, data_dir, guesses
):
    closes = {
        (truncate_to_hour(row["ts_event"]), row["product_id"]): row["price"]
        for row in read_sorted_trades(data_dir)
    }
    returns = (
        np.log(pd.Series(closes).unstack().sort_index().ffill())
        .diff()
        .iloc[1:]
        .fillna(0)
    )
    corr_matrix = returns.loc[:, returns.nunique() > 1].corr()
    variances = np.linalg.eigvalsh(corr_matrix)[:-4:-1]

    hourly_returns = compute_hourly_returns(read_trades(spark, data_dir))
    factors = compute_principal_factors(
        hourly_returns, guesses=guesses, tolerance=1e-6
    ).toPandas()
    loadings = factors.pivot(index="product_id", columns="factor_no", values="loading")
    assert np.allclose(
        factors.groupby("factor_no")["variance_share"].first(),
        variances / len(corr_matrix),
    )
    assert np.allclose(corr_matrix @ loadings, loadings * variances, atol=1e-6)
    assert np.allclose(loadings.T @ loadings, np.eye(3), atol=1e-6)


def test_factor_solver_raises_when_it_fails_to_converge(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("tapeline.plans.models.factors._PATIENCE", 1)
    with pytest.raises(ArithmeticError, match="stalled"):
        compute_principal_factors(
            compute_hourly_returns(read_trades(spark, sample_dir)), tolerance=0.0
        )


def test_loadings_are_orthonormal_for_perfectly_correlated_products(spark, tmp_path):
    trades = [
        (product, hour, price)
        for product in "ABCD"
        for hour, price in enumerate([1.0, 2.0, 3.0])
    ]
    ticks = [
        tick(n, hour * HOUR, product_id=product, price=price)
        for n, (product, hour, price) in enumerate(trades)
    ]
    add_file(tmp_path, "trade_ticks", ticks)
    factors = return_factors(spark, tmp_path).toPandas()
    loadings = factors.pivot(index="product_id", columns="factor_no", values="loading")
    assert np.allclose(factors.groupby("factor_no")["variance"].first(), [4, 0, 0])
    assert np.allclose(loadings.T @ loadings, np.eye(3))


def test_side_classifier_is_comparable_to_quote_rule_without_label_leakage(
    spark, larger_dir, tmp_path
):
    all_quotes = read_rows(larger_dir, "quote_ticks")
    quotes = [
        row
        for row in all_quotes
        if row["ts_event"] and all_positive_finite(row["best_bid"], row["best_ask"])
    ]
    quotes = [row for row in quotes if row["best_bid"] <= row["best_ask"]]
    quotes.sort(key=lambda row: (row["ts_event"], row["quote_id"]))
    quotes_by_market = group_by(quotes, lambda row: (row["source"], row["product_id"]))

    def apply_quote_rule(trade: dict) -> str:
        market_quotes = quotes_by_market[trade["source"], trade["product_id"]]
        prior = market_quotes[
            : bisect.bisect_right(
                market_quotes, trade["ts_event"], key=lambda row: row["ts_event"]
            )
        ]
        return (
            "buy"
            if prior
            and 2 * trade["price"] > prior[-1]["best_bid"] + prior[-1]["best_ask"]
            else "sell"
        )

    holdout = [
        trade
        for trade in read_sorted_trades(larger_dir)
        if trade["ts_event"] >= HOLDOUT_START
    ]
    rows = collect_rows(
        trade_side_classifier(spark, larger_dir, model_path=f"{tmp_path}/model")
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(trade["tick_id"], trade["side"]) for trade in holdout],
    )
    accuracy = np.mean([side == predicted for _, side, predicted, _ in rows])
    assert (
        accuracy
        >= np.mean([apply_quote_rule(trade) == trade["side"] for trade in holdout])
        - 0.03
    )
    assert PipelineModel.load(f"{tmp_path}/model").stages

    ticks = read_rows(larger_dir, "trade_ticks")
    holdout_ids = {trade["tick_id"] for trade in holdout}
    add_file(
        tmp_path,
        "trade_ticks",
        [
            row | {"side": "sell"} if row["tick_id"] in holdout_ids else row
            for row in ticks
        ],
    )
    add_file(tmp_path, "quote_ticks", all_quotes)
    with_masked_labels = collect_rows(
        trade_side_classifier(spark, tmp_path), "tick_id", "buy_probability"
    )
    assert_same_rows(
        with_masked_labels,
        [(tick_id, probability) for tick_id, *_, probability in rows],
    )


def test_forecast_beats_hourly_mean_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    def decode_key(row: dict) -> str:
        return (row["kafka_key"] or b"").decode(errors="replace")

    raw_messages = read_rows(data_dir, "raw_messages")
    train = [row for row in raw_messages if row["kafka_timestamp"] < HOLDOUT_START]
    train_days = len({row["kafka_timestamp"].date() for row in train})
    train_counts = Counter(
        (decode_key(row), row["kafka_timestamp"].hour) for row in train
    )
    counts = Counter(
        (decode_key(row), truncate_to_hour(row["kafka_timestamp"]))
        for row in raw_messages
    )
    grid = [
        (key, HOLDOUT_START + timedelta(hours=hour))
        for key in set(map(decode_key, train))
        for hour in range(24)
    ]

    rows = collect_rows(message_volume_forecast(spark, data_dir))
    expected = [
        (key, hour, counts[key, hour], train_counts[key, hour.hour] / train_days)
        for key, hour in grid
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert forecast.min() >= 0
    if len(train) >= 5000:
        assert ((forecast - actual) ** 2).sum() <= ((baseline - actual) ** 2).sum()

    add_file(tmp_path, "raw_messages", train)
    without_holdout = collect_rows(
        message_volume_forecast(spark, tmp_path),
        "message_key",
        "hour_start",
        "forecast",
    )
    assert_same_rows(without_holdout, [(*row[:2], row[-1]) for row in rows])


def test_anomaly_scores_flag_only_injected_incidents(spark, tmp_path):
    # Three days of steady synthetic traffic, with a different incident type in each of five 15-minute windows.
    incidents = {
        20: "traffic",
        70: "delay",
        130: "corrupt_share",
        190: "dead_share",
        250: "reconnects",
    }
    rng, records = random.Random(9), []
    for window in range(3 * 96):
        seconds, incident = window * 900, incidents.get(window)
        payload = {
            "time": iso_timestamp(seconds - (60 if incident == "delay" else 0.1))
        }
        values = [payload] * rng.randint(25, 35) + ["broken"] * (
            20 if incident == "corrupt_share" else 1
        )
        records += [
            message(window * 100 + n, value, seconds)
            for n, value in enumerate(values)
            if incident != "traffic"
        ]
    add_file(tmp_path, "raw_messages", records)
    add_file(tmp_path, "dead_letters", [message(n, "{}", 190 * 900) for n in range(25)])
    errors = [
        {"run_id": 1, "logged_at": at(250 * 900 + n), "msg": CONNECTION_ERROR}
        for n in range(12)
    ]
    add_file(tmp_path, "producer_log", errors)

    flagged = collect_rows(
        feed_anomaly_scores(spark, tmp_path).where("anomalous"),
        "window_start",
        "signal",
    )
    assert_same_rows(
        flagged, [(at(window * 900), signal) for window, signal in incidents.items()]
    )


def test_outlier_timestamp_does_not_change_other_window_scores(spark, sample_dir):
    def compute_scores(messages_df) -> set[tuple]:
        other_tables = (
            read_table(spark, sample_dir, name)
            for name in ("dead_letters", "producer_log")
        )
        windows = aggregate_feed_windows(messages_df, *other_tables)
        return set(
            collect_rows(
                score_windows(windows, fit_baseline(windows)),
                "window_start",
                "score",
                "anomalous",
            )
        )

    df = read_table(spark, sample_dir, "raw_messages")
    before = compute_scores(df)
    after = compute_scores(
        df.union(table(spark, "raw_messages", [message(0, "{}", -31 * DAY)]))
    )
    outlier_ts = at(-31 * DAY)
    window_size = timedelta(minutes=15)
    added_windows = [
        outlier_ts + n * window_size
        for n in range((min(before)[0] - outlier_ts) // window_size)
    ]
    assert before < after and sorted(row[0] for row in after - before) == added_windows


@pytest.mark.parametrize("silent", [92, 96, 97, 100, 300])
def test_every_outage_window_is_scored(spark, tmp_path, silent):
    # Two days of steady synthetic traffic, with an outage between them.
    windows = range(2 * 96 + silent)
    outage = range(96, 96 + silent)
    times = [window * 900 for window in windows if window not in outage] * 5
    add_file(
        tmp_path,
        "raw_messages",
        [message(n, "{}", seconds) for n, seconds in enumerate(times)],
    )
    add_file(tmp_path, "dead_letters", [])
    add_file(tmp_path, "producer_log", [])

    scored = collect_rows(
        feed_anomaly_scores(spark, tmp_path), "window_start", "anomalous"
    )
    assert_same_rows(
        scored, [(at(window * 900), window in outage) for window in windows]
    )
