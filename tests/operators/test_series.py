"""Test the operators for long, skewed series against pure Python reference implementations."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tapeline.functions.times import SECOND
from tapeline.operators.as_of import as_of_join
from tapeline.operators.ordered import (
    Measure,
    FrameExtent,
    row_count,
    with_running_aggregates,
)
from tapeline.operators.quantiles import exact_percentiles, with_median
from tapeline.operators.slices import SLICE_ID, find_slice_boundaries, with_slice_id
from tapeline.operators.smoothing import with_decayed_sums
from tapeline.operators.trailing import trailing
from tapeline.session import default_settings
from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, create_df

SCHEMA = "key string, ts_event timestamp, id bigint, value double"
ORDER_COLUMNS = ["ts_event", "id"]
NUM_ROWS = 600


def make_rows(keys: list, tie_fraction: float) -> list[tuple]:
    """Generate sorted rows, with roughly `tie_fraction` of them sharing one timestamp."""
    rng = random.Random(3)
    times = [
        100 if rng.random() < tie_fraction else seconds for seconds in range(NUM_ROWS)
    ]
    records = [
        (rng.choice(keys), at(seconds), row_id, float(rng.randint(-9, 9)))
        for row_id, seconds in enumerate(times)
    ]
    return sorted(records, key=lambda row: row[1:3])


ROWS_BY_DISTRIBUTION = {
    "short series": make_rows([str(key) for key in range(60)], 0),
    "hot key": make_rows(["hot", "hot", "hot", "cold", None], 0),
    "hot instant": make_rows(["hot", "hot", "cold"], 0.6),
    "hot handful": make_rows(["hot", "hot", "cold"], 0.3)[:5],
}


@pytest.fixture(params=ROWS_BY_DISTRIBUTION)
def shape(request) -> str:
    return request.param


@pytest.fixture
def rows(shape) -> list[tuple]:
    return ROWS_BY_DISTRIBUTION[shape]


@pytest.fixture
def shuffled(spark, rows):
    return create_df(spark, SCHEMA, random.Random(1).sample(rows, len(rows)))


@pytest.mark.parametrize("shape", ["hot key", "hot instant"])
def test_slices_follow_sort_order_and_have_bounded_size(shuffled):
    slice_ids = [
        row[-1]
        for row in sorted(
            collect_rows(
                with_slice_id(shuffled, ORDER_COLUMNS), *ORDER_COLUMNS, SLICE_ID
            )
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < NUM_ROWS / 8


def test_detects_hot_series_that_would_cause_stragglers(shuffled, shape):
    assert find_slice_boundaries(
        shuffled, ORDER_COLUMNS, ["key"]
    ).has_hot_series == shape.startswith("hot")


def test_slices_stay_balanced_with_distributed_sample_sort(spark, monkeypatch):
    monkeypatch.setattr("tapeline.operators.slices._SAMPLES_PER_TASK", 100)
    slice_ids = [
        slice_id
        for _, slice_id in sorted(
            collect_rows(with_slice_id(spark.range(5000), ["id"]))
        )
    ]
    assert slice_ids == sorted(slice_ids) and max(Counter(slice_ids).values()) < 600


def test_slices_order_nulls_first_and_nan_last(spark):
    sorted_values = (
        [None] * 5 + [-math.inf, *map(float, range(200)), math.inf] + [math.nan] * 20
    )
    sliced_df = with_slice_id(
        create_df(spark, "id int, value double", list(enumerate(sorted_values))),
        ["value", "id"],
    )
    assert all(
        prev[1] <= curr[1]
        for prev, curr in pairwise(sorted(collect_rows(sliced_df, "id", SLICE_ID)))
    )


def test_running_aggregates_match_reference(shuffled, rows):
    measures = {
        "so_far": Measure(F.sum, "value"),
        "highest_before": Measure(F.max, "value", FrameExtent.BEFORE),
        "lowest_after": Measure(F.min, "id", FrameExtent.AFTER),
        "length": row_count(FrameExtent.WHOLE),
    }
    expected = []
    for row in rows:
        series = [other for other in rows if other[0] == row[0]]
        preceding, following = [
            other[3] for other in series[: series.index(row)]
        ], series[series.index(row) + 1 :]
        min_following_id = min((other[2] for other in following), default=None)
        expected.append(
            (
                *row,
                sum(preceding) + row[3],
                max(preceding, default=None),
                min_following_id,
                len(series),
            )
        )
    assert_same_rows(
        collect_rows(
            with_running_aggregates(shuffled, ["key"], ORDER_COLUMNS, **measures)
        ),
        expected,
    )


def test_as_of_join_matches_latest_event_at_or_before_timestamp(shuffled, rows):
    events_df = shuffled.filter("value > 4").withColumnRenamed("id", "event_id")
    joined_df = as_of_join(shuffled, "id", events_df, "event_id", ["key"])

    def find_latest_event_id(key, time) -> int | None:
        return next(
            (
                row_id
                for k, t, row_id, value in reversed(rows)
                if k == key and t <= time and value > 4
            ),
            None,
        )

    assert_same_rows(
        collect_rows(joined_df, "id", "latest.event_id"),
        [(row_id, find_latest_event_id(key, time)) for key, time, row_id, _ in rows],
    )


@pytest.mark.parametrize("seconds", [3, 200])
@pytest.mark.parametrize("rows_at_once", [4, 10_000])
def test_trailing_windows_exclude_start_and_include_end(
    shuffled, rows, seconds, rows_at_once, monkeypatch
):
    monkeypatch.setattr("tapeline.operators.trailing._ROWS_AT_ONCE", rows_at_once)
    id_exprs = {
        "probe": expr("if(value < 3, id, NULL)"),
        "event": expr("if(value > -3, id, NULL)"),
    }
    measures = {
        name: Measure(agg_fn, "value")
        for name, agg_fn in (("total", F.sum), ("low", F.min), ("high", F.max))
    }
    id_columns = {"probe_id": "probe", "event_id": "event"}
    windows_df = trailing(
        shuffled.withColumns(id_exprs),
        ["key"],
        seconds * SECOND,
        **id_columns,
        **measures,
    )

    expected = []
    for key, time, row_id, value in rows:
        window_values = [
            v
            for k, t, _, v in rows
            if k == key and v > -3 and 0 <= (time - t).total_seconds() < seconds
        ]
        if value < 3:
            expected.append(
                (
                    key,
                    row_id,
                    len(window_values),
                    *[
                        agg_fn(window_values) if window_values else None
                        for agg_fn in (sum, min, max)
                    ],
                )
            )
    with default_settings(
        shuffled.sparkSession,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_at_once)},
    ):
        assert_same_rows(collect_rows(windows_df), expected)


def test_exact_percentiles_use_nearest_rank(shuffled, rows):
    groups = {key: sorted(row[3] for row in rows if row[0] == key) for key, *_ in rows}
    expected = [
        (key, len(v), v[0], v[math.ceil(len(v) * 95 / 100) - 1], v[-1])
        for key, v in groups.items()
    ]
    assert_same_rows(
        collect_rows(
            exact_percentiles(shuffled, ["key"], "value", "id", low=0, p95=95, high=100)
        ),
        expected,
    )


def test_median_uses_lower_middle_value(spark):
    df = create_df(
        spark,
        "key int, id int, value int",
        [(1, 1, 9), (1, 2, 2), (1, 3, 5), (1, 4, 7), (2, 5, 3)],
    )
    medians_df = with_median(df, ["key"], "value", "id", "median")
    assert_same_rows(
        collect_rows(medians_df, "key", "row_count", "median"),
        [(1, 4, 5)] * 4 + [(2, 1, 3)],
    )


def test_decayed_sums_carry_across_blocks(spark):
    terms = [
        (key, step // 7, step, math.sin(step))
        for key in (1, 2)
        for step in range(key * 15)
    ]
    expected, decayed_sums = [], Counter()
    for key, block, step, term in terms:
        decayed_sums[key] = 0.9 * decayed_sums[key] + term
        expected.append((key, block, step, term, decayed_sums[key]))
    series_df = create_df(spark, "key int, block int, step int, term double", terms)
    assert_same_rows(
        collect_rows(
            with_decayed_sums(
                series_df, ["key"], "block", "step", 7, y=(col("term"), 0.9)
            )
        ),
        expected,
    )
