"""Tests for bitmap sets and sequence gap detection."""

import random
from itertools import pairwise

import pytest

from tapeline.operators.gaps import find_sequence_gaps
from tapeline.operators.membership import (
    bitmap_cardinality,
    build_bitmaps,
    build_duplicate_bitmaps,
    seen,
    unseen,
    with_dense_rank,
)
from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, create_df

SCHEMA = "key string, number bigint"
# 64-bit word boundaries on both sides of zero, plus the minimum and maximum bigint values.
NUMBERS = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 128, 2**63 - 1]


def test_bitmap_membership_is_scoped_to_key(spark):
    stored = (
        [("a", number) for number in NUMBERS[::2]]
        + [("b", number) for number in NUMBERS[1::2]]
        + [("c", None)]
    )
    incoming = [(key, number) for key in "abc" for number in NUMBERS]
    bitmaps_df = build_bitmaps(create_df(spark, SCHEMA, stored), ["key"], "number")
    seen_df, unseen_df = (
        filter_fn(create_df(spark, SCHEMA, incoming), bitmaps_df, ["key"], "number")
        for filter_fn in (seen, unseen)
    )
    assert_same_rows(collect_rows(seen_df), [row for row in incoming if row in stored])
    assert_same_rows(
        collect_rows(unseen_df), [row for row in incoming if row not in stored]
    )


def test_bitmap_cardinality_ignores_duplicates_and_nulls(spark):
    df = create_df(
        spark,
        SCHEMA,
        [("a", number) for number in [*NUMBERS, *NUMBERS, None]] + [("b", None)],
    )
    counts_df = (
        build_bitmaps(df, ["key"], "number").groupBy("key").agg(bitmap_cardinality())
    )
    assert_same_rows(collect_rows(counts_df), [("a", len(NUMBERS)), ("b", 0)])


def test_duplicate_bitmaps_have_no_false_negatives(spark):
    occurrences = {0: 1, 1: 2, 63: 2, 64: 1, 65: 3, 128: 4, 129: 1, 192: 1, None: 2}
    df = create_df(
        spark,
        SCHEMA,
        [("a", number) for number, count in occurrences.items() for _ in range(count)],
    )
    candidates_df = seen(
        df, build_duplicate_bitmaps(df, ["key"], "number"), ["key"], "number"
    )
    assert {number for _, number in collect_rows(candidates_df)} == {
        1,
        63,
        64,
        65,
        128,
        129,
    }


def test_dense_ranks_are_consecutive(spark):
    groups = {"a": NUMBERS, "b": range(0, 3000, 7)}
    expected = [
        (key, number, rank)
        for key, numbers in groups.items()
        for rank, number in enumerate(numbers, 1)
    ]
    assert_same_rows(
        collect_rows(
            with_dense_rank(
                create_df(spark, SCHEMA, expected[::-1]), ["key"], "number", "rank"
            )
        ),
        expected,
    )


@pytest.mark.parametrize("widest", [False, True])
def test_finds_sequence_gaps_across_partitions(spark, widest):
    rng = random.Random(5)
    numbers = (
        [rng.randint(-100, 100) for _ in range(700)] + [17] * 300 + [None, 2**63 - 1]
    )
    rows = [
        (rng.choice("ab"), number, at(rng.choice([None, *range(4)])))
        for number in numbers
    ]

    def aggregate_time(key: str, number: int, agg_fn) -> object:
        return agg_fn(
            (time for *row_key, time in rows if row_key == [key, number] and time),
            default=None,
        )

    expected = [
        (
            key,
            low + 1,
            high - 1,
            high - low - 1,
            aggregate_time(key, low, min),
            aggregate_time(key, high, max if widest else min),
        )
        for key in "ab"
        for low, high in pairwise(
            sorted(
                {number for group_key, number, _ in rows if group_key == key} - {None}
            )
        )
        if high - low > 1
    ]
    gaps_df = find_sequence_gaps(
        create_df(spark, f"{SCHEMA}, time timestamp", rows),
        ["key"],
        "number",
        "time",
        widest,
    )
    assert_same_rows(collect_rows(gaps_df), expected)
