"""Tests for deduplication, connected components, broadcast joins and pruning predicates."""

import random
from itertools import pairwise

import pytest

from tapeline.operators.dedup import first_per_key
from tapeline.operators.graph import connected_components
from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.pruning import build_pruning_predicate
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.rows import create_df


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    deduplicated_df = first_per_key(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    )
    assert_same_rows(collect_rows(deduplicated_df), [(0, 0), (1, 1)])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_connected_components_span_long_chains_and_keep_graphs_separate(spark):
    chain = random.Random(2).sample(range(24), 24)
    edges = [(1, *pair) for pair in pairwise(chain)] + [
        (1, 50, 51),
        (2, 3, 4),
        (2, 5, 4),
    ]
    edges_df = create_df(
        spark,
        "graph int, node int, neighbour int",
        edges + [(graph, dst, src) for graph, src, dst in edges],
    )
    expected = [(1, node, 0) for node in chain] + [
        (1, 50, 50),
        (1, 51, 50),
        (2, 3, 3),
        (2, 4, 3),
        (2, 5, 3),
    ]
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)


def test_table_is_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(100)
    lookup_df = session.range(10).selectExpr("id", "repeat('x', 100) AS name")
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(broadcast_if_small(lookup_df, 2000), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        df.join(broadcast_if_small(lookup_df, 1000), "id")
    )
    nested_df = lookup_df.selectExpr(
        "id", "array(named_struct('names', map(1, name))) AS deep"
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        df.join(broadcast_if_small(nested_df, 1000), "id")
    )


@pytest.mark.parametrize(
    "values", [[], [None, -7, 5, 6, 900], list(range(-50_000, 50_000, 9))]
)
def test_pruning_predicate_covers_every_value_and_its_margin(spark, values):
    pruned_df = spark.range(-60_000, 60_000).filter(
        build_pruning_predicate(
            create_df(spark, "id bigint", list(zip(values))), "id", margin=1
        )
    )
    actual = set(collect_rows(pruned_df))
    required = {
        (value + offset,) for value in set(values) - {None} for offset in (-1, 0, 1)
    }
    assert (
        actual == required
        if len(values) < 10
        else required < actual < set(zip(range(-50_002, 50_002)))
    )
