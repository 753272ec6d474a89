"""Pairwise return correlations and groups of correlated products."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
)

from tapeline.operators.graph import connected_components
from tapeline.operators.returns import compute_hourly_returns
from tapeline.operators.ticks import read_trades
from tapeline.sources.storage import materialize
from tapeline.sql_fragments import CLEAN_TRADES_SQL

MIN_COMMON_HOURS = 3
CORRELATION_THRESHOLDS_PCT = (30, 50, 70)
_PRODUCTS_PER_BLOCK = 256
_MIN_BLOCKS = 4


def compute_correlations(returns: DataFrame) -> DataFrame:
    """Compute the correlation matrix of ``compute_hourly_returns`` output, with one row per product pair.

    The correlation is null if either product's returns are constant. The matrix is computed in tiles, each covering
    two blocks of products. This avoids a self-join on returns, so the only per-pair rows are the results.
    """
    # The collected list has one entry per hour, so its size is bounded by the date range.
    hours, n_products = returns.agg(
        sort_array(collect_set("hour")), approx_count_distinct("product_id")
    ).first()
    n_blocks = max(_MIN_BLOCKS, math.ceil(n_products / _PRODUCTS_PER_BLOCK))
    replicated = returns.withColumn("block", pmod(F.hash("product_id"), n_blocks))
    replicated = replicated.withColumn(
        "partner", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    tiles = replicated.withColumns(
        {"upper": least("block", "partner"), "lower": greatest("block", "partner")}
    )
    return tiles.groupBy("upper", "lower").applyInPandas(
        lambda tile: _correlate_tile(tile, hours),
        "product_a string, product_b string, common_hours bigint, correlation double",
    )


def find_correlated_groups(
    returns: DataFrame, thresholds_pct: Sequence[int] = CORRELATION_THRESHOLDS_PCT
) -> DataFrame:
    """Find connected components per threshold (in percent), linking products correlated at or above it."""
    thresholds = explode(lit(list(thresholds_pct)))
    correlated_pairs = (
        compute_correlations(returns)
        .withColumn("graph", thresholds)
        .where("correlation >= graph / 100")
    )
    bidirectional_expr = (
        "stack(2, product_a, product_b, product_b, product_a) AS (node, neighbour)"
    )
    edges = materialize(correlated_pairs.selectExpr("graph", bidirectional_expr))

    keys = ["graph", "node"]
    nodes = (
        returns.select(col("product_id").alias("node"))
        .distinct()
        .withColumn("graph", thresholds)
    )
    members = nodes.join(connected_components(edges), keys, "left").select(
        *keys, coalesce("component", "node").alias("group_id")
    )
    group_sizes = members.groupBy("graph", "group_id").agg(
        count("*").alias("group_size")
    )
    degrees = edges.groupBy(*keys).agg(count("*").alias("links"))
    member_stats = members.join(group_sizes, ["graph", "group_id"]).join(
        degrees, keys, "left"
    )
    return member_stats.select(
        col("graph").alias("min_pct"),
        col("node").alias("product_id"),
        "group_id",
        "group_size",
        coalesce("links", lit(0)).alias("links"),
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the products' hourly returns."""
    return compute_correlations(compute_hourly_returns(read_trades(spark, data_dir)))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are linked, directly or transitively, by the correlation of their hourly returns."""
    return find_correlated_groups(compute_hourly_returns(read_trades(spark, data_dir)))


def _correlate_tile(tile: pd.DataFrame, hours: list[int]) -> pd.DataFrame:
    products = tile.groupby("product_id").agg(
        first_hour=("hour", "min"), block=("block", "first")
    )
    returns = tile.pivot(index="hour", columns="product_id", values="change").reindex(
        hours, columns=products.index
    )
    is_listed = np.greater.outer(hours, products["first_hour"].to_numpy())
    corr_matrix = returns.fillna(0.0).where(is_listed).corr().to_numpy()

    a, b = np.triu_indices(len(products), 1)
    hour_counts = is_listed.sum(axis=0)
    block_ids = products["block"].to_numpy()
    common_hours = np.minimum(hour_counts[a], hour_counts[b])
    on_diagonal = tile["upper"].iat[0] == tile["lower"].iat[0]
    pairs = {"product_a": products.index[a], "product_b": products.index[b]}
    results = pd.DataFrame(
        {**pairs, "common_hours": common_hours, "correlation": corr_matrix[a, b]}
    )
    return results[
        (common_hours >= MIN_COMMON_HOURS)
        & (on_diagonal | (block_ids[a] != block_ids[b]))
    ]


# One row per product for every hour in which any product traded; ``change`` is null until the product has two prices.
_DENSE_RETURNS_SQL = f"""
    WITH closes AS (
        SELECT product_id, date_trunc('hour', ts) AS hour, arg_max(price, seq) AS price
        FROM ({CLEAN_TRADES_SQL}) GROUP BY ALL
    ),
    grid AS (
        SELECT product_id, unnest((SELECT list(DISTINCT hour) FROM closes)) AS hour
        FROM (SELECT DISTINCT product_id FROM closes)
    )
    SELECT g.product_id, g.hour, ln(price / lag(price) OVER (PARTITION BY g.product_id ORDER BY g.hour)) AS change
    FROM grid AS g ASOF LEFT JOIN closes AS c ON g.product_id = c.product_id AND g.hour >= c.hour
"""

RETURN_CORRELATION_SQL = f"""
    WITH returns AS (FROM ({_DENSE_RETURNS_SQL}) WHERE change IS NOT NULL)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_hours,
        CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END
            AS correlation
    FROM returns AS a JOIN returns AS b ON a.hour = b.hour AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3
"""

COMOVEMENT_GROUPS_SQL = f"""
    WITH RECURSIVE linked AS (
        FROM (SELECT *, unnest([30, 50, 70]) AS min_pct FROM ({RETURN_CORRELATION_SQL}))
        WHERE correlation >= min_pct / 100
    ),
    edges AS (
        SELECT min_pct, product_a AS product_id, product_b AS other FROM linked
        UNION ALL SELECT min_pct, product_b, product_a FROM linked
    ),
    reach AS (
        SELECT DISTINCT unnest([30, 50, 70]) AS min_pct, product_id, product_id AS other FROM ({_DENSE_RETURNS_SQL})
        UNION
        SELECT r.min_pct, r.product_id, e.other
        FROM reach AS r JOIN edges AS e ON e.min_pct = r.min_pct AND e.product_id = r.other
    )
    SELECT min_pct, product_id, min(other) AS group_id, count(*) AS group_size, count(edges.other) AS links
    FROM reach LEFT JOIN edges USING (min_pct, product_id, other) GROUP BY 1, 2
"""
