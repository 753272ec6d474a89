"""Currency pair analytics: triangular arbitrage and shortest-path USD conversion."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    first,
    lit,
    min_by,
    substring_index,
    when,
)

from tapeline.functions.times import micros_between, utc_date
from tapeline.operators.joins import build_lookup_table
from tapeline.operators.as_of import as_of_join
from tapeline.operators.ticks import notional, read_quotes, read_trades
from tapeline.sources.storage import materialize
from tapeline.sql_fragments import CLEAN_TRADES_SQL, VALID_QUOTES_SQL


def parse_currency_pairs(df: DataFrame) -> DataFrame:
    """Parse ``product_id`` into ``base`` and ``counter``, keeping only X-Y pairs of two distinct currencies."""
    pair_cols = {
        "base": substring_index("product_id", "-", 1),
        "counter": substring_index("product_id", "-", -1),
    }
    pairs = df.filter(col("product_id").rlike(r"\A[^-]+-[^-]+\z")).withColumns(
        pair_cols
    )
    return pairs.filter(col("base") != col("counter"))


def find_currency_triangles(quotes: DataFrame) -> DataFrame:
    """For each source and product X-Y, find the currencies Z for which that source also quotes Y-Z and X-Z."""
    markets = materialize(
        parse_currency_pairs(quotes.select("source", "product_id").distinct())
    )
    yz_legs = markets.select(
        "source", col("base").alias("counter"), col("counter").alias("via_currency")
    )
    xz_legs = markets.select("source", "base", col("counter").alias("via_currency"))
    return markets.join(yz_legs, ["source", "counter"]).join(
        xz_legs, ["source", "base", "via_currency"], "left_semi"
    )


def compute_arbitrage_ratios(quotes: DataFrame) -> DataFrame:
    """Compute forward and reverse round-trip ratios for each X-Y quote and third currency Z; above 1 is a profit."""
    prices = quotes.select(
        "source", "product_id", "ts_event", "quote_id", "best_bid", "best_ask"
    )
    cross_quotes = materialize(
        prices.join(
            build_lookup_table(find_currency_triangles(quotes)),
            ["source", "product_id"],
        )
    )
    leg = concat_ws(
        "-",
        when(col("is_direct"), col("base")).otherwise(col("counter")),
        "via_currency",
    )
    probes = cross_quotes.withColumn(
        "is_direct", explode(lit([False, True]))
    ).withColumn("leg", leg)
    leg_quotes = prices.withColumnRenamed("product_id", "leg")
    matched = as_of_join(probes, "quote_id", leg_quotes, "quote_id", ["source", "leg"])

    yz_bid, yz_ask, xz_bid, xz_ask = (
        F.max(when(col("is_direct") == is_direct, col("latest")[side]))
        for is_direct in (False, True)
        for side in ("best_bid", "best_ask")
    )
    ratios = matched.groupBy("quote_id", "via_currency", "product_id").agg(
        (first("best_bid") * yz_bid / xz_ask).alias("forward_ratio"),
        (xz_bid / first("best_ask") / yz_ask).alias("reverse_ratio"),
        F.max(micros_between("latest.ts_event", "ts_event")).alias("leg_age_us"),
    )
    return ratios.filter(col("forward_ratio").isNotNull())


def compute_conversion_rates(trades: DataFrame, target: str = "USD") -> DataFrame:
    """Compute each currency's daily rate and volume in ``target``, using the shortest path of traded pairs.

    Runs a breadth-first search from the target currency, for all days at once, until no new currency is found.
    Unreachable currencies get nulls.
    """
    keys = ["trade_date", "currency"]
    daily = trades.groupBy(utc_date("ts_event").alias("trade_date"), "product_id")
    pairs = parse_currency_pairs(
        daily.agg(
            F.sum("size").alias("volume"),
            (F.sum(notional()) / F.sum("size")).alias("vwap"),
        )
    )
    edge_expr = (
        "stack(2, base, counter, vwap, volume, counter, base, try_divide(1D, vwap), 0D)"
    )
    edges = materialize(
        pairs.selectExpr(
            "trade_date",
            "product_id",
            f"{edge_expr} AS (currency, unit, worth, volume)",
        )
    )

    root_cols = {
        "hops": lit(0),
        "via_product": lit(None).cast("string"),
        "usd_rate": lit(1.0),
    }
    levels = [
        edges.filter(col("currency") == target)
        .select(*keys)
        .distinct()
        .withColumns(root_cols)
    ]
    while not levels[-1].isEmpty():
        frontier = levels[-1].select(
            "trade_date", col("currency").alias("unit"), "usd_rate"
        )
        # Edges are bidirectional, so any visited neighbour must be in one of the last two levels.
        visited = reduce(DataFrame.unionByName, levels[-2:]).select(*keys, "hops")
        paths = edges.join(frontier, ["trade_date", "unit"]).unionByName(
            visited, allowMissingColumns=True
        )
        rate = min_by(col("worth") * col("usd_rate"), "product_id").alias("usd_rate")
        shortest = paths.groupBy(*keys).agg(
            F.min("hops").alias("hops"), F.min("product_id").alias("via_product"), rate
        )
        levels.append(
            materialize(
                shortest.filter(col("hops").isNull()).withColumn(
                    "hops", lit(len(levels))
                )
            )
        )

    rates = reduce(DataFrame.unionByName, levels)
    volumes = edges.groupBy(*keys).agg(F.sum("volume").alias("volume"))
    converted_volume = (col("usd_rate") * col("volume")).alias("usd_volume")
    return volumes.join(rates, keys, "left").select(
        *keys, "hops", "via_product", "usd_rate", converted_volume
    )


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every cross-pair quote against the two pairs that link its currencies through a third."""
    return compute_arbitrage_ratios(read_quotes(spark, data_dir))


def usd_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily USD rate and USD volume, using the shortest path of traded pairs."""
    return compute_conversion_rates(read_trades(spark, data_dir))


_PAIR_SQL = """
    SELECT *, split_part(product_id, '-', 1) AS base, split_part(product_id, '-', 2) AS counter
    FROM ({}) WHERE regexp_full_match(product_id, '[^-]+-[^-]+') AND base <> counter
"""

TRIANGULAR_ARBITRAGE_SQL = f"""
    WITH quotes AS ({_PAIR_SQL.format(VALID_QUOTES_SQL)}),
    legs AS (FROM quotes QUALIFY seq = max(seq) OVER (PARTITION BY source, product_id, ts)),
    probes AS (
        FROM quotes JOIN (SELECT DISTINCT base AS counter, counter AS via_currency FROM quotes) USING (counter)
    )
    SELECT p.quote_id, p.via_currency, p.product_id, p.best_bid * yz.best_bid / xz.best_ask AS forward_ratio,
        xz.best_bid / (p.best_ask * yz.best_ask) AS reverse_ratio,
        epoch_us(p.ts) - epoch_us(least(yz.ts, xz.ts)) AS leg_age_us
    FROM probes AS p
    ASOF JOIN legs AS yz ON yz.source = p.source AND yz.base = p.counter AND yz.counter = p.via_currency
        AND yz.ts <= p.ts
    ASOF JOIN legs AS xz ON xz.source = p.source AND xz.base = p.base AND xz.counter = p.via_currency AND xz.ts <= p.ts
"""

USD_CONVERSION_SQL = f"""
    WITH RECURSIVE pairs AS (
        SELECT trade_date, product_id, base, counter, sum(size) AS volume, sum(price * size) / sum(size) AS vwap
        FROM ({_PAIR_SQL.format(CLEAN_TRADES_SQL)}) GROUP BY ALL
    ),
    links AS (
        SELECT trade_date, product_id, base AS currency, counter AS unit, vwap AS worth, volume FROM pairs
        UNION ALL SELECT trade_date, product_id, counter, base, 1 / vwap, 0 FROM pairs
    ),
    walks AS (
        SELECT DISTINCT trade_date, currency, 0 AS hops, NULL::VARCHAR AS via_product, 1::DOUBLE AS usd_rate
        FROM links WHERE currency = 'USD'
        UNION ALL
        SELECT l.trade_date, l.currency, hops + 1, min(product_id), arg_min(worth * usd_rate, product_id)
        FROM walks AS w JOIN links AS l ON l.trade_date = w.trade_date AND l.unit = w.currency
        WHERE hops < (SELECT count(DISTINCT currency) FROM links)
        GROUP BY 1, 2, 3
    )
    SELECT trade_date, currency, hops, via_product, usd_rate, usd_rate * volume AS usd_volume
    FROM (SELECT trade_date, currency, sum(volume) AS volume FROM links GROUP BY ALL)
    LEFT JOIN (FROM walks QUALIFY hops = min(hops) OVER (PARTITION BY trade_date, currency))
        USING (trade_date, currency)
"""
