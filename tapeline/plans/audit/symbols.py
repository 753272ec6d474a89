"""Check that payload product IDs are consistent with message keys and the product list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace, upper

from tapeline.functions.text import empty_as_null, stripped
from tapeline.operators import payloads
from tapeline.operators.payloads import field
from tapeline.schemas import PARTITION
from tapeline.sources.products import listings
from tapeline.sources.tables import read_table
from tapeline.sql_fragments import LANDED_SQL, LISTINGS_SQL

# Matches any Unicode dash, the minus sign, and the currency pair separators used by other venues.
_SEPARATORS = r"[\p{Pd}\x{2212}/_]"


def count_key_mismatches(messages: DataFrame) -> DataFrame:
    """Count missing keys, mismatched keys and Kafka partitions per payload product ID.

    Kafka only guarantees ordering for a product if all its messages are in the same topic partition.
    """
    product_messages = payloads.with_payload(messages, ["product_id"]).filter(
        field("product_id") != ""
    )
    key = empty_as_null(col("kafka_key").cast("string"))
    per_partition = product_messages.groupBy(
        field("product_id").alias("product_id"), *PARTITION
    ).agg(
        count("*").alias("messages"),
        count_if(key.isNull()).alias("keyless"),
        count_if(key != field("product_id")).alias("wrong_key"),
    )
    return per_partition.groupBy("product_id").agg(
        *[F.sum(name).alias(name) for name in ("messages", "keyless", "wrong_key")],
        count("*").alias("partition_count"),
        (F.max("messages") / F.sum("messages")).alias("top_partition_share"),
    )


def normalize_symbol(symbol: Column) -> Column:
    """Trim and uppercase a symbol, and replace its separators with hyphens."""
    return regexp_replace(upper(stripped(symbol)), _SEPARATORS, "-")


def find_unlisted_symbols(messages: DataFrame, product_list: DataFrame) -> DataFrame:
    """Find unlisted symbols, with the listed product that matches after normalization, if any, in ``meant``.

    If several listed products match, the lexicographically smallest is used, which favors uppercase.
    """
    product_messages = payloads.with_payload(messages, ["product_id"]).filter(
        field("product_id") != ""
    )
    observed_symbols = product_messages.groupBy(
        field("product_id").alias("symbol")
    ).agg(
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    listed_symbols = listings(product_list).withColumnRenamed("product_id", "symbol")
    normalized_symbol = normalize_symbol(col("symbol")).alias("spelling")
    symbol_lookup = listed_symbols.groupBy(normalized_symbol).agg(
        F.min("symbol").alias("meant")
    )
    unlisted_symbols = observed_symbols.join(
        listed_symbols, "symbol", "left_anti"
    ).select("*", normalized_symbol)
    return unlisted_symbols.join(symbol_lookup, "spelling", "left").select(
        "symbol", "meant", "messages", "first_seen", "last_seen"
    )


def key_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each product's messages are keyed by product ID and share a partition, as ordering requires."""
    return count_key_mismatches(read_table(spark, data_dir, "raw_messages"))


def misspelt_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw topic's unlisted symbols, each with its likely match in the product list."""
    return find_unlisted_symbols(
        read_table(spark, data_dir, "raw_messages"),
        read_table(spark, data_dir, "product_list"),
    )


KEY_CONSISTENCY_SQL = f"""
    SELECT symbol AS product_id, count(*) AS messages, count(*) FILTER (coalesce(kafka_key, '') = '') AS keyless,
        count(*) FILTER (kafka_key NOT IN ('', symbol)) AS wrong_key,
        count(DISTINCT (kafka_topic, kafka_partition)) AS partition_count, max(n) / count(*) AS top_partition_share
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol, kafka_topic, kafka_partition) AS n FROM ({LANDED_SQL}))
    WHERE symbol <> '' GROUP BY 1
"""

_FOLDED_SQL = (
    r"regexp_replace(upper(trim(%s, e' \t\r\n')), '[\p{Pd}\x{2212}/_]', '-', 'g')"
)

MISSPELT_SYMBOLS_SQL = f"""
    WITH listed AS ({LISTINGS_SQL})
    SELECT symbol,
        (SELECT min(product_id) FROM listed WHERE {_FOLDED_SQL % "product_id"} = {_FOLDED_SQL % "symbol"}) AS meant,
        count(*) AS messages, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen
    FROM ({LANDED_SQL}) WHERE symbol <> '' AND symbol NOT IN (FROM listed) GROUP BY symbol
"""
