"""Market regime detection by clustering hourly trading features."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log

from tapeline.functions.times import HOUR, floor_time
from tapeline.operators.ticks import read_trades
from tapeline.sources.storage import materialize

FEATURES = ["activity", "price_range", "buy_share"]


def build_hourly_features(trades: DataFrame) -> DataFrame:
    """Compute the log trade count, log high/low ratio and share of buys for each product and hour with trades."""
    return trades.groupBy(
        "product_id", floor_time("ts_event", HOUR).alias("hour_start")
    ).agg(
        log(count("*")).alias("activity"),
        log(F.max("price") / F.min("price")).alias("price_range"),
        (count_if("is_buy") / count("*")).alias("buy_share"),
    )


def with_regime(
    hourly_features: DataFrame, num_regimes: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Add ``regime``, the k-means cluster of the standardized features, using the restart with the lowest cost."""
    hourly_features = materialize(hourly_features)
    if hourly_features.isEmpty():
        return hourly_features.withColumn("regime", lit(0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        hourly_features
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )

    @inheritable_thread_target(hourly_features.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_regimes, seed=seed, maxIter=100, tol=5e-3).fit(scaled)

    with ThreadPoolExecutor(num_restarts) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(num_restarts)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(scaled).select(
        *hourly_features.columns, col("prediction").alias("regime")
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product hours into four regimes by activity, price range and buying pressure."""
    return with_regime(build_hourly_features(read_trades(spark, data_dir)))
