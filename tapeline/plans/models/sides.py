"""Trade side (buy/sell) classification from prices, for feeds that omit the side."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    signum,
    struct,
    when,
)

from tapeline.functions.times import SECOND, micros_between
from tapeline.operators.ordered import Measure, FrameExtent
from tapeline.operators.as_of import as_of_join
from tapeline.operators.ticks import MARKET_KEY, read_quotes, read_trades, stage_trades
from tapeline.sources.storage import materialize, new_scratch_path

TRAIN_BEFORE = "2024-03-01T00:00:00Z"
FEATURES = ["spread_position", "quote_age", "tick", "tick_age"]
_MIN_LEAF_TRADES = 100


def build_side_features(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build point-in-time features for each trade. No feature depends on any trade's side.

    ``spread_position`` locates the price within the latest quote, from -2 (at or below the bid) to 2 (at or above
    the ask), or 0 without a quote. ``tick`` is the sign of the price change from the market's previous trade.
    ``quote_age`` and ``tick_age`` are the log-scaled ages of that quote and that trade.
    """
    top_of_book = quotes.select(
        *MARKET_KEY, "ts_event", "quote_id", "best_bid", "best_ask"
    )
    price = col("price")
    bid = col("latest.best_bid")
    ask = col("latest.best_ask")
    prev_trade = Measure(
        F.max,
        when(price.isNotNull(), struct("ts_event", "tick_id", "price")),
        FrameExtent.BEFORE,
    )
    matched = as_of_join(
        stage_trades(trades, "source", "is_buy"),
        "tick_id",
        top_of_book,
        "quote_id",
        MARKET_KEY,
        previous=prev_trade,
    )

    spread_position = (
        when(price > (bid + ask) / 2, when(price >= ask, 2).otherwise(1))
        .when(price > bid, -1)
        .when(price <= bid, -2)
        .otherwise(0)
    )
    age_cols = {
        name: least(
            floor(
                log2(1 + micros_between(f"{struct_col}.ts_event", "ts_event") / SECOND)
            ),
            lit(12),
        )
        for name, struct_col in (("quote_age", "latest"), ("tick_age", "previous"))
    }
    tick_direction = coalesce(signum(price - col("previous.price")), lit(0.0))
    features = matched.withColumns(
        {"spread_position": spread_position, "tick": tick_direction, **age_cols}
    )
    return features.select("tick_id", "ts_event", "is_buy", *FEATURES)


def fit_side_model(examples: DataFrame) -> PipelineModel:
    """Fit a decision tree. The features have low cardinality, so it trains on counts instead of individual trades."""
    counts = examples.groupBy(
        *FEATURES, col("is_buy").cast("double").alias("label")
    ).agg(count("*").alias("n"))
    # Add the quote rule as a prior (one buy and one sell) so a model can be fitted with few or no examples.
    prior = examples.sparkSession.sql("VALUES (2, 0, 0, 0, 1, 1), (-2, 0, 0, 0, 0, 1)")
    training_data = materialize(counts.union(prior))
    min_leaf_fraction = min(
        0.25, _MIN_LEAF_TRADES / training_data.agg(F.sum("n")).first()[0]
    )
    tree = DecisionTreeClassifier(
        weightCol="n", maxDepth=6, minWeightFractionPerNode=min_leaf_fraction, seed=1
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), tree]
    ).fit(training_data)


def predict_sides(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_side`` and ``buy_probability`` to the output of ``build_side_features``."""
    probability = vector_to_array("probability")[1]
    side = when(probability >= 0.5, "buy").otherwise("sell")
    return model.transform(features).select(
        *features.columns,
        side.alias("predicted_side"),
        probability.alias("buy_probability"),
    )


def trade_side_classifier(
    spark: SparkSession,
    data_dir: str,
    train_before: str = TRAIN_BEFORE,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a side classifier on trades before a cutoff time, and predict the sides of the remaining trades."""
    trades = read_trades(spark, data_dir).filter(col("is_buy").isNotNull())
    features = materialize(build_side_features(trades, read_quotes(spark, data_dir)))
    is_training = col("ts_event") < lit(train_before).cast("timestamp")
    model = fit_side_model(features.filter(is_training))
    model.save(model_path or new_scratch_path(spark, "side-model"))
    side = when(col("is_buy"), "buy").otherwise("sell").alias("side")
    predictions = predict_sides(model, features.filter(~is_training))
    return predictions.select("tick_id", side, "predicted_side", "buy_probability")
