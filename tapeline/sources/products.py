"""The manually maintained list of subscribed products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline import schemas
from tapeline.functions.text import stripped
from tapeline.settings import SettingError


def read_product_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the list from a Parquet table with a ``symbol`` column, or from a local YAML file with ``products``."""
    if not path.endswith((".yml", ".yaml")):
        return spark.read.schema(schemas.PRODUCT_LIST).parquet(path)
    try:
        import yaml
    except ImportError as error:
        raise SettingError("a YAML product list needs the PyYAML package") from error
    with open(path, encoding="utf-8") as file:
        document = yaml.safe_load(file)
    match document:
        case {"products": [*entries]}:
            symbols = [(str(entry),) for entry in entries if entry is not None]
            return spark.createDataFrame(symbols, schemas.PRODUCT_LIST)
    raise SettingError(f"{path} must hold a list named 'products'")


def listings(products_df: DataFrame) -> DataFrame:
    """Return a trimmed ``product_id`` for each non-blank entry. Duplicates are preserved."""
    return products_df.select(stripped(col("symbol")).alias("product_id")).filter(
        col("product_id") != ""
    )


def require_listings(products_df: DataFrame) -> DataFrame:
    """Like ``listings``, but raise ``SettingError`` if the result is empty."""
    listings_df = listings(products_df)
    if listings_df.isEmpty():
        raise SettingError("the product list names no product")
    return listings_df
