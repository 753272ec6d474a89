"""Batch and streaming readers for the Parquet tables in a data directory. A table may be one file or a directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tapeline import schemas
from tapeline.sources import storage


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze or quarantine table in schema column order, including any rows merged in by other jobs."""
    df = spark.read.schema(schemas.BRONZE).parquet(path).select(*schemas.BRONZE.names)
    return (
        df.union(read_bronze(spark, merged_path(path)))
        if storage.exists(spark, merged_path(path))
        else df
    )


def merged_path(path: str) -> str:
    """Return the path where other jobs add rows to a file sink table, whose metadata log ignores external files."""
    return f"{path}/_merged/rows"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, name), schemas.TABLES[name], bytes_per_batch
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream existing and newly arriving files from ``path``."""
    reader = file_stream(spark, bytes_per_batch).schema(schema).options(**options)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = re.sub(r"(.)$", r"[\1]", path)
    return reader.parquet(path)


def file_stream(spark: SparkSession, bytes_per_batch: int | None) -> DataStreamReader:
    """Return a reader that takes whole files up to ``bytes_per_batch`` per micro-batch, and at least one file."""
    return (
        spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else spark.readStream
    )
