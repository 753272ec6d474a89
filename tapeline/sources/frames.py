"""Streaming sources for captured exchange frames, using the ``schemas.FRAME`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tapeline import schemas
from tapeline.sources.tables import file_stream, stream_parquet


def stream_frame_tables(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream frames from Parquet files that already contain frame ids and arrival times."""
    return stream_parquet(spark, path, schemas.FRAME, bytes_per_batch)


def stream_frame_lines(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream frames from text files, one frame per line.

    ``frame_id`` is a hash of the file path and line content; ``received_at`` is the file's modification time.
    """
    return (
        file_stream(spark, bytes_per_batch)
        .text(folder)
        .select(
            xxhash64("_metadata.file_path", "value").alias("frame_id"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("frame_text"),
        )
    )
