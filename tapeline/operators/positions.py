"""Kafka offsets recorded by the landing job's sinks, with the schema ``schemas.SINK_POSITION``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from tapeline.operators.bronze import ROUTES
from tapeline.operators.joins import build_lookup_table
from tapeline.schemas import PARTITION

SINK_PARTITION = ["sink", *PARTITION]


def get_committed_offsets(positions: DataFrame) -> DataFrame:
    """Return ``committed`` per sink and partition: the first offset not read by any committed batch."""
    committed = positions.filter(col("is_committed") & col("sink").isin(*ROUTES))
    return committed.groupBy(*SINK_PARTITION).agg(
        F.max("end_offset").alias("committed")
    )


def with_committed_offset(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one row per message and ``sink``, with the sink's ``committed`` offset for that partition, or null."""
    per_sink = messages.withColumn("sink", explode(lit(list(ROUTES))))
    return per_sink.join(
        build_lookup_table(get_committed_offsets(positions)), SINK_PARTITION, "left"
    )


def is_unread() -> Column:
    """Check whether a row from ``with_committed_offset`` is unread. A sink with no committed batch has read nothing."""
    return col("kafka_offset") >= coalesce("committed", "kafka_offset")
