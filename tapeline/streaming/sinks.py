"""Stream writers, ready for ``run_streams``. With each of them a batch that is redone adds nothing twice."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tapeline.settings import SettingError, require_settings
from tapeline.sources import storage
from tapeline.sources.loads import LoadTable, remembered_listings
from tapeline.sources.publishers import Publisher


def append_sink(
    rows: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append to a Parquet table."""
    _validate_checkpoint_matches_table(rows, path, checkpoint)
    writer = rows.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def foreach_batch_sink(
    rows: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Hand each batch's new or changed rows to ``write_batch``. Its intermediate tables last as long as the batch."""
    require_settings(checkpoint=checkpoint)
    listings = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        with storage.temporary_tables(), remembered_listings(listings):
            write_batch(batch, batch_id)

    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )


def batch_sink(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """As ``each_batch``, for a ``write_batch`` that keeps the table at ``path`` by batch number."""
    _validate_checkpoint_matches_table(rows, path, checkpoint)
    return foreach_batch_sink(rows, checkpoint, write_batch)


def upsert_sink(rows: DataFrame, table: LoadTable, checkpoint: str) -> DataStreamWriter:
    """Keep a keyed table current with a streaming aggregate."""

    def upsert(changed: DataFrame, batch_id: int) -> None:
        if batch_id in table.loads():
            # The rows were stored before a crash, but the state is only committed if the batch runs.
            changed.write.format("noop").mode("append").save()
        table.write(changed, batch_id)
        table.consolidate()

    return batch_sink(rows, table.path, checkpoint, upsert)


def publish_sink(
    messages: DataFrame, publisher: Publisher, checkpoint: str
) -> DataStreamWriter:
    """Publish each batch. Whether a redone batch is sent again is up to the publisher."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        publisher.publish(batch, f"{stream_id}-{batch_id}")

    return foreach_batch_sink(messages, checkpoint, publish)


def _validate_checkpoint_matches_table(
    rows: DataFrame, path: str, checkpoint: str
) -> None:
    """A new checkpoint counts batches from 0 again, and a used table would skip them as already written."""
    require_settings(path=path, checkpoint=checkpoint)
    if storage.entry_names(rows.sparkSession, path) and not storage.exists(
        rows.sparkSession, checkpoint
    ):
        raise SettingError(
            f"{path} is in use, but {checkpoint} is new; start with a new table or the old checkpoint"
        )
