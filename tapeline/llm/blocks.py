"""Corpus-wide aggregation over hashed keys, for operators that need a statistic for nearly every word.

A Spark row per word would be ten times the size of the word itself. Instead, texts are stored in compressed blocks.
Each block pre-aggregates its keys, and the partial aggregates are shuffled in packed form, one row per block and hash
bucket. A hot key that appears in every document therefore costs only one entry per block.
"""

from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from tapeline.llm import arrays
from tapeline.llm.corpus import materialize_rows
from tapeline.llm.words import group_chunks

BLOCK_BYTES = 2**23
# A bucket holds a few million keys regardless of corpus size, so 48 bits are enough to distinguish them.
_KEY_BYTES = 6


class BlockKeyValues(NamedTuple):
    """Aggregation results for each block: one value per distinct key in the block, in ascending key order."""

    stored: DataFrame
    unpack: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

    def answered_keys(self) -> int:
        """Return the number of distinct keys in the corpus with a non-zero result."""
        return self.stored.agg(F.sum("answered_keys")).first()[0] or 0


class TextBlocks:
    """Rows with a ``text`` column, stored in blocks of about ``block_bytes`` of text."""

    def __init__(self, df: DataFrame, block_bytes: int = BLOCK_BYTES):
        def pack_blocks(batches: Iterable[pa.RecordBatch]):
            for chunks in group_chunks(batches, block_bytes):
                block = pa.concat_batches(list(chunks))
                yield pa.record_batch(
                    {"size": [block.nbytes], "data": [_serialize_batch(block)]}
                )

        packed = df.mapInArrow(pack_blocks, "size long, data binary")
        self._stored = materialize_rows(
            packed.withColumn("block", monotonically_increasing_id())
        )
        num_full_blocks = (
            self._stored.agg(F.sum("size")).first()[0] or 0
        ) // block_bytes
        self._buckets = 2 * max(
            num_full_blocks,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

    def visit(
        self,
        function: Callable[..., pa.Table],
        schema: str,
        *aggregates: BlockKeyValues,
    ) -> DataFrame:
        """Apply ``function(batch, *results)`` to each block, passing the block's results from each aggregate."""
        return self._visit(
            lambda block_id, *inputs: function(*inputs), schema, aggregates
        )

    def tally(
        self,
        mapper: Callable,
        reducer: Callable,
        partial_dtype,
        result_dtype,
        *prior_aggregates: BlockKeyValues,
        counts: bool = True,
    ) -> BlockKeyValues:
        """Aggregate by key across all blocks and return, for each block, the results for its own keys.

        ``mapper(batch, *prior_results)`` returns a block's distinct 64-bit keys in ascending order and a partial
        aggregate for each. ``reducer(partials, block_ids, starts)`` receives the partial aggregates sorted by key,
        their source block ids and the start index of each key's group, and returns one result per key. ``counts``
        indicates that the results, like the partials, are mostly small numbers rather than hashes. It affects only
        how they are encoded.
        """
        num_buckets = self._buckets
        pack, unpack = (
            (_encode_byte_planes, _decode_byte_planes)
            if counts
            else (arrays.binary_column, arrays.binary_values)
        )

        def map_block(block_id: int, *inputs) -> pa.Table:
            keys, partials = mapper(*inputs)
            bucket_ids = ((keys >> 32) * num_buckets >> 32).astype(np.int32)
            starts, lengths = arrays.runs(bucket_ids)
            offsets = arrays.lengths_to_offsets(lengths)
            return pa.table(
                {
                    "block": np.full(len(starts), block_id),
                    "bucket": bucket_ids[starts],
                    "keys": arrays.binary_column(_low_bytes(keys), offsets),
                    "facts": _encode_byte_planes(
                        partials.astype(partial_dtype), offsets
                    ),
                }
            )

        def reduce_bucket(group: pa.Table) -> pa.Table:
            partials, offsets = _decode_byte_planes(group["facts"], partial_dtype)
            keys = np.zeros(len(partials), "<u8")
            _low_bytes(keys)[:] = arrays.binary_values(group["keys"], f"V{_KEY_BYTES}")[
                0
            ]
            order = np.argsort(keys)
            starts, lengths = arrays.runs(keys[order])
            block_ids = np.repeat(group["block"].to_numpy(), np.diff(offsets))
            key_results = reducer(partials[order], block_ids[order], starts).astype(
                result_dtype
            )
            results = np.empty(len(partials), result_dtype)
            results[order] = np.repeat(key_results, lengths)
            return pa.table(
                {
                    "block": group["block"],
                    "bucket": group["bucket"],
                    "data": pack(results, offsets),
                    "answered_keys": np.count_nonzero(key_results)
                    * (np.arange(group.num_rows) == 0),
                }
            )

        by_bucket = self._visit(
            map_block,
            "block long, bucket int, keys binary, facts binary",
            prior_aggregates,
        ).groupBy("bucket")
        results_df = by_bucket.applyInArrow(
            reduce_bucket, "block long, bucket int, data binary, answered_keys long"
        )
        return BlockKeyValues(
            materialize_rows(results_df), partial(unpack, dtype=result_dtype)
        )

    def _visit(
        self,
        function: Callable[..., pa.Table],
        schema: str,
        aggregates: tuple[BlockKeyValues, ...],
    ) -> DataFrame:
        unpackers = [aggregate.unpack for aggregate in aggregates]

        def apply_without_aggregates(batches: Iterable[pa.RecordBatch]):
            for batch in batches:
                for block_id, data in zip(batch["block"], batch["data"]):
                    yield from function(
                        block_id.as_py(), _deserialize_batch(data)
                    ).to_batches()

        def apply_with_aggregates(group: pa.Table) -> pa.Table:
            group = group.sort_by([("tally", "ascending"), ("bucket", "ascending")])
            bounds = pairwise(
                np.searchsorted(
                    group["tally"].to_numpy(), np.arange(len(unpackers) + 1)
                )
            )
            results = [
                unpack(group["data"][start:stop])[0]
                for unpack, (start, stop) in zip(unpackers, bounds)
            ]
            return function(
                group["block"][0].as_py(),
                _deserialize_batch(group["data"][0]),
                *results,
            )

        if not aggregates:
            return self._stored.mapInArrow(apply_without_aggregates, schema)
        combined = self._stored.select(
            "block", lit(-1).alias("tally"), lit(0).alias("bucket"), "data"
        )
        for index, aggregate in enumerate(aggregates):
            combined = combined.union(
                aggregate.stored.select("block", lit(index), "bucket", "data")
            )
        return combined.groupBy("block").applyInArrow(apply_with_aggregates, schema)


def _low_bytes(keys: np.ndarray) -> np.ndarray:
    return keys.view([("low", f"V{_KEY_BYTES}"), ("high", f"V{8 - _KEY_BYTES}")])["low"]


def _encode_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as byte planes (all first bytes, then all second bytes, etc.) so small numbers compress well."""
    width = values.itemsize
    num_rows = len(offsets) - 1
    planes = values.view(np.uint8).reshape(-1, width).T.ravel()
    segments = arrays.binary_column(
        planes, arrays.lengths_to_offsets(np.tile(np.diff(offsets), width))
    )
    by_row = segments.take(
        np.arange(width * num_rows).reshape(width, num_rows).T.ravel()
    )
    return arrays.binary_column(arrays.binary_values(by_row)[0], offsets * width)


def _decode_byte_planes(
    column: pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    width = np.dtype(dtype).itemsize
    data, byte_offsets = arrays.binary_values(column)
    segments = arrays.binary_column(
        data,
        arrays.lengths_to_offsets(np.repeat(np.diff(byte_offsets) // width, width)),
    )
    planes = arrays.binary_values(
        segments.take(np.arange(len(segments)).reshape(-1, width).T.ravel())
    )[0]
    return planes.reshape(width, -1).T.ravel().view(dtype), byte_offsets // width


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(data: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        data.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
