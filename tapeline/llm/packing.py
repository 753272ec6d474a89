"""Pack tokenized documents into as few training sequences as possible, splitting only those longer than a sequence."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapeline.llm import arrays, corpus
from tapeline.llm.packing_plan import PackingPattern, plan_sequences
from tapeline.llm.vocabularies import (
    TokenizedRows,
    load_bpe_encoder,
    build_lexicons,
    broadcast_vocabulary,
)

SEQUENCE_LENGTH = 2048
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str = "word_bpe_49k.json",
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into ``capacity``-token pieces (the last may be shorter).

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (token
    IDs packed as little-endian 32-bit integers). A null or empty text yields one piece containing only ``eos_token_id``.
    Duplicate rows each produce their own pieces, and document IDs, including nulls, are passed through unchanged.
    Invalid UTF-8 bytes are decoded as replacement characters.
    """
    vocabulary_broadcast = broadcast_vocabulary(docs_df.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, by_word = load_bpe_encoder(vocabulary_broadcast.value)
        for lexicon in build_lexicons(batches, by_word):
            for tokenized in lexicon.tokenize(encode):
                yield _build_piece_batch(tokenized, capacity, eos_token_id)

    texts_df = corpus.select_keyed_texts(docs_df).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_piece_batch(
    tokenized: TokenizedRows, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    token_counts = np.diff(tokenized.id_offsets) + 1
    piece_counts = -(-token_counts // capacity)
    row_indices = arrays.parent_row_indices(piece_counts)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[row_indices] - piece_indices * capacity, capacity)
    token_ids = np.insert(tokenized.ids, tokenized.id_offsets[1:], eos_token_id)
    return pa.record_batch(
        {
            "doc_id": tokenized.rows["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": arrays.binary_column(token_ids, arrays.lengths_to_offsets(lengths)),
        }
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    A single packing plan is built for the whole corpus from the histogram of piece lengths, which has at most
    ``capacity`` entries. Pieces are then assigned to the slots for their length in rank order. Every row gets its own
    slot, including duplicates. Raises ``ValueError`` if any length is not between 1 and ``capacity``.
    """
    spark = pieces_df.sparkSession
    # Lengths can be heavily skewed, so rank within salted buckets and offset each bucket by the preceding row count.
    salt = pmod(
        xxhash64("doc_id", "piece"),
        lit(int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    salted_df = pieces_df.select(
        struct("*").alias("row"), col("length").cast("long"), salt.alias("lot")
    )
    materialized_df = corpus.materialize_rows(
        salted_df.withColumn("arrival", monotonically_increasing_id())
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_offsets_df = (
        materialized_df.groupBy("length", "lot")
        .count()
        .withColumn("before", bucket_offset)
    )
    length_counts = (
        materialized_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    slots_df = spark.createDataFrame(
        _build_slot_table(plan_sequences(dict(length_counts), capacity))
    )

    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy(
            "row.doc_id", "row.piece", "arrival"
        )
    )
    ranked_df = materialized_df.withColumn("in_lot", rank_in_bucket).join(
        bucket_offsets_df.drop("count"), ["length", "lot"]
    )
    rank = col("before") + col("in_lot") - 1
    # Safe to broadcast: the plan has only a few patterns per length, regardless of the number of pieces.
    assigned_df = ranked_df.join(broadcast(slots_df), "length").filter(
        (col("first_rank") <= rank) & (rank < col("end_rank"))
    )
    relative_rank = rank - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("per_sequence")
    )
    offset = col("first_offset") + relative_rank % col("per_sequence") * col("length")
    output_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each length in each pattern."""
    slots = []
    next_rank_by_length = {}
    first_sequence = 0
    for pattern in plan:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + per_sequence * pattern.sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank_by_length[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += pattern.sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with their ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
