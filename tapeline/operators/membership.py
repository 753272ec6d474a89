"""Integer sets stored as 64-bit bitmaps, for deduplication against stored rows, distinct counts and ranking.

Offsets and trade ids are mostly consecutive, so shuffling bitmaps moves a small fraction of a table's key data and
none of its other columns. Sparse values give the same results but compress less well.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    when,
)

from tapeline.operators.dedup import first_per_key
from tapeline.operators.joins import broadcast_if_small, build_lookup_table
from tapeline.operators.ordered import Measure, FrameExtent, with_running_aggregates
from tapeline.operators.pruning import build_pruning_predicate
from tapeline.schemas import PARTITION
from tapeline.sources.loads import LoadTable
from tapeline.sources.storage import materialize

_WORD, _BITS = "word", "bits"


def build_bitmaps(
    rows: DataFrame, by: Sequence[str], number: str, *extra_aggs: Column
) -> DataFrame:
    """Pack each group's ``number`` values into bitmaps.

    Each output row covers a range of 64 values and has a ``word`` index, a ``bits`` mask and any extra aggregates.
    Null values are grouped under a null ``word``, which never matches in a join.
    """
    return rows.groupBy(_word_index(number).alias(_WORD), *by).agg(
        bit_or(_bit_mask(number)).alias(_BITS), *extra_aggs
    )


def build_duplicate_bitmaps(
    rows: DataFrame, by: Sequence[str], number: str
) -> DataFrame:
    """Like ``build_bitmaps``, but only for duplicated values. The result may include false positives.

    A value that occurs twice clears its own bit under XOR. If such pairs do not account for a bitmap's row count,
    some value occurs at least three times and the entire bitmap is kept.
    """
    bitmaps = build_bitmaps(
        rows,
        by,
        number,
        bit_xor(_bit_mask(number)).alias("odd"),
        count(number).alias("row_count"),
    )
    paired_bits = col(_BITS).bitwiseXOR(col("odd"))
    at_most_twice = col("row_count") == bit_count(_BITS) + bit_count(paired_bits)
    duplicates = bitmaps.select(
        _WORD, *by, when(at_most_twice, paired_bits).otherwise(col(_BITS)).alias(_BITS)
    )
    return duplicates.filter(col(_BITS) != 0)


def bitmap_cardinality() -> Column:
    """Return an aggregate that computes the exact distinct count from ``build_bitmaps`` output."""
    return coalesce(F.sum(bit_count(_BITS)), lit(0))


def seen(
    rows: DataFrame, words: DataFrame, by: Sequence[str], number: str
) -> DataFrame:
    """Return the rows whose ``number`` is in the ``words`` bitmaps."""
    return _join_bitmaps(rows, words, by, number, "left_semi")


def unseen(
    rows: DataFrame, words: DataFrame, by: Sequence[str], number: str
) -> DataFrame:
    """Return the rows whose ``number`` is not in the ``words`` bitmaps. ``number`` must not contain nulls."""
    return _join_bitmaps(rows, words, by, number, "left_anti")


def filter_new_offsets(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose (topic, partition, offset) is not already in ``stored``."""
    if stored.isEmpty():
        return rows
    return unseen(
        rows,
        build_lookup_table(build_bitmaps(stored, PARTITION, "kafka_offset")),
        PARTITION,
        "kafka_offset",
    )


def deduplicate_against_table(
    rows: DataFrame,
    table: LoadTable,
    by: Sequence[str],
    number: str,
    order_by: Sequence[str],
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the first row by ``order_by`` for each key that is not already in ``table``.

    Each load is indexed once into the ``_words`` sidecar table, so frequent jobs never rescan the table's rows and
    read only the bitmaps near the incoming keys. ``derived_cols`` provides expressions for any ``by`` or ``number``
    columns that the table does not store.
    """
    # Deduplicate the input first so a heavily duplicated key cannot skew the join.
    deduped = first_per_key(rows, [number, *by], order_by)
    latest_load_id = table.newest()
    if latest_load_id < 0:
        return deduped
    incoming = materialize(build_bitmaps(rows, by, number))
    bitmap_table = open_bitmap_table(f"{table.path}/_words", incoming)
    if bitmap_table.newest() < latest_load_id:
        bitmap_table.write(
            build_bitmaps(
                table.read_after(bitmap_table.newest()).withColumns(derived_cols or {}),
                by,
                number,
            ),
            latest_load_id,
        )
        bitmap_table.consolidate()
    return unseen(
        deduped, find_matching_bitmaps(bitmap_table.read(), incoming, by), by, number
    )


def open_bitmap_table(path: str, template: DataFrame) -> LoadTable:
    """Open a table of ``build_bitmaps`` output, sorted so ``find_matching_bitmaps`` can skip most files."""
    return LoadTable(template.sparkSession, path, template.schema, sort_by=_WORD)


def find_matching_bitmaps(
    stored: DataFrame, incoming: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the stored bitmaps whose group and word index appear in ``incoming``, regardless of their bits."""
    return stored.filter(build_pruning_predicate(incoming, _WORD)).join(
        broadcast_if_small(incoming), [_WORD, *by], "left_semi"
    )


def with_dense_rank(
    rows: DataFrame, by: Sequence[str], number: str, output_col: str
) -> DataFrame:
    """Add the one-based dense rank of ``number`` within each group. Only the bitmaps are sorted."""
    bitmaps = materialize(build_bitmaps(rows, by, number))
    running_counts = with_running_aggregates(
        bitmaps,
        by,
        [_WORD],
        _earlier=Measure(F.sum, bit_count(_BITS), FrameExtent.BEFORE),
    )
    prefix_bits = expr(f"shiftleft({_BITS}, 63 - CAST(`{number}` & 63 AS INT))")
    rank = coalesce("_earlier", lit(0)) + bit_count(prefix_bits)
    joined = rows.withColumn(_WORD, _word_index(number)).join(
        build_lookup_table(running_counts), [_WORD, *by]
    )
    return joined.select(*rows.columns, rank.alias(output_col))


def _join_bitmaps(
    rows: DataFrame, words: DataFrame, by: Sequence[str], number: str, how: str
) -> DataFrame:
    known = words.select(
        *[col(name).alias(f"_known_{name}") for name in (_WORD, _BITS, *by)]
    )
    same_group = [col(name) == col(f"_known_{name}") for name in by]
    is_set = col(f"_known_{_BITS}").bitwiseAND(_bit_mask(number)) != 0
    return rows.join(
        known, [_word_index(number) == col(f"_known_{_WORD}"), *same_group, is_set], how
    )


def _word_index(number: str) -> Column:
    return shiftright(number, 6)


def _bit_mask(number: str) -> Column:
    return expr(f"shiftleft(1L, CAST(`{number}` & 63 AS INT))")
