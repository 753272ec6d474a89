"""Helpers for materializing narrow annotation tables and joining them back to their documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tapeline.operators.joins import broadcast_if_small
from tapeline.session import default_settings
from tapeline.sources.storage import materialize_result

# Annotations are keyed by ID and text hash, so different texts stay distinct even with null or duplicate IDs.
ROW_KEY = ["doc_id", "text_hash"]

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Limit the batch size: Spark's default batch of 10,000 texts is held in off-heap memory several times over.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Upstream shuffle files are no longer needed once a table is written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select each document's row key and text, plus any ``extra_columns``."""
    return docs.select(
        *[value.alias(key) for key, value in _row_key_columns().items()],
        col("text").cast("string"),
        *extra_columns,
    )


def _row_key_columns() -> dict[str, Column]:
    return dict(
        zip(ROW_KEY, [col("doc_id").cast("long"), xxhash64(col("text").cast("string"))])
    )


def materialize_rows(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    return materialize_step(lambda x: x, df)


def materialize_step(step: Callable[..., DataFrame], df: DataFrame, *args) -> DataFrame:
    """Materialize ``step(df, *args)`` like ``materialize_rows``, and also clean up the step's intermediate tables."""
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_result(lambda: step(df, *args))


def apply_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    **extra_keys: Column,
) -> DataFrame:
    """Set document columns from materialized annotations, which must be unique on the row key and ``extra_keys``.

    ``build_columns`` receives the document's annotation as a struct, or null if there is no match.
    """
    name = _unique_column_name(docs)
    return (
        _join_annotations(docs, annotations, name, "left", extra_keys)
        .withColumns(build_columns(col(name)))
        .drop(name)
    )


def drop_rows(docs: DataFrame, rejected: DataFrame, **extra_keys: Column) -> DataFrame:
    """Anti-join documents against the materialized ``rejected`` rows on the row key and ``extra_keys``."""
    keys = broadcast_if_small(rejected.select(*ROW_KEY, *extra_keys))
    return _join_annotations(
        docs, keys, _unique_column_name(docs), "left_anti", extra_keys
    )


def keep_rows(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Semi-join documents with the materialized ``selected`` rows on the row key."""
    return _join_annotations(
        docs,
        broadcast_if_small(selected.select(*ROW_KEY)),
        _unique_column_name(docs),
        "left_semi",
        {},
    )


def _unique_column_name(docs: DataFrame) -> str:
    name = "finding"
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def _join_annotations(
    docs: DataFrame, annotations: DataFrame, name: str, how: str, extra_keys: dict
) -> DataFrame:
    packed = annotations.select(struct(*annotations.columns).alias(name))
    join_keys = _row_key_columns() | extra_keys
    return docs.join(
        packed,
        [col(name)[key].eqNullSafe(value) for key, value in join_keys.items()],
        how,
    )


def join_on_row_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join two DataFrames on the row key using null-safe equality."""
    right_keys = {key: f"their_{key}" for key in ROW_KEY}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, "left").drop(
        *right_keys.values()
    )


def join_summary(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join rows to an aggregate on its grouping key. The aggregate must be rebalanced for Spark to split skewed keys."""
    return df.join(summary.hint("rebalance"), key)


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array per row key."""
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.select(
        *ROW_KEY, "start", "end", (col("start") > prev_max_end).alias("after_gap")
    )
    merged = (
        flagged.withColumn("gaps", count_if("after_gap").over(span_window))
        .groupBy(*ROW_KEY, "gaps")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged.groupBy(*ROW_KEY).agg(sort_array(collect_list("span")).alias("spans"))


def total_span_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def estimate_rank_from_hash(sample_hash: Column, group_size: Column | int) -> Column:
    """Estimate a row's rank within its group from ``sample_hash``, without sorting."""
    return pmod(sample_hash, lit(2**53)) / 2**53 * group_size


def stratified_sample(
    df: DataFrame, sample_hash: Column, group_size: Column | int, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``sample_hash``, roughly evenly across groups, without repartitioning.

    The hash gives each row's approximate rank within its group, so only candidate rows are sorted to find the cutoff.
    """
    rank = estimate_rank_from_hash(sample_hash, group_size)
    candidates = df.filter(rank < 2 * max_rows)
    lowest_ranks = (
        candidates.select(rank.alias("rank")).orderBy("rank").limit(max_rows + 1)
    )
    row_count, cutoff = lowest_ranks.agg(count("*"), F.max("rank")).first()
    return df.filter(rank < cutoff) if row_count > max_rows else candidates


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or inside loops."""
    return transform(array(value), lambda bound: body(bound))[0]
