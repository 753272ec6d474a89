"""Queries that run each operator with its default settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text). When an operator's output is as large as the corpus, its query returns digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tapeline.llm import corpus, languages, packing, ranking
from tapeline.llm.boilerplate import remove_boilerplate
from tapeline.llm.contamination import find_contamination
from tapeline.llm.cross_entropy import cross_entropy_difference
from tapeline.llm.fertility import evaluate_quality
from tapeline.llm.near_copies import cluster_near_duplicates
from tapeline.llm.pseudonyms import pseudonymize
from tapeline.llm.repeats import remove_repeats
from tapeline.llm.text_measures import VOCABULARIES
from tapeline.operators.joins import broadcast_if_small
from tapeline.sources.tables import table_path

PSEUDONYM_KEY_VARIABLE = "TAPELINE_PSEUDONYM_KEY"
# Anyone can reverse pseudonyms created with this key, so use it only for trial runs on synthetic data.
_TRIAL_KEY = "trial"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, using the documents labelled as good as the target set."""
    good_labels = read_corpus_table(spark, data_dir, "labels").filter(
        col("quality") == 1
    )
    target = broadcast_if_small(
        corpus.materialize_rows(
            good_labels.select("doc_id", lit(True).alias("is_good")).distinct()
        )
    )
    docs = (
        read_corpus_table(spark, data_dir)
        .select("doc_id", "text")
        .join(target, "doc_id", "left")
    )
    return cross_entropy_difference(docs, col("is_good"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.split_into_pieces(read_corpus_table(spark, data_dir))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return removal counts and a digest of the remainder."""
    return remove_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        corpus.total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    return remove_boilerplate(read_corpus_table(spark, data_dir))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``TAPELINE_PSEUDONYM_KEY``."""
    return pseudonymize(
        read_corpus_table(spark, data_dir),
        os.environ.get(PSEUDONYM_KEY_VARIABLE, _TRIAL_KEY),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% of the documents out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = languages.identify_languages(
        docs, languages.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag one document per cluster to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir)).drop("text_hash")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 13-grams and the benchmark items they match."""
    overlap = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base quality rules and the tokenizer fertility bands for its language."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metric_cols = ["script", *VOCABULARIES, "outside_bands"]
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *base_cols, "kept", *metric_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents by quality, holding 20% of them out of training for evaluation.

    ``predicted`` is 1 for scores of at least 0.3. ``kept`` applies a quantile cutoff equal to the fraction of
    low-quality training labels.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    drop_fraction = labels.agg(avg((col("quality") == 0).cast("int"))).first()[0] or 0.0
    ranked = ranking.apply_quantile_cutoff(
        ranking.score_documents(docs, ranking.fit_to_labels(docs, labels)),
        drop_fraction,
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return ranked.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength", "kept"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


BOILERPLATE_REMOVAL_SQL = """
    WITH lines AS (
        SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
    ),
    judged AS (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS pages,
            content <> '' AND pages >= 5 AND 50 * pages > total AS dropped
        FROM lines JOIN (SELECT source AS site, count(*) AS total FROM documents GROUP BY source)
            ON source IS NOT DISTINCT FROM site
    ),
    cleaned AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept,
            count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
        FROM judged GROUP BY doc_id
    )
    SELECT doc_id, kept AS text, lang, source, length(kept) AS n_chars, coalesce(n_lines, 0) AS n_lines,
        coalesce(n_dropped, 0) AS n_dropped_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)
"""
