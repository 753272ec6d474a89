"""Quality filters that compare a text's metrics under public tokenizers with other texts in the same language.

Prose in a given language has a stable number of characters per token, a low byte-fallback rate and high token entropy.
Markup, symbol noise, broken encodings and keyword lists fall outside the tolerance band for at least one metric.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from tapeline.llm import corpus
from tapeline.llm.corpus import ROW_KEY
from tapeline.llm.text_measures import (
    NUM_LSH_KEYS,
    VOCABULARIES,
    get_language_column,
    compute_text_metrics,
)
from tapeline.operators.joins import broadcast_if_small


class Tolerance(NamedTuple):
    """Deviation below and above the cohort median that is always allowed, regardless of the cohort's variance."""

    below: float
    above: float


DEFAULT_TOLERANCES = {
    "chars_per_token": Tolerance(below=0.4, above=1.0),
    "fallback_share": Tolerance(below=1.0, above=0.1),
    "token_entropy": Tolerance(below=0.5, above=2.0),
}
# Sampling noise scales with the inverse square root of text length. Bands are twice as wide at this token count.
_NOISE_SCALE_TOKENS = 64
_COHORT_COLUMNS = ["lang", "script"]


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, str] = VOCABULARIES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tolerances: Mapping[str, Tolerance] = DEFAULT_TOLERANCES,
    iqr_multiplier: float = 3.0,
    min_cohort: int = 30,
    max_tolerance_factor: float = 1.5,
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns for every row, plus ``base_failed``, ``outside_bands`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty texts) or more than
    ``max_repeat_percent`` of its words are in repeated trigrams. Tolerance bands are fitted on the remaining texts, per
    language and per script. Each extends ``iqr_multiplier`` interquartile ranges from the median, clamped to between 1
    and ``max_tolerance_factor`` times the metric's entry in ``tolerances``. The cap stops abundant low-quality text
    from widening a band enough to pass. Each cluster of exact or near-duplicates counts once during fitting.

    For each vocabulary, a text is checked against its language's bands, which are widened for shorter texts. If the
    language is null or has fewer than ``min_cohort`` eligible texts, the script's bands are used instead. If that
    cohort is also too small, no bands apply. Bounds are inclusive. Duplicates are all evaluated and returned.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics = corpus.materialize_rows(compute_text_metrics(docs, vocabularies))
    metrics = metrics.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )
    deduplicated = corpus.materialize_rows(
        _deduplicate_texts(
            metrics.filter(~col("base_failed")), *_COHORT_COLUMNS, *vocabularies
        )
    )
    bands = [
        _ToleranceBand(vocabulary, metric, tolerance)
        for vocabulary in vocabularies
        for metric, tolerance in tolerances.items()
    ]
    violations = array_compact(array(*[band.name_if_outside() for band in bands]))

    result = metrics.withColumn("outside_bands", lit(None).cast("array<string>"))
    for cohort in _COHORT_COLUMNS:
        cohorts = (
            deduplicated.select("text_hash", cohort, *vocabularies)
            .distinct()
            .groupBy(cohort)
        )
        cohort_bands = cohorts.agg(
            count("*").alias("cohort_size"),
            *[band.fitted(iqr_multiplier, max_tolerance_factor) for band in bands],
        )
        cohort_bands = broadcast_if_small(
            corpus.materialize_rows(
                cohort_bands.filter(col("cohort_size") >= min_cohort)
            )
        )
        outside_bands = coalesce(
            "outside_bands", when(col("cohort_size").isNotNull(), violations)
        )
        result = result.join(cohort_bands, cohort, "left").select(
            *metrics.columns, outside_bands.alias("outside_bands")
        )
    result = result.withColumn("outside_bands", coalesce("outside_bands", array()))
    return result.withColumn("kept", ~col("base_failed") & (size("outside_bands") == 0))


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Drop documents that fail the quality checks. ``settings`` are forwarded to ``evaluate_quality``."""
    rejected = (
        evaluate_quality(docs, **settings).filter(~col("kept")).select(*ROW_KEY, "lang")
    )
    return corpus.drop_rows(
        docs, corpus.materialize_rows(rejected), lang=get_language_column(docs)
    )


def _deduplicate_texts(metrics: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``text_hash`` and ``columns`` for texts that have the smallest hash in all their LSH buckets."""
    lsh_keys = metrics.select("text_hash", explode("copy_keys").alias("copy_key"))
    bucket_minima = lsh_keys.groupBy("copy_key").agg(
        F.min("text_hash").alias("text_hash")
    )
    representatives = (
        bucket_minima.groupBy("text_hash").count().filter(col("count") == NUM_LSH_KEYS)
    )
    return (
        metrics.select("text_hash", *columns)
        .distinct()
        .join(representatives.hint("merge"), "text_hash", "left_semi")
    )


class _ToleranceBand(NamedTuple):
    vocabulary: str
    measure: str
    leeway: Tolerance

    def fitted(self, iqr_multiplier: float, max_tolerance_factor: float) -> Column:
        """Build the aggregate that fits this band to a cohort. Rounding keeps each task's exact percentile state small."""
        quartiles = percentile(
            F.round(col(self.vocabulary)[self.measure], 3), [0.25, 0.5, 0.75]
        )
        scaled_iqr = iqr_multiplier * (quartiles[2] - quartiles[0])
        margins = [
            greatest(
                least(scaled_iqr, lit(max_tolerance_factor * width)), lit(width)
            ).alias(side)
            for side, width in self.leeway._asdict().items()
        ]
        return struct(quartiles[1].alias("median"), *margins).alias(
            f"{self.vocabulary}_{self.measure}"
        )

    def name_if_outside(self) -> Column:
        metrics = col(self.vocabulary)
        band = col(f"{self.vocabulary}_{self.measure}")
        noise_factor = 1 + sqrt(
            try_divide(lit(_NOISE_SCALE_TOKENS), metrics["n_tokens"])
        )
        deviation = (metrics[self.measure] - band["median"]) / noise_factor
        return when(
            ~deviation.between(-band["below"], band["above"]),
            f"{self.vocabulary}.{self.measure}",
        )
