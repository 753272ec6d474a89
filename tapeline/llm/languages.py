"""Hierarchical language identification: predict the language family first, then the language within that family.

Each family's classifier is trained only on that family's texts, so its weights focus on separating related languages.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    size,
    split,
    xxhash64,
)

from tapeline.llm import arrays, corpus
from tapeline.llm.corpus import ROW_KEY
from tapeline.llm.machines import OneVsOneClassifier, SparseRows
from tapeline.llm.words import CHUNK_BYTES, WHITESPACE, chunks, normalize_bytes
from tapeline.operators.joins import broadcast_if_small

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted labels are grouped into the "other" family.
LANGUAGE_FAMILIES = {
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "germanic": [
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ],
    "indo-iranian": ["bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"],
    "malayo-polynesian": ["id", "jv", "mg", "ms", "su", "tl"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "semitic": ["am", "ar", "he", "mt"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "uz"],
    "uralic": ["et", "fi", "hu"],
}
_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_MAX_SVMS = 2048
_MAX_PHRASE_WORDS = 6
# Each byte produces one n-gram of each length, so use smaller chunks to stay within the CPU cache.
_NGRAM_CHUNK_BYTES = CHUNK_BYTES // _MAX_NGRAM_LENGTH


class LanguageModel(NamedTuple):
    """A language family classifier, plus one language classifier per family."""

    family: OneVsOneClassifier
    members: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        if not self.members:
            return languages, np.zeros(len(texts))
        vectors = _vectorize_ngrams(texts)
        family_ids, confidence = self.family.predict(vectors)
        for family_id in np.unique(family_ids):
            row_indices = np.flatnonzero(family_ids == family_id)
            classifier = self.members[family_id]
            language_ids, language_confidence = classifier.predict(
                vectors.take(row_indices)
            )
            languages[row_indices] = np.array(classifier.classes, object)[language_ids]
            confidence[row_indices] *= language_confidence
        return languages, confidence


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 4000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 2.0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of at most ``max_rows`` rows, roughly balanced across languages.

    Rows with no label or no letters are skipped; if none remain, the model has no languages. Each text is augmented
    with a short phrase from its middle so that the model can also classify very short texts.
    """
    texts_df = corpus.select_keyed_texts(
        labelled_df, col("lang").cast("string")
    ).filter(col("lang").isNotNull())
    examples_df = _augment_with_phrases(_sample_by_language(texts_df, max_rows))
    table = examples_df.mapInArrow(
        _featurize_examples, "lang string, features binary, values binary"
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])

    features, offsets = arrays.binary_values(table["features"], np.uint16)
    vectors = SparseRows(
        features, arrays.binary_values(table["values"], np.float32)[0], offsets
    )
    language_labels = np.array(table["lang"].to_pylist(), object)
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    family_labels = np.array(
        [family_by_language.get(label, "other") for label in language_labels], object
    )
    class_counts = [
        len(set(family_labels)),
        *(
            len(set(language_labels[family_labels == name]))
            for name in set(family_labels)
        ),
    ]
    if sum(count * (count - 1) // 2 for count in class_counts) > _MAX_SVMS:
        raise ValueError(
            f"these languages need over {_MAX_SVMS} machines; sort them into smaller families"
        )

    def fit_classifier(
        row_indices: np.ndarray, labels: np.ndarray
    ) -> OneVsOneClassifier:
        return OneVsOneClassifier.fit(
            vectors, row_indices, labels[row_indices], 2**_FEATURE_BITS, cost
        )

    family_model = fit_classifier(np.arange(len(family_labels)), family_labels)
    return LanguageModel(
        family_model,
        [
            fit_classifier(np.flatnonzero(family_labels == name), language_labels)
            for name in family_model.classes
        ],
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the predicted language of its full text (``lang_pred``) and a ``score`` in [0, 1].

    Predictions depend only on the text, so duplicate rows get identical results. Null texts and texts with no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Exact ties are broken alphabetically.
    """
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(model)
    )

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = cloudpickle.loads(model_broadcast.value)
        for chunk in chunks(batches, _NGRAM_CHUNK_BYTES):
            languages, confidence = local_model.predict(chunk["text"])
            has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": pa.array(
                        np.where(has_letter, languages, UNDETERMINED), pa.string()
                    ),
                    "score": confidence * has_letter,
                }
            )

    texts_df = corpus.select_keyed_texts(
        docs_df, _has_letter().alias("has_letter")
    ).drop("text_hash")
    return texts_df.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_by_language(texts_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows that contain a letter, roughly balanced across languages.

    Sampling scans its input twice, so it runs on a materialized set of the lowest-ranked candidates, about twice the
    sample size. The result is the same as sampling the full input, which is only needed if there are too few candidates.
    """
    counts_df = corpus.materialize_rows(texts_df.groupBy("lang").count())
    top_counts = [
        row["count"] for row in counts_df.orderBy(desc("count")).take(max_rows)
    ]
    target_size = 2 * max_rows
    max_rank = bisect_left(
        range(target_size),
        target_size,
        key=lambda rank: sum(min(rank, count) for count in top_counts),
    )

    row_hash = xxhash64(*ROW_KEY)
    stratum_size = col("count")
    with_counts_df = texts_df.join(broadcast_if_small(counts_df), "lang").withColumn(
        "has_letter", _has_letter()
    )
    candidates_df = corpus.materialize_rows(
        with_counts_df.filter(
            corpus.estimate_rank_from_hash(row_hash, stratum_size) < max_rank
        )
    ).filter("has_letter")
    needs_full_scan = max_rank < target_size and candidates_df.count() <= max_rows
    return corpus.stratified_sample(
        with_counts_df.filter("has_letter") if needs_full_scan else candidates_df,
        row_hash,
        stratum_size,
        max_rows,
    )


def _augment_with_phrases(sample_df: DataFrame) -> DataFrame:
    # Split in a separate projection; inside ``explode``, Spark would re-evaluate the split for every reference.
    words_df = sample_df.withColumn("words", split("text", r"\s+"))
    words = col("words")
    phrase = F.slice(
        words, ceil(size(words) / 2).cast("int"), size(words) % _MAX_PHRASE_WORDS + 1
    )
    return words_df.select(
        "lang", explode(array("text", concat_ws(" ", phrase))).alias("text")
    )


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _NGRAM_CHUNK_BYTES):
        features, values, offsets = _vectorize_ngrams(chunk["text"])
        columns = {
            "features": arrays.binary_column(features, offsets),
            "values": arrays.binary_column(values, offsets),
        }
        yield pa.record_batch({"lang": chunk["lang"], **columns})


def _vectorize_ngrams(texts: pa.Array) -> SparseRows:
    """Encode each text as a unit vector: the square roots of the relative frequencies of its hashed byte n-grams."""
    data, offsets = arrays.binary_values(texts)
    lengths = np.diff(offsets)
    # Pad each text with spaces to mark its outer word boundaries and keep n-grams from spanning adjacent texts.
    padding = _MAX_NGRAM_LENGTH - 1
    padded = np.insert(
        normalize_bytes(data, WHITESPACE), np.repeat(offsets, padding), ord(" ")
    )
    ngrams = np.ndarray(len(padded) - padding, "<u4", padded, strides=(1,)).copy()
    row_prefixes = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << _FEATURE_BITS, lengths + padding
    )
    keys = np.empty((len(ngrams), _MAX_NGRAM_LENGTH), np.uint32)
    for byte_shift in range(_MAX_NGRAM_LENGTH):
        keys[:, byte_shift] = (ngrams * np.uint32(arrays.GOLDEN >> 32)) >> (
            32 - _FEATURE_BITS
        ) | row_prefixes
        ngrams >>= 8
    keys = keys.ravel()
    ngrams_per_text = _MAX_NGRAM_LENGTH * (lengths + padding)
    # Keys are already ordered by row, so sorting each row's slice in place gives a global sort with less work and no copy.
    for start, stop in pairwise(arrays.lengths_to_offsets(ngrams_per_text).tolist()):
        keys[start:stop].sort()
    starts, counts = arrays.runs(keys)
    keys = keys[starts]
    row_offsets = np.searchsorted(
        keys, np.arange(len(lengths) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    frequencies = counts / np.repeat(ngrams_per_text, np.diff(row_offsets))
    return SparseRows(
        keys.astype(np.uint16), np.sqrt(frequencies, dtype=np.float32), row_offsets
    )
