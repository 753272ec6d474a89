import random
import tracemalloc
from collections import Counter
from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from tapeline.llm import corpus
from tapeline.llm.languages import (
    _sample_by_language,
    _vectorize_ngrams,
    _augment_with_phrases,
    fit_language_model,
    identify_languages,
)
from tapeline.llm.machines import OneVsOneClassifier, SparseRows
from tapeline.llm.queries import predicted_languages
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    read_rows,
    with_clashing_columns,
)

# Synthetic languages with real language codes. Related languages share all but two syllables.
NORDIC = "en er det og til for med han sk st".split()
IBERIAN = "de la que os as co mi ra do te".split()
SYLLABLES = {
    "da": [*NORDIC, "æg", "øj"],
    "no": [*NORDIC, "kj", "øy"],
    "sv": [*NORDIC, "ä", "ck"],
    "es": [*IBERIAN, "ñ", "ción"],
    "pt": [*IBERIAN, "nh", "ção"],
    "el": "κα λο το μη σε".split(),
}


def make_labeled_texts(seed: int, docs_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    labels = list(SYLLABLES) * docs_per_language
    words = [
        ["".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(40)]
        for lang in labels
    ]
    return [
        (doc_id, " ".join(words[doc_id]), lang) for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    majority_rows = [
        (1000 + doc_id, text, lang)
        for doc_id, text, lang in make_labeled_texts(3, 2000)
        if lang == "da"
    ]
    return fit_language_model(
        documents(spark, make_labeled_texts(1, 30) + majority_rows), max_rows=170
    )


def test_svm_finds_maximum_margin():
    points = SparseRows(
        np.array([0, 1] * 3), np.float32([2, 0, 0, 2, 9, 1]), np.arange(0, 7, 2)
    )
    classifier = OneVsOneClassifier.fit(
        points, np.arange(3), np.array(["a", "b", "a"], object), width=2, cost=1e6
    )
    assert classifier.weights[0] == pytest.approx([0.5, -0.5], abs=0.02)


def test_vectors_match_per_text_ngram_frequencies():
    texts = [text for _, text, *_ in EDGE_CASE_ROWS]
    vectors = _vectorize_ngrams(pa.array(texts))
    for text, (start, stop) in zip(texts, pairwise(vectors.offsets), strict=True):
        padded = (
            f"   {text or ''}   ".encode()
            .lower()
            .translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))
        )
        ngrams = Counter(
            padded[end - length : end]
            for end in range(4, len(padded) + 1)
            for length in (1, 2, 3, 4)
        )
        features = [
            int.from_bytes(ngram, "little") * 0x9E3779B9 % 2**32 >> 16
            for ngram in ngrams
        ]
        frequencies = np.bincount(features, list(ngrams.values())) / ngrams.total()
        assert np.array_equal(vectors.features[start:stop], np.flatnonzero(frequencies))
        assert np.array_equal(
            vectors.values[start:stop],
            np.sqrt(frequencies[frequencies > 0], dtype=np.float32),
        )


def test_ngram_counting_does_not_copy_keys():
    long_text = pa.array([make_prose(1, 100_000)])
    tracemalloc.start()
    try:
        _vectorize_ngrams(long_text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 36 * long_text.nbytes


@pytest.mark.parametrize(
    ("more", "max_rows"),
    [
        pytest.param([], 20, id="large"),
        pytest.param([], 500, id="small"),
        pytest.param([(0, "the same row", "da")] * 400, 20, id="one row repeated"),
        pytest.param(
            [
                (doc_id, "12 + 3", lang)
                for doc_id, _, lang in make_labeled_texts(6, 200)
            ],
            20,
            id="few letters",
        ),
    ],
)
def test_sample_matches_stratified_sample_of_all_rows(spark, more, max_rows):
    docs = corpus.select_keyed_texts(
        documents(spark, [*EDGE_CASE_ROWS, *make_labeled_texts(5, 20), *more]), "lang"
    ).dropna(subset="lang")
    docs_with_counts = docs.join(docs.groupBy("lang").count(), "lang").filter(
        col("text").rlike(r"\p{L}")
    )
    expected = collect_rows(
        corpus.stratified_sample(
            docs_with_counts, xxhash64(*corpus.ROW_KEY), col("count"), max_rows
        ),
        *docs.columns,
    )
    assert expected
    assert_same_rows(
        collect_rows(_sample_by_language(docs, max_rows), *docs.columns), expected
    )


def test_reading_sample_does_not_rescan_corpus(spark):
    docs = corpus.materialize_rows(documents(spark, make_labeled_texts(5, 50)))
    sample = _sample_by_language(corpus.select_keyed_texts(docs, "lang"), 30)
    assert sample.count() == 30
    assert set(sample.inputFiles()).isdisjoint(docs.inputFiles())
    assert spark.read.parquet(*sample.inputFiles()).count() < 90


def test_phrase_augmentation_splits_text_once(spark):
    examples = _augment_with_phrases(
        documents(spark, [(1, "a b\tc d\n\ne f g"), (1, " x"), (2, ""), (None, None)])
    )
    assert get_physical_plan(examples).count("split(") == 1
    expected = ["a b\tc d\n\ne f g", "d e", " x", " x", "", "", None, ""]
    assert_same_rows(collect_rows(examples, "text"), [(text,) for text in expected])


def test_distinguishes_related_languages_within_family(spark, model):
    assert model.family.classes == ["germanic", "other", "romance"]
    assert [classifier.classes for classifier in model.members] == [
        ["da", "no", "sv"],
        ["el"],
        ["es", "pt"],
    ]
    held_out_rows = make_labeled_texts(2, 40)
    predicted = dict(
        collect_rows(
            identify_languages(documents(spark, held_out_rows).drop("lang"), model),
            "doc_id",
            "lang_pred",
        )
    )
    assert mean(predicted[doc_id] == lang for doc_id, _, lang in held_out_rows) > 0.97


def test_prediction_uses_full_text(spark, model):
    text_by_lang = {lang: text for _, text, lang in make_labeled_texts(4, 1)}
    docs = documents(
        spark, [(1, f"{text_by_lang['es']} " * 500 + f"{text_by_lang['el']} " * 3000)]
    )
    assert collect_rows(identify_languages(docs, model), "lang_pred") == [("el",)]


def test_only_edge_case_rows_without_letters_are_undetermined(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (20, "12 + 3 = 🙂")])
    )
    actual = collect_rows(identify_languages(docs, fit_language_model(docs)))
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert {
        doc_id for doc_id, lang, score in actual if (lang, score) == ("und", 0)
    } == {1, 2, 3, 20, None}
    assert {row[1:] for row in actual} == {("und", 0), ("en", 1)}


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert collect_rows(
        identify_languages(documents(spark, [(1, "words")]), empty_model)
    ) == [(1, "und", 0)]
    assert collect_rows(identify_languages(documents(spark, []), empty_model)) == []


def test_query_accuracy_on_held_out_documents(spark, larger_dir):
    labels = dict(read_rows(larger_dir, "documents", "doc_id", "lang"))
    actual = collect_rows(predicted_languages(spark, larger_dir))
    assert len(actual) == len(labels) and all(0 <= row[3] <= 1 for row in actual)
    assert (
        mean(lang == labels[doc_id] for doc_id, held_out, lang, _ in actual if held_out)
        > 0.97
    )
