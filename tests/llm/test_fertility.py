import math
import os
import random
import re
from collections import Counter
from pathlib import Path
from statistics import mean

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapeline.llm.fertility import drop_low_quality, evaluate_quality
from tapeline.llm.queries import quality_verdicts
from tapeline.llm.text_measures import compute_text_metrics
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_prose,
    read_rows,
    with_clashing_columns,
)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_text_metrics(text: str, model: SentencePieceProcessor) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    ids = [token for word_tokens in model.encode(words) for token in word_tokens]
    n_chars = sum(map(len, words))
    counts = (
        len(words),
        n_chars,
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(ids),
    )
    equal_pairs = sum(count * (count - 1) for count in Counter(ids).values())
    entropy = math.log2(max(len(ids) * (len(ids) - 1), 1) / max(equal_pairs, 1))
    ratios = (
        (n_chars / len(ids), sum(map(model.is_byte, ids)) / len(ids))
        if ids
        else (0.0, 0.0)
    )
    return *counts, *ratios, entropy


def greek(seed: int) -> str:
    return make_prose(seed, 150).translate(
        str.maketrans("abdefghiklmnoprstuvw", "αβδεφγηικλμνοπρστυξω")
    )


def menu(seed: int) -> str:
    """Generate synthetic menu-like junk text that passes the base quality rules."""
    return " ".join(
        word + " |" * (index % 2)
        for index, word in enumerate(make_prose(seed, 150).split())
    )


def test_edge_case_metrics_match_brute_force(spark):
    model = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c\n\n \n \na b c\na b c \nA b c"),
        (21, "b c\v<a|b> #1\f$ 50%"),
        (22, "x x x x"),
    ]
    actual = collect_rows(
        compute_text_metrics(with_clashing_columns(documents(spark, rows))),
        "doc_id",
        *COUNTS,
        "piece_bpe.*",
    )
    assert_same_rows(
        actual,
        [(row[0], *brute_force_text_metrics(row[1] or "", model)) for row in rows],
    )


def test_tiktoken_counts_match_equivalent_json_tokenizer(spark):
    text = make_prose(1, 100) + " it's 漢字"
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    n_tokens, n_fallback = (
        len(tokenizer.encode(f" {part}").ids) for part in (text, "漢字")
    )
    metrics = compute_text_metrics(
        documents(spark, [(1, text)]), {"ranks": "byte_bpe_50k.tiktoken"}
    )
    assert collect_rows(metrics, "ranks.n_tokens", "ranks.fallback_share") == [
        (n_tokens, n_fallback / n_tokens)
    ]


def test_each_band_rejects_corresponding_noise_type(spark):
    rng = random.Random(0)
    # Synthetic texts that mimic encoded data, mojibake and a navigation menu.
    noise_by_band = {
        "chars_per_token": " ".join(
            rng.randbytes(4).hex() + word for word in make_prose(1, 150).split()
        ),
        "fallback_share": " ".join(
            word + chr(rng.randrange(0x1400, 0x1600))
            for word in make_prose(2, 150).split()
        ),
        "token_entropy": make_prose(3, 150).replace(" ", " | "),
    }
    rows = [(seed, make_prose(seed, 60 + 10 * seed)) for seed in range(3, 60)] + list(
        enumerate(noise_by_band.values())
    )
    actual = sorted(
        collect_rows(
            evaluate_quality(documents(spark, rows)),
            "doc_id",
            "base_failed",
            "kept",
            "outside_bands",
        )
    )
    for band, (_, base_failed, is_kept, outside_bands) in zip(noise_by_band, actual):
        assert (
            not base_failed
            and not is_kept
            and {f"piece_bpe.{band}", f"byte_bpe.{band}"} <= set(outside_bands)
        )
    assert all(is_kept for _, _, is_kept, _ in actual[3:])


@pytest.mark.parametrize("lang", ["en", None])
@pytest.mark.parametrize("edits", [0, 3])
@pytest.mark.parametrize("of_junk, of_clean", [(30, 0), (0, 30), (60, 60), (3000, 0)])
def test_duplicates_do_not_change_quality_verdicts(
    spark, of_junk, of_clean, edits, lang
):
    clean, junk = [make_prose(seed, 150) for seed in range(55)], [
        menu(seed) for seed in range(55, 60)
    ]
    clean += [replace_random_words(clean[0], seed, edits) for seed in range(of_clean)]
    junk += [replace_random_words(junk[0], seed, edits) for seed in range(of_junk)]
    docs = documents(
        spark, [(doc_id, text, lang) for doc_id, text in enumerate(clean + junk)]
    )
    expected = list(enumerate([True] * len(clean) + [False] * len(junk)))
    assert sorted(collect_rows(evaluate_quality(docs), "doc_id", "kept")) == expected


def test_bands_are_robust_to_one_third_distinct_outliers(spark):
    docs = documents(
        spark,
        [
            (seed, make_prose(seed, 150) if seed < 60 else menu(seed))
            for seed in range(90)
        ],
    )
    assert sorted(collect_rows(drop_low_quality(docs), "doc_id")) == list(
        zip(range(60))
    )


def test_texts_sharing_only_a_footer_count_separately_in_cohort(spark):
    texts = [make_prose(seed, 150) for seed in range(29)] + [menu(29)]
    docs = documents(
        spark, enumerate(f"{text}\n{make_prose(100, 25)}" for text in texts)
    )
    assert sorted(collect_rows(drop_low_quality(docs), "doc_id")) == list(
        zip(range(29))
    )


def test_cohort_falls_back_from_language_to_script_to_none(spark):
    rows = [(seed, make_prose(seed, 150), "en") for seed in range(40)] + [
        (40 + n, greek(n), "el") for n in range(40)
    ]
    rows += [
        (100, greek(100), "en"),
        (101, greek(101), None),
        (102, greek(102).replace(" ", " | " * 6), "rare"),
    ]
    rows += [(103, " | ".join(f"жд{n}" for n in range(60)), None)]
    actual = collect_rows(
        evaluate_quality(documents(spark, rows)), "doc_id", "script", "kept"
    )
    assert sorted(doc_id for doc_id, _, is_kept in actual if not is_kept) == [100, 102]
    assert Counter(script for _, script, _ in actual) == {
        "latin": 40,
        "greek": 43,
        "cyrillic": 1,
    }


def test_base_rule_boundary_values(spark):
    words = [f"w{n}" for n in range(60)]
    doc_words = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    result = evaluate_quality(
        documents(spark, enumerate(map(" ".join, doc_words))).drop("lang")
    )
    assert [
        is_kept for _, is_kept in sorted(collect_rows(result, "doc_id", "kept"))
    ] == [False, True, True, False]


def test_filters_edge_case_rows_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = drop_low_quality(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        collect_rows(result, "doc_id"), [(4,), (5,), (5,), (5,), (None,), (7,)]
    )
    assert collect_rows(drop_low_quality(documents(spark, []))) == []


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, larger_dir):
    verdicts = quality_verdicts(spark, larger_dir).filter("n_words >= 50")
    kept_by_id = dict(collect_rows(verdicts, "doc_id", "kept"))
    labels = [
        row
        for row in read_rows(larger_dir, "labels", "doc_id", "quality")
        if row[0] in kept_by_id
    ]
    assert mean(kept_by_id[doc_id] for doc_id, quality in labels if quality == 1) > 0.97
    assert mean(kept_by_id[doc_id] for doc_id, quality in labels if quality == 0) < 0.3
