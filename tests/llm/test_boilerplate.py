from pyspark.sql.functions import col

from tapeline.llm.boilerplate import extract_host, remove_boilerplate
from tapeline.llm.queries import BOILERPLATE_REMOVAL_SQL, boilerplate_removal
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_clashing_columns,
)


def clean_pages(spark, pages: list[tuple], **kwargs) -> list[str]:
    """Remove boilerplate from ``(host, text)`` pages and return the texts in input order."""
    docs = documents(
        spark, [(doc_id, text, "en", host) for doc_id, (host, text) in enumerate(pages)]
    )
    return [
        text
        for _, text in sorted(
            collect_rows(remove_boilerplate(docs, **kwargs), "doc_id", "text")
        )
    ]


def test_line_frequency_is_computed_per_host(spark):
    small_host = [("small", f"menu\nown {n}") for n in range(2)] + [("small", "other")]
    large_host = [("large", f"menu\nown {n}") for n in range(3)] + [
        ("large", f"other {n}") for n in range(3)
    ]
    expected = ["own 0", "own 1", "other"] + [text for _, text in large_host]
    assert (
        clean_pages(spark, small_host + large_host, max_ratio=0.5, min_pages=2)
        == expected
    )


def test_repeated_lines_count_once_per_page(spark):
    pages = [
        ("a", "chorus\nchorus\nchorus\nfooter\nfooter"),
        ("a", "\n  footer\r\nverse\n"),
        ("a", "footer"),
    ]
    assert clean_pages(spark, pages, max_ratio=0.1, min_pages=2) == [
        "chorus\nchorus\nchorus",
        "\nverse\n",
        "",
    ]


def test_duplicate_pages_can_be_counted_once(spark):
    pages = [("a", "menu\nstory")] * 3 + [("a", "menu\nother")]
    assert clean_pages(spark, pages, min_pages=2) == ["", "", "", "other"]
    assert clean_pages(spark, pages, min_pages=2, copies_once=True) == [
        "story",
        "story",
        "story",
        "other",
    ]


def test_same_text_is_cleaned_independently_per_host(spark):
    rows = [
        (1, "menu\nbody", "en", "a"),
        (2, "menu", "en", "a"),
        (1, "menu\nbody", "en", "b"),
    ]
    result = remove_boilerplate(documents(spark, rows), min_pages=2)
    assert sorted(collect_rows(result, "source", "text")) == [
        ("a", ""),
        ("a", "body"),
        ("b", "menu\nbody"),
    ]


def test_hosts_can_be_extracted_from_urls(spark):
    urls = [
        "https://www.Example.org/a",
        "http://example.org:80/b?c",
        "https://example.net/",
        "not an address",
        None,
    ]
    actual = clean_pages(
        spark,
        [(url, "menu") for url in urls],
        host=extract_host(col("source")),
        min_pages=2,
    )
    assert actual == ["", "", "menu", "", ""]


def test_preserves_all_edge_case_rows_and_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = remove_boilerplate(docs, min_pages=3)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped_lines"]
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        lines = [] if text is None else text.split("\n")
        kept_lines = [line for line in lines if line != make_prose(4, 80)]
        text = text and "\n".join(kept_lines)
        expected.append(
            (
                doc_id,
                text,
                None if text is None else len(text),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    assert_same_rows(
        collect_rows(result, "doc_id", "text", "n_chars", "n_lines", "n_dropped_lines"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_pages(spark, []) == []


def test_query_matches_reference_sql(spark, larger_dir):
    result = boilerplate_removal(spark, larger_dir)
    assert_matches_sql(result, BOILERPLATE_REMOVAL_SQL, larger_dir)
    assert not result.filter("n_dropped_lines > 0").isEmpty()
