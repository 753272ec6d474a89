"""Remove lines that repeat across many pages of a site, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
)

from tapeline.llm import corpus
from tapeline.llm.corpus import ROW_KEY
from tapeline.operators.joins import broadcast_if_small

_PADDING = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
    copies_once: bool = False,
    counts: bool = True,
) -> DataFrame:
    """Remove per-host boilerplate lines from ``text``. If ``counts`` is set, add ``n_lines`` and ``n_dropped_lines``.

    A line is boilerplate if it appears on more than ``max_ratio`` of its host's pages and on at least ``min_pages``
    pages; the minimum protects the content of small sites. All occurrences on that host are removed. Text is split on
    line feeds, lines are trimmed for comparison, and blank lines are always kept. With ``copies_once``, a host's pages
    with identical text count once, so that frequently duplicated pages are not mistaken for boilerplate.

    Each row is one page, and all rows are returned, including duplicates. Null text has no lines and stays null. A
    page containing only boilerplate becomes empty. Pages with a null host are treated as one site. To derive the host
    from a URL, pass ``host=extract_host(F.col("url"))``.
    """
    pages = corpus.select_keyed_texts(docs, xxhash64(host).alias("site"))
    boilerplate = broadcast_if_small(
        _find_boilerplate_keys(pages, max_ratio, min_pages, copies_once)
    )
    lines = pages.select(
        *ROW_KEY, "site", posexplode(_hash_lines()).alias("position", "line")
    )
    dropped = lines.join(boilerplate, "line").groupBy(*ROW_KEY, "site")
    annotations = broadcast_if_small(
        corpus.materialize_rows(dropped.agg(collect_set("position").alias("positions")))
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        positions = annotation["positions"]

        def concat_kept_lines(lines: Column) -> Column:
            kept_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
            return concat_ws(
                "\n", transform(kept_positions, lambda position: lines[position])
            )

        arrays_to_count = (
            {"n_lines": _split_lines(), "n_dropped_lines": positions} if counts else {}
        )
        return {
            "text": when(positions.isNull(), col("text")).otherwise(
                corpus.let(_split_lines(), concat_kept_lines)
            ),
            **{
                name: coalesce(array_size(items), lit(0)).cast("long")
                for name, items in arrays_to_count.items()
            },
        }

    return corpus.refresh_char_count(
        corpus.apply_annotations(docs, annotations, build_columns, site=xxhash64(host))
    )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if the URL cannot be parsed."""
    return regexp_replace(lower(try_parse_url(trim(url), lit("HOST"))), r"^www\.", "")


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines() -> Column:
    """Hash each trimmed line of a page together with its site. Blank lines map to null."""

    def hash_line(content: Column) -> Column:
        return when(content != "", xxhash64("site", content))

    return transform(
        transform(_split_lines(), lambda line: btrim(line, lit(_PADDING))), hash_line
    )


def _find_boilerplate_keys(
    pages: DataFrame, max_ratio: float, min_pages: int, copies_once: bool
) -> DataFrame:
    """Return the boilerplate line hashes. Both counts use partial aggregation, so large sites do not cause skew."""
    pages = pages.select(
        "text_hash", "site", array_distinct(array_compact(_hash_lines())).alias("lines")
    )
    if copies_once:
        pages = pages.dropDuplicates(["text_hash", "site"])
    site_totals = corpus.materialize_rows(
        pages.groupBy("site")
        .agg(count("*").alias("total"))
        .filter(col("total") >= min_pages)
    )
    lines = pages.select("site", explode("lines").alias("line"))
    frequent_lines = (
        lines.groupBy("site", "line").count().filter(col("count") >= min_pages)
    )
    line_stats = frequent_lines.join(broadcast_if_small(site_totals), "site")
    return corpus.materialize_rows(
        line_stats.filter(col("count") / col("total") > max_ratio).select("line")
    )
