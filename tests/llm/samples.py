"""Sample document data and DataFrame helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = [
    "finding",
    "text_hash",
    "count",
    "node",
    "site",
    "line",
    "start",
    "row",
    "spans",
    "a.b",
]


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = (
        "ba de fi go hu ka le mi no pu ra se ti vo wa the an ing er on st".split()
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with words unique to this seed."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the documents schema from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return df.withColumn("n_chars", length("text").cast("long"))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CLASHING_NAMES})


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


# Covers nulls in every column, blank and very long texts, a duplicate row, and two texts with the same ID.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\n", "en", None),
    (4, make_prose(4, 80), None, "web"),
    (5, make_prose(5, 70) + "\n" + make_prose(4, 80), "en", "web"),
    (5, make_prose(5, 70) + "\n" + make_prose(4, 80), "en", "web"),
    (5, make_prose(6, 60), "en", "web"),
    (None, make_prose(4, 80), "en", "web"),
    (None, None, None, None),
    (7, "\n".join(make_prose(seed, 2000) for seed in range(100, 160)), "en", "web"),
    (8, "Ünï çödé 漢字 🙂 nul\x00byte ^ é ́x <|endoftext|> it's\x1f42", "en", "web"),
    (9, "a" * 3000, "en", "web"),
    (-10, "again " * 500, "en", "web"),
]
