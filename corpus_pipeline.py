"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the schema of
``documents``. The last returns document pieces with their token ids and their positions in the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline.llm.boilerplate import remove_boilerplate
from tapeline.llm.contamination import drop_contaminated
from tapeline.llm.fertility import drop_low_quality
from tapeline.llm.near_copies import drop_near_duplicates
from tapeline.llm.packing import split_into_pieces, pack_pieces
from tapeline.llm.queries import read_corpus_table
from tapeline.sources import storage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or fall outside their language's tokenizer metric ranges."""
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that end up blank.

    Exact duplicates are counted once, so they reach the deduplication stage intact and one of them is retained.
    """
    return remove_boilerplate(docs, copies_once=True, counts=False).filter(
        col("text").rlike(r"\S")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 2,048 tokens."""
    return pack_pieces(split_into_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared storage and read back for the next stage.

    The first stage drops null, empty and very short texts, and the third drops duplicate rows. Extra columns are passed
    through until the packing stage. Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with storage.temporary_tables():
            docs = storage.write_table(
                stage(spark, docs, sf_dir), storage.new_scratch_path(spark, name)
            )
    return docs
