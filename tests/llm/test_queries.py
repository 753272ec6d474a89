"""Run every query on tables that contain mostly null or empty values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tapeline.llm.__main__ import QUERIES, main
from tests.compare import get_physical_plan, collect_rows
from tests.llm.samples import documents, make_prose

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def hollow_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hollow")
    texts = [None] * (NUM_ROWS // 2) + [""] * (NUM_ROWS // 2 - 1) + [make_prose(1, 60)]
    # The last text deliberately ends in an invalid UTF-8 byte.
    text_col = concat(
        "text",
        when(col("doc_id") == NUM_ROWS - 1, lit(b"\xff").cast("string")).otherwise(""),
    )
    documents(spark, enumerate(texts)).withColumn("text", text_col).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(0, 0), (1, None)], "doc_id long, quality int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_one_row_per_document_without_cross_join(spark, hollow_dir, name):
    result_df = QUERIES[name](spark, hollow_dir)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_physical_plan(result_df).split()
    )
    assert sorted(
        row[0] for row in collect_rows(result_df, "doc_id", F.hash("*"))
    ) == list(range(NUM_ROWS))


def test_cli_writes_query_result(spark, hollow_dir, tmp_path):
    main(
        [
            "benchmark_overlap",
            "--data-dir",
            hollow_dir,
            "--save-to",
            f"{tmp_path}/overlap",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/overlap").count() == NUM_ROWS
