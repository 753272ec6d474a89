from pyspark.sql.functions import array, col, length, lit

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    make_prose,
    with_clashing_columns,
)

FOOTER = "All about our site."
NOTICE = make_prose(900, 60)
ITEM = make_prose(901, 30)


def write_tables(spark, data_dir, docs) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: make_prose(doc_id, 200) for doc_id in range(40)}
    removed_by_stage = {
        "quality_rules": {
            100: "too short",
            101: make_prose(101, 200).replace(" ", " | "),
        },
        "line_dedup": {110 + n: NOTICE + "\n" * n + FOOTER for n in range(1, 6)},
        "near_dedup": {121: replace_random_words(clean_texts[2], 0, 2)}
        | dict.fromkeys(range(200, 230), clean_texts[1]),
        "decontamination": {130: f"{make_prose(130, 200)} {ITEM}"},
    }
    rows = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_texts.items()]
    docs = documents(
        spark,
        rows + [row for cases in removed_by_stage.values() for row in cases.items()],
    )
    data_dir = write_tables(spark, tmp_path, docs)
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        input_ids = set(collect_rows(docs, "doc_id"))
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == expected_dtypes
        assert input_ids - set(collect_rows(docs, "doc_id")) == set(
            zip(removed_by_stage[name])
        )
    assert (
        dict(
            collect_rows(
                docs.filter(length("text") == col("n_chars")), "doc_id", "text"
            )
        )
        == clean_texts
    )


def test_pipeline_packs_edge_case_rows_end_to_end(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "n_lines", array(lit("ours"))
    )
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs))
    assert pieces.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert sorted(collect_rows(pieces.filter("piece = 0"), "doc_id")) == [
        (4,),
        (5,),
        (5,),
        (7,),
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(
                spark, write_tables(spark, tmp_path, documents(spark, []))
            )
        )
        == []
    )
