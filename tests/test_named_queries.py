"""Run every named query on sample, edge-case and empty tables, comparing with DuckDB reference SQL where defined."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tapeline.catalog import get_queries
from tests.compare import assert_same_rows, connect, get_physical_plan, collect_rows

QUERIES = get_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]

# Physical operators that have quadratic cost or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected test cases concurrently, since each spends most of its time on query planning.

    Also check the physical plan of every intermediate Parquet write, including those in streaming micro-batches.
    """

    def check_plan_and_write(
        writer: DataFrameWriter,
        *args,
        original_write=DataFrameWriter.parquet,
        **options,
    ) -> None:
        assert_scalable(writer._df)
        original_write(writer, *args, **options)

    def run_query(name: str, data_dir: str) -> tuple[DataFrame, list[tuple]]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df, collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, folder, outcomes, request):
    result_df, rows = outcomes[name, folder].result()
    assert_scalable(result_df)
    if folder == "awkward_dir":
        assert rows
    if SQL_BY_QUERY[name]:
        expected = connect(request.getfixturevalue(folder)).execute(SQL_BY_QUERY[name])
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(rows, expected.fetchall())
    elif folder == "empty_dir":
        assert rows == []
