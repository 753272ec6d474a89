"""Test shared storage and incrementally loaded tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tapeline.operators.membership import deduplicate_against_table
from tapeline.settings import SettingError
from tapeline.sources import storage
from tapeline.sources.loads import LoadTable, remembered_listings
from tests.compare import assert_same_rows, collect_rows
from tests.rows import create_df

SCHEMA = "key int, value string"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(cluster_session, "rows")


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    before = storage.materialize(spark.range(1))
    with storage.temporary_tables():
        inside = storage.materialize(before)
    after = storage.materialize(before)
    assert [
        storage.exists(spark, df.inputFiles()[0]) for df in (before, inside, after)
    ] == [True, False, True]


def test_materialize_result_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def build():
        intermediates.append(storage.materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    assert sorted(collect_rows(storage.materialize_result(build))) == [(1,), (2,)]
    assert not storage.exists(spark, intermediates[0].inputFiles()[0])


def test_entry_names_handles_special_characters_and_hidden_entries(spark, tmp_path):
    directory = tmp_path / "a b,c"
    names = {"load=1", "x,y}", "_hidden"}
    assert (
        storage.entry_names(spark, str(directory))
        == storage.entry_names(spark, str(tmp_path))
        == []
    )
    for name in names:
        (directory / name).mkdir(parents=True)
    assert set(storage.entry_names(spark, f"{directory}/")) == names


def test_write_once_leaves_no_table_when_validation_fails(spark, tmp_path):
    def fail_validation(_path: str) -> None:
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        storage.write_once(spark.range(3), f"{tmp_path}/table", check=fail_validation)
    assert not Path(tmp_path, "table").exists()


def test_load_writes_are_idempotent(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), SCHEMA)
    assert collect_rows(table.read()) == []
    table.write(create_df(spark, SCHEMA, [(1, "first")]), 5)
    table.write(create_df(spark, SCHEMA, [(1, "again")]), 5)
    assert table.write(create_df(spark, SCHEMA, [(1, "next")])) == 6
    assert_same_rows(collect_rows(table.read()), [(1, "first"), (1, "next")])


def test_reads_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), SCHEMA, key=["key"])
    expected = {}
    for load_id, keys in enumerate([(1, 2, 3), (2, 4), (2, 3), (1,)], 8):
        upserts = [(key, f"load {load_id}") for key in keys]
        table.write(create_df(spark, SCHEMA, upserts), load_id)
        table.consolidate(min_loads=2)
        expected.update(upserts)
        assert_same_rows(collect_rows(table.read()), expected.items())
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "load=10",
        "load=11",
    }


@pytest.mark.parametrize("packed_before", [False, True])
def test_deduplicates_against_keys_present_only_in_base_snapshot(
    spark, tmp_path, packed_before
):
    def get_new_keys(table: LoadTable) -> list[tuple]:
        incoming_df = create_df(spark, SCHEMA, [(key, "x") for key in (1, 2, 3, 4)])
        return sorted(
            collect_rows(
                deduplicate_against_table(incoming_df, table, [], "key", ["value"]),
                "key",
            )
        )

    table = LoadTable(spark, str(tmp_path), SCHEMA)
    if packed_before:
        table.write(create_df(spark, SCHEMA, [(1, "x")]), 0)
        assert get_new_keys(table) == [(2,), (3,), (4,)]
    # Simulate the base snapshot left after applying retention rules to the loads up to 5.
    create_df(spark, SCHEMA, [(key, "x") for key in (1, 2, 3)]).write.parquet(
        f"{tmp_path}/_bases/load=5"
    )
    assert get_new_keys(table) == [(4,)]


def test_deleted_key_stays_deleted_after_compaction(spark, tmp_path):
    table = LoadTable(
        spark, str(tmp_path), SCHEMA, key=["key"], required="value", sort_by="key"
    )
    for load_id, rows in enumerate([[(1, "a"), (2, "b")], [(2, "b"), (3, "c")]]):
        table.replace(table.read(), create_df(spark, SCHEMA, rows), load_id)
        table.consolidate(min_loads=1)
        assert sorted(collect_rows(table.read())) == rows
    assert_same_rows(collect_rows(table.read_loads([1])), [(1, None), (3, "c")])


def test_writer_caches_load_listing(spark, tmp_path, monkeypatch):
    table = LoadTable(spark, str(tmp_path), SCHEMA)
    with remembered_listings({}):
        table.write(create_df(spark, SCHEMA, [(1, "a")]))
        monkeypatch.delattr(storage, "entry_names")
        table.write(create_df(spark, SCHEMA, [(2, "b")]))
        assert table.loads() == [0, 1]
