"""End-to-end CLI tests that use Parquet directories in place of a Kafka broker."""

import json
import re
from pathlib import Path

import pytest

from tapeline.catalog import get_queries
from tapeline.cli import main
from tapeline.sources.tables import read_bronze
from tapeline.sources.topics import ParquetTopic
from tests.compare import collect_rows
from tests.rows import (
    add_file,
    at,
    exchange_trade,
    messages,
    normalized_trade,
    tick,
    trade_frame,
)

LAKE_ARGS = "--bronze {0}/bronze --quarantine {0}/quarantine"


@pytest.fixture
def tapeline(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``{0}`` with the test's temporary directory."""
    return lambda command: main(command.format(tmp_path).split())


@pytest.fixture
def written(spark, tmp_path):
    return lambda subdir, *columns: sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/{subdir}"), *columns)
    )


def test_frames_and_redriven_dead_letters_reach_bronze_and_silver(
    tapeline, written, tmp_path
):
    (tmp_path / "frames").mkdir()
    frame = trade_frame(
        [exchange_trade(trade_id="1"), exchange_trade(trade_id="2", side=" sell")]
    )
    (tmp_path / "frames/capture.txt").write_text(
        f'{json.dumps(frame)}\n{{"type": "heartbeat"}}\n'
    )
    (tmp_path / "products.yml").write_text("products: [AAA-USD]")

    feed_args = "--frames {0}/frames --frame-format lines --products {0}/products.yml"
    tapeline(
        "feed "
        + feed_args
        + " --publish-to {0}/topics --checkpoints {0}/feed --interval catch-up"
    )
    tapeline("replay dead-letters --read-from {0}/topics --save-to {0}/letters")
    assert written("letters", "trade_id", "reason") == [("2", "bad_side")]

    tapeline(
        "redrive --read-from {0}/topics --publish-to {0}/topics --output {0}/ledger"
    )
    tapeline(
        "land --read-from {0}/topics --checkpoints {0}/landing --start earliest --interval catch-up "
        + LAKE_ARGS
    )
    assert written("bronze", "side", "event_time") == [("buy", at(0)), ("sell", at(0))]

    tapeline(
        "silver --read-from {0}/topics --publish-to {0}/onward --output {0}/silver --interval catch-up"
    )
    assert written("silver/trades", "trade_id") == [(1,), (2,)]

    tapeline("archive --bronze {0}/bronze --output {0}/ticks")
    tapeline("run market_snapshot --data-dir {0}/ticks --save-to {0}/snapshot")
    assert written("snapshot", "product_id", "volume", "best_bid") == [
        ("AAA-USD", 4.0, None)
    ]


def test_landing_resumes_from_table_offsets_after_checkpoint_loss(
    tapeline, written, tmp_path
):
    add_file(tmp_path, "raw_messages", messages(["{}", "broken", "{}"]))
    tapeline(
        "backfill --read-from {0}/raw_messages.parquet --checkpoints {0}/lost "
        + LAKE_ARGS
    )
    add_file(tmp_path, "raw_messages", messages(["broken", "{}"], 3))
    tapeline("positions --save-to {0}/positions " + LAKE_ARGS)

    path_args = "--bronze {0}/new/bronze --quarantine {0}/new/quarantine --checkpoints {0}/new/checkpoints"
    tapeline(
        "resume --read-from {0}/raw_messages.parquet --positions {0}/positions --output {0}/reached "
        + path_args
    )
    assert (
        written("new/quarantine", "kafka_offset"),
        written("new/bronze", "kafka_offset"),
    ) == ([(3,)], [(4,)])


def test_backfill_output_can_be_compacted_merged_and_repaired(
    spark, tapeline, written, tmp_path
):
    # The second message is deliberately truncated.
    add_file(
        tmp_path,
        "raw_messages",
        messages([normalized_trade(), json.dumps(normalized_trade())[:-5]]),
    )
    tapeline(
        "backfill --read-from {0}/raw_messages.parquet --checkpoints {0}/backfill --clock input "
        + LAKE_ARGS
    )
    tapeline("salvage --quarantine {0}/quarantine --output {0}/salvaged")
    assert written("salvaged", "kafka_offset", "repair") == [(1, "cut")]

    add_file(tmp_path, "raw_messages", messages([normalized_trade()], 2))
    tapeline("compact --bronze {0}/bronze --output {0}/compact")
    tapeline(
        "merge --read-from {0}/raw_messages.parquet --bronze {0}/compact --quarantine {0}/rest"
    )
    tapeline("reprocess --bronze {0}/compact --output {0}/repaired")
    assert sorted(
        collect_rows(
            read_bronze(spark, f"{tmp_path}/repaired/route=bronze"), "kafka_offset"
        )
    ) == [(0,), (2,)]


def test_builds_topics_tables_views_and_reports_from_archive(
    spark, tapeline, written, tmp_path
):
    add_file(tmp_path, "trade_ticks", [tick(1), tick(4)])
    add_file(tmp_path, "producer_records", [{"line_id": 9, **normalized_trade()}])
    ticks_arg = " --ticks {0}/trade_ticks.parquet"
    records_arg = " --records {0}/producer_records.parquet"
    for command in (
        "republish" + ticks_arg,
        "publish" + records_arg,
        "publish" + records_arg,
    ):
        tapeline(command + " --publish-to {0}/topics")
    assert sorted(
        collect_rows(ParquetTopic(f"{tmp_path}/topics").read(spark), "origin")
    ) == [("1",), ("4",), ("9",)]

    tapeline("correct --output {0}/corrected" + ticks_arg + records_arg)
    assert written("corrected/trades/load=1", "trade_id", "outcome") == [(1, "updated")]
    tapeline("bars --output {0}/hourly" + ticks_arg)
    tapeline("live minute-bars --data-dir {0} --output {0}/view --interval catch-up")
    assert written("hourly/bars", "trades") == written("view/table", "trades") == [(2,)]
    tapeline("run trade_id_gaps --data-dir {0} --save-to {0}/gaps")
    assert written("gaps", "first_missing", "last_missing") == [(2, 3)]


def test_check_reports_row_counts_and_fails_on_swapped_tables(
    tapeline, written, tmp_path
):
    add_file(tmp_path, "raw_messages", messages([normalized_trade()] * 5 + ["broken"]))
    tapeline(
        "backfill --read-from {0}/raw_messages.parquet --checkpoints {0}/backfill "
        + LAKE_ARGS
    )
    tapeline("check --save-to {0}/report " + LAKE_ARGS)
    assert written("report", "table_name", "symbol", "row_count") == [
        ("bronze", "AAA-USD", 5),
        ("quarantine", None, 1),
    ]
    with pytest.raises(SystemExit, match="2 groups have misrouted"):
        tapeline("check --bronze {0}/quarantine --quarantine {0}/bronze")


def test_reconcile_reports_missing_or_altered_messages_by_origin(
    spark, tapeline, written, tmp_path, capsys
):
    add_file(
        tmp_path,
        "producer_records",
        [{"line_id": n, **normalized_trade()} for n in (701, 702, 703, 703, 704)],
    )
    tapeline(
        "publish --records {0}/producer_records.parquet --publish-to {0}/topics --journal {0}/journal"
    )
    tapeline("reconcile --journal {0}/journal --read-from {0}/topics")

    sent = ParquetTopic(f"{tmp_path}/topics").read(spark)
    altered = sent.filter("origin = '702'").withColumn("kafka_value", sent.kafka_key)
    sent.filter("origin > '702'").union(altered).union(
        sent.filter("origin = '704'")
    ).write.parquet(f"{tmp_path}/faulty")
    capsys.readouterr()
    with pytest.raises(SystemExit, match="2 origins have missing messages"):
        tapeline(
            "reconcile --journal {0}/journal --read-from {0}/faulty --save-to {0}/report"
        )
    assert sorted(re.findall(r"70\d", capsys.readouterr().out)) == ["701", "702"]
    assert written("report", "origin", "sent", "found", "status") == [
        ("701", 1, 0, "missing"),
        ("702", 1, 0, "missing"),
        ("703", 2, 2, "delivered"),
        ("704", 1, 2, "repeated"),
    ]


def test_restore_republishes_expired_messages_once_in_offset_order(
    tapeline, written, tmp_path
):
    raw_messages = messages(["{}", '{"a": 1} ', "{}", "{}"], 8, kafka_key=None)
    add_file(tmp_path, "raw_messages", raw_messages[::-1])
    tapeline(
        "backfill --read-from {0}/raw_messages.parquet --checkpoints {0}/backfill "
        + LAKE_ARGS
    )
    for run, num_expired in enumerate([2, 2, 3]):
        add_file(tmp_path / f"later{run}", "raw_messages", raw_messages[num_expired:])
        path_args = f" --read-from {{0}}/later{run}/raw_messages.parquet --save-to {{0}}/report{run}"
        tapeline("restore --bronze {0}/bronze --publish-to {0}/restored" + path_args)
        expected = [(1, 8, None, "{}"), (2, 9, None, '{"a": 1} '), (3, 10, None, "{}")][
            :num_expired
        ]
        assert (
            written(
                f"report{run}", "replay_no", "kafka_offset", "key_text", "value_text"
            )
            == expected
        )


def test_all_queries_are_listed_and_documented_with_matching_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_queries())
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert dict(re.findall(r"\[`(\w+)`\]\S+ \| (.*) \|", query_docs)) == descriptions


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("run nothing --data-dir {0}", "no query named nothing"),
        ("replay raw --read-from {0} --topic=", "required setting is empty: topic"),
        (
            "land --read-from {0} --checkpoints {0}/bronze " + LAKE_ARGS,
            "their own folder",
        ),
    ],
)
def test_invalid_settings_exit_with_error_message(tapeline, capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        tapeline(line)
    assert complaint in capsys.readouterr().err
