"""Subcommand handlers. Each maps command-line options to the arguments of one library job."""

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tapeline import schemas
from tapeline.catalog import get_queries
from tapeline.operators.bronze import ROUTES
from tapeline.operators.wire import TradeTopics
from tapeline.plans.audit.landed import check_landed_tables
from tapeline.plans.audit.publishes import MISSING, reconcile_publishes
from tapeline.plans.ingest.publishing import ticks_to_messages, records_to_messages
from tapeline.plans.ingest.recovery import infer_sink_positions, resume_landing
from tapeline.plans.ingest.replay import decode_messages, typed_dead_letters
from tapeline.plans.ingest.restore import restore_messages
from tapeline.plans.lake import bronze_upkeep
from tapeline.plans.lake.archive import write_archives
from tapeline.plans.lake.corrections import apply_corrections, load_archive
from tapeline.plans.lake.hourly_bars import refresh_bars
from tapeline.plans.lake.redrive import redrive_dead_letters
from tapeline.plans.lake.salvage import salvage_quarantine
from tapeline.settings import SettingError, require_settings
from tapeline.sources.frames import stream_frame_lines, stream_frame_tables
from tapeline.sources.products import read_product_list
from tapeline.sources.publishers import (
    JournaledPublisher,
    Publisher,
    batch_name,
    open_publisher,
    read_journal,
)
from tapeline.sources.storage import materialize
from tapeline.sources.tables import read_bronze, stream_table
from tapeline.sources.topics import EARLIEST, Topic, open_topic
from tapeline.streaming import landing
from tapeline.streaming.feed import run_feed
from tapeline.streaming.quote_views import latest_quotes_job, quote_check_job
from tapeline.streaming.silence import silence_job
from tapeline.streaming.silver import run_silver
from tapeline.streaming.topic_views import reject_rate_job, sliding_vwap_job
from tapeline.streaming.trade_views import (
    bursts_job,
    minute_bars_job,
    unique_trades_job,
)

_MAX_LISTED_VIOLATIONS = 1000

# Maps each live view to its job and its streaming source tables.
LIVE_VIEWS = {
    "unique-trades": (unique_trades_job, ["trade_ticks"]),
    "minute-bars": (minute_bars_job, ["trade_ticks"]),
    "bursts": (bursts_job, ["trade_ticks"]),
    "silences": (silence_job, ["trade_ticks"]),
    "latest-quotes": (latest_quotes_job, ["quote_ticks"]),
    "quote-checks": (quote_check_job, ["trade_ticks", "quote_ticks"]),
    "sliding-vwap": (sliding_vwap_job, ["raw_messages"]),
    "reject-rate": (reject_rate_job, ["raw_messages", "dead_letters"]),
}

COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {}


def command(*options: str) -> Callable:
    """Register the decorated function as a subcommand of the same name that accepts the given ``OPTIONS``."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler] = " ".join(options)
        return handler

    return register


@command(
    "--frames --frame-format --products --publish-to --journal --topic --dead-letter-topic",
    "--checkpoints --source-name --clock --batch-cap --interval",
)
def feed(spark: SparkSession, args: Namespace) -> None:
    """Normalize and validate a stream of exchange frames, then publish the valid trades and rejected records."""
    read_stream = (
        stream_frame_lines if args.frame_format == "lines" else stream_frame_tables
    )
    run_feed(
        read_stream(spark, args.frames, args.batch_cap),
        read_product_list(spark, args.products),
        _create_publisher(args),
        args.checkpoints,
        topics=TradeTopics(args.topic, args.dead_letter_topic),
        source_name=args.source_name,
        clock=_get_clock_column(args, "received_at"),
        interval=args.interval,
        stop=args.stop,
    )


@command("--records --publish-to --journal --topic --dead-letter-topic")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Validate trades from a batch producer, and publish each to the raw or the dead-letter topic."""
    records = spark.read.schema(schemas.PRODUCER_RECORD).parquet(args.records)
    messages = records_to_messages(
        records, TradeTopics(args.topic, args.dead_letter_topic)
    )
    _create_publisher(args).publish(messages, batch_name(*records.inputFiles()))


@command("--ticks --publish-to --journal --topic")
def republish(spark: SparkSession, args: Namespace) -> None:
    """Replay archived trades onto a topic in the feed's wire format."""
    ticks = _read_ticks(spark, args)
    name = batch_name(args.topic, *ticks.inputFiles())
    _create_publisher(args).publish(ticks_to_messages(ticks, args.topic), name)


_LANDING_OPTIONS = "--read-from --topic --bronze --quarantine --checkpoints --source-name --clock --batch-cap"


@command(_LANDING_OPTIONS, "--start --interval")
def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest the raw topic into the bronze table, routing unparseable messages to the quarantine table."""
    stream_options = {
        "batch_cap": args.batch_cap,
        "interval": args.interval,
        "stop": args.stop,
    }
    landing.land(
        spark,
        _open_raw_topic(args),
        _get_landing_paths(args),
        start=args.start,
        **stream_options,
        **_get_lineage_options(args),
    )


@command(_LANDING_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill new tables with all messages retained in the raw topic, at a limited rate, then stop."""
    landing.backfill(
        spark,
        _open_raw_topic(args),
        _get_landing_paths(args),
        batch_cap=args.batch_cap,
        **_get_lineage_options(args),
    )


@command("--bronze --quarantine --save-to")
def check(spark: SparkSession, args: Namespace) -> None:
    """Count bronze and quarantine rows by date and symbol, and fail if any are misrouted or duplicated."""
    report = materialize(
        check_landed_tables(
            {route: read_bronze(spark, vars(args)[route]) for route in ROUTES}
        )
    )
    _write_or_show(report, args)
    _fail_on_violations(
        report.filter(~col("passed")), "groups have misrouted or repeated rows"
    )


@command("--journal --read-from --save-to")
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a publish journal against its topics; if messages are missing, list them and fail."""
    require_settings(journal=args.journal)
    published = read_journal(spark, args.journal)
    topics = [
        open_topic(args.read_from, name)
        for (name,) in published.select("kafka_topic").distinct().collect()
    ]
    empty_df = spark.createDataFrame([], schemas.MESSAGE)
    consumed = reduce(
        DataFrame.unionByName, [topic.read(spark) for topic in topics], empty_df
    )
    report = materialize(reconcile_publishes(published, consumed))
    _write_or_show(report, args)
    _fail_on_violations(
        report.filter(col("status") == MISSING), "origins have missing messages"
    )


@command("--bronze --read-from --topic --publish-to --restored-topic --save-to")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Republish bronze messages that the raw topic no longer retains to a separate topic."""
    if args.restored_topic == args.topic:
        raise SettingError("restored messages need a topic of their own")
    bronze_df = read_bronze(spark, args.bronze).filter(col("kafka_topic") == args.topic)
    retained_offsets = _open_raw_topic(args).positions(spark)
    _write_or_show(
        restore_messages(
            bronze_df,
            retained_offsets,
            open_publisher(args.publish_to),
            args.restored_topic,
        ),
        args,
    )


@command("--bronze --quarantine --save-to")
def positions(spark: SparkSession, args: Namespace) -> None:
    """Infer each sink's offsets from the bronze and quarantine tables, for lag reporting or recovery."""
    _write_or_show(
        infer_sink_positions(
            landing.read_bronze_and_quarantine(spark, args.bronze, args.quarantine)
        ),
        args,
    )


@command(_LANDING_OPTIONS, "--positions --partitions --output")
def resume(spark: SparkSession, args: Namespace) -> None:
    """Resume ingestion from recorded offsets after checkpoint loss, and report offsets that are no longer available."""
    sink_positions = spark.read.schema(schemas.SINK_POSITION).parquet(args.positions)
    options = {"batch_cap": args.batch_cap, **_get_lineage_options(args)}
    topic = open_topic(args.read_from, args.topic, args.partitions)
    report = resume_landing(
        spark, topic, sink_positions, _get_landing_paths(args), args.output, **options
    )
    report.orderBy(desc("lost_offsets")).show(truncate=False)


@command("kind --read-from --topic --dead-letter-topic --save-to")
def replay(spark: SparkSession, args: Namespace) -> None:
    """Decode an entire topic into a table without changing any consumer offsets."""
    if args.kind == "raw":
        _write_or_show(decode_messages(_open_raw_topic(args).read(spark)), args)
    else:
        _write_or_show(typed_dead_letters(_read_dead_letters(spark, args)), args)


@command("--read-from --topic --bronze --quarantine --source-name --clock")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Insert raw topic messages that are missing from the bronze and quarantine tables."""
    bronze_upkeep.merge_replay(
        _open_raw_topic(args).read(spark),
        args.bronze,
        args.quarantine,
        **_get_lineage_options(args),
    )


@command("--bronze --output")
def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Write a repaired copy of a bronze table by reparsing its raw payloads."""
    bronze_upkeep.reprocess(read_bronze(spark, args.bronze), args.output)


@command("--bronze --output --file-megabytes")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of a bronze table, compacted into a few large files per date."""
    bronze_upkeep.compact(spark, args.bronze, args.output, args.file_megabytes * 2**20)


@command(
    "--read-from --topic --publish-to --journal --silver-topic --output --batch-cap --interval"
)
def silver(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw topic into typed, validated trade and quote tables, and publish the new trades."""
    messages = _open_raw_topic(args).stream(spark, EARLIEST, args.batch_cap)
    publisher = _create_publisher(args)
    run_silver(
        messages,
        args.output,
        publisher,
        topic=args.silver_topic,
        interval=args.interval,
        stop=args.stop,
    )


@command(
    "--read-from --dead-letter-topic --publish-to --journal --topic --parking-topic --output"
)
def redrive(spark: SparkSession, args: Namespace) -> None:
    """Republish dead letters that are valid after case and whitespace normalization, and park the rest."""
    topics = TradeTopics(args.topic, args.parking_topic)
    redrive_dead_letters(
        _read_dead_letters(spark, args), args.output, _create_publisher(args), topics
    )


@command("--quarantine --output")
def salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover the trades that can still be parsed from quarantined messages."""
    salvage_quarantine(read_bronze(spark, args.quarantine), args.output)


@command("--bronze --output")
def archive(spark: SparkSession, args: Namespace) -> None:
    """Export a bronze table's trades and quotes to a data directory that the market queries can read."""
    write_archives(read_bronze(spark, args.bronze), args.output)


@command("--ticks --records --output")
def correct(spark: SparkSession, args: Namespace) -> None:
    """Merge fetched historical records into a trades table, initializing it from the archive on the first run."""
    load_archive(_read_ticks(spark, args), args.output)
    apply_corrections(
        spark.read.schema(schemas.PRODUCER_RECORD).parquet(args.records), args.output
    )


@command("--ticks --output --through")
def bars(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load unprocessed arrival dates into an hourly bars table."""
    refresh_bars(
        _read_ticks(spark, args),
        args.output,
        args.through or datetime.now(UTC).date() - timedelta(days=1),
    )


@command("view --data-dir --output --batch-cap --interval")
def live(spark: SparkSession, args: Namespace) -> None:
    """Update a live view as new files arrive in a data directory's tables."""
    job, tables = LIVE_VIEWS[args.view]
    streams = [
        stream_table(spark, args.data_dir, name, args.batch_cap) for name in tables
    ]
    job(*streams, args.output).run(args.interval, args.stop)


@command("query --data-dir --save-to")
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against the tables in a data directory."""
    queries = get_queries()
    if args.query not in queries:
        raise SettingError(f"there is no query named {args.query}; see 'tapeline list'")
    _write_or_show(queries[args.query](spark, args.data_dir), args)


def _open_raw_topic(args: Namespace) -> Topic:
    return open_topic(args.read_from, args.topic)


def _create_publisher(args: Namespace) -> Publisher:
    publisher = open_publisher(args.publish_to)
    return (
        JournaledPublisher(publisher, args.journal, args.name)
        if args.journal
        else publisher
    )


def _read_dead_letters(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(args.read_from, args.dead_letter_topic).read(spark)


def _read_ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.TRADE_TICK).parquet(args.ticks)


def _get_landing_paths(args: Namespace) -> landing.LandingPaths:
    return landing.LandingPaths(args.bronze, args.quarantine, args.checkpoints)


def _get_clock_column(args: Namespace, timestamp_col: str) -> Column | None:
    return col(timestamp_col) if args.clock == "input" else None


def _get_lineage_options(args: Namespace) -> dict:
    return {
        "source_name": args.source_name,
        "clock": _get_clock_column(args, "kafka_timestamp"),
    }


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(truncate=60)


def _fail_on_violations(violations: DataFrame, message: str) -> None:
    """If there are violations, print them and exit with a non-zero status."""
    if count := violations.count():
        violations.show(_MAX_LISTED_VIOLATIONS, truncate=False)
        raise SystemExit(
            f"{count} {message}"
            + "; --save-to writes all of them" * (count > _MAX_LISTED_VIOLATIONS)
        )
