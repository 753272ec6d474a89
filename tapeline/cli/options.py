"""Command-line options, defined once so they are consistent across commands."""

from datetime import date

from tapeline import schemas
from tapeline.cli.commands import LIVE_VIEWS
from tapeline.plans.lake.bronze_upkeep import TARGET_FILE_BYTES
from tapeline.sources.topics import EARLIEST, KAFKA_SCHEME, LATEST
from tapeline.streaming.runner import CATCH_UP, DEFAULT_INTERVAL

_LOCATION_HELP = f"{KAFKA_SCHEME}HOST:PORT[,HOST:PORT], or a Parquet folder that stands in for the broker"


def _required_option(help_text: str, metavar: str = "PATH") -> dict:
    return {"required": True, "metavar": metavar, "help": help_text}


def _optional_option(help_text: str, default: object, **kwargs: object) -> dict:
    return {"default": default, "help": f"{help_text} (default: %(default)s)", **kwargs}


OPTIONS = {
    # Topics.
    "--read-from": _required_option(_LOCATION_HELP, "LOCATION"),
    "--publish-to": _required_option(_LOCATION_HELP, "LOCATION"),
    "--topic": _optional_option("the topic of raw trades", schemas.RAW_TOPIC),
    "--dead-letter-topic": _optional_option(
        "the topic of rejected trades", schemas.DEAD_LETTER_TOPIC
    ),
    "--parking-topic": _optional_option(
        "the topic of trades that were rejected again", schemas.PARKING_TOPIC
    ),
    "--silver-topic": _optional_option(
        "the topic of checked trades", schemas.SILVER_TOPIC
    ),
    "--restored-topic": _optional_option(
        "the topic of messages replayed from bronze", schemas.RESTORED_TOPIC
    ),
    "--journal": {
        "metavar": "PATH",
        "help": "a folder that records what is published, for 'reconcile'",
    },
    "--partitions": _optional_option(
        "the Kafka topic's partitions, if the last ones may never have been read",
        1,
        type=int,
    ),
    # Streaming.
    "--checkpoints": _required_option("the folder in which the job keeps its progress"),
    "--start": _optional_option(
        "where a job without checkpoints begins", LATEST, choices=[EARLIEST, LATEST]
    ),
    "--interval": _optional_option(
        f"the time between batches, or '{CATCH_UP}' to stop when idle", DEFAULT_INTERVAL
    ),
    "--batch-cap": {
        "type": int,
        "metavar": "N",
        "help": "the most Kafka messages, or bytes of files, in one batch",
    },
    "--source-name": _optional_option(
        "the name that rows are stamped with", schemas.DEFAULT_SOURCE
    ),
    "--clock": _optional_option(
        "stamp rows with the real time, or with their input's",
        "real",
        choices=["real", "input"],
    ),
    # Tables.
    "--frames": _required_option("the captured exchange frames"),
    "--frame-format": _optional_option(
        "Parquet, or text with one frame per line",
        "parquet",
        choices=["parquet", "lines"],
    ),
    "--products": _required_option(
        "the subscribed products: a Parquet table, or a YAML file with a list 'products'"
    ),
    "--records": _required_option(
        "a Parquet table of normalized trades from a batch producer"
    ),
    "--ticks": _required_option("a Parquet table of archived trades"),
    "--positions": _required_option(
        "a Parquet table of the positions that the sinks have recorded"
    ),
    "--bronze": _required_option("the bronze table"),
    "--quarantine": _required_option("the quarantine table"),
    "--data-dir": _required_option(
        "a folder with one Parquet table per name, such as trade_ticks.parquet"
    ),
    "--output": _required_option("the folder that the job writes to"),
    "--save-to": {
        "metavar": "PATH",
        "help": "a new Parquet folder for the result; without it, the first rows print",
    },
    "--file-megabytes": _optional_option(
        "the size that files should have", TARGET_FILE_BYTES // 2**20, type=int
    ),
    "--through": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the last date to load (default: yesterday)",
    },
    # Positional arguments.
    "kind": {"choices": ["raw", "dead-letters"]},
    "view": {"choices": list(LIVE_VIEWS)},
    "query": {"help": "a name that 'tapeline list' prints"},
}
