"""Command-line interface with one subcommand per job. Cluster configuration is left to ``spark-submit``."""

import argparse
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from tapeline.catalog import get_queries, get_description
from tapeline.cli.commands import COMMANDS
from tapeline.cli.options import OPTIONS
from tapeline.session import build_session
from tapeline.settings import SettingError, require_settings


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tapeline", description="Ingest, audit and analyse market trades on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="Print the named queries and what each is for.")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=get_description(handler), description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.name == "list":
        for name, query in get_queries().items():
            print(f"{name:28}{get_description(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)
    try:
        require_settings(
            **{
                name: value
                for name, value in vars(args).items()
                if isinstance(value, str)
            }
        )
        spark = build_session(f"tapeline {args.name}")
        # Only streaming jobs need a graceful shutdown to finish their micro-batch; others keep the default handlers.
        with _stop_on_signals(
            [signal.SIGINT, signal.SIGTERM] if "interval" in args else []
        ) as args.stop:
            args.run(spark, args)
    except SettingError as error:
        parser.error(str(error))


@contextmanager
def _stop_on_signals(signals: Sequence[signal.Signals]) -> Iterator[threading.Event]:
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
