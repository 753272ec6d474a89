"""Run one of the text queries: ``python -m tapeline.llm QUERY --data-dir DATA --save-to PATH``."""

import argparse
import inspect
from collections.abc import Sequence

from tapeline.catalog import get_description
from tapeline.llm import queries
from tapeline.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tapeline.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=get_description(query), description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--save-to", required=True, help="a new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    QUERIES[args.query](
        build_session(f"tapeline {args.query}"), args.data_dir
    ).write.parquet(args.save_to)


if __name__ == "__main__":
    main()
