"""Command-line interface for the corpus operators: ``python -m tillhouse.llm --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tillhouse.llm import queries, stages
from tillhouse.session import build_session
from tillhouse.sources.files import exists

_QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}
_STAGES = {
    "quality": stages.filter_quality,
    "lines": stages.deduplicate_lines,
    "copies": stages.deduplicate_documents,
    "leaks": stages.decontaminate,
    "pack": stages.pack,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, plus ``prepare`` to run a pipeline of stages."""
    parser = argparse.ArgumentParser(prog="tillhouse.llm")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a new folder for the result, as Parquet"
        )
        return subparser

    add_command(
        "prepare", "Take the documents through a chain of stages."
    ).add_argument(
        "--stages",
        nargs="+",
        choices=_STAGES,
        default=list(_STAGES),
        help="by default all, in this order",
    )
    for name, query in _QUERIES.items():
        add_command(name, inspect.getdoc(query).replace("``", ""))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result as Parquet. Arguments are validated before any data is processed."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "prepare" and "pack" in args.stages[:-1]:
        parser.error(
            "pack gives pieces instead of documents, so it has to be the last stage"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if args.command == "prepare":
        result = stages.run_stages(
            spark, args.data_dir, [(name, _STAGES[name]) for name in args.stages]
        )
    else:
        result = _QUERIES[args.command](spark, args.data_dir)
    result.write.parquet(args.output)
