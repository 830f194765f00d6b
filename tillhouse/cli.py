"""The command line: ``python -m tillhouse --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields, replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import (
    get_queries_by_name,
    parse_arguments,
    get_parameter_parsers,
)
from tillhouse.generator.raw_zone import build_raw_zone
from tillhouse.generator.tables import DEFAULT_SKEW, Sizes, Skew
from tillhouse.landing.load import load_orders
from tillhouse.landing.records import compact_records
from tillhouse.layout.compaction import Compaction
from tillhouse.layout.listings import audit_folders
from tillhouse.plans.explain import find_plan_warnings
from tillhouse.plans.stages import event_log_settings, profile_stages, read_tasks
from tillhouse.reports.comparison import DEFAULT_REPEATS, compare_runtimes
from tillhouse.reports.customers import REPORT_FILES
from tillhouse.reports.gold import reconcile_outputs, run_gold_report
from tillhouse.session import build_session
from tillhouse.sinks.sizing import DEFAULT_TARGET_FILE_SIZE, FileSize
from tillhouse.sources.csv import read_csv_inferred, read_csv_untyped
from tillhouse.sources.files import MIB, list_files_including_empty
from tillhouse.sources.lines import read_lines
from tillhouse.sources.tables import create_dataframe

_MAX_CELL_WIDTH = 200


def generate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Land a skewed practice star schema as CSV in BASE_PATH/raw, and check it against its settings."""
    sizes, skew = (
        _apply_overrides(settings, options)
        for settings in (Sizes.at_scale(options.scale), DEFAULT_SKEW)
    )
    return build_raw_zone(
        spark, options.base_path, sizes, skew, options.files, options.seed
    )


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the daily summary and the customer report from BASE_PATH/raw into BASE_PATH/gold."""
    return reconcile_outputs(
        run_gold_report(spark, options.base_path, options.files).outputs
    )


def compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Time the baseline and the tuned report on BASE_PATH/raw, and check that they agree."""
    return compare_runtimes(spark, options.base_path, options.repeats)


def peek(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the columns and first rows of any CSV file or folder."""
    rows = (read_csv_inferred if options.infer else read_csv_untyped)(
        spark, options.path
    )
    rows.printSchema()
    return rows


def load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of order CSV files into Parquet, and quarantine malformed lines and files with other headers."""
    lines = read_lines(spark, options.folder)
    return load_orders(
        lines, options.output, strict=options.strict, check_headers=True
    ).ledger()


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite a folder of small CSV files as a few right-sized ones, keeping every record whole."""
    counts = asdict(
        compact_records(
            spark, options.folder, options.output, FileSize(options.target_mib * MIB)
        )
    )
    return create_dataframe(spark, counts.items(), "measure string, count bigint")


def merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the small files in each directory of a Parquet table into OUTPUT, leaving the table as it is."""
    compaction = Compaction.of_any_table(spark, options.folder, options.output)
    compaction.run(FileSize(options.target_mib * MIB))
    return compaction.report()


def audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the file sizes in and below a folder, the subfolder with most small files first."""
    return audit_folders(list_files_including_empty(spark, options.folder)).orderBy(
        "small_files", ascending=False
    )


def stages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look for stragglers, spills and repeated scans in the event log of one earlier run."""
    return profile_stages(read_tasks(spark, options.folder))


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    rows = get_queries_by_name()[options.name](
        spark, options.data_dir, **options.arguments
    )
    if options.explain:
        rows.explain("formatted")
        for symptom in find_plan_warnings(rows):
            print(f"{symptom.name}: {symptom.advice}")
    return rows


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="tillhouse")
    pairs = {
        "action": "append",
        "default": [],
        "type": _name_and_value,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", **pairs, help="a Spark setting")
    parser.add_argument(
        "--event-log",
        metavar="FOLDER",
        help="record the run in this existing folder, for 'stages'",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name and describe all queries.")

    def command(run, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in positionals:
            subparser.add_argument(name, metavar=name.upper())
        return subparser

    generator = command(generate, "base_path")
    generator.add_argument(
        "--scale", type=float, default=1.0, help="1 makes 25 million orders"
    )
    generator.add_argument("--files", type=int, help="number of order files")
    generator.add_argument("--seed", type=int, default=0)
    for size in fields(Sizes):
        generator.add_argument(
            f"--{size.name}",
            type=int,
            help=f"number of {size.name}, whatever the scale",
        )
    for skew in fields(Skew):
        generator.add_argument(
            f"--{skew.name.replace('_', '-')}",
            type=skew.type,
            help=f"default: {skew.default}",
        )
    command(report, "base_path").add_argument("--files", type=int, default=REPORT_FILES)
    command(compare, "base_path").add_argument(
        "--repeats", type=int, default=DEFAULT_REPEATS, help="timed turns"
    )
    command(peek, "path").add_argument(
        "--infer", action="store_true", help="guess the column types"
    )
    command(load, "folder", "output").add_argument(
        "--strict", action="store_true", help="fail on a bad line"
    )
    for rewrite in (compact, merge):
        command(rewrite, "folder", "output").add_argument(
            "--target-mib",
            type=int,
            default=DEFAULT_TARGET_FILE_SIZE.target_bytes // MIB,
        )
    command(audit, "folder")
    command(stages, "folder")
    runner = command(query, "name", "data_dir")
    runner.add_argument("--output", help="where a query that stores its result puts it")
    runner.add_argument(
        "--set", **pairs, help="a parameter of the query, as named by 'list'"
    )
    runner.add_argument(
        "--explain", action="store_true", help="also show the result's plan"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show its result."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        _list_queries()
        return
    if options.command == "query":
        options.arguments = _parse_query_arguments(parser, options)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    settings = event_log_settings(options.event_log) if options.event_log else {}
    spark = build_session(settings=settings | dict(options.conf))
    try:
        options.run(spark, options).show(options.rows, truncate=_MAX_CELL_WIDTH)
    except ValueError as error:
        parser.exit(1, f"tillhouse: {error}\n")


def _apply_overrides(
    settings: Sizes | Skew, options: argparse.Namespace
) -> Sizes | Skew:
    """``settings`` with those fields changed that were given on the command line."""
    given = {field.name: getattr(options, field.name) for field in fields(settings)}
    return replace(
        settings, **{name: value for name, value in given.items() if value is not None}
    )


def _list_queries() -> None:
    for name, function in get_queries_by_name().items():
        purpose = inspect.getdoc(function).splitlines()[0].replace("``", "")
        parameters = ", ".join(get_parameter_parsers(function))
        print(f"{name}: {purpose}" + (f" [{parameters}]" if parameters else ""))


def _parse_query_arguments(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> dict[str, object]:
    """Check the query's name and parameters before a session is started for it."""
    function = get_queries_by_name().get(options.name)
    if function is None:
        parser.error(f"no query is named {options.name}; see 'tillhouse list'")
    try:
        return parse_arguments(
            function,
            dict(options.set) | ({"output": options.output} if options.output else {}),
        )
    except ValueError as error:
        parser.error(str(error))


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value
