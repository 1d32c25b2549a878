"""Command-line interface: ``python -m starmart <command> [options]``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starmart.jobs.attempts import TablesFailedError
from starmart.jobs.load import read_load_log
from starmart.pipelines import Pipeline, create_pipeline
from starmart.quality.profiles import build_lake_inventory
from starmart.queries import available_queries
from starmart.session import build_session
from starmart.settings import TEXT_SETTINGS, Settings, SettingsError
from starmart.storage.lake import NoBatchesError
from starmart.storage.retention import find_unused_folders
from starmart.storage.warehouse import MissingTableError

PIPELINE_COMMANDS = {
    "run": "extract, load, build and test, then show the reports",
    "extract": "land the source in the lake",
    "load": "load the lake into staging and core tables",
    "build": "replace the models",
    "test": "run the data tests; the exit status is 1 if any fails",
    "report": "show the reports",
    "history": "show the row counts of all loads",
    "inventory": "show the lake's tables, columns and row counts",
    "compact": "fold the fact's deltas in the lake into monthly files",
    "unused": "list the folders that no table points at any more",
}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in available_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    if args.command == "query":
        result_df = available_queries()[args.name](build_session(), args.exports)
        _write_or_show_results({args.name: result_df}, args.output)
        return 0
    try:
        overrides = {name: getattr(args, name) for name in TEXT_SETTINGS}
        settings = Settings.from_environment(**overrides)
        return _run_command(
            args.command, create_pipeline(build_session(), settings), args.output
        )
    except SettingsError as error:
        parser.error(str(error))
    except (TablesFailedError, NoBatchesError, MissingTableError) as error:
        print(error, file=sys.stderr)
        return 1


def _run_command(command: str, pipeline: Pipeline, output_dir: str | None) -> int:
    results, succeeded = {}, True
    match command:
        case "run":
            pipeline.run()
            results = pipeline.reports()
        case "extract":
            results = {"landed": pipeline.extract()}
        case "load":
            results = {"loaded": pipeline.load().to_frame()}
        case "build":
            pipeline.build()
        case "test":
            succeeded = pipeline.test()
            results = {"failed": pipeline.failed_tests()}
        case "report":
            results = pipeline.reports()
        case "history":
            results = {
                "loads": read_load_log(pipeline.warehouse).orderBy(
                    "table_name", "load_no"
                )
            }
        case "inventory":
            results = {"inventory": build_lake_inventory(pipeline.lake)}
        case "compact":
            pipeline.compact()
        case "unused":
            for path in find_unused_folders(
                pipeline.lake, pipeline.star.name, pipeline.warehouse
            ):
                print(path)
    _write_or_show_results(results, output_dir)
    return 0 if succeeded else 1


def _write_or_show_results(
    results: Mapping[str, DataFrame], output_dir: str | None
) -> None:
    for name, df in results.items():
        if output_dir:
            df.write.parquet(f"{output_dir}/{name}")
        else:
            print(name)
            df.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Retail ELT on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write whole results as Parquet under this new folder"
    )
    settings_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    for name, (converter, help_text) in TEXT_SETTINGS.items():
        settings_parser.add_argument(
            f"--{name.replace('_', '-')}", type=converter, help=help_text
        )
    for name, help_text in PIPELINE_COMMANDS.items():
        subparsers.add_parser(name, help=help_text, parents=[settings_parser])

    subparsers.add_parser("queries", help="list the ready-made queries")
    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query", parents=[output_parser]
    )
    query_parser.add_argument("name", choices=available_queries(), metavar="NAME")
    query_parser.add_argument(
        "--exports", required=True, help="folder of Parquet exports"
    )
    return parser
