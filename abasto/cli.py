"""The command line: list the queries, run one, or work from folders of workbooks."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from abasto.extracts import EXTRACT_NAMES
from abasto.operators.checks import InputError
from abasto.plans import publishing
from abasto.plans.csv_landing import land_csv_folders
from abasto.plans.landing import LandingArea
from abasto.plans.report import ReportSettings
from abasto.plans.side_tables import export_side_tables_csv
from abasto.queries import DEFAULT_AS_OF
from abasto.queries.catalog import get_all_queries
from abasto.session import build_session
from abasto.sources.store import VersionedFolder, publish_dataset
from abasto.sources.tables import read_requesters


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("abasto").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (InputError, AnalysisException) as error:
        print(f"abasto: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="abasto", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_queries)

    run = add_command("run", _run_query)
    run.add_argument(
        "query", choices=get_all_queries(), metavar="QUERY", help="see the list command"
    )
    run.add_argument(
        "--tables", required=True, help="folder with the <table>.parquet inputs"
    )
    run.add_argument(
        "--output", help="folder to write to; without it the first rows are shown"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help=f"default: {DEFAULT_AS_OF}"
    )
    run.add_argument("--strict", action="store_true", help="stop instead of warning")

    land = add_command("land", _ingest_workbooks)
    land_csv = add_command("land-csv", _ingest_csv_files)
    report = add_command("report", _build_report_from_workbooks)
    for subparser in (land, land_csv, report):
        subparser.add_argument("--output", required=True, help="folder to write to")
        for name in EXTRACT_NAMES:
            option = "--" + name.replace("_", "-")
            subparser.add_argument(option, metavar="PATH", help="file, folder or glob")
    report.add_argument(
        "--requesters", required=True, help="CSV or Parquet: user_id, list_pos"
    )
    report.add_argument("--as-of", type=date.fromisoformat, required=True)
    report.add_argument(
        "--strict",
        action="store_true",
        help="stop on an absent extract or repeated keys",
    )
    report.add_argument("--csv", help="folder for a CSV copy with Spanish headers")
    report.add_argument(
        "--side-csv", help="folder for CSV copies of the eleven side tables"
    )
    return parser


def _list_queries(arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_all_queries().items()
    }
    sys.stdout.write(
        "".join(f"{name:35}{summary}\n" for name, summary in summaries.items())
    )


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    query = get_all_queries()[arguments.query]
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name in ("as_of", "strict")
        if (value := getattr(arguments, name))
    }
    if unsupported := [
        name.replace("_", "-") for name in options if name not in query_params
    ]:
        raise InputError(f"{arguments.query} does not take --{unsupported[0]}")
    if "output" in query_params:
        options["output"] = arguments.output

    result_df = query(build_session(), arguments.tables, **options)
    if not arguments.output:
        result_df.show()
    elif "output" not in query_params:
        publish_dataset(result_df, arguments.output, arguments.query)


def _ingest_workbooks(arguments: argparse.Namespace) -> None:
    """Load new workbooks into the typed tables under the output folder."""
    landing_area = LandingArea(build_session(), arguments.output)
    landing_area.land_folders(_resolve_input_paths(arguments))
    landing_area.manifest().groupBy("status").count().show()


def _ingest_csv_files(arguments: argparse.Namespace) -> None:
    """Load CSV files into typed tables, finding the columns by their headers."""
    spark = build_session()
    datasets = land_csv_folders(
        spark, _resolve_input_paths(arguments), arguments.output
    )
    publishing.count_dataset_rows(datasets).show()
    _print_output_path(spark, arguments.output)


def _build_report_from_workbooks(arguments: argparse.Namespace) -> None:
    """Make the report and its side tables from workbooks."""
    paths = _resolve_input_paths(arguments)
    spark = build_session()
    datasets = publishing.publish_from_workbooks(
        paths,
        read_requesters(spark, arguments.requesters),
        ReportSettings(arguments.as_of),
        arguments.output,
        strict=arguments.strict,
    )
    _print_output_path(spark, arguments.output)
    if arguments.csv:
        publishing.export_report_csv(datasets[publishing.REPORT_DATASET], arguments.csv)
        _print_output_path(spark, arguments.csv)
    if arguments.side_csv:
        export_side_tables_csv(datasets, arguments.side_csv)
        _print_output_path(spark, arguments.side_csv)


def _resolve_input_paths(arguments: argparse.Namespace) -> dict[str, str]:
    paths = {name: path for name in EXTRACT_NAMES if (path := getattr(arguments, name))}
    if not paths:
        raise InputError(
            "name the files of at least one extract, e.g. --requisitions PATH"
        )
    return paths


def _print_output_path(spark: SparkSession, output_dir: str) -> None:
    print(f"Wrote {VersionedFolder(spark, output_dir).current()}")
