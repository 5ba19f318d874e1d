"""Command-line interface. See ``python -m tillroll --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.definitions import all_queries
from tillroll.functions.text import format_listing_line
from tillroll.jobs.export import KEY_REPORTS, report_export
from tillroll.jobs.results import save_result
from tillroll.plans.views import sql_over_views
from tillroll.reports.index import REPORTS
from tillroll.session import start_session
from tillroll.sources.store import Store, StoreError
from tillroll.streaming import Pace

# Reader options for tables dumped from a database as CSV.
_CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"'}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, save or print its result, and return the exit status."""
    queries = all_queries()
    parser = _build_parser(queries)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0
    if (
        args.command == "run"
        and args.every
        and not _accepts_parameter(queries[args.name], "pace")
    ):
        parser.error(f"{args.name} does not take --every")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = start_session(args.master)
    options = _CSV_OPTIONS if args.format == "csv" else {}
    store = Store(spark, args.source, file_format=args.format, options=options)
    try:
        result = _execute_command(spark, store, args, queries)
    except (StoreError, AnalysisException) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    if result is not None:
        _print_result(result, args.rows)
    return 0


def _get_docstring_summary(query: Callable) -> str:
    """Return the first line of the query's docstring with markup removed."""
    return inspect.getdoc(query).splitlines()[0].replace(":func:", "").replace("`", "")


def _accepts_parameter(query: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(query).parameters


def _print_result(result: DataFrame, n_rows: int | None) -> None:
    """Print the first ``n_rows`` as a table or, if ``None``, all rows one partition at a time."""
    if n_rows is not None:
        result.show(n_rows, truncate=False)
        return
    print("|".join(result.columns))
    positional_df = result.toDF(*map(str, range(len(result.columns))))
    for (line,) in positional_df.select(
        format_listing_line(positional_df)
    ).toLocalIterator():
        print(line)


def _execute_command(
    spark: SparkSession,
    store: Store,
    args: argparse.Namespace,
    queries: dict[str, Callable],
) -> DataFrame | None:
    """Run the command and return the DataFrame to print, or ``None`` if it was saved instead."""
    if args.command == "export":
        return report_export(spark, store, args.output, args.reports)
    if args.command == "sql":
        name = "sql"
        result = sql_over_views(spark, store, args.text)
    else:
        name, query = args.name, queries[args.name]
        options = {"output": args.output, "pace": args.every and Pace(every=args.every)}
        kwargs = {
            key: value
            for key, value in options.items()
            if value and _accepts_parameter(query, key)
        }
        result = query(spark, store, **kwargs)
    if not args.output:
        return result
    save_result(result, args.output, name)
    return None


def _build_parser(queries: dict[str, Callable]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "source", help="the folder that holds the store's tables"
    )
    common_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv"]
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    common_parser.add_argument(
        "--rows", type=int, help="print only the first rows, as a table"
    )

    parser = argparse.ArgumentParser(
        prog="tillroll", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every report and job")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one report or job"
    )
    run_parser.add_argument(
        "name", choices=queries, metavar="name", help="see the list command"
    )
    run_parser.add_argument(
        "--output", help="a folder for the whole result and what a job writes"
    )
    run_parser.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )

    export_parser = subparsers.add_parser(
        "export", parents=[common_parser], help="write reports as CSV"
    )
    export_parser.add_argument("output", help="the folder for the reports")
    export_parser.add_argument(
        "--reports",
        nargs="+",
        default=KEY_REPORTS,
        choices=[
            "all",
            *(label for report in REPORTS for label in (report.number, report.name)),
        ],
        metavar="REPORT",
        help="numbers, names or all; by default " + " ".join(KEY_REPORTS),
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="query the tables and views"
    )
    sql_parser.add_argument("text", help="a Spark SQL statement")
    sql_parser.add_argument("--output", help="a folder for the whole result")
    return parser
