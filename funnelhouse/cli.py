"""Command-line interface: ``python -m funnelhouse <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.catalog import all_queries, stores_output
from funnelhouse.plans import daily, dashboard, refresh
from funnelhouse.semantic import explore, where
from funnelhouse.semantic.views import VIEWS
from funnelhouse.session import create_session_builder
from funnelhouse.sources.csv_lines import read_file_lines
from funnelhouse.sources.delivery import Delivery
from funnelhouse.sources.feeds import read_raw_tables
from funnelhouse.warehouse.retention import purge_dormant
from funnelhouse.warehouse.store import read_warehouse, register_warehouse

_FOLDER_HELP = {
    "data": "folder of landed Parquet tables",
    "csv": "folder of CSV feeds",
    "warehouse": "folder of the warehouse tables",
    "reports": "folder of the dashboard tables",
}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from CSV files and quarantine invalid lines alongside it."""
    delivery = Delivery(read_file_lines(spark, args.csv))
    refresh.write_quarantine(delivery, args.warehouse)
    return refresh.control_totals(
        refresh.refresh_warehouse(delivery, args.warehouse, args.by_date)
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the landed tables as CSV, then rebuild the warehouse from those files."""
    raw = read_raw_tables(spark, args.data)
    return refresh.control_totals(
        daily.daily_refresh(raw, args.csv, args.warehouse, args.by_date)
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the ten dashboard tables from the warehouse."""
    return dashboard.report_totals(
        dashboard.publish_dashboard(spark, args.warehouse, args.reports)
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the warehouse without dormant users and list the previous runs to delete."""
    return purge_dormant(spark, args.warehouse, args.cutoff).totals


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the warehouse using named dimensions, measures and filters."""
    filters = [where(view, condition) for view, condition in args.where]
    warehouse = read_warehouse(spark, args.warehouse)
    return explore(
        warehouse, args.base, args.dimensions, args.measures, filters, args.formatted
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on dim_users, fct_transactions and fct_funnel."""
    register_warehouse(read_warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on the landed tables."""
    options = {"output_dir": args.output} if args.output else {}
    return all_queries()[args.name](spark, args.data, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(
                f"--{option}", required=True, metavar="DIR", help=_FOLDER_HELP[option]
            )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print without --save"
        )
        return subparser

    for subparser in (
        add_command("refresh", _refresh, "csv", "warehouse"),
        add_command("daily", _daily, "data", "csv", "warehouse"),
    ):
        subparser.add_argument(
            "--by-date", action="store_true", help="store transactions by day"
        )
    add_command("dashboard", _dashboard, "warehouse", "reports")
    add_command("sql", _sql, "warehouse").add_argument("statement")

    subparser = add_command("purge", _purge, "warehouse")
    subparser.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="users last seen before it go",
    )

    subparser = add_command("explore", _explore, "warehouse")
    subparser.add_argument("base", choices=VIEWS)
    subparser.add_argument("--dimensions", nargs="+", default=[], metavar="NAME")
    subparser.add_argument("--measures", nargs="+", default=[], metavar="NAME")
    subparser.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("VIEW", "SQL")
    )
    subparser.add_argument(
        "--formatted", action="store_true", help="use the display formats"
    )

    subparser = add_command("query", _query, "data")
    subparser.add_argument("name", choices=all_queries(), metavar="NAME")
    subparser.add_argument(
        "--output", metavar="DIR", help="where the job keeps its tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{query.__doc__}")
        return
    if (
        args.command == "query"
        and args.output
        and not stores_output(all_queries()[args.name])
    ):
        parser.error(f"{args.name} keeps no tables; use --save to store its result")

    logging.basicConfig(level=logging.WARNING)
    result_df = args.run(create_session_builder().getOrCreate(), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        display_df = (
            result_df
            if args.command == "sql"
            else result_df.orderBy(*result_df.columns)
        )
        display_df.show(args.rows, truncate=40)
