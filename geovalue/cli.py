"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from geovalue.filesystem import glob_paths
from geovalue.plans.loading.catalog import preview_table
from geovalue.plans.loading.lines import append_by_position
from geovalue.plans.loading.postcodes import POSTCODE_TABLE, load_postcodes
from geovalue.plans.loading.sales import (
    SALES_TABLE,
    append_sales,
    load_sales,
    price_file_names,
)
from geovalue.plans.updates.ledger import SalesLedger
from geovalue.plans.updates.releases import merge_release
from geovalue.plans.updates.revaluation import (
    VALUATIONS_TABLE,
    PendingUpdates,
    refresh_valuations,
)
from geovalue.plans.valuation.dossiers import DOSSIER_TABLE, PARTS, Dossiers
from geovalue.plans.valuation.from_files import PREDICTIONS_TABLE, value_from_files
from geovalue.plans.valuation.predict import single_request, value_requests
from geovalue.plans.valuation.study import Market
from geovalue.registry import QUERIES, STREAMS
from geovalue.session import build_session
from geovalue.settings import FitConfig, SearchConfig
from geovalue.sources.database import Connection, read_database_table
from geovalue.sources.layout import POSTCODE_LAYOUT, SALES_LAYOUT
from geovalue.sources.text_files import read_lines
from geovalue.sources.warehouse import Warehouse
from geovalue.streaming.sink import Sink

PASSWORD_VARIABLE = "GEOVALUE_DATABASE_PASSWORD"

_LAYOUTS = {"sales": SALES_LAYOUT, "postcodes": POSTCODE_LAYOUT}
_CommandHandler = Callable[[SparkSession, Namespace], DataFrame]


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _parse_settings(args: Namespace) -> list:
    """Build a `SearchConfig` and a `FitConfig` from the parsed arguments."""
    return [
        cls(*(getattr(args, field.name) for field in fields(cls)))
        for cls in (SearchConfig, FitConfig)
    ]


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    result_df = QUERIES[args.query](spark, args.data)
    if args.out is None:
        return result_df
    result_df.write.parquet(args.out)
    return spark.read.parquet(args.out)


def _stream_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream new files from a directory of Parquet tables into a warehouse table."""
    sink = Sink(_get_warehouse(spark, args), args.table, args.interval)
    return STREAMS[args.query](spark, args.data, sink)


def _load_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the yearly price files into the sales table, unless the table already exists."""
    file_names = price_file_names(*args.years)
    return load_sales(_get_warehouse(spark, args), args.prices, args.table, file_names)


def _append_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a new batch of price files to the sales table."""
    lines = read_lines(spark, glob_paths(spark, args.prices, "*.csv"))
    return append_sales(
        _get_warehouse(spark, args), lines, args.table, price_file_names(*args.years)
    )


def _load_postcodes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the postcode file into the postcode table, unless the table already exists."""
    return load_postcodes(_get_warehouse(spark, args), args.postcodes, args.table)


def _append_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append headerless CSV files to a table of string columns, matching columns by position."""
    lines = read_lines(spark, args.files)
    warehouse = _get_warehouse(spark, args)
    return append_by_position(
        warehouse, lines, args.table, args.columns, args.enclosure
    )


def _import_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a table from a SQL database into the warehouse."""
    connection = Connection(args.url, args.user, os.environ.get(PASSWORD_VARIABLE))
    source_df = read_database_table(spark, connection, args.source, args.key)
    return _get_warehouse(spark, args).replace(args.table, source_df)


def _merge_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a Parquet table of inserts, updates and deletes into the sales table."""
    return SalesLedger(_get_warehouse(spark, args), args.table).merge(
        spark.read.parquet(args.messages)
    )


def _merge_release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a new release of the postcode file into the postcode table."""
    return merge_release(
        _get_warehouse(spark, args), read_lines(spark, [args.postcodes]), args.table
    )


def _load_market(spark: SparkSession, args: Namespace) -> Market:
    tables = map(
        _get_warehouse(spark, args).read, (args.sales_table, args.postcode_table)
    )
    return Market(*tables, spark.read.parquet(args.features))


def _load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        single_request(spark, *args.home)
        if args.home
        else spark.read.parquet(args.requests)
    )


def _run_valuation(spark: SparkSession, args: Namespace) -> DataFrame:
    """Value a single home, or value a table of requests and save the predictions."""
    predictions = value_requests(
        _load_market(spark, args), _load_requests(spark, args), *_parse_settings(args)
    )
    return (
        predictions
        if args.home
        else _get_warehouse(spark, args).replace(args.table, predictions)
    )


def _write_valuation_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each home's valuation report (comparables, dataset, price, map), or a single part."""
    streets = map(spark.read.parquet, args.streets) if args.streets else (None, None)
    inputs = _load_market(spark, args), _load_requests(spark, args), *streets
    reports = Dossiers(*inputs, *_parse_settings(args), args.map_side)
    warehouse = _get_warehouse(spark, args)
    if args.part:
        return reports.store_part(warehouse, args.part, args.table)
    return reports.store(warehouse, args.table)


def _run_file_pipeline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the price and postcode files and value a table of requests, resuming if interrupted."""
    inputs = (
        args.prices,
        args.postcodes,
        *map(spark.read.parquet, (args.features, args.requests)),
    )
    table_names = args.sales_table, args.postcode_table, args.table
    return value_from_files(
        _get_warehouse(spark, args), *inputs, *_parse_settings(args), *table_names
    )


def _refresh_valuations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest change messages, price files and a postcode release, then refresh the valuations."""
    updates = PendingUpdates(
        spark.read.parquet(args.messages),
        read_lines(spark, glob_paths(spark, args.prices, "*.csv")),
        read_lines(spark, [args.postcodes]),
    )
    inputs = updates, *map(spark.read.parquet, (args.features, args.requests))
    table_names = args.sales_table, args.postcode_table, args.table
    return refresh_valuations(
        _get_warehouse(spark, args), *inputs, *_parse_settings(args), *table_names
    )


def _compact_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table and its appends and changes into a single version for faster reads."""
    warehouse = _get_warehouse(spark, args)
    warehouse.compact(args.table, _LAYOUTS.get(args.layout))
    return warehouse.read(args.table)


def _show_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first rows of a warehouse table."""
    df = _get_warehouse(spark, args).read(args.table)
    return preview_table(df, args.rows, key=df.columns[0])


def _add_settings_arguments(parser: ArgumentParser) -> None:
    for field in (*fields(SearchConfig), *fields(FitConfig)):
        option = f"--{field.name.replace('_', '-')}"
        default = field.default
        parser.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="geovalue", description="Value homes from nearby sales."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: _CommandHandler, *path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        subparser.add_argument(
            "--rows", type=int, default=5, help="how many result rows to print"
        )
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    def add_table_command(
        name: str,
        handler: _CommandHandler,
        default_table: str | None,
        *path_options: str,
    ) -> ArgumentParser:
        subparser = add_command(name, handler, "warehouse", *path_options)
        subparser.add_argument(
            "--database", help="also register the tables in this catalog database"
        )
        subparser.add_argument(
            "--table", default=default_table, required=default_table is None
        )
        return subparser

    run_parser = add_command("run", _run_query, "data")
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument(
        "--out", metavar="PATH", help="a new folder for the whole result"
    )

    stream_parser = add_table_command("stream", _stream_table, None, "data")
    stream_parser.add_argument("query", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help='keep polling, such as every "1 minute"'
    )

    for name, handler in ("load-sales", _load_sales), ("append-sales", _append_sales):
        add_table_command(name, handler, SALES_TABLE, "prices").add_argument(
            "--years", nargs=2, type=int, default=(), metavar=("FIRST", "LAST")
        )
    add_table_command("load-postcodes", _load_postcodes, POSTCODE_TABLE, "postcodes")
    add_table_command("merge-updates", _merge_updates, SALES_TABLE, "messages")
    add_table_command("merge-release", _merge_release, POSTCODE_TABLE, "postcodes")
    add_table_command("show", _show_table, None)

    text_parser = add_table_command("append-text", _append_text, None)
    text_parser.add_argument("--files", nargs="+", required=True, metavar="PATH")
    text_parser.add_argument("--columns", nargs="+", required=True, metavar="NAME")
    text_parser.add_argument(
        "--enclosure", default="", help="the quote character, if there is one"
    )

    import_parser = add_table_command("import-table", _import_table, None)
    import_parser.add_argument("--url", required=True, help="the JDBC address")
    import_parser.add_argument(
        "--user", help=f"the password is read from ${PASSWORD_VARIABLE}"
    )
    import_parser.add_argument(
        "--source", required=True, help="the table's name in the SQL database"
    )
    import_parser.add_argument(
        "--key", default="db_id", help="an integer column to divide the reading by"
    )

    add_table_command("compact", _compact_table, None).add_argument(
        "--layout", choices=_LAYOUTS
    )

    value_parser = add_table_command(
        "value", _run_valuation, PREDICTIONS_TABLE, "features"
    )
    report_parser = add_table_command(
        "dossier", _write_valuation_report, DOSSIER_TABLE, "features"
    )
    report_parser.add_argument(
        "--part", choices=PARTS, help="store only this part, as TABLE_PART"
    )
    report_parser.add_argument("--streets", nargs=2, metavar=("SEGMENTS", "NODES"))
    report_parser.add_argument(
        "--map-side", type=float, default=Dossiers.map_side, help="in degrees"
    )
    for command_parser in value_parser, report_parser:
        request_group = command_parser.add_mutually_exclusive_group(required=True)
        request_group.add_argument("--requests", metavar="PATH")
        request_group.add_argument(
            "--home", nargs=4, metavar=("LATITUDE", "LONGITUDE", "DATE", "TYPE")
        )

    input_options = ("prices", "postcodes", "features", "requests")
    pipeline_parser = add_table_command(
        "from-files", _run_file_pipeline, PREDICTIONS_TABLE, *input_options
    )
    refresh_parser = add_table_command(
        "refresh", _refresh_valuations, VALUATIONS_TABLE, "messages", *input_options
    )
    for command_parser in value_parser, report_parser, pipeline_parser, refresh_parser:
        command_parser.add_argument("--sales-table", default=SALES_TABLE)
        command_parser.add_argument("--postcode-table", default=POSTCODE_TABLE)
        _add_settings_arguments(command_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.job(build_session(), args).show(args.rows, truncate=False)
