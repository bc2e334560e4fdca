"""Command-line interface. Run `python -m martwright --help` for usage."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.cleaning import clean_without_dedup
from martwright.plans import incremental
from martwright.plans.backfill import SalesHistory
from martwright.plans.refresh import output_layers, refresh
from martwright.plans.retail import Retail
from martwright.queries import (
    analytics,
    cleaning,
    jobs,
    mart,
    models,
    reports,
    sources,
    steps,
)
from martwright.schemas import RATE_PAYLOAD_SCHEMA, RAW_SCHEMAS
from martwright.session import build_session
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.snapshots import IDS_PER_BUCKET, SnapshotStore
from martwright.sinks.warehouse import CatalogSchema, publish, publish_with_views
from martwright.sources.database import Database
from martwright.sources.extraction import RawFolder, Sources, SourceSystems
from martwright.sources.files import read_parquet
from martwright.sources.lake import LakeFolder
from martwright.sources.rates import log_rate_call
from martwright.streaming import lines, orders, rates
from martwright.streaming.runner import StreamRunner, read_landing_stream

# Required CLI options for each streaming job.
_STREAM_JOBS = {
    "clean-lines": ("lines",),
    "quality-counters": ("lines",),
    "monthly-sales": ("lines", "orders"),
    "fact-sales": ("lines", "orders", "rate"),
    "delivery-counts": ("orders",),
    "current-rates": ("payloads",),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job failures propagate so the process exits with a non-zero status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(_discover_queries().items()):
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "refresh" and not (args.raw or args.lake):
        parser.error("--exports and --database-url need --lake")
    if args.command == "stream":
        for option in _STREAM_JOBS[args.job]:
            if getattr(args, option) is None:
                parser.error(f"{args.job} needs --{option}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    layers = output_layers(spark, args.output, args.format, args.facts_by_day)
    data_sources = _build_sources(spark, args)
    settings = _resolve_settings(args)
    result = refresh(spark, data_sources, layers, args.run_time, settings, args.resume)
    warehouse_tables = {
        **result.tables["mart"],
        "orders": result.tables["transformed"]["orders"],
    }
    if args.warehouse_schema:
        warehouse = CatalogSchema(
            spark, args.warehouse_schema, f"{args.output}/warehouse"
        )
        publish(warehouse_tables, warehouse)
        warehouse.create_views()
    if args.warehouse_url:
        database = _build_database(spark, args.warehouse_url, args.warehouse_login)
        publish_with_views(warehouse_tables, database)
    result.summary().show(100, truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    extract = Retail(spark, args.extract, _resolve_settings(args))
    orders_df = extract.raw("orders")
    items_df = extract.raw("order_items")
    store = _store(spark, args)
    incremental.upsert_orders(store, orders_df, extract.settings)
    incremental.load_sales(store, items_df, orders_df, args.rate, extract.settings)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    def read_stream(option: str) -> DataFrame:
        schemas = {"lines": RAW_SCHEMAS["order_items"], "orders": RAW_SCHEMAS["orders"]}
        return read_landing_stream(
            spark, getattr(args, option), schemas.get(option, RATE_PAYLOAD_SCHEMA)
        )

    runner = StreamRunner(args.checkpoint, args.interval)
    settings = _resolve_settings(args)
    job_args = (_store(spark, args), runner, settings)
    match args.job:
        case "clean-lines":
            query = lines.start_line_cleaning(read_stream("lines"), *job_args)
        case "quality-counters":
            query = lines.start_quality_counters(read_stream("lines"), *job_args)
        case "monthly-sales":
            raw_orders_df = read_parquet(spark, args.orders, RAW_SCHEMAS["orders"])
            orders_df = clean_without_dedup(raw_orders_df, settings.rules("orders"))
            query = lines.start_monthly_sales(
                read_stream("lines"), orders_df, *job_args
            )
        case "fact-sales":
            query = orders.start_fact_sales(
                read_stream("lines"), read_stream("orders"), args.rate, *job_args
            )
        case "delivery-counts":
            query = orders.start_delivery_counts(read_stream("orders"), *job_args)
        case _:
            query = rates.start_current_rates(read_stream("payloads"), *job_args)
    query.awaitTermination()


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    history = SalesHistory(spark, args.output)
    fact_sales_df = Retail(spark, args.raw, _resolve_settings(args)).fact_sales
    if args.days:
        history.backfill(fact_sales_df, *args.days)
    else:
        history.load(fact_sales_df)


def _fetch_rates(spark: SparkSession, args: argparse.Namespace) -> None:
    log_rate_call(
        spark, args.url_file.read_text(encoding="utf-8").strip(), args.rate_log
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query, kwargs = _discover_queries()[args.name], {}
    # Queries that only list or parse source data do not take a settings parameter.
    if parameter := inspect.signature(query).parameters.get("settings"):
        kwargs["settings"] = _resolve_settings(args, parameter.default)
    result_df = query(spark, args.folder, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: func
        for module in (sources, cleaning, mart, reports, jobs, analytics, models, steps)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_settings(
    args: argparse.Namespace, default: Settings = DEFAULT_SETTINGS
) -> Settings:
    settings = Settings.from_toml(args.settings, default) if args.settings else default
    return settings.in_currency(args.currency)


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    if args.raw:
        return RawFolder(spark, args.raw)
    if args.exports:
        database = LakeFolder(spark, args.exports)
    else:
        database = _build_database(spark, args.database_url, args.database_login)
        database = replace(database, split_columns=dict(args.split_column))
    return SourceSystems(database, LakeFolder(spark, args.lake), args.rate_log)


def _store(spark: SparkSession, args: argparse.Namespace) -> SnapshotStore:
    return SnapshotStore(
        spark, args.output, "order_id", args.ids_per_bucket, args.buckets
    )


def _build_database(spark: SparkSession, url: str, login_path: Path | None) -> Database:
    properties = (
        tomllib.loads(login_path.read_text(encoding="utf-8")) if login_path else {}
    )
    return Database(spark, url, {key: str(value) for key, value in properties.items()})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martwright", description="Retail ETL and sales analytics."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--settings", type=Path, help="TOML file of business rules"
    )
    settings_parser.add_argument("--currency", help="target currency")
    job_parser = argparse.ArgumentParser(add_help=False, parents=[settings_parser])
    job_parser.add_argument(
        "--output", required=True, help="folder of the stored tables"
    )
    incremental_parser = argparse.ArgumentParser(add_help=False, parents=[job_parser])
    incremental_parser.add_argument(
        "--ids-per-bucket",
        type=int,
        default=IDS_PER_BUCKET,
        help="about the number of new orders in a batch; fixed by the first batch",
    )
    incremental_parser.add_argument(
        "--buckets", type=int, help="for order ids that are not consecutive"
    )

    command = subparsers.add_parser(
        "refresh", parents=[job_parser], help="rebuild all layers"
    )
    command.set_defaults(run=_refresh)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--raw", help="folder of raw_<table>.parquet and rate_payloads.parquet"
    )
    source_group.add_argument(
        "--exports", help="folder of files exported from the order database"
    )
    source_group.add_argument("--database-url", help="JDBC URL of the order database")
    command.add_argument(
        "--database-login", type=Path, help="TOML file of its JDBC properties"
    )
    command.add_argument("--lake", help="lake folder with the other tables")
    command.add_argument(
        "--split-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN"),
        help="integer column that spreads a database table over the connections",
    )
    command.add_argument("--rate-log", help="Parquet table of exchange-rate responses")
    command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    command.add_argument(
        "--facts-by-day", action="store_true", help="partition the fact table"
    )
    now = datetime.now().replace(microsecond=0)
    command.add_argument(
        "--run-time", type=datetime.fromisoformat, default=now, help="ISO 8601"
    )
    command.add_argument(
        "--resume", action="store_true", help="continue the run at --run-time"
    )
    command.add_argument(
        "--warehouse-schema", help="publish mart and views to this Spark schema"
    )
    command.add_argument(
        "--warehouse-url", help="publish the mart to this JDBC database"
    )
    command.add_argument(
        "--warehouse-login", type=Path, help="TOML file of its JDBC properties"
    )

    command = subparsers.add_parser(
        "load", parents=[incremental_parser], help="merge one extract of orders"
    )
    command.set_defaults(run=_load)
    command.add_argument(
        "extract", help="folder of raw_orders.parquet and raw_order_items.parquet"
    )
    command.add_argument(
        "--rate", type=float, required=True, help="target currency per dollar"
    )

    command = subparsers.add_parser(
        "stream", parents=[incremental_parser], help="follow landing folders"
    )
    command.set_defaults(run=_stream)
    command.add_argument("job", choices=_STREAM_JOBS)
    command.add_argument(
        "--checkpoint", required=True, help="folder of the job's progress"
    )
    command.add_argument(
        "--interval", help="time between batches; default: catch up and stop"
    )
    command.add_argument("--lines", help="folder of raw order lines")
    command.add_argument("--orders", help="folder of raw order headers")
    command.add_argument("--payloads", help="folder of exchange-rate responses")
    command.add_argument("--rate", type=float, help="target currency per dollar")

    command = subparsers.add_parser(
        "history", parents=[job_parser], help="store the sales facts by month"
    )
    command.set_defaults(run=_history)
    command.add_argument(
        "raw", help="folder of raw_<table>.parquet and rate_payloads.parquet"
    )
    command.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="rebuild only these order days of the stored table",
    )

    command = subparsers.add_parser(
        "fetch-rates", help="log one call to the rate service"
    )
    command.set_defaults(run=_fetch_rates)
    command.add_argument(
        "url_file", type=Path, help="file with the service's URL and its key"
    )
    command.add_argument("rate_log", help="Parquet table of exchange-rate responses")

    command = subparsers.add_parser(
        "query", parents=[settings_parser], help="answer a question from extracts"
    )
    command.set_defaults(run=_query)
    command.add_argument(
        "name", choices=_discover_queries(), metavar="NAME", help="see the command list"
    )
    command.add_argument("folder")
    command.add_argument("--output", help="new folder for the whole result, as Parquet")
    command.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    subparsers.add_parser("list", help="list the questions that query can answer")
    return parser
