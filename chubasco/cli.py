"""Command-line interface to refresh or audit a lake and run reports, source queries or streaming jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chubasco.dashboard import reports
from chubasco.dashboard.measures import (
    COMPARISON_OPERATORS,
    MEASURES,
    Filter,
    Request,
    evaluate,
)
from chubasco.dashboard.star import ATTRIBUTES, Star
from chubasco.layers import bronze, gold, silver
from chubasco.layers.refresh import audit, refresh
from chubasco.layers.retrain import COMPARISON, retrain
from chubasco.model.forest import MAX_DEPTH
from chubasco.plans import locations
from chubasco.runtime import materialize_lookup
from chubasco.session import get_session
from chubasco.sources.jdbc import Database
from chubasco.sources.lake import BRONZE, GOLD, SILVER, Lake
from chubasco.sources.tables import Manifest, parquet_manifest
from chubasco.streaming import alerts, readings, sales
from chubasco.streaming.batches import (
    BATCHES_PER_PARTITION,
    run_available_now,
    compact,
    read_inbox,
)

log = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "plans",
    "layers",
    "dashboard",
    "model",
    "analysis",
    "network",
    "quality",
    "incremental",
)
_STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        reports.rain_sales_by_region,
        reports.rain_sales_correlation,
        reports.channel_mix_by_region,
        reports.channel_shift_by_rain,
        reports.weekday_pattern,
        reports.sales_by_axis,
        reports.top_products,
        reports.top_products_by_weather,
        reports.cube,
    )
}
_READING_STREAMS = {
    "clean_readings": readings.clean_readings,
    "current_readings": readings.current_readings,
    "daily_rainfall": readings.daily_rainfall,
    "rain_episodes": readings.rain_episodes,
}
_STREAMS = (*_READING_STREAMS, "silence_alerts", "enriched_sales", "store_hourly_sales")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, source_dir)` functions in each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"chubasco.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    # The catalog would resolve a relative path against the warehouse directory, not the working directory.
    root = args.lake if ":" in args.lake else str(Path(args.lake).absolute())
    resume_kwargs = {"run_id": args.resume} if getattr(args, "resume", None) else {}
    return Lake(spark, root, args.format, **resume_kwargs)


def _output_result(df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


def _sources(lake: Lake, args: argparse.Namespace) -> Manifest:
    sources = dict(parquet_manifest(lake.spark, args.sources)) if args.sources else {}
    if args.jdbc:
        jdbc_config = json.loads(Path(args.jdbc).read_text())
        tables = jdbc_config.pop("tables", None)
        sources |= Database(lake.spark, **jdbc_config).manifest(tables)
    if args.documents:
        sources |= bronze.build_export_manifest(lake, args.documents)
    return sources


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    audit_df = audit(_lake(spark, args))
    audit_df.show(truncate=False)
    return 0 if audit_df.filter(audit_df.status == bronze.ERROR).isEmpty() else 1


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    lake = _lake(spark, args)
    log.info(
        "Refreshing %s. If this run stops, go on with --resume %s",
        lake.root,
        lake.run_id,
    )
    refresh(
        lake,
        _sources(lake, args),
        args.database,
        args.by_day,
        args.depth,
        args.replace_schema,
    )
    return _audit(spark, args)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> int:
    lake = _lake(spark, args)
    retrain(lake, args.depth, args.database)
    lake.read(gold.MODEL_REPORTS, COMPARISON).show()
    return 0


def _parse_value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _measure(spark: SparkSession, args: argparse.Namespace) -> int:
    filters = [
        Filter(attribute, comparison, _parse_value(text))
        for attribute, comparison, text in args.where
    ]
    return _output_result(
        evaluate(
            Star.stored_in(_lake(spark, args)), Request(args.measures, args.by, filters)
        ),
        args,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(
        _STANDARD_REPORTS[args.name](Star.stored_in(_lake(spark, args))), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(discover_queries()[args.name](spark, args.sources), args)


def _build_stream_writer(lake: Lake, args: argparse.Namespace) -> DataStreamWriter:
    def read_stream(name: str) -> DataFrame:
        return read_inbox(lake.spark, args.inbox, name, args.bytes_per_batch)

    if args.job in _READING_STREAMS:
        return _READING_STREAMS[args.job](read_stream("sensor_eventos"), lake)
    if args.job == "store_hourly_sales":
        return sales.store_hourly_sales(
            read_stream("ventas"), read_stream("ticket"), lake
        )
    location_dfs = lake.read(SILVER, silver.STORES), lake.read(SILVER, silver.SENSORS)
    if args.job == "silence_alerts":
        return alerts.silence_alerts(
            read_stream("sensor_eventos"),
            lake,
            materialize_lookup(locations.store_sensors(*location_dfs)),
        )
    nearest_sensors = materialize_lookup(locations.nearest_sensors(*location_dfs))
    daily_rainfall = materialize_lookup(silver.daily_rainfall(lake))
    return sales.enriched_sales(
        read_stream("ticket"),
        lake,
        lake.read(BRONZE, "ventas"),
        nearest_sensors,
        daily_rainfall,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    writer = _build_stream_writer(_lake(spark, args), args)
    if args.every is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()
    return 0


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    table = _lake(spark, args).table(args.layer, args.table)
    log.info("Merged %d partitions of %s.", compact(table, args.batches), table.path)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("--lake", required=True, help="root folder of the lake")
    lake_parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc"],
        help="format of its tables",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write all rows as Parquet to this new folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=50, help="rows to print when there is no --output"
    )

    parser = argparse.ArgumentParser(prog="chubasco", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        summary: str,
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_argument = add_command(
        "refresh",
        _refresh,
        "rebuild Bronze, Silver and Gold, publish Gold and audit",
        lake_parser,
    )
    add_argument("--sources", help="folder with one <table>.parquet per source")
    add_argument(
        "--jdbc",
        help="JSON file with url, options, pieces and tables: read the relational sources from there",
    )
    add_argument(
        "--documents",
        help="folder of JSON Lines exports: read the two sensor collections from there",
    )
    add_argument("--database", help="catalog database to publish in")
    add_argument(
        "--by-day", action="store_true", help="partition the fact table by day"
    )
    add_argument(
        "--depth",
        type=int,
        default=MAX_DEPTH,
        help="greatest depth of the forest's trees",
    )
    add_argument(
        "--replace-schema",
        action="store_true",
        help="let relational sources bring new columns or types",
    )
    add_argument("--resume", metavar="RUN_ID", help="go on with a run that stopped")

    add_argument = add_command(
        "retrain",
        _retrain,
        "try another tree depth and publish its predictions if it wins",
        lake_parser,
    )
    add_argument(
        "--depth",
        type=int,
        required=True,
        help="greatest depth of the new forest's trees",
    )
    add_argument("--database", help="catalog database to publish in")

    add_command(
        "audit",
        _audit,
        "count every table of a lake; fails if one is unreadable",
        lake_parser,
    )

    add_argument = add_command(
        "report",
        _report,
        "run a standing report on the Gold tables",
        lake_parser,
        output_parser,
    )
    add_argument("name", choices=list(_STANDARD_REPORTS))

    add_argument = add_command(
        "measure",
        _measure,
        "evaluate dashboard measures on the Gold tables",
        lake_parser,
        output_parser,
    )
    add_argument("measures", nargs="+", choices=list(MEASURES))
    add_argument("--by", nargs="+", default=[], choices=ATTRIBUTES)
    add_argument(
        "--where",
        nargs=3,
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "COMPARISON", "VALUE"),
        help=f"a filter; the comparison is one of {' '.join(COMPARISON_OPERATORS)} and the value is JSON or plain text",
    )

    add_argument = add_command(
        "query", _query, "run one query straight on the sources", output_parser
    )
    add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="see the list command",
    )
    add_argument(
        "--sources", required=True, help="folder with one <table>.parquet per source"
    )

    add_command("list", None, "name the queries and say what each returns")

    add_argument = add_command(
        "stream", _stream, "keep a lake table current from arriving files", lake_parser
    )
    add_argument("job", choices=_STREAMS)
    add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files arrive, under <table>/",
    )
    add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; without this, stop once caught up",
    )
    add_argument(
        "--bytes-per-batch", type=int, help="cut a backlog into batches of this size"
    )

    add_argument = add_command(
        "compact",
        _compact,
        "merge the small partitions that a stopped stream has appended",
        lake_parser,
    )
    add_argument("layer", choices=[SILVER, GOLD])
    add_argument("table")
    add_argument(
        "--batches",
        type=int,
        default=BATCHES_PER_PARTITION,
        help="consecutive batches to a partition",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(function)}")
        return 0
    if args.command == "refresh" and not (
        args.sources or (args.jdbc and args.documents)
    ):
        parser.error("refresh needs --sources, or both --jdbc and --documents")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chubasco").setLevel(logging.INFO)
    return args.run(get_session(f"chubasco {args.command}"), args)
