"""Video and channel analytics on Spark: one command for each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.ingest import quota_per_category
from reelmill.operators.integrity import table_integrity
from reelmill.plans import analysis, collection, imports
from reelmill.plans.cleaning import refresh_fact, repair_fact
from reelmill.plans.exports import export_bundle, refresh_model
from reelmill.plans.history import record_view_history
from reelmill.plans.refresh import get_bundle_folder, refresh_all
from reelmill.plans.retention import find_expired_folders
from reelmill.queries import get_all_queries
from reelmill.reports.insights import with_finding_descriptions
from reelmill.reports.videos import VideoFilter
from reelmill.schemas import FACT, SCHEMAS
from reelmill.session import build_session
from reelmill.sources import backup, csv_files, databases
from reelmill.sources.results import write_report
from reelmill.sources.tables import (
    FACT_TABLE,
    Tables,
    has_table,
    read_table,
    stream_table,
)
from reelmill.sources.warehouse import Warehouse
from reelmill.streaming.ingest import incremental_ingest
from reelmill.streaming.monitoring import discover_videos, follow_progress
from reelmill.streaming.updates import follow_category_totals, follow_channels

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

_MAIN_TABLES = ("channels", "videos", FACT_TABLE)

# Maps each stream name to its start function and source table.
_STREAMS = {
    "ingest": (incremental_ingest, "response_log"),
    "progress": (follow_progress, "response_log"),
    "discovery": (discover_videos, "response_log"),
    "channels": (follow_channels, "channel_updates"),
    "category-totals": (follow_category_totals, "video_updates"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.run(spark or build_session(dict(options.conf)), options) or 0


def _run_init(spark: SparkSession, options: Options) -> None:
    """Create the three main tables if absent, empty or from those in --start-from."""
    warehouse = Warehouse(spark, options.warehouse, options.start_from)
    for name in _MAIN_TABLES:
        warehouse.table(name).ensure()


def _run_load(spark: SparkSession, options: Options) -> None:
    """Upsert a main table from CSV files, a catalog table or a database."""
    if options.csv:
        df = csv_files.read_external_csv(spark, options.csv, options.table)
    elif options.catalog_table:
        df = databases.read_catalog_table(spark, options.catalog_table, options.table)
    else:
        df = databases.read_database_table(spark, options.jdbc, options.table)
    imports.load_table(df, _get_warehouse(spark, options), options.table)


def _run_collect(spark: SparkSession, options: Options) -> None:
    """Ingest the response log into channels and videos, and show what each run added."""
    quota = None
    if options.run_target is not None:
        categories = read_table(spark, options.inputs, "search_categories")
        quota = quota_per_category(categories.count(), options.run_target)
    response_log = read_table(spark, options.inputs, "response_log")
    report = collection.collect_and_report(
        response_log, _get_warehouse(spark, options), quota
    )
    _show(
        report.filter("category IS NULL")
        .drop("category")
        .orderBy("run_id", ascending=False)
    )


def _run_upsert(spark: SparkSession, options: Options) -> None:
    """Upsert the flat channel and video updates, and show how many were skipped."""
    updates = (
        read_table(spark, options.inputs, t)
        for t in ("channel_updates", "video_updates")
    )
    _show(
        collection.upsert_channels_and_videos(*updates, _get_warehouse(spark, options))
    )


def _run_backup(spark: SparkSession, options: Options) -> None:
    """Append the response log to a JSON-lines backup."""
    backup.append_response_log(
        read_table(spark, options.inputs, "response_log"), options.folder
    )


def _run_restore(spark: SparkSession, options: Options) -> None:
    """Restore channels and videos from a JSON-lines backup, quarantining malformed lines."""
    if options.inputs:
        lines = read_table(spark, options.inputs, "backup_lines")
    elif options.as_run:
        run_id = int(options.as_run[0])
        run_time = datetime.fromisoformat(options.as_run[1])
        lines = backup.read_lines_without_metadata(
            spark, options.lines, run_id, run_time
        )
    else:
        lines = backup.read_lines_with_metadata(spark, options.lines)
    collection.restore_backup(lines, _get_warehouse(spark, options))


def _run_salvage(spark: SparkSession, options: Options) -> None:
    """Load a hand-edited fact export as typed rows, quarantining malformed records."""
    records = read_table(spark, options.inputs, "csv_records")
    imports.load_fact_records(
        records, _get_warehouse(spark, options).path("results", "salvage")
    )


def _run_clean(spark: SparkSession, options: Options) -> None:
    """Clean the stored videos into the fact table, and show the cleaning report."""
    _show(refresh_fact(_get_warehouse(spark, options)))


def _run_repair(spark: SparkSession, options: Options) -> None:
    """Repair derived columns and channel attributes across the whole fact table."""
    print(f"Rows changed: {repair_fact(_get_warehouse(spark, options)).count()}")


def _run_history(spark: SparkSession, options: Options) -> None:
    """Record view counts from the input and warehouse tables in the view history."""
    sources = (
        read_table(spark, options.inputs, t) for t in ("response_log", "video_updates")
    )
    record_view_history(*sources, _get_warehouse(spark, options))


def _run_check(spark: SparkSession, options: Options) -> int:
    """Count integrity violations in keys and derived columns; fail if there are any."""
    warehouse = _get_warehouse(spark, options)
    violation_counts = table_integrity(*map(warehouse.read, _MAIN_TABLES))
    report = write_report(violation_counts, warehouse.path("results", "integrity"))
    _show(report.orderBy("table_name", "rule"))
    return 0 if report.filter("violations > 0").isEmpty() else 1


def _run_reports(spark: SparkSession, options: Options) -> None:
    """Write the twenty standard reports."""
    _show(
        analysis.run_standard_reports(
            *_get_fact_and_results_path(spark, options), options.as_of
        )
    )


def _run_dashboard(spark: SparkSession, options: Options) -> None:
    """Write the dashboard panels. Filters apply to the explorer page."""
    _show(
        analysis.refresh_dashboard(
            *_get_fact_and_results_path(spark, options), _build_video_filter(options)
        )
    )


def _run_explore(spark: SparkSession, options: Options) -> None:
    """Write the data for the exploratory charts, and show the ten key findings."""
    _show(
        with_finding_descriptions(
            analysis.run_exploration(*_get_fact_and_results_path(spark, options))
        )
    )


def _run_export(spark: SparkSession, options: Options) -> None:
    """Export the fact table and its four summaries as CSV, and print the export path."""
    warehouse = _get_warehouse(spark, options)
    print(export_bundle(warehouse.read(FACT_TABLE), get_bundle_folder(warehouse)))


def _run_publish(spark: SparkSession, options: Options) -> None:
    """Export, reload the exports, and report on the BI model's referential integrity."""
    warehouse = _get_warehouse(spark, options)
    _show(refresh_model(warehouse.read(FACT_TABLE), get_bundle_folder(warehouse)))


def _run_refresh(spark: SparkSession, options: Options) -> None:
    """Collect, clean and export in one run, and print the export path."""
    response_log = read_table(spark, options.inputs, "response_log")
    print(refresh_all(response_log, _get_warehouse(spark, options)))


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Process files that arrived since the stream last ran; with --every, keep running."""
    start_stream, source_table = _STREAMS[options.name]
    stream_df = stream_table(
        spark, options.inputs, source_table, options.files_per_batch
    )
    start_stream(
        stream_df, _get_warehouse(spark, options), options.every
    ).awaitTermination()


def _run_expired(spark: SparkSession, options: Options) -> None:
    """List expired version folders that can be deleted."""
    for path in find_expired_folders(_get_warehouse(spark, options), options.keep):
        print(path)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a warehouse or input tables. Filters apply to the fact table."""
    query = get_all_queries()[options.name]
    filters = _build_video_filter(options)
    query_params = inspect.signature(query).parameters
    kwargs = {}
    if "filters" in query_params and filters != VideoFilter():
        kwargs["filters"] = filters
    if options.by is not None:
        if "by" not in query_params:
            raise SystemExit(f"{options.name} takes no --by.")
        kwargs["by"] = options.by
    _write_output(query(spark, _load_query_tables(spark, options), **kwargs), options)


def _load_query_tables(spark: SparkSession, options: Options) -> Tables:
    """Load and filter the input tables, reading the main tables from the warehouse if given."""
    filters = _build_video_filter(options)
    inputs = options.inputs or {}
    if not options.inputs and not options.warehouse:
        raise SystemExit("Give --warehouse, --inputs or both.")
    if not options.warehouse and filters == VideoFilter():
        return inputs
    if options.name.startswith("stream_"):
        raise SystemExit("A stream query takes only --inputs. See the stream command.")
    available_names = [name for name in SCHEMAS if has_table(spark, inputs, name)]
    tables = {name: read_table(spark, inputs, name) for name in available_names}
    if options.warehouse:
        tables |= {
            name: _get_warehouse(spark, options).read(name) for name in _MAIN_TABLES
        }
    if filters != VideoFilter():
        tables[FACT_TABLE] = read_table(spark, tables, FACT_TABLE).filter(
            filters.condition()
        )
    return tables


def _build_video_filter(options: Options) -> VideoFilter:
    selections = options.categories, options.tiers, options.hours
    return VideoFilter(options.search, *selections, options.min_views)


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    _get_warehouse(spark, options).register_views()
    _write_output(spark.sql(options.statement), options)


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _get_fact_and_results_path(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, str]:
    warehouse = _get_warehouse(spark, options)
    return warehouse.read(FACT_TABLE), warehouse.path("results", options.command)


def _write_output(df: DataFrame, options: Options) -> None:
    if options.to_csv:
        csv_files.write_csv(df, options.to_csv)
    elif options.to_parquet:
        df.write.parquet(options.to_parquet)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda text: text.partition("=")[::2],
        metavar="NAME=VALUE",
        help="a Spark setting, which overrides the library's own choice",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    inputs, warehouse, output, filters = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    inputs.add_argument("--inputs", required=True, help="the folder of input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder that jobs write to"
    )
    target = output.add_mutually_exclusive_group()
    target.add_argument(
        "--to-csv", metavar="FOLDER", help="write all rows instead of showing some"
    )
    target.add_argument("--to-parquet", metavar="FOLDER", help="likewise, as Parquet")
    filters.add_argument("--search", default="", help="a regular expression for titles")
    filters.add_argument("--categories", "--category", nargs="+", default=())
    filters.add_argument("--tiers", nargs="+", default=())
    filters.add_argument("--hours", nargs=2, type=int, metavar=("FROM", "TO"))
    filters.add_argument("--min-views", type=int)

    def add_command(name: str, handler: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", _run_init, warehouse).add_argument(
        "--start-from", help="a folder of input tables"
    )

    load = add_command("load", _run_load, warehouse)
    load.add_argument("table", choices=_MAIN_TABLES)
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", metavar="PATH")
    source.add_argument("--catalog-table", metavar="NAME")
    source.add_argument("--jdbc", metavar="URL")

    add_command("collect", _run_collect, inputs, warehouse).add_argument(
        "--run-target",
        type=int,
        help="take about this many videos per run, by default all",
    )
    add_command("upsert", _run_upsert, inputs, warehouse)
    add_command("backup", _run_backup, inputs).add_argument("folder")

    restore = add_command("restore", _run_restore, warehouse)
    source = restore.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--lines", metavar="PATH", help="a file or folder of JSON lines"
    )
    source.add_argument(
        "--inputs", help="a folder of input tables that has backup_lines"
    )
    restore.add_argument(
        "--as-run",
        nargs=2,
        metavar=("ID", "UTC_TIME"),
        help="for lines that name no run and time",
    )

    add_command("salvage", _run_salvage, inputs, warehouse)
    add_command("clean", _run_clean, warehouse)
    add_command("repair", _run_repair, warehouse)
    add_command("history", _run_history, inputs, warehouse)
    add_command("check", _run_check, warehouse)
    add_command("reports", _run_reports, warehouse).add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="UTC_TIME",
        help="by default now",
    )

    add_command("dashboard", _run_dashboard, warehouse, filters)
    add_command("explore", _run_explore, warehouse)
    add_command("export", _run_export, warehouse)
    add_command("publish", _run_publish, warehouse)
    add_command("refresh", _run_refresh, inputs, warehouse)

    stream = add_command("stream", _run_stream, inputs, warehouse)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--every", metavar="INTERVAL", help="such as '5 minutes'")
    stream.add_argument("--files-per-batch", type=int)

    add_command("expired", _run_expired, warehouse).add_argument(
        "--keep",
        type=int,
        default=2,
        help="the number of states to keep of each table or result",
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    query = add_command("query", _run_query, output, filters)
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument("--inputs", help="a folder of input tables")
    query.add_argument(
        "--warehouse", help="a warehouse, whose current tables are only read"
    )
    query.add_argument(
        "--by",
        nargs="*",
        choices=FACT.names,
        metavar="COLUMN",
        help="a growth query's slicers",
    )
    add_command("sql", _run_sql, warehouse, output).add_argument("statement")
    return parser
