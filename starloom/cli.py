"""Command-line interface. See ``python -m starloom --help``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import WarehouseError
from starloom.incremental import daily, keys
from starloom.incremental.compaction import compact_table
from starloom.incremental.sales import refresh_monthly_summary
from starloom.learning import queries as learning_queries
from starloom.loads import admission, exports, jobs
from starloom.loads.bronze import register_snapshot
from starloom.loads.log import read_log
from starloom.operators.cleanse import conform_schema
from starloom.plans import queries as model_queries
from starloom.plans.layers import Layers, StoredLayers, warn_if_star_outdated
from starloom.quality import previews, suites
from starloom.quality import queries as quality_queries
from starloom.quality.quarantine import quarantine_sales
from starloom.reports import queries as report_queries
from starloom.reports.publish import publish_reports
from starloom.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    FEED_SCHEMAS,
    MAX_TEXT_LENGTH,
    SALES,
    SALES_FEED,
)
from starloom.session import build_session
from starloom.sources.snapshot import read_table, stream_table
from starloom.sources.warehouse import Warehouse
from starloom.streaming import sales as sales_streams
from starloom.streaming.customers import keep_customers_current
from starloom.streaming.sink import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    model_queries,
    previews,
    quality_queries,
    report_queries,
    learning_queries,
)
_SUITES = {
    "raw": suites.run_raw_suite,
    "silver": suites.run_silver_suite,
    "gold": suites.run_gold_suite,
}
_EXPORTS = {
    "sorted": (exports.export_sales_sorted, exports.SORTED_SALES),
    "wide": (exports.export_sales_wide, exports.WIDE_SALES),
}
_PARQUET_STREAMS = {
    "dedup": (sales_streams.deduplicate_sales, SALES_FEED),
    "facts": (sales_streams.append_facts, SALES),
    "daily": (sales_streams.total_daily_sales, SALES),
    "customers": (keep_customers_current, CUSTOMERS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a job fails, 0 otherwise."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except WarehouseError as error:
        print(f"{error.code}: {error}", file=sys.stderr)
        return 1
    return 0


def get_named_queries() -> dict[str, Query]:
    """Return the queries that can run on either a warehouse or a snapshot, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(args: argparse.Namespace) -> None:
    """Rebuild warehouse layers (default: all three, from CSV files)."""
    warehouse = _open_warehouse(args)
    jobs.load_layers(
        warehouse, args.layers, args.source, args.as_of, args.max_bad_lines, args.strict
    )
    _show_last_run(warehouse)


def _resume(args: argparse.Namespace) -> None:
    """Resume a failed or interrupted load."""
    warehouse = _open_warehouse(args)
    jobs.resume_load(warehouse)
    _show_last_run(warehouse)


def _log(args: argparse.Namespace) -> None:
    """Show the log of the last load."""
    _show_last_run(_open_warehouse(args))


def _adopt(args: argparse.Namespace) -> None:
    """Register a snapshot of raw Parquet tables as the bronze layer without copying it."""
    warehouse = _open_warehouse(args)
    register_snapshot(warehouse, args.snapshot)
    warehouse.publish()


def _admit(args: argparse.Namespace) -> None:
    """Validate a raw Parquet table or feed and ingest it into the bronze layer."""
    warehouse = _open_warehouse(args)
    admission.ingest_tables(
        warehouse, {args.table: warehouse.spark.read.parquet(*args.paths)}
    ).show(truncate=False)


def _check(args: argparse.Namespace) -> None:
    """Run a data quality suite and store its scorecard and findings."""
    warehouse = _open_warehouse(args)
    scorecard = _SUITES[args.suite](warehouse, _get_layers(warehouse))
    scorecard.orderBy("check_name").show(truncate=False)
    if args.fail_on_findings and (
        failed_count := scorecard.filter("NOT passed").count()
    ):
        raise WarehouseError("CHECKS_FAILED", f"{failed_count} checks have findings.")


def _quarantine(args: argparse.Namespace) -> None:
    """Split the cleansed sales into accepted and quarantined lines."""
    warehouse = _open_warehouse(args)
    quarantine_sales(warehouse, _get_layers(warehouse))


def _reports(args: argparse.Namespace) -> None:
    """Rebuild the report tables in the gold layer."""
    warehouse = _open_warehouse(args)
    publish_reports(warehouse, _get_layers(warehouse))


def _export(args: argparse.Namespace) -> None:
    """Write a flat sales export and print its output directory."""
    warehouse = _open_warehouse(args)
    export_fn, table = _EXPORTS[args.layout]
    export_fn(warehouse, _get_layers(warehouse))
    print(*warehouse.state().files(table).loads())


def _merge(args: argparse.Namespace) -> None:
    """Merge daily Parquet extracts into the corresponding silver table."""
    warehouse = _open_warehouse(args)
    feed = _read_feed(warehouse.spark, args.feed, args.paths)
    validated_df = conform_schema(
        feed, feed.schema, MAX_TEXT_LENGTH if args.check_lengths else None
    )
    daily.MERGE_FUNCTIONS[args.feed](
        warehouse, validated_df, args.as_of or datetime.now()
    )
    if args.feed == SALES_FEED:
        refresh_monthly_summary(warehouse)


def _update(args: argparse.Namespace) -> None:
    """Merge all three daily feeds and rebuild the star schema."""
    warehouse = _open_warehouse(args)
    feeds = {
        name: read_table(warehouse.spark, args.feeds, name)
        for name in daily.MERGE_FUNCTIONS
    }
    daily.apply_feeds(warehouse, feeds, args.as_of)
    refresh_monthly_summary(warehouse)


def _keys(args: argparse.Namespace) -> None:
    """Assign stable surrogate keys to new customers and backfill them into unresolved sales."""
    warehouse = _open_warehouse(args)
    layers = _get_layers(warehouse)
    keys.assign_customer_keys(warehouse, layers.raw(CUSTOMERS))
    if args.paths:
        keys.assign_customer_keys(
            warehouse, _read_feed(warehouse.spark, CUSTOMER_FEED, args.paths)
        )
    if args.rebuild_sales or keys.KEYED_SALES not in warehouse.state().tables:
        keys.store_keyed_sales(warehouse, layers.silver(SALES))
    else:
        keys.resolve_late_arriving_customers(warehouse)


def _stream(args: argparse.Namespace) -> None:
    """Stream new source files into a table, either once or continuously."""
    job = _build_stream_job(args.job, _open_warehouse(args), args.source)
    if args.rewind:
        job.rewind()
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over the warehouse's tables, such as gold.fact_sales."""
    warehouse = _open_warehouse(args)
    warehouse.publish()
    warn_if_star_outdated(warehouse.state())
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _compact(args: argparse.Namespace) -> None:
    """Compact the small data directories that streams and merges have added to a table."""
    compact_table(_open_warehouse(args), args.table)


def _unused(args: argparse.Namespace) -> None:
    """List directories from earlier loads that are no longer referenced by any table."""
    for folder in _open_warehouse(args).unused_folders():
        print(folder)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a warehouse or a snapshot."""
    _write_or_show(get_named_queries()[args.name](build_session(), args.folder), args)


def _queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(get_named_queries().items()):
        print(f"{name:34}{inspect.getdoc(query)}")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.catalog_prefix)


def _get_layers(warehouse: Warehouse) -> Layers:
    return StoredLayers(warehouse.spark, warehouse.state())


def _read_feed(spark: SparkSession, feed_name: str, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema(FEED_SCHEMAS[feed_name]).parquet(*paths)


def _build_stream_job(name: str, warehouse: Warehouse, source: str) -> StreamJob:
    if name == "ingest":
        return sales_streams.ingest_sales(warehouse, source)
    if name == "warehouse":
        return sales_streams.sync_warehouse(warehouse, source)
    if name == "quality":
        feed = stream_table(warehouse.spark, source, SALES_FEED)
        return sales_streams.monitor_quality(
            warehouse, feed, _get_layers(warehouse).customer_ids
        )
    build_job, table = _PARQUET_STREAMS[name]
    return build_job(warehouse, stream_table(warehouse.spark, source, table))


def _show_last_run(warehouse: Warehouse) -> None:
    log_df = read_log(warehouse)
    last_load_df = log_df.selectExpr("max_by(load_id, logged_at_utc) AS load_id")
    log_df.join(last_load_df, "load_id").orderBy("logged_at_utc").drop("load_id").show(
        100, truncate=60
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="A sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="the warehouse folder")
    warehouse_args.add_argument(
        "--catalog-prefix", default="", help="goes before layer names in the catalog"
    )
    as_of_args = argparse.ArgumentParser(add_help=False)
    as_of_args.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the load time; by default now"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_cmd = add_command("load", _load, warehouse_args, as_of_args)
    load_cmd.add_argument("--source", help="the folder of CSV extracts")
    load_cmd.add_argument(
        "--layers",
        nargs="+",
        choices=jobs.LAYER_SCHEMAS,
        default=list(jobs.LAYER_SCHEMAS),
    )
    load_cmd.add_argument(
        "--max-bad-lines", type=int, help="fail a table if one file has more bad lines"
    )
    load_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on impossible dates and oversized amounts",
    )
    add_command("resume", _resume, warehouse_args)
    add_command("log", _log, warehouse_args)
    add_command("adopt", _adopt, warehouse_args).add_argument(
        "snapshot", help="the folder of raw Parquet tables"
    )
    admit_cmd = add_command("admit", _admit, warehouse_args)
    admit_cmd.add_argument("table", choices=admission.INGEST_SCHEMAS)
    admit_cmd.add_argument("paths", nargs="+", help="Parquet files or folders")
    check_cmd = add_command("check", _check, warehouse_args)
    check_cmd.add_argument("suite", choices=_SUITES)
    check_cmd.add_argument(
        "--fail-on-findings",
        action="store_true",
        help="exit with 1 unless all checks pass",
    )
    add_command("quarantine", _quarantine, warehouse_args)
    add_command("reports", _reports, warehouse_args)
    add_command("export", _export, warehouse_args).add_argument(
        "layout", choices=_EXPORTS
    )
    merge_cmd = add_command("merge", _merge, warehouse_args, as_of_args)
    merge_cmd.add_argument("feed", choices=daily.MERGE_FUNCTIONS)
    merge_cmd.add_argument("paths", nargs="+", help="Parquet files or folders")
    merge_cmd.add_argument(
        "--check-lengths",
        action="store_true",
        help="fail on text of over 50 characters",
    )
    add_command("update", _update, warehouse_args, as_of_args).add_argument(
        "feeds", help="the folder of each <feed>.parquet"
    )
    keys_cmd = add_command("keys", _keys, warehouse_args)
    keys_cmd.add_argument(
        "paths", nargs="*", help="daily customer extracts, as Parquet files or folders"
    )
    keys_cmd.add_argument(
        "--rebuild-sales", action="store_true", help="key all cleansed sales afresh"
    )
    stream_cmd = add_command("stream", _stream, warehouse_args)
    stream_cmd.add_argument(
        "job", choices=["ingest", "warehouse", "quality", *_PARQUET_STREAMS]
    )
    stream_cmd.add_argument(
        "source",
        help="a folder of CSV files for ingest and warehouse, otherwise a growing snapshot",
    )
    stream_cmd.add_argument(
        "--rewind", action="store_true", help="read the source from its beginning again"
    )
    stream_cmd.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command("compact", _compact, warehouse_args).add_argument(
        "table", help="as <layer>.<table>"
    )
    add_command("unused", _unused, warehouse_args)
    query_cmd = add_command("query", _query, output_args)
    query_cmd.add_argument("folder", help="a warehouse or a snapshot")
    query_cmd.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="see the queries command",
    )
    add_command("queries", _queries)
    return parser
