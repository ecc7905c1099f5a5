"""The command line: one subcommand per job, on a warehouse in the cluster's metastore."""

import argparse
import csv
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame

from tamiz.errors import TamizError
from tamiz.jobs.erasure import erase_customer_ids
from tamiz.jobs.etl import run_etl
from tamiz.jobs.incremental import apply_changes, backfill, merge_feed
from tamiz.jobs.maintenance import close_abandoned_stages, compact_sales
from tamiz.jobs.migration import import_database, monthly_contents
from tamiz.jobs.publish import publish_reports
from tamiz.jobs.retention import RETENTION_YEARS, archive_expired, purge_expired
from tamiz.jobs.star import publish_star_schema
from tamiz.plans.cleaning import CleanedFeed, clean
from tamiz.plans.steps import CleaningOptions
from tamiz.reports.standard import load_preview
from tamiz.schema import PERIOD, QUARANTINE, SALES
from tamiz.scratch import scratch_scope
from tamiz.session import build_session
from tamiz.sources.deliveries import Deliveries
from tamiz.sources.jdbc import SalesDatabase, read_properties
from tamiz.warehouse.catalog import Warehouse
from tamiz.warehouse.run_log import Run

logger = logging.getLogger("tamiz")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its result and return the exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(
        f"tamiz {args.command}", {"spark.sql.catalogImplementation": "hive"}
    )
    run = Run(args.run_id) if args.run_id else Run()
    try:
        with scratch_scope(spark):
            result = args.job(Warehouse(spark, args.database, args.location), run, args)
            _print_result(
                result if result is not None else f"run {run.execution_id} completed"
            )
    except TamizError as error:
        logger.error("run %s failed: %s", run.execution_id, error)
        return 1
    return 0


def _print_result(result: DataFrame | str) -> None:
    """Print a message, or all rows of a DataFrame as TSV."""
    if isinstance(result, str):
        print(result)
        return
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(result.columns)
    writer.writerows(result.toLocalIterator())


def _provision(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> DataFrame:
    """Create the missing tables and views, and list all."""
    warehouse.provision(args.reset)
    return warehouse.inventory()


def _load(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> str:
    """Replace the sales with those of a CSV file or folder."""
    metrics = run_etl(
        warehouse,
        args.source,
        run,
        cleaning=_build_cleaning_options(args),
        per_file=args.per_file,
        strict=args.strict,
        allow_empty=args.allow_empty,
        database=_build_database(args) if args.jdbc_url else None,
        log_starts=args.log_starts,
    )
    return json.dumps(asdict(metrics), default=str, indent=2)


def _merge(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Upsert the sales of a CSV file or folder."""
    merge_feed(warehouse, _read_cleaned_feed(warehouse, args), run)


def _backfill(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Reload a range of months from a CSV file or folder."""
    backfill(warehouse, _read_cleaned_feed(warehouse, args), args.first, args.last, run)


def _correct(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Apply a Parquet table of corrections and deletions."""
    apply_changes(warehouse, warehouse.spark.read.parquet(args.changes), run)


def _purge(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> str:
    """Delete the sales past retention."""
    today = args.today or run.clock.date()
    if args.archive:
        return archive_expired(warehouse, args.archive, today, args.years)
    return purge_expired(warehouse, today, args.years)


def _compact(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Merge the small files of the sales table."""
    compact_sales(warehouse, args.file_mib << 20)


def _close(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Log a failure for every stage that started and never ended."""
    close_abandoned_stages(warehouse, args.alive)


def _erase(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Remove the customer codes that a Parquet table lists as cliente_id."""
    erase_customer_ids(warehouse, warehouse.spark.read.parquet(args.customers))


def _import(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> DataFrame:
    """Replace the sales, quarantine and log with those of a relational database."""
    import_database(warehouse, _build_database(args))
    return monthly_contents(warehouse).orderBy("table_name", PERIOD)


def _star(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Publish the sales as a fact table and five dimensions."""
    publish_star_schema(warehouse, warehouse.sales())


def _report(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> DataFrame:
    """Publish the reports by category, region and month as tables."""
    return publish_reports(warehouse, warehouse.sales()).orderBy("report", "sort_order")


def _preview(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> DataFrame:
    """Show the first ten sales and the number of all."""
    return load_preview(warehouse.sales())


def _build_database(args: argparse.Namespace) -> SalesDatabase:
    return SalesDatabase(
        args.jdbc_url,
        {SALES: args.jdbc_table, QUARANTINE: args.jdbc_rejects_table},
        read_properties(args.jdbc_properties) if args.jdbc_properties else {},
        args.jdbc_batch_size,
        args.jdbc_connections,
    )


def _build_cleaning_options(args: argparse.Namespace) -> CleaningOptions:
    return CleaningOptions(
        null_as_text=args.null_as_text,
        day_first=args.day_first,
        free_form_dates=args.free_form_dates,
        free_form_numbers=args.free_form_numbers,
    )


def _read_cleaned_feed(warehouse: Warehouse, args: argparse.Namespace) -> CleanedFeed:
    deliveries = Deliveries.read(warehouse.spark, args.source)
    deliveries.require_records()
    return clean(deliveries.feed(), _build_cleaning_options(args))


def _month(text: str) -> str:
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tamiz", description=__doc__)
    parser.add_argument(
        "--database", default="ventas", help="the warehouse's catalog database"
    )
    parser.add_argument("--location", help="where to create that database")
    parser.add_argument("--run-id", help="give a failed run's id to restart it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument("source", help="a CSV file, or a folder of them")
    feed.add_argument(
        "--day-first", action="store_true", help="read 03/04/2024 as 3 April"
    )
    feed.add_argument(
        "--free-form-dates", action="store_true", help="accept month names and more"
    )
    feed.add_argument(
        "--free-form-numbers", action="store_true", help="accept 1.234,50 and $5"
    )
    feed.add_argument(
        "--null-as-text", action="store_true", help="store missing text as nan"
    )

    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument(
        "--jdbc-properties", help="a file with user=, password= and other options"
    )
    jdbc.add_argument("--jdbc-table", default=SALES, help="the database's sales table")
    jdbc.add_argument("--jdbc-rejects-table", default=QUARANTINE, help="its quarantine")
    jdbc.add_argument(
        "--jdbc-batch-size", type=int, default=1000, help="rows per transaction"
    )
    jdbc.add_argument(
        "--jdbc-connections", type=int, default=8, help="connections at a time"
    )

    def add_command(job, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            job.__name__.lstrip("_"), parents=parents, help=job.__doc__
        )
        command.set_defaults(job=job)
        return command

    add_command(_provision).add_argument(
        "--reset", action="store_true", help="empty the tables"
    )
    load = add_command(_load, feed, jdbc)
    load.add_argument(
        "--per-file", action="store_true", help="set unusable files aside"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail if a sale breaks a table limit"
    )
    load.add_argument(
        "--allow-empty", action="store_true", help="accept a feed without records"
    )
    load.add_argument(
        "--jdbc-url", help="also store the sales and rejects in this database"
    )
    load.add_argument(
        "--log-starts", action="store_true", help="also log each stage as it begins"
    )
    add_command(_merge, feed)
    backfill_parser = add_command(_backfill, feed)
    backfill_parser.add_argument(
        "first", type=_month, help="the first month, as yyyy-MM"
    )
    backfill_parser.add_argument("last", type=_month, help="the last month")
    add_command(_correct).add_argument("changes", help="the table's path")
    purge = add_command(_purge)
    purge.add_argument(
        "--today", type=date.fromisoformat, help="the day to count back from"
    )
    purge.add_argument(
        "--years", type=int, default=RETENTION_YEARS, help="how long sales stay"
    )
    purge.add_argument(
        "--archive", help="first move them to monthly CSV files in this folder"
    )
    add_command(_compact).add_argument(
        "--file-mib", type=int, default=128, help="the size to aim at"
    )
    add_command(_close).add_argument(
        "--alive", nargs="*", default=[], help="runs to leave open"
    )
    add_command(_erase).add_argument("customers", help="the table's path")
    add_command(_import, jdbc).add_argument("jdbc_url", help="the database to read")
    add_command(_star)
    add_command(_report)
    add_command(_preview)
    return parser
