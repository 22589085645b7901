"""Training-log analytics on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkbook.catalog import discover_queries
from chalkbook.operators.relational import filter_by_keys
from chalkbook.plans import build, export, load, merge
from chalkbook.quality.files import quarantine_rejects
from chalkbook.schemas import LOGS
from chalkbook.session import build_session
from chalkbook.sources.exports import latest_export_path
from chalkbook.sources.inputs import read_feed, read_uploads
from chalkbook.sources.uploads import read_log_files
from chalkbook.sources.warehouse import Warehouse

_QUERY_OPTIONS = ("target", "as_of", "cutoff")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chalkbook").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _list(args: argparse.Namespace) -> None:
    """List the queries that `run` knows."""
    for name, query in discover_queries().items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run one query over a folder of Parquet tables."""
    query = discover_queries()[args.query]
    options = {
        name: getattr(args, name) for name in _QUERY_OPTIONS if getattr(args, name)
    }
    if unknown := sorted(set(options) - set(inspect.signature(query).parameters)):
        raise SystemExit(f"{args.query} takes no {' or '.join(unknown)}")
    result = query(_create_session(args), args.data, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _refresh(args: argparse.Namespace) -> None:
    """Load both logs from CSV and rebuild all models. Values that kept a file out are shown."""
    _load(args, build.full_refresh)


def _append(args: argparse.Namespace) -> None:
    """Add the records of CSV files to the raw tables. Values that kept a file out are shown."""
    _load(args, load.append_uploads)


def _load(
    args: argparse.Namespace, job: Callable[[Warehouse, DataFrame], DataFrame]
) -> None:
    warehouse = _create_warehouse(args)
    spark = warehouse.spark
    uploads = (
        read_log_files(spark, args.files)
        if args.files
        else read_uploads(spark, args.data)
    )
    failed = job(warehouse, uploads).filter("status = 'failed'")
    if not failed.isEmpty():
        quarantine_rejects(
            warehouse, filter_by_keys(uploads, failed, ["upload_id"])
        ).show(truncate=False)


def _build(args: argparse.Namespace) -> None:
    """Rebuild all models from the raw tables as they are."""
    build.build_models(_create_warehouse(args))


def _merge(args: argparse.Namespace) -> None:
    """Merge the feeds' new entries into the raw tables and marts."""
    warehouse = _create_warehouse(args)
    merge.apply_feeds(
        warehouse, *(read_feed(warehouse.spark, args.data, log) for log in LOGS)
    )


def _export(args: argparse.Namespace) -> None:
    """Publish the dashboard's five reports from the built models as JSON, and print their folder."""
    warehouse = _create_warehouse(args)
    export.export_dashboard(
        export.build_warehouse_reports(warehouse, args.as_of),
        warehouse.folder("dashboard"),
    )
    print(latest_export_path(warehouse.spark, warehouse.folder("dashboard")))


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.cores)


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.target, args.name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chalkbook", description=__doc__)
    parser.add_argument("--cores", type=int, help="run on this many local cores")
    commands = parser.add_subparsers(required=True)

    def command(action, on_warehouse: bool = False) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(command=action)
        if on_warehouse:
            options.add_argument(
                "--target", required=True, help="folder of the warehouse"
            )
            options.add_argument(
                "--name", help="prefix of its databases in the catalog"
            )
        return options

    command(_list)

    run = command(_run)
    run.add_argument("query", choices=discover_queries(), metavar="QUERY")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", help="new folder for the result; without it the first rows are shown"
    )
    run.add_argument(
        "--target", help="folder of the warehouse, for queries that store tables"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="the day from which reports count"
    )
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="the last day that models learn from"
    )

    for loader in (_refresh, _append):
        source = command(loader, on_warehouse=True).add_mutually_exclusive_group(
            required=True
        )
        source.add_argument(
            "--files", help="folder of workout_log.csv and weight_log.csv"
        )
        source.add_argument("--data", help="folder of the log_uploads table")

    command(_build, on_warehouse=True)
    command(_merge, on_warehouse=True).add_argument(
        "--data", required=True, help="folder of the two feeds"
    )
    command(_export, on_warehouse=True).add_argument(
        "--as-of", type=date.fromisoformat, help="today by default"
    )
    return parser
