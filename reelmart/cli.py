"""Command-line interface for the batch jobs, run via `spark-submit` or `python -m reelmart`."""

import argparse
import os
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.integrity import count_violations
from reelmart.plans import maintenance
from reelmart.plans.backfill import DEFAULT_BATCH_SIZE, backfill, backfill_all
from reelmart.plans.catalog_database import import_store, sync_store
from reelmart.plans.constrained_export import export_with_constraints
from reelmart.plans.export import export_store
from reelmart.plans.file_load import InputFiles, InputValidationError, load_files
from reelmart.plans.report import run_reports
from reelmart.schemas import CORE_TABLES, PROVIDER_CATALOG
from reelmart.session import build_session
from reelmart.sources.database import Database
from reelmart.sources.providers import (
    CatalogProvider,
    HttpFetcher,
    LiveProvider,
    Provider,
)
from reelmart.sources.store import Store

API_KEY_VARIABLE = "REELMART_API_KEY"


def _print_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time to the driver."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")


def _print_counts(counts: DataFrame) -> None:
    for name, value in counts.first().asDict().items():
        print(f"{name:<20}{value:>15}")


def _provider(spark: SparkSession, args: argparse.Namespace) -> Provider | None:
    if args.catalog:
        return CatalogProvider(
            spark.read.schema(PROVIDER_CATALOG).parquet(args.catalog)
        )
    if args.provider_url:
        if not (api_key := os.environ.get(API_KEY_VARIABLE)):
            raise ValueError(f"--provider-url needs the API key in {API_KEY_VARIABLE}")
        return LiveProvider(
            HttpFetcher(args.provider_url, api_key), args.calls_per_second
        )
    return None


def _load(store: Store, args: argparse.Namespace) -> int:
    files = InputFiles(args.movies, args.ratings, args.cache, args.multiline)
    options = {
        name: getattr(args, name)
        for name in ("strict", "limit", "reload", "retry_failed", "run_id")
    }
    try:
        _print_counts(load_files(store, files, _provider(store.spark, args), **options))
    except InputValidationError as error:
        _print_rows(error.findings.filter("bad_rows > 0").orderBy("file_name"))
        return 1
    return 0


def _backfill(store: Store, args: argparse.Namespace) -> int:
    options = {
        "provider": _provider(store.spark, args),
        "retry_failed": args.retry_failed,
        "run_id": args.run_id,
    }
    if args.all:
        _print_rows(
            backfill_all(store, first_batch=args.batch, **options)
            .log()
            .groupBy("outcome")
            .count()
        )
    else:
        _print_counts(backfill(store, batch=args.batch, **options).counts())
    return 0


def _report(store: Store, args: argparse.Namespace) -> int:
    run = run_reports(store, args.out)
    for name, report in run.written.items():
        print(name)
        _print_rows(report.orderBy("place"))
    return 1 if run.errors else 0


def _sql(store: Store, args: argparse.Namespace) -> int:
    result = store.sql(args.statement)
    if args.out:
        result.write.parquet(args.out)
    else:
        _print_rows(result)
    return 0


def _check(store: Store, args: argparse.Namespace) -> int:
    snapshot = store.snapshot()
    failed_checks = (
        count_violations({name: snapshot[name] for name in CORE_TABLES})
        .filter("violations > 0")
        .collect()
    )
    for table, rule, violations in failed_checks:
        print(f"{table}: {violations} violations of {rule}")
    return 1 if failed_checks else 0


def _purge(store: Store, args: argparse.Namespace) -> int:
    _print_rows(
        maintenance.purge_orphans(store)
        .groupBy("table_name", "missing_parent")
        .sum("rows_removed")
    )
    return 0


def _compact(store: Store, args: argparse.Namespace) -> int:
    maintenance.compact(store, *args.tables)
    print(*store.unused_folders(), sep="\n")
    return 0


def _export(store: Store, args: argparse.Namespace) -> int:
    if args.constraints:
        _print_rows(
            export_with_constraints(store, _database(args)).orderBy(
                "table_name", "rule"
            )
        )
    else:
        export_store(store, _database(args))
    return 0


def _import(store: Store, args: argparse.Namespace) -> int:
    import_store(store, _database(args))
    return 0


def _sync(store: Store, args: argparse.Namespace) -> int:
    _print_rows(sync_store(store, _database(args)))
    return 0


def _database(args: argparse.Namespace) -> Database:
    return Database(args.url, writers=args.writers, readers=args.readers)


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="the database's JDBC address")
    parser.add_argument(
        "--writers",
        type=int,
        default=Database.writers,
        help="connections that write at once",
    )
    parser.add_argument(
        "--readers",
        type=int,
        default=Database.readers,
        help="connections that read at once",
    )


def _add_lookup_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--offline", action="store_true", help="use cached answers only"
    )
    source_group.add_argument(
        "--catalog", help="answer lookups from this Parquet table of provider records"
    )
    source_group.add_argument(
        "--provider-url", help=f"ask this web API, with the key in {API_KEY_VARIABLE}"
    )
    parser.add_argument(
        "--calls-per-second",
        type=float,
        help="the whole cluster's rate of calls to the web API",
    )
    parser.add_argument(
        "--retry-failed",
        action="store_true",
        help="ask again after skips and passing failures",
    )
    parser.add_argument(
        "--run-id",
        help="the run's name; a stopped load or --all backfill is resumed under it",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmart", description="Load, enrich and analyse movies and ratings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: object, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("store", help="the store's folder")
        subparser.set_defaults(job=job)
        return subparser

    load_parser = add_command(
        "load", _load, "merge movie and rating CSV files into a store"
    )
    load_parser.add_argument(
        "--movies", required=True, help="a movie CSV file or a folder of them"
    )
    load_parser.add_argument(
        "--ratings", required=True, help="a rating CSV file or a folder of them"
    )
    load_parser.add_argument(
        "--cache", help="a JSON cache file or a folder of them, to import first"
    )
    load_parser.add_argument(
        "--limit", type=int, help="load only the first so many movie rows"
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse the whole delivery if any row is bad",
    )
    load_parser.add_argument(
        "--reload",
        action="store_true",
        help="do not double untimed ratings that were loaded before",
    )
    load_parser.add_argument(
        "--multiline", action="store_true", help="let quoted cells span lines"
    )
    _add_lookup_options(load_parser)

    backfill_parser = add_command(
        "backfill", _backfill, "look up and patch the most-rated incomplete movies"
    )
    backfill_parser.add_argument(
        "--batch",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="how many movies (default: %(default)s)",
    )
    backfill_parser.add_argument(
        "--all",
        action="store_true",
        help="go on in doubling batches until every movie is tried",
    )
    _add_lookup_options(backfill_parser)

    report_parser = add_command(
        "report", _report, "write and show the four standard reports"
    )
    report_parser.add_argument(
        "--out", required=True, help="a new folder for the reports"
    )

    sql_parser = add_command(
        "sql", _sql, "answer a query over movies, genres, movie_genres and ratings"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--out", help="write the rows to this new folder instead of printing them"
    )

    add_command("check", _check, "count violations of the null, key and parent rules")
    add_command("purge", _purge, "remove ratings and links that have no parent")
    compact_parser = add_command(
        "compact",
        _compact,
        "rewrite tables into even files, and list the folders no longer in use",
    )
    compact_parser.add_argument("tables", nargs="+")

    export_parser = add_command(
        "export", _export, "copy the four tables to a relational database"
    )
    export_parser.add_argument(
        "--constraints",
        action="store_true",
        help="enforce keys, and set offending rows aside",
    )
    _add_database_options(export_parser)
    _add_database_options(
        add_command(
            "import", _import, "start a new store from an existing catalog database"
        )
    )
    _add_database_options(
        add_command("sync", _sync, "write what has changed back to a catalog database")
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the job found data errors, or 2 if it could not start."""
    args = _parser().parse_args(argv)
    try:
        return args.job(
            Store(SparkSession.getActiveSession() or build_session(), args.store), args
        )
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"reelmart: {error}", file=sys.stderr)
        return 2
