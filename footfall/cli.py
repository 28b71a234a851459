"""The command line. A command exits with 1 when the data needs attention, so schedulers notice."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from footfall import plans
from footfall.functions.times import timestamp_literal
from footfall.operators.conform import DEFAULT_SOURCE_SYSTEM
from footfall.operators.dedup import current_hits
from footfall.operators.rules import RULES
from footfall.plans.loading.audit import MAX_INVALID_PERCENT
from footfall.plans.loading.ingest import FILES_PER_LOAD, IngestJob
from footfall.plans.loading.loader import LoadOptions
from footfall.plans.maintenance import removals, repairs, rewrites
from footfall.plans.marts import cycle, marketing_mart
from footfall.plans.marts.incremental import IncrementalMart
from footfall.plans.marts.staging import staging_views
from footfall.plans.quality import data_tests
from footfall.session import build_session
from footfall.sources.landing import LandingFolder
from footfall.sources.snapshot import Snapshot
from footfall.sources.warehouse import EXPIRING_LAYERS, LOAD_TIME_COLUMNS, Warehouse
from footfall.streaming.current import LatestHits, LiveMart
from footfall.streaming.ingest import POLL_INTERVAL, start_ingest
from footfall.streaming.journeys import AbandonedCarts, LiveVisits
from footfall.streaming.traffic import LiveTraffic

Query = Callable[[SparkSession, str], DataFrame]
Arguments = argparse.Namespace

# None of these jobs minds a row that comes again, as those beside an upsert do.
LIVE_TABLES = {
    "latest_hits": LatestHits,
    "marketing_mart": LiveMart,
    "traffic": LiveTraffic,
    "visits": LiveVisits,
    "carts": AbandonedCarts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = spark or build_session(f"footfall {arguments.command}")
    return int(bool(arguments.run(Warehouse(spark, arguments.folder), arguments)))


def discover_queries() -> dict[str, Query]:
    """The public functions of all ``queries`` modules, by name."""
    packages = [found.name for found in iter_modules(plans.__path__, "footfall.plans.")]
    modules = [
        import_module(f"{package}.queries")
        for package in [*packages, "footfall.streaming"]
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def setup(warehouse: Warehouse, _: Arguments) -> None:
    """Create missing tables and empty bronze."""
    warehouse.setup()


def ingest(warehouse: Warehouse, arguments: Arguments) -> bool:
    """Load the waiting files; fails afterwards if a file was refused or failed the gate."""
    job = IngestJob(
        _build_landing_folder(warehouse, arguments),
        warehouse,
        _build_load_options(arguments),
    )
    if arguments.next:
        job.load_next_file()
    else:
        job.load_waiting_files(arguments.files_per_load)
    for run in job.report.runs:
        print(f"{run.file_name}: {run.status}, {run.b_rows} rows, {run.d_rows} invalid")
    for refusal in job.report.refusals:
        print(f"{refusal.file_name}: refused, {refusal.detail}")
    return bool(job.report.refusals or job.report.failed_files)


def watch(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load files as they arrive, until stopped."""
    landing = _build_landing_folder(warehouse, arguments)
    options = _build_load_options(arguments)
    start_ingest(landing, warehouse, options, arguments.every).awaitTermination()


def follow(warehouse: Warehouse, arguments: Arguments) -> None:
    """Keep a live table up to date from the rows that reach silver."""
    job = LIVE_TABLES[arguments.table](warehouse.location / "live" / arguments.table)
    job.catch_up(warehouse.silver)
    while arguments.every:
        time.sleep(arguments.every)
        job.catch_up(warehouse.silver)
    _write_or_show(job.read(), arguments)


def mart(warehouse: Warehouse, arguments: Arguments) -> None:
    """Rebuild the marketing mart from silver, or bring it up to date."""
    if arguments.incremental:
        IncrementalMart(warehouse).refresh().groupBy("change_kind").count().show()
    else:
        marketing_mart.rebuild(warehouse.marketing_mart, warehouse.silver.read())


def refresh(warehouse: Warehouse, arguments: Arguments) -> bool:
    """Load the waiting files, rebuild the mart and test it; fails if a file or a test does."""
    done = cycle.refresh_warehouse(
        warehouse.spark, arguments.landing, warehouse.location.path
    )
    for before, after in zip(done.before.tests, done.after.tests):
        print(
            f"{after.test_name}: {after.violations} violations, {before.violations} before"
        )
    violations = sum(test.violations for test in done.after.tests)
    return bool(done.load.refusals or done.load.failed_files or violations)


def check(warehouse: Warehouse, arguments: Arguments) -> bool:
    """Run the data tests; fails if any has violations."""
    hits = current_hits(warehouse.silver.read(), through="user_id")
    tests = data_tests.violations(hits, warehouse.bronze.read())
    results = data_tests.summarize(tests).collect()
    for result in results:
        print(f"{result.test_name}: {result.status}, {result.violations} violations")
        if result.violations and arguments.output:
            tests[result.test_name].write.parquet(
                f"{arguments.output}/{result.test_name}"
            )
    return any(result.violations for result in results)


def compact(warehouse: Warehouse, arguments: Arguments) -> None:
    """Drop old versions from silver and merge the small files of all tables."""
    rewrites.compact(warehouse.silver, arguments.months)
    for table in (warehouse.bronze, warehouse.quarantine):
        rewrites.compact_files(table, arguments.months)
    rewrites.compact_files(warehouse.audit_log)


def expire(warehouse: Warehouse, arguments: Arguments) -> None:
    """Take rows loaded three years ago or more out of silver and quarantine."""
    now = timestamp_literal(arguments.now or datetime.now(UTC))
    for layer in EXPIRING_LAYERS:
        expired = rewrites.expire_rows(
            warehouse.layers[layer], LOAD_TIME_COLUMNS[layer], now
        )
        print(f"{layer}: {sum(expired.values())} rows expired")


def backfill(warehouse: Warehouse, _: Arguments) -> None:
    """Add to silver the valid bronze views that it lacks."""
    print(
        f"{repairs.backfill(warehouse.silver, warehouse.bronze.read()).count()} views added"
    )


def replay(warehouse: Warehouse, arguments: Arguments) -> None:
    """Move to silver the quarantined rows that pass once some rules are waived."""
    days = repairs.replay(warehouse.quarantine, warehouse.silver, arguments.waive)
    days.groupBy().sum().show()


def erase(warehouse: Warehouse, arguments: Arguments) -> None:
    """Remove some visitors from all layers and the mart, and list the files to purge."""
    removals.erase_visitors(warehouse, warehouse.spark.read.parquet(arguments.visitors))
    unused(warehouse, arguments)


def rollback(warehouse: Warehouse, arguments: Arguments) -> None:
    """Take the runs that failed the gate out of all layers and the mart."""
    runs = Snapshot(warehouse.spark, warehouse.location.path).load_runs
    _write_or_show(
        removals.roll_back_failed_runs(warehouse, runs, arguments.max_invalid),
        arguments,
    )


def sql(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run Spark SQL over the tables and the two staging views."""
    staging_views(warehouse)
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def query(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run a named query on a warehouse or snapshot, which it leaves unchanged."""
    _write_or_show(
        discover_queries()[arguments.name](warehouse.spark, warehouse.location.path),
        arguments,
    )


def unused(warehouse: Warehouse, _: Arguments) -> None:
    """List the folders that are no longer part of any table."""
    hits = IncrementalMart(warehouse).hits
    for table in (*warehouse.tables.values(), hits.table, hits.ids):
        for folder in table.unused_folders():
            print(folder)


def _build_landing_folder(warehouse: Warehouse, arguments: Arguments) -> LandingFolder:
    return LandingFolder(warehouse.spark, arguments.landing, arguments.archive)


def _build_load_options(arguments: Arguments) -> LoadOptions:
    return LoadOptions(
        source_system=arguments.source, max_invalid_percent=arguments.max_invalid
    )


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="A page-view warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            parents=[common, *shared],
        )
        added.set_defaults(run=run)
        return added

    common, loading, results = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    common.add_argument("folder", help="the warehouse folder")
    loading.add_argument("landing", help="the folder in which files arrive")
    loading.add_argument(
        "--archive", help="where loaded files go; by default LANDING_archive"
    )
    loading.add_argument(
        "--source", default=DEFAULT_SOURCE_SYSTEM, help="origin label of the rows"
    )
    loading.add_argument(
        "--max-invalid", type=float, default=MAX_INVALID_PERCENT, help="percent"
    )
    results.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )

    for plain in (setup, backfill, unused):
        command(plain)
    command(check).add_argument(
        "--output", help="a new folder for the rows of failed tests"
    )
    batch = command(ingest, loading)
    batch.add_argument(
        "--next", action="store_true", help="load only the first file by name"
    )
    batch.add_argument(
        "--files-per-load", type=int, default=FILES_PER_LOAD, metavar="N"
    )
    command(watch, loading).add_argument(
        "--every", default=POLL_INTERVAL, metavar="INTERVAL"
    )
    live = command(follow, results)
    live.add_argument("table", choices=LIVE_TABLES)
    live.add_argument(
        "--every", type=float, metavar="SECONDS", help="else catch up and stop"
    )
    command(mart).add_argument("--incremental", action="store_true")
    command(compact).add_argument("--months", type=int, nargs="+", metavar="YYYYMM")
    command(expire).add_argument(
        "--now", type=datetime.fromisoformat, help="UTC unless it says"
    )
    rules = [rule.name for rule in RULES]
    command(replay).add_argument("--waive", nargs="+", required=True, choices=rules)
    command(refresh).add_argument("landing", help="the folder in which files arrive")
    command(erase).add_argument(
        "visitors", help="a Parquet table with the column user_id"
    )
    undo = command(rollback, results)
    undo.add_argument(
        "--max-invalid", type=float, default=MAX_INVALID_PERCENT, help="percent"
    )
    command(sql, results).add_argument("statement")
    names = sorted(discover_queries())
    command(query, results).add_argument(
        "name", choices=names, metavar="name", help="%(choices)s"
    )
    return parser
