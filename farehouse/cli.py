"""Command-line interface. Each command is a single schedulable step and is safe to rerun."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from farehouse.city import AIRPORTS, BOROUGHS
from farehouse.models import relations
from farehouse.plans import build, load, monthly, refresh, release
from farehouse.quality.data_tests import DataTestsFailed, summarize_failures
from farehouse.quality.suite import standard_tests
from farehouse.registry import QUERIES
from farehouse.reports.summary import top_boroughs
from farehouse.session import spark_session
from farehouse.sources.landing import MissingMonthsError, read_deliveries, poll_landing
from farehouse.storage.merge import compact
from farehouse.storage.warehouse import Warehouse
from farehouse.streaming.ingest import ingest_files

_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "folder": {
        "help": "a data folder, or for reports, audits and learned models also a warehouse"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query that 'list' shows",
    },
    "statement": {"help": "Spark SQL over the layers raw, transform and marts"},
    "--landing": {"required": True, "help": "the folder of Parquet trip files"},
    "--source": {
        "help": "a folder of delivered trip files, which are first staged in the landing folder"
    },
    "--months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "stage only the source's files of these months",
    },
    "--zones": {"required": True, "help": "the zone list as a CSV file"},
    "--run-id": {"help": "resume the run of this id at its first unfinished stage"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a value that does not convert, instead of reading null",
    },
    "--incremental": {
        "action": "store_true",
        "help": "read only the raw records added since the last build",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "replace the fact, dropping trips that the raw table has lost",
    },
    "--store-failures": {
        "action": "store_true",
        "help": "store the failing rows, and show their offending values",
    },
    "--max-invalid": {
        "type": float,
        "metavar": "PERCENT",
        "help": "check the files first, and hold back those that lack a column or have more invalid rows",
    },
    "--max-abnormal": {
        "type": float,
        "default": release.SanityChecks.allowed_percent,
        "metavar": "PERCENT",
        "help": "withhold the summary if more trips have an abnormal fare, distance or duration",
    },
    "--airports": {
        "nargs": "+",
        "default": AIRPORTS,
        "metavar": "ZONE",
        "help": "the zone names of the airports",
    },
    "--boroughs": {
        "nargs": "+",
        "default": BOROUGHS,
        "metavar": "NAME",
        "help": "the boroughs that the tests accept",
    },
    "--prefix": {
        "default": "",
        "help": "put before the layers' names in the Spark catalog",
    },
    "--output": {
        "help": "write the rows as Parquet to this new folder, instead of printing them"
    },
}


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark_session(), options.warehouse, options.prefix)
    warehouse.register(relations.DOCUMENTED_RELATIONS)
    return warehouse


def _output_rows(df: DataFrame, output_path: str | None = None) -> None:
    """Write all rows as Parquet if a path is given. Otherwise print them as TSV, one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
        return
    writer = csv.writer(sys.stdout, "excel-tab", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator(prefetchPartitions=True))
    print()


def _run(options: argparse.Namespace) -> None:
    """Load, build and test the warehouse, and show the run summary."""
    warehouse = _open_warehouse(options)
    summary = monthly.run_monthly_job(
        warehouse,
        options.landing,
        options.zones,
        run_id=options.run_id,
        airports=options.airports,
        tests=standard_tests(options.boroughs),
        strict=options.strict,
        max_invalid_percent=options.max_invalid,
        deliveries=(
            read_deliveries(warehouse.spark, options.source) if options.source else None
        ),
        months=options.months,
        checks=release.SanityChecks(allowed_percent=options.max_abnormal),
    )
    _output_rows(summary.orderBy("metric"))
    _output_rows(top_boroughs(warehouse.read(relations.FACT)))


def _load(options: argparse.Namespace) -> None:
    """Overwrite the raw table and the zone lookup, and show the files that added no rows."""
    warehouse = _open_warehouse(options)
    load.set_up(warehouse)
    load.load_zones(warehouse, options.zones)
    _output_rows(
        load.reload_raw(warehouse, options.landing, options.max_invalid).filter(
            "status != 'loaded'"
        )
    )


def _ingest(options: argparse.Namespace) -> None:
    """Append files added or replaced since the last ingest to the raw table."""
    warehouse = _open_warehouse(options)
    state_dir = f"{warehouse.root}/_streams/ingest"
    arrivals = poll_landing(
        warehouse.spark, options.landing, journal=f"{state_dir}/arrivals"
    )
    writer = ingest_files(warehouse, arrivals, checkpoint=f"{state_dir}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def _build(options: argparse.Namespace) -> None:
    """Build all models from the loaded data, and show their sizes."""
    warehouse = _open_warehouse(options)
    build.build_models(
        warehouse,
        options.airports,
        options.strict,
        options.incremental,
        options.full_refresh,
    )
    _output_rows(build.describe_models(warehouse))


def _test(options: argparse.Namespace) -> None:
    """Run the data tests and sanity checks, and publish the run summary if they pass."""
    warehouse = _open_warehouse(options)
    tests = standard_tests(options.boroughs)
    build.define_views(warehouse, options.strict)
    _output_rows(
        release.check_models(warehouse, tests).orderBy("passed", "model", "test")
    )
    if options.store_failures:
        _output_rows(
            summarize_failures(release.store_failures(warehouse, tests)).orderBy(
                "row_count", ascending=False
            )
        )
    checks = release.SanityChecks(allowed_percent=options.max_abnormal)
    _output_rows(release.release_summary(warehouse, checks).orderBy("metric"))


def _dashboard(options: argparse.Namespace) -> None:
    """Refresh and show the dashboard tables."""
    for name, df in refresh.refresh_dashboard(_open_warehouse(options)).items():
        print(name)
        _output_rows(df)


def _restate(options: argparse.Namespace) -> None:
    """Load a new zone lookup, and restate the stored trips and marts to match it."""
    warehouse = _open_warehouse(options)
    load.load_zones(warehouse, options.zones)
    build.define_views(warehouse, options.strict)
    build.build_zones(warehouse, options.airports)
    print(f"{build.restate_zones(warehouse).count()} trips restated")


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in the fact table, and list unused folders across all tables."""
    warehouse = _open_warehouse(options)
    compact(warehouse.table(relations.FACT))
    for table in warehouse.stored_tables():
        for folder in table.unused_folders():
            print(folder)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query on the warehouse."""
    warehouse = _open_warehouse(options)
    if not warehouse.spark.catalog.tableExists(
        warehouse.sql_name(relations.STAGED_TRIPS)
    ):
        build.define_views(warehouse)
    _output_rows(warehouse.spark.sql(options.statement), options.output)


def _query(options: argparse.Namespace) -> None:
    """Run a named report, audit or trial job."""
    _output_rows(QUERIES[options.name](spark_session(), options.folder), options.output)


def _list(_options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farehouse", description="A layered warehouse for metered cab trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    warehouse_args = ("warehouse", "--prefix")
    input_args = ("--landing", "--zones", "--max-invalid")
    check_args = ("--strict", "--boroughs", "--max-abnormal")
    add_command(
        "run",
        _run,
        *warehouse_args,
        *input_args,
        "--source",
        "--months",
        "--run-id",
        "--airports",
        *check_args,
    )
    add_command("load", _load, *warehouse_args, *input_args)
    add_command("ingest", _ingest, *warehouse_args, "--landing")
    add_command(
        "build",
        _build,
        *warehouse_args,
        "--incremental",
        "--full-refresh",
        "--strict",
        "--airports",
    )
    add_command("test", _test, *warehouse_args, "--store-failures", *check_args)
    add_command("dashboard", _dashboard, *warehouse_args)
    add_command(
        "restate", _restate, *warehouse_args, "--zones", "--strict", "--airports"
    )
    add_command("compact", _compact, *warehouse_args)
    add_command("sql", _sql, *warehouse_args, "statement", "--output")
    add_command("query", _query, "folder", "name", "--output")
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if data tests failed or a month is missing."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    try:
        options.action(options)
    except (DataTestsFailed, MissingMonthsError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
