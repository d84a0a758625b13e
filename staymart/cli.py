"""The command line. The exit status is 0 if the job ran and all its checks passed, and 1 if not."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from staymart.core.distance import from_published_medians
from staymart.errors import WarehouseError
from staymart.incremental.late_rows import merge_deliveries
from staymart.ingest.csv_files import ingest_csv
from staymart.ingest.fragments import assemble_train
from staymart.plans.core_layer import build_core_layer
from staymart.plans.dashboard_tables import build_dashboard_tables
from staymart.plans.dictionary import document_warehouse, write_dictionary
from staymart.plans.extend import extend_core_layer
from staymart.plans.manifest import Manifest
from staymart.plans.mart_layer import (
    build_main_marts,
    build_supplementary_marts,
    ensure_session_buckets,
)
from staymart.plans.publish import publish
from staymart.plans.release import build_for_dashboard, release
from staymart.plans.validate import validate_folder
from staymart.queries import QUERIES
from staymart.runtime import SHORT_RUN_SETTINGS, create_session
from staymart.sources.raw import RawTables
from staymart.sources.warehouse import CORE, RAW, Warehouse
from staymart.streaming.activity import DailyFiguresJob, SessionsJob, UserStateJob
from staymart.streaming.arrivals import CsvLoadJob, DistanceFillJob, line_stream
from staymart.streaming.job import log_stream

_STREAMS = {
    "daily": DailyFiguresJob,
    "sessions": SessionsJob,
    "users": UserStateJob,
    "csv": CsvLoadJob,
    "distance": DistanceFillJob,
}


class _Commands:
    """One method per command; its docstring is the command's help."""

    def __init__(self, options: Namespace):
        self.options = options
        self.spark = create_session(
            settings=SHORT_RUN_SETTINGS if options.short_run else None
        )
        self.warehouse = Warehouse(self.spark, options.warehouse, options.database)
        self.raw = RawTables(
            self.spark, options.raw or self.warehouse.path(RAW), options.with_late_rows
        )

    def ingest(self) -> None:
        """Load delivered CSV files into the raw layer."""
        for dataset, outcome in ingest_csv(
            self.options.landing, self.warehouse
        ).items():
            print(f"{dataset}: {outcome}")

    def assemble(self) -> None:
        """Combine Parquet and CSV fragments into the raw train table."""
        assemble_train(
            self.warehouse, self.options.fragments, self.options.expected_rows
        ).show(truncate=False)

    def build_core(self) -> Manifest:
        """Write the staging layer and the star schema."""
        return build_core_layer(self.raw, self.warehouse)

    def extend_core(self) -> Manifest:
        """Load the late deliveries into the star schema, keeping all ids."""
        return extend_core_layer(self.raw.deliveries, self.warehouse)

    def build_analytics(self) -> Manifest:
        """Write sessions and the twelve main marts."""
        return build_main_marts(self.warehouse)

    def build_extra_marts(self) -> Manifest:
        """Write the two supplementary marts."""
        return build_supplementary_marts(self.warehouse)

    def build_dashboard_layer(self) -> Manifest:
        """Go from raw logs to the validated marts of the product dashboard."""
        return build_for_dashboard(self.raw, self.warehouse)

    def build_dashboard_tables(self) -> Manifest:
        """Write the tables behind the dashboard's charts."""
        return build_dashboard_tables(self.warehouse)

    def validate(self) -> Manifest:
        """Check all marts, their totals and the registry."""
        return validate_folder(self.warehouse, self.raw.registry, self.options.marts)

    def publish(self) -> Manifest:
        """Load the registered marts into the serving layer."""
        return publish(self.warehouse, self.raw.registry, self.options.dry_run)

    def release(self) -> Manifest:
        """Rebuild and validate all marts, and publish them if every check passes."""
        return release(self.warehouse, self.raw.registry)

    def dictionary(self) -> None:
        """List every stored table and column as CSV."""
        write_dictionary(self.warehouse).select(
            "layer", "table_name", "row_count", "size_bytes"
        ).distinct().show(100)

    def lineage(self) -> None:
        """Write the tables from raw to marts, their columns and what is made from what as CSV."""
        document_warehouse(self.raw, self.warehouse).select(
            "table_name", "upstream_tables"
        ).show(100, truncate=False)

    def superseded(self) -> None:
        """Print the folders of replaced versions and of failed writes."""
        for folder in self.warehouse.superseded_folders():
            print(folder)

    def session_buckets(self) -> None:
        """Store sessionized events in user buckets, unless the stored ones are current."""
        print(ensure_session_buckets(self.warehouse))

    def merge_late(self) -> None:
        """Merge the late deliveries into the stored log, sessions and daily figures."""
        merge_deliveries(self.raw, self.warehouse.path("incremental")).show(
            truncate=False
        )

    def stream(self) -> None:
        """Run a streaming job on the files that arrive in a folder."""
        name = self.options.job
        landing = self.options.landing
        interval = self.options.every
        arguments = [self.spark, self.warehouse.path("streams", name)]
        if name == "distance":
            arguments.append(
                from_published_medians(self.warehouse.read(CORE, "ref_distance_stats"))
            )
        job = _STREAMS[name](*arguments)
        source = (
            line_stream(self.spark, landing)
            if name == "csv"
            else log_stream(self.spark, landing)
        )
        if interval:
            job.start(source, processingTime=interval).awaitTermination()
        else:
            job.catch_up(source)

    def query(self) -> None:
        """Run one query on the raw tables and store its result among the reports."""
        name = self.options.name
        self.warehouse.report(name, self.options.format).replace(
            QUERIES[name](self.spark, self.raw.folder)
        ).show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="staymart",
        description="A Spark warehouse for hotel search and booking logs.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable) -> ArgumentParser:
        added = commands.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        added.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        added.add_argument(
            "--raw",
            help="the folder of raw tables (default: the warehouse's raw layer)",
        )
        added.add_argument(
            "--database",
            help="also register written tables as views in this catalog database",
        )
        added.add_argument(
            "--short-run",
            action="store_true",
            help="tune a local session for small data",
        )
        added.set_defaults(run=method, with_late_rows=False)
        return added

    command(_Commands.ingest).add_argument(
        "landing", help="the folder of train*, test* and destinations* files"
    )
    assemble = command(_Commands.assemble)
    assemble.add_argument(
        "fragments",
        nargs="+",
        help="files or folders that end in .parquet, .csv or .csv.gz",
    )
    assemble.add_argument(
        "--expected-rows",
        type=int,
        help="refuse the fragments unless they hold this many rows",
    )
    build_core = command(_Commands.build_core)
    build_core.add_argument(
        "--with-late-rows",
        action="store_true",
        help="add the late deliveries to the train log",
    )
    command(_Commands.extend_core)
    command(_Commands.build_analytics)
    command(_Commands.build_extra_marts)
    command(_Commands.build_dashboard_layer)
    command(_Commands.build_dashboard_tables)
    command(_Commands.validate).add_argument(
        "--marts", help="a folder of marts (default: the warehouse's)"
    )
    command(_Commands.publish).add_argument(
        "--dry-run", action="store_true", help="change no serving table"
    )
    command(_Commands.release)
    command(_Commands.dictionary)
    command(_Commands.lineage)
    command(_Commands.superseded)
    command(_Commands.session_buckets)
    command(_Commands.merge_late)
    stream = command(_Commands.stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("landing", help="the folder in which files arrive")
    stream.add_argument(
        "--every", help="keep running, with this interval (such as '1 minute')"
    )
    query = command(_Commands.query)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)
    try:
        manifest = options.run(_Commands(options))
    except WarehouseError as error:
        print(error, file=sys.stderr)
        return 1
    if manifest is None:
        return 0
    manifest.summary().show(100, truncate=40)
    for failure in manifest.failures:
        print(f"FAILED {failure}", file=sys.stderr)
    return 0 if manifest.passed else 1
