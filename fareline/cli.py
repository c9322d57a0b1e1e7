"""Load order exports, build and test the models on them, and run any job by name."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fareline.catalog import JOB_PACKAGES, Job, get_all_jobs, get_package_jobs
from fareline.ingest.folders import (
    MalformedExportError,
    load_exports,
    build_load_report,
)
from fareline.operators.checks import run_tests
from fareline.plans.project import (
    MODEL_TESTS,
    build_models,
    describe_models,
    refresh_from_exports,
)
from fareline.plans.publishing import publish_models
from fareline.session import build_session
from fareline.sources import files
from fareline.sources.csv_files import read_numbered_records
from fareline.sources.declared import read_raw_sources
from fareline.sources.layouts import LAYOUTS, ORDERS, get_layout
from fareline.sources.order_tables import OrderTable
from fareline.sources.warehouse import Warehouse
from fareline.streaming import replay
from fareline.streaming.folder_loads import FolderIngestStream
from fareline.streaming.jobs import FEED_STREAMS

MAX_DISPLAY_ROWS = 25
STREAMS = {stream.name: stream for stream in FEED_STREAMS}
FOLDER_HELP = {
    "exports": "folder that holds raw_orders/ and raw_mapping/ with CSV files",
    "inbox": "folder that holds order_feed/ and mapping_feed/ with Parquet files",
    "warehouse": "folder of the stored tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    try:
        return options.command(options) or 0
    except* MalformedExportError as errors:
        print(*errors.exceptions, sep="\n", file=sys.stderr)
    return 1


def list_jobs(_: argparse.Namespace) -> None:
    """List all jobs with their purposes."""
    for package in JOB_PACKAGES:
        print(package)
        for name, job in get_package_jobs(package).items():
            print(f"  {name:<28} {_get_docstring_summary(job)}")


def load(options: argparse.Namespace) -> None:
    """Replace the raw tables with the content of the drop folders."""
    targets = options.target or list(LAYOUTS)
    _show(
        build_load_report(
            load_exports(
                options.exports,
                _build_warehouse(options),
                targets,
                options.across_files,
            )
        )
    )


def watch(options: argparse.Namespace) -> None:
    """Load each CSV file of one drop folder once, as it lands."""
    layout = get_layout(options.target)
    FolderIngestStream(
        _build_warehouse(options), layout, files.join(options.exports, layout.folder)
    ).run(options.every)


def follow(options: argparse.Namespace) -> None:
    """Keep the tables of one stream current with the feed files that land in an inbox."""
    stream = STREAMS[options.stream](_build_warehouse(options))
    replay.follow(stream, options.inbox, options.every).awaitTermination()


def archive(options: argparse.Namespace) -> None:
    """Store every record of every export file as the table csv_exports, which the CSV audits read."""
    warehouse = _build_warehouse(options)
    warehouse.table("csv_exports").replace(
        read_numbered_records(warehouse.spark, options.exports)
    )


def refresh(options: argparse.Namespace) -> None:
    """Load both drop folders, then rebuild all models."""
    warehouse = _build_warehouse(options)
    refresh_from_exports(warehouse, options.exports)
    _show(describe_models(warehouse.spark))


def build(options: argparse.Namespace) -> int:
    """Rebuild all models from the raw tables, run their tests and publish them."""
    warehouse = _build_warehouse(options)
    models = build_models(
        warehouse, read_raw_sources(warehouse.spark, options.data or warehouse.folder)
    )
    results = (
        warehouse.table("model_tests").replace(run_tests(models, MODEL_TESTS)).read()
    )
    _show(results.orderBy("model", "column_name", "test"))
    if not results.filter(
        results.model.isin(options.require) & ~results.passed
    ).isEmpty():
        return 1
    publish_models(warehouse, options.publish)
    return 0


def compact(options: argparse.Namespace) -> None:
    """Merge the small files that appends have left in the raw orders."""
    warehouse = _build_warehouse(options)
    OrderTable(warehouse.spark, warehouse.path(ORDERS.table)).reorganise()


def unused(options: argparse.Namespace) -> None:
    """List the folders of replaced table versions, which may be expired once no job reads them."""
    warehouse = _build_warehouse(options)
    for name in files.list_names(warehouse.spark, warehouse.folder):
        # A stream keeps its tables one level down, beside its checkpoint.
        inside = files.list_names(warehouse.spark, warehouse.path(name))
        names = (
            [files.join(name, inner) for inner in inside]
            if "checkpoint" in inside
            else [name]
        )
        for table in map(warehouse.table, names):
            if table.exists():
                for folder in table.unused_folders():
                    print(folder)


def run(options: argparse.Namespace) -> None:
    """Run a job on the tables of a data folder."""
    arguments = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    result = options.job(build_session(options.master), options.data, **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *folders: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=FOLDER_HELP[folder]
            )
        return subparser

    commands.add_parser("list", help=_get_docstring_summary(list_jobs)).set_defaults(
        command=list_jobs
    )
    loading = add(load, "exports", "warehouse")
    loading.add_argument(
        "--target", action="append", choices=LAYOUTS, help="load only this table"
    )
    loading.add_argument(
        "--across-files", action="store_true", help="also drop repeats between files"
    )

    building = add(build, "warehouse")
    building.add_argument(
        "--data", help="folder of the raw tables; by default the warehouse"
    )
    building.add_argument(
        "--publish",
        metavar="DATABASE",
        help="also make the models views of this database",
    )
    building.add_argument(
        "--require",
        action="append",
        default=[],
        choices=sorted({test.model for test in MODEL_TESTS}),
        help="exit with status 1, and publish nothing, if a test of this model fails",
    )
    add(refresh, "exports", "warehouse")
    add(archive, "exports", "warehouse")
    add(compact, "warehouse")
    add(unused, "warehouse")

    watching = add(watch, "exports", "warehouse")
    following = add(follow, "inbox", "warehouse")
    watching.add_argument("--target", required=True, choices=LAYOUTS)
    following.add_argument("stream", choices=STREAMS)
    for streaming in (watching, following):
        streaming.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )

    jobs = add(run).add_subparsers(
        required=True, metavar="JOB", help="see the list command"
    )
    for name, job in get_all_jobs().items():
        _add_job_options(
            jobs.add_parser(name, description=_get_docstring_summary(job)), job
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--data", required=True, help="folder of the source tables, or a warehouse"
    )
    parser.add_argument(
        "--save",
        help="new folder for the whole result as Parquet; otherwise its start is printed",
    )
    for parameter in _get_job_parameters(job):
        parse = (
            date.fromisoformat if parameter.annotation in (date, date | None) else str
        )
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option, type=parse, default=parameter.default, help="default: %(default)s"
        )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=40)
