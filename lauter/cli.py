"""Run the jobs on a warehouse, or a ready-made query on a warehouse or exported tables."""

import inspect
import logging
import tempfile
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lauter.errors import JobFailed
from lauter.jobs.archive import archive_runs
from lauter.jobs.backfill import backfill
from lauter.jobs.curate import curate
from lauter.jobs.daily import daily_load
from lauter.jobs.ingest import ingest
from lauter.jobs.report import build_state_report
from lauter.jobs.retention import RETENTION_DAYS, expire
from lauter.jobs.rollback import roll_back
from lauter.jobs.setup import set_up
from lauter.jobs.summarize import summarize
from lauter.operators.checks import FLAG_TOLERANCES
from lauter.operators.pages import MIN_RECORDS
from lauter.operators.runs import Run
from lauter.plans.catalog import discover_queries
from lauter.scratch import CHECKPOINT_SETTING
from lauter.session import build_session
from lauter.sources.exports import read_archive, read_export
from lauter.sources.page_files import read_marker_files, read_page_files
from lauter.sources.paged_service import LiveSource, PageSource, RecordedSource
from lauter.storage import files
from lauter.storage.compaction import compact
from lauter.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The settings of `LiveSource` that are options of the same name.
_SOURCE_OPTIONS = {
    "connections": int,
    "page_size": int,
    "max_attempts": int,
    "timeout_seconds": float,
    "retry_pause_seconds": float,
}


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _tolerance(text: str) -> tuple[str, float]:
    flag, share = _assignment(text)
    if flag not in FLAG_TOLERANCES or not 0 <= float(share) <= 1:
        raise ArgumentTypeError(
            f"give a share from 0 to 1 for one of {', '.join(FLAG_TOLERANCES)}"
        )
    return flag, float(share)


def _get_quality_options(args: Namespace) -> dict:
    tolerances = {**FLAG_TOLERANCES, **dict(args.tolerance)}
    return {"tolerances": tolerances, "strict_address": args.strict_address}


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        files.qualify_path(spark, args.warehouse), args.prefix, dict(args.property)
    )


def _build_source_and_runs(
    spark: SparkSession, args: Namespace
) -> tuple[PageSource, list[Run]]:
    if args.url:
        source = LiveSource(
            args.url, **{name: getattr(args, name) for name in _SOURCE_OPTIONS}
        )
        return source, [Run.starting_at(datetime.now(UTC))]
    recorded = RecordedSource(read_export(spark, args.recorded, "api_responses"))
    return recorded, recorded.runs()


def _setup(spark: SparkSession, args: Namespace) -> Warehouse:
    """Create the tables where absent. Every other job starts with this."""
    warehouse = _build_warehouse(spark, args)
    set_up(spark, warehouse)
    return warehouse


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Copy the source into the raw layer and commit it."""
    raw, (source, runs) = _setup(spark, args).raw, _build_source_and_runs(spark, args)
    outcomes = ingest(spark, source, raw, runs, args.min_records, args.several_per_day)
    if failed := [outcome.run.run_id for outcome in outcomes if not outcome.succeeded]:
        raise JobFailed(f"These runs were not committed: {', '.join(failed)}")


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Check the newest committed run and merge it into the dimension."""
    warehouse = _setup(spark, args)
    curate(spark, warehouse.raw, warehouse.dimension, **_get_quality_options(args))


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the summary from the dimension."""
    warehouse = _setup(spark, args)
    summarize(spark, warehouse.dimension, warehouse.summary)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest, curate and summarize in one go."""
    warehouse, (source, runs) = _build_warehouse(spark, args), _build_source_and_runs(
        spark, args
    )
    options = {"min_records": args.min_records, "several_per_day": args.several_per_day}
    options |= _get_quality_options(args)
    failed = [
        run.run_id
        for run in runs
        if daily_load(spark, source, warehouse, run, **options)
    ]
    if failed:
        raise JobFailed(f"These loads failed: {', '.join(failed)}")


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder of JSON page files and marker files into the raw layer."""
    raw = _setup(spark, args).raw
    raw.import_pages(read_page_files(spark, args.folder))
    raw.import_markers(read_marker_files(spark, args.folder))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace the dimension by one rebuilt from a raw layer or an exported archive."""
    markers = read_export(spark, args.data, "run_markers")
    backfill(read_archive(spark, args.data), markers, _setup(spark, args).dimension)


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Undo the latest merges into the dimension, and recount the summary."""
    warehouse = _setup(spark, args)
    roll_back(spark, warehouse.dimension, warehouse.summary, args.merges)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Add the records of newly committed runs to the archive, which does not expire."""
    warehouse = _setup(spark, args)
    if left_out := archive_runs(spark, warehouse.raw, warehouse.archive).left_out:
        raise JobFailed(f"These runs were not archived: {', '.join(left_out)}")


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete the rows of old days from the raw tables."""
    expire(spark, _setup(spark, args).raw, datetime.now(UTC).date(), args.keep_days)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the dimension, the summary and the markers."""
    warehouse = _setup(spark, args)
    for table in (warehouse.dimension, warehouse.summary, warehouse.raw.markers):
        log.info("Compacted %d partitions of %s", compact(spark, table), table.name)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Count the stored, filtered and vanished listings of each state."""
    _write_or_show(build_state_report(spark, _setup(spark, args)), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> ArgumentParser:
    on_warehouse = ArgumentParser(add_help=False)
    on_warehouse.add_argument("--warehouse", required=True, help="folder of all tables")
    on_warehouse.add_argument(
        "--prefix", default=Warehouse.prefix, help="of the namespaces"
    )
    repeatable = {"action": "append", "default": []}
    on_warehouse.add_argument(
        "--property", type=_assignment, metavar="NAME=VALUE", **repeatable
    )

    on_rules = ArgumentParser(add_help=False)
    on_rules.add_argument(
        "--tolerance", type=_tolerance, metavar="FLAG=SHARE", **repeatable
    )
    on_rules.add_argument(
        "--strict-address", action="store_true", help="count '' as no address"
    )

    on_source = ArgumentParser(add_help=False, parents=[on_warehouse])
    origin = on_source.add_mutually_exclusive_group(required=True)
    origin.add_argument("--url", help="address of the paged service")
    origin.add_argument("--recorded", help="folder with api_responses.parquet")
    for name, kind in _SOURCE_OPTIONS.items():
        option = "--" + name.replace("_", "-")
        on_source.add_argument(option, type=kind, default=getattr(LiveSource, name))
    on_source.add_argument("--min-records", type=int, default=MIN_RECORDS)
    on_source.add_argument("--several-per-day", action="store_true")

    on_exports = ArgumentParser(add_help=False)
    on_exports.add_argument(
        "--data", required=True, help="folder of a warehouse or of exports"
    )

    on_output = ArgumentParser(add_help=False)
    on_output.add_argument("--output", help="new folder for the result, as Parquet")

    parser = ArgumentParser(prog="lauter", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_setup, on_warehouse)
    command(_ingest, on_source)
    command(_curate, on_warehouse, on_rules)
    command(_summarize, on_warehouse)
    command(_daily, on_source, on_rules)
    command(_adopt, on_warehouse).add_argument("folder")
    command(_backfill, on_warehouse, on_exports)
    command(_rollback, on_warehouse).add_argument("--merges", type=int, default=1)
    command(_archive, on_warehouse)
    command(_expire, on_warehouse).add_argument(
        "--keep-days", type=int, default=RETENTION_DAYS
    )
    command(_compact, on_warehouse)
    command(_report, on_warehouse, on_output)
    query = command(_query, on_exports, on_output)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a job refused to publish."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:<25}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lauter").setLevel(logging.INFO)
    settings = (
        {CHECKPOINT_SETTING: tempfile.mkdtemp(prefix="lauter-")}
        if args.local_cores
        else {}
    )
    try:
        args.run(build_session(args.local_cores, settings), args)
    except JobFailed as failure:
        log.error("%s", failure)
        return 1
    return 0
