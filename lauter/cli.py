"""Command-line interface for the daily run, streaming jobs, storage maintenance and built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql.types import StructType

from lauter.model import PLACE_FIELDS
from lauter.operators.gates import QualityGateError
from lauter.operators.json_schema import TooManyFieldsError
from lauter.plans.daily import LAYERS, DailyRun, LayerNotReadyError, RunOptions, erase
from lauter.plans.documents import DocumentRun
from lauter.plans.fetch import RetryPolicy
from lauter.plans.history import SNAPSHOT_DATE, SnapshotHistory
from lauter.queries.catalog import (
    discover_queries,
    get_default_parameters,
    parse_parameters,
)
from lauter.session import STREAM_SETTINGS, build_session
from lauter.sources.http import HttpPolicy
from lauter.sources.inputs import SCHEMAS
from lauter.sources.json_folder import read_documents
from lauter.sources.live import FeedListError, open_source
from lauter.streaming.counts import ArrivalsStream, KpiStream, IncrementalCountJob
from lauter.streaming.layers import BronzeStream, CurrentRecordsStream, SilverStream
from lauter.streaming.monitors import (
    CompletenessMonitor,
    CoordinateMonitor,
    FailureRateMonitor,
)

log = logging.getLogger("lauter")

STREAM_CLASSES = {
    "bronze": BronzeStream,
    "silver": SilverStream,
    "kpi": KpiStream,
    "arrivals": ArrivalsStream,
    "current-records": CurrentRecordsStream,
    "completeness": CompletenessMonitor,
    "failure-rate": FailureRateMonitor,
    "coordinates": CoordinateMonitor,
}


class UsageError(ValueError):
    """Raised when individually valid arguments are incompatible with each other."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a data check fails or a required layer is not ready."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except (UsageError, FeedListError) as error:
        parser.error(str(error))
    except (QualityGateError, LayerNotReadyError, TooManyFieldsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    spark = build_session()
    source = open_source(spark, args.source, HttpPolicy(requests_per_second=args.rate))
    options = RunOptions(
        retry=RetryPolicy(args.attempts, args.retry_pause),
        strict=args.strict,
        prune=args.prune,
        validate=args.validate,
        max_columns=args.max_columns,
        partition_by=PLACE_FIELDS[: args.depth],
        table_format=args.format,
        history_table=args.history,
    )
    daily_run = DailyRun(spark, source, args.output, options)
    daily_run.run(args.layers, args.redo)
    progress = daily_run.progress()
    log.info("Finished for %s: %s", progress.day, ", ".join(progress.finished))


def _build(args: argparse.Namespace) -> None:
    spark = build_session()
    schema = StructType.fromDDL(args.schema) if args.schema else None
    run = DocumentRun(
        spark,
        args.output,
        schema,
        PLACE_FIELDS[: args.depth],
        args.format,
        args.max_columns,
    )
    run.publish(read_documents(spark, args.raw_folder))


def _stream(args: argparse.Namespace) -> None:
    job_class = STREAM_CLASSES[args.job]
    if len(args.inputs) != len(job_class.inputs):
        raise UsageError(
            f"the job '{args.job}' takes one folder for each of: {', '.join(job_class.inputs)}"
        )
    if (job_class is CoordinateMonitor) != bool(args.bounds):
        raise UsageError("--bounds is needed by the job 'coordinates', and by no other")
    if args.max_delay and job_class is not FailureRateMonitor:
        raise UsageError("--max-delay applies only to the job 'failure-rate'")
    if args.expected_ids and not issubclass(job_class, IncrementalCountJob):
        raise UsageError("--expected-ids applies only to the jobs 'kpi' and 'arrivals'")

    spark = build_session(settings=STREAM_SETTINGS)
    options = {}
    if args.bounds:
        options["bounds"] = spark.read.schema(SCHEMAS["country_bounds"]).parquet(
            args.bounds
        )
    if args.max_delay:
        options["max_delay"] = args.max_delay
    if args.expected_ids:
        options["expected_ids"] = args.expected_ids
    job = job_class(spark, args.output, **options)
    streams = job.open(*args.inputs, files_per_batch=args.files_per_batch)
    if args.every:
        job.start(*streams, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*streams)


def _erase(args: argparse.Namespace) -> None:
    spark = build_session()
    requests = spark.read.schema(SCHEMAS["removal_requests"]).parquet(args.requests)
    erase(spark, args.output, requests)
    if args.history:
        SnapshotHistory(spark, args.history).erase(requests).groupBy(
            "outcome"
        ).count().show()


def _expire(args: argparse.Namespace) -> None:
    SnapshotHistory(build_session(), args.history).expire(args.days).where(
        "NOT kept"
    ).orderBy(SNAPSHOT_DATE).show()


def _query(args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    try:
        parameters = parse_parameters(query, args.set)
    except ValueError as error:
        raise UsageError(str(error)) from error
    result = query(build_session(), args.data_dir, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list(args: argparse.Namespace) -> None:
    lines = []
    for name, query in discover_queries().items():
        defaults = "".join(
            f" [{parameter}={default}]"
            for parameter, default in get_default_parameters(query).items()
        )
        lines.append(f"{name:28} {inspect.getdoc(query).splitlines()[0]}{defaults}\n")
    print("".join(lines), end="")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lauter", description="Bronze, silver and gold jobs for a brewery directory."
    )
    subparsers = parser.add_subparsers(required=True)

    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument(
        "--depth",
        type=int,
        choices=range(4),
        default=3,
        help="levels of place to partition silver by",
    )
    table_options.add_argument(
        "--format",
        default=RunOptions.table_format,
        help="the Spark data source of silver and gold",
    )
    table_options.add_argument(
        "--max-columns",
        type=int,
        default=RunOptions.max_columns,
        help="fields to infer at most",
    )

    run = subparsers.add_parser(
        "run",
        parents=[table_options],
        help="run the daily layers, going on from where a run stopped",
    )
    run.add_argument(
        "source",
        help="a feed's base URL, a CSV file of feeds, or a folder of recorded answers",
    )
    run.add_argument("output", help="the folder for bronze, silver and gold")
    run.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="run only these layers",
    )
    run.add_argument(
        "--redo",
        action="store_true",
        help="run layers again that have finished for the day",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail if any feed fails a gate, instead of holding it back",
    )
    run.add_argument(
        "--prune",
        action="store_true",
        help="drop raw records that a whole load no longer lists",
    )
    run.add_argument(
        "--validate",
        action="store_true",
        help="hold silver to the declared schema; quarantine the rest",
    )
    run.add_argument(
        "--history",
        metavar="TABLE",
        help="keep a snapshot of each day's silver in this catalog table",
    )
    run.add_argument(
        "--attempts",
        type=int,
        default=RetryPolicy.attempts,
        help="requests per page at most",
    )
    run.add_argument(
        "--retry-pause",
        type=float,
        default=RetryPolicy.first_pause_seconds,
        help="seconds, tripling",
    )
    run.add_argument(
        "--rate",
        type=float,
        default=HttpPolicy.requests_per_second,
        help="requests a second per feed",
    )
    run.set_defaults(command=_run)

    build = subparsers.add_parser(
        "build",
        parents=[table_options],
        help="build silver and gold from a folder of raw JSON",
    )
    build.add_argument(
        "raw_folder",
        help="files of one record each, or of one record to a line; it is only read",
    )
    build.add_argument("output", help="the folder for silver and gold")
    build.add_argument(
        "--schema",
        metavar="DDL",
        help="further fields, like 'taps bigint', instead of inferring them",
    )
    build.set_defaults(command=_build)

    stream = subparsers.add_parser(
        "stream", help="feed the files that have landed in folders to a streaming job"
    )
    stream.add_argument("job", choices=STREAM_CLASSES)
    stream.add_argument("output", help="the folder for the job's tables and progress")
    stream.add_argument(
        "inputs",
        nargs="+",
        help="a folder of Parquet files for each table that the job reads",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )
    stream.add_argument(
        "--bounds", help="the table of country_bounds, for the job 'coordinates'"
    )
    stream.add_argument(
        "--max-delay",
        metavar="INTERVAL",
        help="how late a row may be for the job 'failure-rate'",
    )
    stream.add_argument(
        "--expected-ids",
        type=int,
        help="sizes the state of 'kpi' and 'arrivals' at their first run",
    )
    stream.set_defaults(command=_stream)

    erasure = subparsers.add_parser(
        "erase", help="erase requested ids; silver and gold follow at the next run"
    )
    erasure.add_argument("requests", help="a table of removal_requests")
    erasure.add_argument("output", help="the output folder of the daily run")
    erasure.add_argument(
        "--history", metavar="TABLE", help="the catalog table of snapshots"
    )
    erasure.set_defaults(command=_erase)

    expire = subparsers.add_parser("expire", help="drop old snapshots from the history")
    expire.add_argument(
        "history", metavar="table", help="the catalog table of snapshots"
    )
    expire.add_argument(
        "--days",
        type=int,
        required=True,
        help="calendar days to keep, ending with the latest",
    )
    expire.set_defaults(command=_expire)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query.add_argument("data_dir", help="the folder that holds the input tables")
    query.add_argument(
        "--output",
        help="write the result to this new folder as Parquet, instead of showing its start",
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one of its parameters",
    )
    query.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )
    return parser
