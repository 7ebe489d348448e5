"""Analytics for web-request logs on Apache Spark."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from logtally.plans.catalog import get_all_jobs
from logtally.plans.core.batch_run import RunSettings, run_on_files
from logtally.plans.core.comparison import compare_runs
from logtally.plans.storage.archive import MAX_ROWS_PER_FILE, Archive
from logtally.plans.storage.erasure import erase_accounts
from logtally.plans.storage.importing import import_folder
from logtally.session import build_session
from logtally.sources.parquet import publish
from logtally.sources.scratch import CHECKPOINT_SETTING
from logtally.streaming import ingest, monitoring, users
from logtally.streaming.inputs import read_line_stream, read_parquet_stream

# Maps each streaming job name to its job class and source reader.
STREAMING_JOBS = {
    "ingest": (ingest.LineIngest, read_line_stream),
    "error_timeline": (monitoring.ErrorTimeline, read_line_stream),
    "dedupe": (ingest.RecordDeduplicator, read_parquet_stream),
    "late_requests": (monitoring.LateRequests, read_parquet_stream),
    "service_health": (monitoring.ServiceHealth, read_parquet_stream),
    "incident_alerts": (monitoring.IncidentAlerts, read_parquet_stream),
    "top_users": (users.TopUsers, read_parquet_stream),
    "user_sessions": (users.UserSessions, read_parquet_stream),
}

# RocksDB stores streaming state on executor disks, so state size is not limited by the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    args = build_parser().parse_args(argv)
    overrides = {
        "spark.sql.shuffle.partitions": args.shuffle_partitions,
        CHECKPOINT_SETTING: args.checkpoint_dir,
    }
    settings = {key: value for key, value in overrides.items() if value is not None}
    if args.command == "stream":
        settings |= STATE_STORE_CONFIG
    args.action(build_session(f"logtally {args.command}", args.cores, settings), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "logtally", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    defaults = RunSettings()

    run = _add_command(
        commands, "run", "Turn JSON-lines shards into the core tables.", _handle_run
    )
    run.add_argument(
        "--input", required=True, help="folder or glob of plain or gzipped shards"
    )
    run.add_argument(
        "--window", default=defaults.window, help="timeline window: %(default)s"
    )
    run.add_argument(
        "--top-users", type=int, default=defaults.top_users, help="users to list"
    )
    run.add_argument(
        "--accuracy", type=int, default=defaults.accuracy, help="1 / rank error"
    )
    run.add_argument(
        "--exact", action="store_true", help="exact, unrounded percentiles"
    )

    load = _add_command(
        commands, "import", "Add JSON-lines files to the stored tables.", _handle_import
    )
    load.add_argument(
        "--input", required=True, help="folder of plain or gzipped shards"
    )

    compare = _add_command(
        commands, "compare", "List what differs between two runs.", _handle_compare
    )
    compare.add_argument("--old", required=True, help="output folder of one run")
    compare.add_argument("--new", required=True, help="output folder of another")

    archive_help = "Maintain the archive that lies in --output."
    archive = commands.add_parser(
        "archive", help=archive_help, description=archive_help
    )
    tasks = archive.add_subparsers(dest="task", required=True)
    retain = _add_command(
        tasks, "retain", "Shrink old days to hourly totals.", _handle_retain
    )
    retain.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, help="first day to keep"
    )
    compact = _add_command(
        tasks, "compact", "Merge small files, in order of time.", _handle_compact
    )
    compact.add_argument(
        "--file-rows", type=int, default=MAX_ROWS_PER_FILE, help="most rows in a file"
    )
    erase = _add_command(
        tasks, "erase", "Erase accounts, also from the quarantine.", _handle_erase
    )
    erase.add_argument(
        "accounts", nargs="+", help="user ids, or @FILE with one on each line"
    )

    stream = _add_command(
        commands, "stream", "Keep a table current as files arrive.", _handle_stream
    )
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument("--input", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--every", help='such as "30 seconds"; without it, catch up and stop'
    )
    stream.add_argument("--max-files", type=int, help="most files in one batch")
    stream.add_argument(
        "--watermark", help='such as "3 days": bound state, ignoring later rows'
    )

    export = _add_command(
        commands, "export", "Copy a live table as plain Parquet.", _handle_export
    )
    export.add_argument("name", choices=STREAMING_JOBS)
    export.add_argument(
        "--input", required=True, help="the streaming job's output folder"
    )

    job_help = "Run one batch job on the stored tables."
    job_parser = commands.add_parser("job", help=job_help, description=job_help)
    job_commands = job_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in get_all_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_options(_add_command(job_commands, name, summary, _handle_job), job)
    return parser


def _add_command(
    commands, name: str, summary: str, handler: Callable
) -> argparse.ArgumentParser:
    command = commands.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    command.set_defaults(action=handler)
    command.add_argument("--output", required=True, help="folder to write to")
    command.add_argument(
        "--cores", help='run on this machine, with so many cores or "*"'
    )
    command.add_argument("--shuffle-partitions", type=int)
    command.add_argument(
        "--checkpoint-dir", help="working folder that all executors can reach"
    )
    return command


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.name not in ("spark", "data_dir", "output")
    ]


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each keyword parameter of a job as a CLI option."""
    command.add_argument("--input", required=True, help="folder of the stored tables")
    for option in _get_job_options(job):
        option_type, *_ = typing.get_args(option.annotation) or [option.annotation]
        if option_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {
                "type": date.fromisoformat if option_type is date else option_type,
                "nargs": (
                    "*" if typing.get_origin(option.annotation) is Sequence else None
                ),
            }
        flag = f"--{option.name.replace('_', '-')}"
        command.add_argument(
            flag, default=option.default, help="default: %(default)s", **kwargs
        )


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = RunSettings(args.window, args.top_users, args.accuracy, args.exact)
    print(json.dumps(run_on_files(spark, args.input, args.output, settings), indent=2))


def _handle_import(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"imported {import_folder(spark, args.input, args.output)} new files")


def _handle_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    publish(
        compare_runs(spark, args.old, args.new), "run_comparison", args.output
    ).show()


def _handle_retain(spark: SparkSession, args: argparse.Namespace) -> None:
    print("shrunk:", *Archive(spark, args.output).apply_retention(args.cutoff))


def _handle_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    print("compacted:", *Archive(spark, args.output).compact(args.file_rows))


def _handle_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    erase_accounts(spark, args.output, args.accounts).show()


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, read_stream = STREAMING_JOBS[args.name]
    options = {"watermark": args.watermark} if args.watermark else {}
    if options and "watermark" not in inspect.signature(job_class).parameters:
        raise SystemExit(f"{args.name} takes no watermark")
    stream_df = read_stream(spark, args.input, args.max_files)
    job_class(spark, args.output, **options).start(
        stream_df, args.every
    ).awaitTermination()


def _handle_export(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, _ = STREAMING_JOBS[args.name]
    publish(job_class(spark, args.input).read(), args.name, args.output)


def _handle_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.name]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, output=args.output, **options)
    else:
        result_df = publish(job(spark, args.input, **options), args.name, args.output)
    result_df.show()
