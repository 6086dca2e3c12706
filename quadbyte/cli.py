"""Create, summarize and inspect packed files of unsigned 32-bit integers on Spark."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Sequence
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from quadbyte.operators import byte_order, estimates, sequences, sorting, uniformity
from quadbyte.operators.aggregates import summarize_spans
from quadbyte.operators.create import create_file
from quadbyte.operators.files import ON_PARTIAL_BY_MODE, file_sizes, summarize_file
from quadbyte.operators.generate import DEFAULT_FILE_NAME, DEFAULT_SIZE_GIB
from quadbyte.operators.resume import NUM_BATCHES, ResumableSummary
from quadbyte.plans.registry import JOBS
from quadbyte.session import build_session
from quadbyte.sources.leftovers import find_unreferenced_folders
from quadbyte.sources.packed_file import Layout
from quadbyte.sources.reader import file_spans, locate_named_files
from quadbyte.sources.versions import write_table
from quadbyte.streaming.blocks import CompletedFiles
from quadbyte.streaming.feed import HourlySummary, PackedFeed, RunningSummary
from quadbyte.streaming.folder import FolderSummary
from quadbyte.streaming.reports import ArchiveSummaries

INSPECTIONS = {
    "summaries": partial(summarize_spans, keys=["file_id"]),
    "extremes": sequences.locate_extremes,
    "runs": sequences.constant_runs,
    "correlation": sequences.serial_correlation,
    "histogram": uniformity.value_histogram,
    "chi-square": uniformity.chi_square,
    "bits": uniformity.bit_balance,
    "byte-order": byte_order.judge_byte_order,
    "percentiles": partial(estimates.approx_quantiles, percents=range(1, 100)),
    "unused": sorting.unused_ranges,
}

STREAMING_JOBS = {
    "running-summary": RunningSummary,
    "hourly-summary": HourlySummary,
    "pack-records": PackedFeed,
    "completed-files": CompletedFiles,
    "merge-summaries": ArchiveSummaries,
    "folder-summary": FolderSummary,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if "lines" in args:
        for line in args.lines(args):
            print(line)
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    start_time = time.monotonic()
    try:
        result = args.run(spark, args)
        if args.save:
            result = write_table(result, args.save)
        result.show(args.show, truncate=False)
    except (FileNotFoundError, ValueError) as error:
        return _report_error(str(error))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        return _report_error(error.getMessageParameters()["errorMessage"])
    print(f"Done in {time.monotonic() - start_time:.2f} s")
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` (needs Spark) or ``lines`` (does not)."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="publish the whole result as a table"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    path_kwargs = {
        "nargs": "?",
        "default": DEFAULT_FILE_NAME,
        "help": "default: %(default)s",
    }

    parser = argparse.ArgumentParser(prog="quadbyte", description=__doc__)
    commands = parser.add_subparsers(metavar="command", required=True)
    spark_command = partial(commands.add_parser, parents=[common])

    create = spark_command(
        "create", help="create or replace a file of uniform random records"
    )
    create.add_argument("path", **path_kwargs)
    create.add_argument(
        "--size-gib", type=float, default=DEFAULT_SIZE_GIB, help="default: 2"
    )
    create.add_argument("--salt", type=int, help="makes the content repeatable")
    create.add_argument(
        "--pieces", action="store_true", help="write a folder of ordered pieces"
    )
    create.set_defaults(run=_run_create)

    summarize = spark_command(
        "summarize", help="give the exact sum, minimum and maximum"
    )
    summarize.add_argument("path", **path_kwargs)
    summarize.add_argument(
        "--mode",
        choices=ON_PARTIAL_BY_MODE,
        default="strict",
        help="strict (the default) refuses a truncated file; parallel drops its last bytes",
    )
    summarize.add_argument(
        "--parallel",
        dest="mode",
        action="store_const",
        const="parallel",
        help="--mode parallel",
    )
    summarize.set_defaults(
        run=lambda spark, args: summarize_file(spark, args.path, args.mode)
    )

    resume = spark_command(
        "resume", help="summarize each file, going on from a stopped run"
    )
    resume.add_argument("path")
    resume.add_argument(
        "store", help="the folder that keeps finished ranges between runs"
    )
    resume.add_argument(
        "--installments", type=int, default=NUM_BATCHES, help="commits in all"
    )
    resume.set_defaults(run=_run_resume)

    sizes = spark_command("sizes", help="list file sizes without reading the files")
    sizes.add_argument("path", **path_kwargs)
    sizes.set_defaults(run=lambda spark, args: file_sizes(spark, args.path))

    estimate = spark_command(
        "estimate", help="estimate each file's sum from 1024 records"
    )
    estimate.add_argument("path", **path_kwargs)
    estimate.set_defaults(run=_run_estimate)

    check = spark_command(
        "inspect", help="run one analysis on a file or a folder of files"
    )
    check.add_argument("check", choices=INSPECTIONS)
    check.add_argument("path", **path_kwargs)
    check.set_defaults(run=_run_inspect)

    run = spark_command("run", help="run a job on a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="job", help="see the command jobs")
    run.add_argument("tables", help="the folder that holds <table>.parquet")
    run.add_argument(
        "--output", metavar="FOLDER", help="where the job keeps what it writes"
    )
    run.set_defaults(run=_run_job)

    watch = spark_command(
        "watch", help="run a streaming job on what arrives in a folder"
    )
    watch.add_argument("stream", choices=STREAMING_JOBS)
    watch.add_argument("inbox", help="the folder to watch")
    watch.add_argument("folder", help="where the job keeps its checkpoint and tables")
    watch.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    watch.set_defaults(run=_run_watch)

    commands.add_parser("jobs", help="list the jobs").set_defaults(lines=_list_jobs)

    leftovers = commands.add_parser(
        "leftovers", help="list replaced versions of outputs"
    )
    leftovers.add_argument("folder")
    leftovers.set_defaults(
        lines=lambda args: find_unreferenced_folders(args.folder.rstrip("/"))
    )
    return parser


def _run_create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return create_file(
        spark, args.path, args.size_gib, args.salt, Layout(pieces=args.pieces)
    )


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files = locate_named_files(spark, args.path)
    return ResumableSummary(
        files, args.store, installments=args.installments
    ).file_summaries()


def _run_estimate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return estimates.estimate_file_totals(locate_named_files(spark, args.path))


def _run_inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return INSPECTIONS[args.check](file_spans(locate_named_files(spark, args.path)))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    if args.output is None:
        return job(spark, args.tables)
    if "output" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{args.job} writes nothing but its result; use --save to keep that"
        )
    return job(spark, args.tables, output=args.output)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = STREAMING_JOBS[args.stream](spark, args.folder)
    job.start(job.watch(args.inbox), args.every).awaitTermination()
    return job.result()


def _list_jobs(_args: argparse.Namespace) -> list[str]:
    return [
        f"{name:28}{inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    ]


def _report_error(message: str) -> int:
    print(f"error: {message}", file=sys.stderr)
    return 1
