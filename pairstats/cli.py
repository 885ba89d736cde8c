"""Find co-occurring and associated items in text, call logs and tables."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from pairstats.jobs.collocations import SCORERS, run_collocations
from pairstats.jobs.cooccurrence import run_cooccurrence
from pairstats.jobs.refresh import refresh_collocations, refresh_cooccurrence
from pairstats.jobs.schedule import diff_run
from pairstats.jobs.table_report import run_table_report
from pairstats.operators.collocation import MIN_LLR, MIN_SUPPORT
from pairstats.operators.cooccurrence import MIN_COUNT, TOP, WINDOW
from pairstats.operators.tables import PREVIEW_ROWS
from pairstats.plans.catalog import named_queries
from pairstats.session import build_session
from pairstats.sources.folders import require_no_overlap
from pairstats.sources.outputs import VersionedOutput, publish_output
from pairstats.sources.tables import write_table
from pairstats.streaming.battles import KingRankingStream
from pairstats.streaming.calls import (
    CallNeighborStream,
    HourlyFrequencyStream,
    NewPairStream,
)
from pairstats.streaming.events import SessionStream
from pairstats.streaming.lines import CollocationStream, CooccurrenceStream
from pairstats.workspace import Scratch, store

STREAMS = {
    "collocations": CollocationStream,
    "cooccurrence": CooccurrenceStream,
    "hourly-frequency": HourlyFrequencyStream,
    "call-neighbors": CallNeighborStream,
    "new-pairs": NewPairStream,
    "sessions": SessionStream,
    "king-rankings": KingRankingStream,
}


def _run_collocations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the pairs in text files of 'source target' lines."""
    on_malformed = "drop" if args.skip_malformed else "error"
    scoring_args = args.algo, args.min_support, args.min_llr
    if args.incremental:
        refresh_collocations(
            spark, args.input, args.output, *scoring_args, on_malformed
        )
    else:
        run_collocations(
            spark, args.input, args.output, *scoring_args, on_malformed, args.plain
        )


def _run_cooccurrence(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find each child's top neighbors in text files of 'parent child child ...' lines."""
    limits = args.window, args.min_count, args.top
    if args.incremental:
        refresh_cooccurrence(spark, args.input, args.output, *limits)
    else:
        run_cooccurrence(spark, args.input, args.output, *limits, args.plain)


def _run_table_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe, preview and rank the battles in a table from any Spark data source."""
    report = run_table_report(
        spark, args.format, dict(args.option), args.output, args.plain
    )
    summary = report.filter("section != 'sentence'").orderBy("section", "position")
    summary.show(3 * PREVIEW_ROWS, truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of tables and write the result to OUTPUT/result."""
    require_no_overlap(spark, [args.data_dir], args.output)
    query = named_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    metadata = dict(job="query", name=args.name, input=args.data_dir)
    with publish_output(spark, args.output, metadata, args.plain) as run_dir:
        options = (
            {"output": args.publish_to or f"{run_dir}/published"}
            if accepts_output
            else {}
        )
        write_table(query(spark, args.data_dir, **options), f"{run_dir}/result")


def _print_current_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the directories that contain an output's current result, for downstream tools."""
    print(*_published(spark, args.output).current(), sep="\n")


def _print_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print an output's run history as JSON Lines, newest first."""
    for run in _published(spark, args.output).runs():
        print(json.dumps(run._asdict()))


def _show_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the pairs a text job run added, dropped or changed, and show the largest changes."""
    _published(spark, args.output)
    changes = store(diff_run(spark, args.output, args.run))
    changes.groupBy("status").count().orderBy("status").show()
    score_delta = F.abs(zeroifnull("new_score") - zeroifnull("old_score"))
    changes.orderBy(score_delta.desc(), "pair").show(PREVIEW_ROWS, truncate=False)


def _restore_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back an output to the result of an earlier run."""
    _published(spark, args.output).restore(args.number)


def _print_outdated_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the output directories that are no longer needed. Nothing is deleted."""
    output = VersionedOutput(spark, args.output)
    for path in output.unfinished() if args.unfinished else output.outdated(args.keep):
        print(path)


def _published(spark: SparkSession, path: str) -> VersionedOutput:
    output = VersionedOutput(spark, path)
    if not output.newest():
        raise FileNotFoundError(f"No run has been published to {path}")
    return output


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on a landing directory."""
    options = {"battles": spark.read.parquet(args.battles)} if args.battles else {}
    job = STREAMS[args.job](
        spark, args.input, args.output, args.files_per_batch, **options
    )
    if args.every is None:
        job.catch_up()
    else:
        job.start(processingTime=args.every).awaitTermination()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pairstats", description=__doc__)
    kv_options = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument(
        "--conf", help="a Spark setting that overrides all others", **kv_options
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[..., None]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    def add_output_args(add_arg: Callable[..., argparse.Action]) -> None:
        add_arg(
            "--plain",
            action="store_true",
            help="write straight into a new or empty folder",
        )
        add_arg("output", help="the folder whose result this run replaces")

    def add_text_job_args(add_arg: Callable[..., argparse.Action]) -> None:
        add_arg(
            "--incremental",
            action="store_true",
            help="keep the counts, and read only new files",
        )
        add_arg("input", help="files, folders or globs, separated by commas")
        add_output_args(add_arg)

    add_arg = add_command("collocations", _run_collocations)
    add_arg(
        "--algo",
        required=True,
        choices=SCORERS,
        help="the scorer; freq ignores the thresholds",
    )
    add_arg(
        "-s",
        "--min-support",
        type=int,
        default=MIN_SUPPORT,
        help="least count of a pair",
    )
    add_arg(
        "-ml", "--min-llr", type=float, default=MIN_LLR, help="least score of a pair"
    )
    add_arg(
        "--skip-malformed",
        action="store_true",
        help="skip bad lines instead of failing",
    )
    add_text_job_args(add_arg)

    add_arg = add_command("cooccurrence", _run_cooccurrence)
    add_arg(
        "-n",
        "--window",
        type=int,
        default=WINDOW,
        help="positions to look to either side",
    )
    add_arg(
        "-min",
        "--min-count",
        type=int,
        default=MIN_COUNT,
        help="count that a pair must exceed",
    )
    add_arg("-top", "--top", type=int, default=TOP, help="neighbors to keep per word")
    add_text_job_args(add_arg)

    add_arg = add_command("table-report", _run_table_report)
    add_arg("--format", default="parquet", help="the Spark data source")
    add_arg("--option", help="an option of the source, such as its path", **kv_options)
    add_output_args(add_arg)

    add_arg = add_command("query", _run_query)
    add_arg(
        "--publish-to",
        metavar="PATH",
        help="where an incremental query keeps its tables",
    )
    add_arg(
        "name", choices=named_queries(), metavar="name", help="see the command 'list'"
    )
    add_arg("data_dir")
    add_output_args(add_arg)

    add_command("current", _print_current_paths)("output")
    add_command("history", _print_history)("output")

    add_arg = add_command("changes", _show_changes)
    add_arg("--run", type=int, help="its number; by default the newest")
    add_arg("output")

    add_arg = add_command("restore", _restore_run)
    add_arg("output")
    add_arg("number", type=int, help="see the command 'history'")

    add_arg = add_command("outdated", _print_outdated_paths)
    add_arg(
        "--keep", type=int, default=2, help="the latest results that must stay readable"
    )
    add_arg(
        "--unfinished",
        action="store_true",
        help="list runs that were killed, or are under way",
    )
    add_arg("output")

    add_arg = add_command("stream", _run_stream)
    add_arg("job", choices=STREAMS)
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else catch up once",
    )
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--battles",
        metavar="PATH",
        help="the Parquet table that king-rankings starts from",
    )
    add_arg("input")
    add_arg("output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and (args.job == "king-rankings") != bool(args.battles):
        parser.error("king-rankings, and no other job, needs --battles")
    if getattr(args, "incremental", False) and args.plain:
        parser.error(
            "--incremental builds on earlier runs, and a --plain folder takes only one"
        )
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:27} {inspect.getdoc(query)}")
    else:
        spark = SparkSession.getActiveSession() or build_session(
            args.command, dict(args.conf)
        )
        with Scratch():
            args.action(spark, args)
