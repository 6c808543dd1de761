"""The command line: ``run`` a job, ``follow`` folders with a stream, or ``maintain`` an output.

Each job's options are derived from the signature of its function or class.
"""

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from bellwright.options import add_job_arguments, public_functions, summary
from bellwright.plans import (
    activations,
    changelogs,
    criteria,
    estimates,
    floods,
    incremental,
    learning,
    masking,
    overrides,
    publishing,
    rollback,
    serialized,
    state_reports,
    states,
    upkeep,
)
from bellwright.schemas import TABLE_SCHEMAS
from bellwright.session import build_session
from bellwright.sources.inputs import Inputs, override_table_paths
from bellwright.sources.outputs import Output
from bellwright.streaming import archive, latches, ordered, tables, traffic, wire
from bellwright.streaming.job import StreamJob, stop_between_batches
from bellwright.workspace import remove_staged

_JOB_MODULES = (
    *(states, incremental, changelogs, criteria, publishing, serialized, state_reports),
    *(rollback, overrides, activations, floods, masking, estimates, learning),
    *(ordered, tables, wire, archive, traffic, latches),
)


JOBS = public_functions(*_JOB_MODULES)
MAINTENANCE_JOBS = public_functions(upkeep)

STREAMS = {
    "state_stream": ordered.StateStream,
    "annunciation_stream": ordered.AnnunciationStream,
    "outer_join_chain_stream": ordered.JoinedNotesStream,
    "state_table_stream": tables.StateTableStream,
    "override_flags_stream": tables.OverrideFlagsStream,
    "state_counts_stream": tables.StateCountsStream,
    "wire_state_stream": wire.WireStateStream,
    "changelog_archive_stream": archive.ArchiveStream,
    "activation_rate_stream": traffic.ActivationRateStream,
    "activation_bursts_stream": traffic.ActivationBurstsStream,
    "overdue_latch_stream": latches.OverdueLatchStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = vars(parser.parse_args(argv))
    input_dir = options.pop("input")
    table_paths = dict(options.pop("table"))
    if not (input_dir or table_paths or options.get("kafka_servers")):
        parser.error("give the inputs with --input, --table or both")
    command = options.pop("command")
    job_name = options.pop("job")
    spark = build_session(f"bellwright {job_name}", options.pop("master"))
    inputs = override_table_paths(input_dir or {}, table_paths)
    if command != "follow":
        try:
            _run_batch_job(
                {**JOBS, **MAINTENANCE_JOBS}[job_name], spark, inputs, options
            )
        finally:
            remove_staged()
    else:
        trigger_interval = options.pop("every")
        _run_streaming_job(
            STREAMS[job_name](spark, inputs, **options), trigger_interval
        )


def _run_batch_job(
    job: Callable, spark: SparkSession, inputs: Inputs, options: dict
) -> None:
    """Run a batch job and preview its result.

    If an output is given and the job does not write its own, save the result under the job's name.
    """
    if "output" in inspect.signature(job).parameters:
        result = job(spark, inputs, **options)
    else:
        output = options.pop("output")
        result = job(spark, inputs, **options)
        if output:
            result = Output(spark, output).replace(job.__name__, result)
    result.show(truncate=60)


def _run_streaming_job(job: StreamJob, trigger_interval: str | None) -> None:
    """Run a streaming query until it finishes, fails, or is stopped by SIGINT or SIGTERM."""
    stop_requests = []
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requests.append("stop"))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        query = job.start(trigger_interval)
        while not query.awaitTermination(1):
            if stop_requests:
                stop_between_batches(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bellwright", description=summary(__doc__))
    command_parsers = parser.add_subparsers(dest="command", required=True)
    for command, jobs, help_text in (
        ("run", JOBS, "run a job over stored tables"),
        ("follow", STREAMS, "run a continuous job on folders that grow"),
        (
            "maintain",
            MAINTENANCE_JOBS,
            "list, migrate or repair what other jobs have stored",
        ),
    ):
        job_parsers = command_parsers.add_parser(
            command, help=help_text
        ).add_subparsers(dest="job", required=True, metavar="JOB")
        for name, job in jobs.items():
            job_parser = job_parsers.add_parser(
                name, help=summary(job.__doc__), description=job.__doc__
            )
            output = inspect.signature(job).parameters.get("output")
            _add_location_arguments(
                job_parser,
                output_required=bool(output) and output.default is output.empty,
            )
            add_job_arguments(job_parser, job)
            if command == "follow":
                job_parser.add_argument(
                    "--every",
                    help="batch interval, such as '10 seconds'; else catch up and stop",
                )
    return parser


def _add_location_arguments(
    parser: argparse.ArgumentParser, output_required: bool
) -> None:
    parser.add_argument("--input", help="folder that holds <table>.parquet")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=PATH",
        help="location of one table, which takes precedence over --input",
    )
    parser.add_argument(
        "--output", required=output_required, help="folder for the results"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )


def _table_location(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with NAME among {', '.join(TABLE_SCHEMAS)}"
        )
    return table, path
