"""The command line for corpora: run one job and write its result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from bellwright.folders import Folder
from bellwright.llm import jobs
from bellwright.options import add_job_arguments, public_functions, summary
from bellwright.session import build_session
from bellwright.sources.inputs import table_path
from bellwright.workspace import temporary_staging

JOBS = public_functions(jobs)
TABLES = (
    "documents",
    "labels",
    "benchmark",
    "pages",
    "conversations",
    "embeddings",
    "queries",
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    table_paths = {
        table: options.pop(table) or table_path(input_dir, table) for table in TABLES
    }
    spark = build_session(f"bellwright {job_name}", options.pop("master"))
    if Folder(spark, output_dir).exists():
        parser.error(f"{output_dir} exists already")
    with temporary_staging():
        JOBS[job_name](spark, table_paths, **options).write.parquet(output_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bellwright.llm", description=summary(__doc__)
    )
    job_parsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = job_parsers.add_parser(
            name, help=summary(job.__doc__), description=job.__doc__
        )
        job_parser.add_argument(
            "--input", default=".", help="folder that holds <table>.parquet"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        add_job_arguments(job_parser, job)
        path_overrides = job_parser.add_argument_group(
            "tables that lie outside the input folder"
        )
        for table in TABLES:
            path_overrides.add_argument(f"--{table}", metavar="PATH")
    return parser
