"""Command-line interface: ``python -m stallbook JOB [OPTIONS]``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Mapping, Sequence
from itertools import chain
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from stallbook.jobs import JOB_GROUPS, Job
from stallbook.session import build_session, summarize_error
from stallbook.streaming.runner import Pace

log = logging.getLogger("stallbook")

JobGroups = Mapping[str, Sequence[Job]]

_RESERVED_OPTIONS = ("job", "function", "output", "rows", "conf")


class _ErrorTrackingHandler(logging.Handler):
    """Tracks whether a job logged an error, including non-fatal ones such as a failed table or analysis."""

    seen = False

    def emit(self, record: logging.LogRecord) -> None:
        self.seen = True


def build_parser(job_groups: JobGroups = JOB_GROUPS) -> argparse.ArgumentParser:
    sections = [
        "\n".join([f"{title}:", *map(_listing, jobs)])
        for title, jobs in job_groups.items()
    ]
    parser = argparse.ArgumentParser(
        prog="stallbook",
        description="Analytics for marketplace sellers on Spark. 'stallbook JOB --help' describes a job.",
        epilog="\n\n".join(sections),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job in chain.from_iterable(job_groups.values()):
        subparser = subparsers.add_parser(job.__name__, description=inspect.getdoc(job))
        subparser.set_defaults(function=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to print without --output (default: 50)",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _listing(job: Job) -> str:
    summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
    return textwrap.fill(
        summary, 120, initial_indent=f"  {job.__name__:29} ", subsequent_indent=" " * 32
    )


def _add_job_arguments(parser: argparse.ArgumentParser, func: Job | type[Pace]) -> None:
    hints = get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        param_type = (
            get_args(hints[name])[0]
            if isinstance(hints[name], UnionType)
            else hints[name]
        )
        if param_type is Pace:
            _add_job_arguments(parser, Pace)
        elif param_type is not SparkSession:
            kwargs_by_type = {
                Sequence: {"nargs": "*"},
                Mapping: {"type": json.loads, "metavar": "JSON"},
            }
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
                **kwargs_by_type.get(get_origin(param_type), {"type": param_type}),
            )


def run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the selected job and write or print its result. Return exit code 1 if any part of it failed."""
    job_kwargs = {
        key: value
        for key, value in vars(options).items()
        if key not in _RESERVED_OPTIONS
    }
    if "interval" in job_kwargs:
        job_kwargs["pace"] = Pace(
            job_kwargs.pop("interval"), job_kwargs.pop("batch_files")
        )
    error_tracker = _ErrorTrackingHandler(logging.ERROR)
    log.addHandler(error_tracker)
    try:
        result = options.function(spark, **job_kwargs)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=False)
    except Exception as error:
        log.error("%s failed: %s", options.job, summarize_error(error))
    finally:
        log.removeHandler(error_tracker)
    return int(error_tracker.seen)


def main(argv: Sequence[str] | None = None, job_groups: JobGroups = JOB_GROUPS) -> int:
    options = build_parser(job_groups).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    return run_job(build_session(settings=settings), options)
