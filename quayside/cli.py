"""Command-line interface: ``quayside JOB [options]`` runs a job and prints or saves its result.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from quayside.errors import QuaysideError
from quayside.jobs import GROUPS, JOBS
from quayside.lake import Lake
from quayside.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv``. Return exit status 1 if it raises a ``QuaysideError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        run_job(build_session(f"quayside {args.job}", dict(args.conf)), args)
    except QuaysideError as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    return 0


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job with the parsed arguments, then show its first rows or save the full result."""
    job = JOBS[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    if job_kwargs.get("lake"):
        job_kwargs["lake"] = Lake(args.lake, args.namespace, args.table_format)
    result_df = job(spark, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quayside",
        description="Customs declaration valuation on Spark.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job).replace("``", "")
        )
        for param in _get_job_parameters(job):
            _add_option(subparser, param)
        _add_shared_options(subparser)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]


def _format_job_list() -> str:
    return "\n\n".join(
        "\n  ".join([f"{group}:", *(job.__name__ for job in jobs)])
        for group, jobs in GROUPS.items()
    )


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    required = param.default is param.empty
    param_type, *_ = typing.get_args(param.annotation) or [param.annotation]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type is Lake:
        parser.add_argument(
            flag, required=required, help="root folder of the stored output"
        )
        parser.add_argument(
            "--namespace", help="catalog schema of the published tables"
        )
        parser.add_argument(
            "--table-format", default=Lake.table_format, help="such as iceberg"
        )
    else:
        default = None if required else param.default
        parser.add_argument(
            flag,
            type=(
                datetime.date.fromisoformat
                if param_type is datetime.date
                else param_type
            ),
            required=required,
            default=default,
            help=None if default is None else "default: %(default)s",
        )


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("options of every job")
    group.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    group.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    group.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    group.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
