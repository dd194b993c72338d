"""Run a job from the command line. Options are derived from the job function's parameters."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from tallyhouse.catalog import GROUPS, Job, get_jobs
from tallyhouse.session import build_session
from tallyhouse.streaming.consumer import TriggerConfig

_ARGUMENT_PARSERS = {
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per group and a nested subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, title="groups")
    for group in GROUPS:
        _add_job_subparsers(subparsers.add_parser(group), group)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, and write or show its result."""
    _run_job(vars(build_parser().parse_args(argv)))


def group_main(group: str, argv: Sequence[str] | None = None) -> None:
    """Like ``main``, for a subpackage with its own entry point."""
    parser = argparse.ArgumentParser(prog=f"tallyhouse.{group}", description=__doc__)
    _add_job_subparsers(parser, group)
    _run_job(vars(parser.parse_args(argv)))


def _add_job_subparsers(parser: argparse.ArgumentParser, group: str) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB", title="jobs")
    for name, job in get_jobs(group).items():
        description = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )


def _run_job(options: dict[str, object]) -> None:
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation in (str, str | None):
            parser.add_argument(
                flag,
                required=parameter.annotation is str or parameter.name == "output_dir",
            )
        elif parameter.annotation is TriggerConfig:
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that have arrived"
            )
            parser.add_argument(
                "--interval", help="keep running and look this often, e.g. '30 seconds'"
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = _ARGUMENT_PARSERS[parameter.annotation]
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--result-dir", help="new folder for the result; default: show its first rows"
    )
