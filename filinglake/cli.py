"""CLI: ``python -m filinglake JOB FOLDER [options]``. Options are derived from each job's keyword-only parameters."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from filinglake.plans import JobRegistry, get_all_jobs
from filinglake.session import build_session

ARG_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: lambda text: date.today() if text == "today" else date.fromisoformat(text),
}


def build_parser(jobs: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the company filing jobs."""
    parser = argparse.ArgumentParser(
        prog="filinglake", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="the archive, or for a load job the folder of files to load"
        )
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="write the result there as Parquet instead of showing it",
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    folder = options.pop("folder")
    result_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("filinglake").setLevel(logging.INFO)
    result_df = job(build_session(), folder, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        param_type = parameter.annotation
        param_type = (
            typing.get_args(param_type)[0]
            if isinstance(param_type, types.UnionType)
            else param_type
        )
        if param_type is bool:
            arg_kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(param_type) is Sequence:
            arg_kwargs = {
                "type": ARG_CONVERTERS[typing.get_args(param_type)[0]],
                "nargs": "+",
            }
        elif param_type in ARG_CONVERTERS:
            arg_kwargs = {"type": ARG_CONVERTERS[param_type]}
        else:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **arg_kwargs
        )
