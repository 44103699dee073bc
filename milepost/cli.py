"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import datetime
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from milepost.jobs import JOBS
from milepost.plans.loads import LoadRefusedError
from milepost.session import build_session
from milepost.sources.store import ConcurrentWriteError

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job, show or save its result, and return the exit status."""
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, num_rows, output_dir = (args.pop(key) for key in ("job", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)

    try:
        result_df = jobs[job_name](build_session(f"milepost {job_name}"), **args)
    except (LoadRefusedError, ConcurrentWriteError, FileNotFoundError) as error:
        log.error("%s failed: %s", job_name, error)
        return 1
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=80)
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="milepost")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(command, parameter)
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--save", metavar="DIR", help="new folder for the result, as Parquet"
        )
    return parser


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name)
        return
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        options = {"action": "store_true"}
    elif typing.get_origin(param_type) is Sequence:
        options = {"nargs": "+", "type": typing.get_args(param_type)[0]}
    else:
        options = {"type": _get_type_converter(param_type)}
    flag = "--" + parameter.name.replace("_", "-")
    command.add_argument(flag, default=parameter.default, **options)


def _get_type_converter(param_type: type) -> Callable[[str], object]:
    return (
        param_type.fromisoformat
        if issubclass(param_type, datetime.date)
        else param_type
    )
