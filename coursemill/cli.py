"""Command-line interface: `python -m coursemill JOB DATA_DIR [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from coursemill.jobs import (
    catalog,
    edits,
    exercises,
    files,
    learning,
    readers,
    search,
    streams,
)
from coursemill.session import build_session

JOB_MODULES = (catalog, search, edits, files, readers, streams, learning, exercises)


def get_all_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coursemill", description="Run a job on stored tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_all_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder that holds the tables")
        command.add_argument(
            "--save", help="new folder for the result; without it, rows are shown"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{param.name.replace('_', '-')}", default=param.default
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
