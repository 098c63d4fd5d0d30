"""Command-line interface for jobs. A job is a function taking a session, a data directory and annotated options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from ratemill.session import build_session


def _build_parser(
    program: str, description: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        command.add_argument(
            "--result",
            help="a new folder to write the result to, instead of showing its first rows",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            param_type = (get_args(param.annotation) or [param.annotation])[0]
            flag = "--" + param.name.replace("_", "-")
            command.add_argument(
                flag,
                type=param_type,
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def run_job(
    program: str,
    description: str,
    jobs: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> None:
    """Run the job specified in ``argv``, and write or show its result."""
    options = vars(_build_parser(program, description, jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ratemill").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
