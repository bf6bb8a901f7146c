"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from trailcast.plans import (
    conversion,
    evaluation,
    graph,
    graph_sampling,
    graph_vectors,
    grid,
    preparation,
    pretraining,
    profiling,
    sampling,
    serving,
    statistics,
    stores,
    studies,
    training,
    vectors,
)
from trailcast.session import build_session
from trailcast.streaming import jobs as streams

_JOB_MODULES = (
    *(
        conversion,
        profiling,
        grid,
        preparation,
        sampling,
        graph,
        graph_sampling,
        vectors,
        graph_vectors,
    ),
    *(pretraining, training, studies, evaluation, statistics, serving, stores, streams),
)
JOBS = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif typing.get_origin(parameter.annotation) is Sequence:
            parser.add_argument(
                flag,
                type=arg_type,
                nargs="*",
                default=parameter.default,
                help="default: %(default)s",
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(job_parser, job)
        job_parser.add_argument(
            "--result",
            help="write the returned table to this Parquet path instead of showing it",
        )
        job_parser.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    name, result_path, master = (
        options.pop(key) for key in ("job", "result", "master")
    )
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("trailcast").setLevel(logging.INFO)
    result = jobs[name](build_session(f"trailcast {name}", master), **options)
    if result_path:
        result.write.parquet(result_path, mode="overwrite")
    else:
        result.show()
