"""Command-line interface. Each job's options and help text are generated from its signature and docstring."""

import argparse
import dataclasses
import datetime
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wokflow.plans import (
    chat,
    cleaning,
    crawl,
    embeddings,
    keywords,
    nutrition,
    ratings,
    search,
    store,
    streams,
)
from wokflow.session import build_session
from wokflow.sources.csv_files import write_csv
from wokflow.sources.tables import Inputs

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    crawl,
    store,
    cleaning,
    nutrition,
    keywords,
    embeddings,
    search,
    chat,
    ratings,
    streams,
)

# CLI flags and argparse options by job parameter. Unlisted parameters become string options with the same name.
_JOB_OPTIONS = {
    "out_dir": (
        "--output",
        {
            "required": True,
            "metavar": "FOLDER",
            "help": "where the job keeps what it writes",
        },
    ),
    "k": ("-k", {"type": int, "help": "how many clusters, or recipes per user"}),
    "n": ("-n", {"type": int, "help": "how many rows"}),
    "seed": ("--seed", {"type": int}),
    "user": ("--user", {"metavar": "USER_ID"}),
    "users": ("--users", {"nargs": "+", "metavar": "USER_ID"}),
    "ingredient": ("--ingredient", {"metavar": "SPELLING"}),
    "words": ("--words", {"nargs": "+", "metavar": "WORD"}),
    "arrays": (
        "--arrays",
        {"action": "store_true", "help": "each file holds one JSON array"},
    ),
    "outbox": ("--outbox", {"choices": streams.OUTBOXES}),
    "run_date": (
        "--run-date",
        {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    ),
    "load_detector": (
        "--detector",
        {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
    ),
    "decode": (
        "--decoder",
        {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
    ),
}

_INPUT_PATH_HELP = {
    field.name: field.metadata["help"]
    for field in dataclasses.fields(Inputs)
    if field.metadata
}


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError("expected a name, = and a value")
    return name, value


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    repeatable = {"action": "append", "type": _assignment, "default": []}
    common.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        help="a Spark setting, which overrides our own",
        **repeatable,
    )
    input_group = common.add_argument_group("inputs")
    input_group.add_argument(
        "--input", metavar="FOLDER", help="folder of <table>.parquet tables"
    )
    input_group.add_argument(
        "--table",
        metavar="NAME=PATH",
        help="a Parquet path, or database:NAME",
        **repeatable,
    )
    for name, help_text in _INPUT_PATH_HELP.items():
        input_group.add_argument(_to_cli_flag(name), help=help_text)
    result_group = common.add_argument_group("result")
    result_group.add_argument(
        "--result",
        metavar="FOLDER",
        help="a new folder for the rows returned; else a few are shown",
    )
    result_group.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(
        prog="wokflow", description="Recipe data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        help_text = inspect.getdoc(job)
        summary = help_text.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common], help=summary, description=help_text
        )
        for parameter in _get_job_parameters(job):
            flag, kwargs = _JOB_OPTIONS.get(
                parameter.name, (_to_cli_flag(parameter.name), {})
            )
            job_parser.add_argument(
                flag, dest=parameter.name, default=parameter.default, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    inputs = Inputs(
        args.input,
        dict(args.table),
        **{name: getattr(args, name) for name in _INPUT_PATH_HELP},
    )
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(build_session(settings=dict(args.conf)), inputs, **options)
    if args.result is None:
        result_df.show(truncate=60)
    elif args.format == "csv":
        write_csv(result_df, args.result, mode="error")
    else:
        result_df.write.save(args.result, format=args.format)
