"""Command-line interface: ``python -m halfstar JOB DATA_DIR [options]``. Options map to the job's keyword arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from halfstar.plans import (
    evaluation,
    exploration,
    ingest,
    models,
    preparation,
    recommendation,
    serving,
    structure,
    study,
    updates,
)
from halfstar.session import build_session
from halfstar.streaming import feed, monitoring
from halfstar.streaming.runner import Pace

_BATCH_MODULES = (
    ingest,
    preparation,
    exploration,
    models,
    study,
    evaluation,
    recommendation,
    serving,
    structure,
    updates,
)
_STREAMING_MODULES = (feed, monitoring)

Jobs = Mapping[str, Callable[..., DataFrame]]
JOBS: Jobs = {
    name: getattr(module, name)
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for name in module.__all__
}


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Star-rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder with the job's input")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the result, instead of showing its first rows",
        )
        defaults = {
            param.name: param.default
            for param in list(inspect.signature(job).parameters.values())[2:]
        }
        if "pace" in defaults:
            defaults |= vars(defaults.pop("pace"))
        for option, default in defaults.items():
            is_list = isinstance(default, tuple)
            example = default[0] if is_list else default
            arg_type = (
                int
                if option == "poll_seconds"
                else str if example is None else type(example)
            )
            flag = f"--{option.replace('_', '-')}"
            nargs = "+" if is_list else None
            subparser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                default=default,
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run one job, and show or write its result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    master = options.pop("master")
    result_path = options.pop("result")
    if "poll_seconds" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)

    result_df = job(build_session(master, settings), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(50, truncate=60)
