"""Command-line interface with one subcommand per job and simple job parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from lapledger.errors import ConcurrentLoadError, IntegrityError
from lapledger.jobs import JOBS, Job
from lapledger.session import build_session
from lapledger.sources.csv_files import write_csv

log = logging.getLogger("lapledger")

# argparse settings by type annotation. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[int]": {"nargs": "*", "type": int},
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser("lapledger", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="folder of input tables, or a published warehouse"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--save-to", help="a new folder to write all returned rows to"
        )
        subparser.add_argument(
            "--save-as", choices=("parquet", "csv"), default="parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if type_kwargs is not None:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run a job and save or preview its result. Return 1 if the job aborts before publishing."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    show_limit = options.pop("show")
    output_dir = options.pop("save_to")
    file_format = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (IntegrityError, ConcurrentLoadError) as error:
        log.error("%s", error)
        return 1
    if output_dir is None:
        result_df.show(show_limit, truncate=50)
    elif file_format == "csv":
        write_csv(result_df, output_dir)
    else:
        result_df.write.parquet(output_dir)
    return 0
