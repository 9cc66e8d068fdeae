"""Command-line interface: ``epispark JOB --input FOLDER --output FOLDER``, with job parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from epispark.plans.catalog import JOBS
from epispark.session import build_session
from epispark.sources.outputs import OutputFolder

log = logging.getLogger("epispark")

JobRegistry = Mapping[str, Callable[..., DataFrame]]

# argparse settings for each supported job parameter type.
_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "epispark", description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder with the input tables, as Parquet or CSV",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the job's outputs and its result",
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="of the result",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_OPTION_TYPES[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> int:
    """Run a job, write its DataFrame to ``result`` in the output directory and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, output_dir, file_format = (
        options.pop(key) for key in ("job", "input", "output", "format")
    )
    if "output_dir" in inspect.signature(jobs[name]).parameters:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"epispark {name}")
    try:
        result_df = jobs[name](spark, data_dir, **options)
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    output = OutputFolder(spark, output_dir)
    (output.csv if file_format == "csv" else output.table)("result", result_df)
    log.info("%s is done; its result is in %s/result", name, output_dir)
    return 0
