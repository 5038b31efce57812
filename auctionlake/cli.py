"""Command-line interface: `python -m auctionlake JOB FOLDER [options]`.

Each job's keyword-only parameters are exposed as options. The run date defaults to today; override it with `--as-of`.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from auctionlake.catalog import get_downstream_jobs, get_jobs
from auctionlake.reporting import log
from auctionlake.session import build_session


def day_range(text: str) -> tuple[int, int] | None:
    """Parse a day range such as `0:7`, returning None for `any`."""
    if text == "any":
        return None
    low, high = text.split(":")
    return int(low), int(high)


def setting(text: str) -> tuple[str, str]:
    """Parse a `KEY=VALUE` pair."""
    key, value = text.split("=", 1)
    return key, value


# Maps a parameter's type annotation to its argparse converter and metavar.
_OPTION_TYPES = {
    "date": (date.fromisoformat, "YYYY-MM-DD"),
    "int": (int, "N"),
    "str": (str, "TEXT"),
    "tuple[int, int]": (day_range, "LOW:HIGH|any"),
}
_DIR_ARG_HELP = {
    "data_dir": "the folder of the input tables",
    "out_dir": "the folder that earlier jobs wrote to",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "auctionlake", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**get_jobs(), **get_downstream_jobs()}.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder for the whole result, as Parquet",
        )
        command.add_argument(
            "--conf",
            type=setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            converter, metavar = _OPTION_TYPES[
                parameter.annotation.removesuffix(" | None")
            ]
            if parameter.kind is parameter.KEYWORD_ONLY:
                option = "--" + parameter.name.replace("_", "-")
                default = (
                    date.today() if parameter.name == "as_of" else parameter.default
                )
                command.add_argument(
                    option,
                    type=converter,
                    metavar=metavar,
                    default=default,
                    help="default: %(default)s",
                )
            else:
                command.add_argument(
                    parameter.name,
                    type=converter,
                    help=_DIR_ARG_HELP.get(parameter.name, metavar),
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    show_rows = options.pop("show")
    output_path = options.pop("save")
    spark_conf = dict(options.pop("conf") or ())
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)

    spark = spark or build_session(settings=spark_conf)
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if show_rows:
        result_df.show(show_rows, truncate=40)
