"""Run any job from the command line: ``python -m monthfold JOB --data FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthfold import plans
from monthfold.sources.tables import TABLE_FORMATS, Warehouse

Job = Callable[..., DataFrame]

_DEFAULT_HELP = "default: %(default)s"


class _Pairs(argparse.Action):
    """Collects ``NAME=VALUE`` arguments into a dict. The option may be repeated."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if any("=" not in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        pairs = dict(value.split("=", 1) for value in values)
        setattr(namespace, self.dest, (getattr(namespace, self.dest) or {}) | pairs)


def _add_job_subparser(subparsers: argparse._SubParsersAction, job: Job) -> None:
    """Add a subcommand from the job's signature. Dates have no defaults, to avoid expiring the wrong days."""
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--data",
        default=".",
        help="folder of the source files; default: the current one",
    )
    subparser.add_argument(
        "--output",
        help="new folder to write the result to as Parquet; default: show its first rows",
    )

    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = "--" + name.replace("_", "-")
        type_args = typing.get_args(hints[name])
        param_type, *_ = type_args or [hints[name]]
        if param_type is Warehouse:
            subparser.add_argument(
                option, help="folder of the stored tables; default: scratch space"
            )
            subparser.add_argument(
                "--table-format",
                choices=TABLE_FORMATS,
                default="parquet",
                help=_DEFAULT_HELP,
            )
            subparser.add_argument(
                "--database", help="catalog database of the stored tables"
            )
        elif param_type is date:
            required = parameter.default is not None
            subparser.add_argument(
                option, type=date.fromisoformat, required=required, metavar="YYYY-MM-DD"
            )
        elif param_type is bool:
            subparser.add_argument(option, action="store_true")
        elif typing.get_origin(param_type) is dict:
            subparser.add_argument(
                option, action=_Pairs, nargs="+", metavar="NAME=VALUE"
            )
        elif typing.get_origin(hints[name]) is typing.Literal:
            subparser.add_argument(
                option, choices=type_args, default=parameter.default, help=_DEFAULT_HELP
            )
        else:
            subparser.add_argument(
                option, type=param_type, default=parameter.default, help=_DEFAULT_HELP
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="monthfold", description="Build, maintain and query compact fact tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name in plans.__all__:
        _add_job_subparser(subparsers, getattr(plans, name))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, data_dir, output = (options.pop(name) for name in ("job", "data", "output"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("monthfold").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"monthfold {job.__name__}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if "warehouse" in options:
        location, table_format, database = (
            options.pop(name) for name in ("warehouse", "table_format", "database")
        )
        options["warehouse"] = (
            Warehouse(spark, location, table_format, database) if location else None
        )

    result = job(spark, data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)
