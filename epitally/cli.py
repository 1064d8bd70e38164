"""Command-line interface: ``python -m epitally JOB --data-dir FOLDER``. Each job's parameters become its options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from epitally import plans, streaming
from epitally.session import create_cluster_session, create_local_session
from epitally.sinks.publish import publish_table
from epitally.sources.tables import RAW_TABLES, check_columns, table_path
from epitally.storage import exists


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if (
                    is_public_definition
                    and has_job_params
                    and signature.return_annotation is DataFrame
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    converters = {int: int, float: float, date: date.fromisoformat}
    is_list = isinstance(default, tuple)
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=default,
        help=None if default is None else "default: %(default)s",
        nargs="+" if is_list else None,
        type=converters.get(type(default[0] if is_list and default else default), str),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epitally", description="Run an outbreak-surveillance job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of raw tables"
        )
        subparser.add_argument(
            "--save-in",
            help="a folder in which to store the result under the job's name",
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, without spark-submit",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    cores = options.pop("local")
    output_dir = options.pop("save_in")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epitally").setLevel(logging.INFO)

    spark = create_local_session(cores) if cores else create_cluster_session()
    for table in RAW_TABLES:
        if exists(spark, table_path(options["data_dir"], table)):
            check_columns(spark, options["data_dir"], table)
    result = job(spark, **options)
    if output_dir:
        publish_table(result, output_dir, job.__name__)
    else:
        result.show(truncate=40)
