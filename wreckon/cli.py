"""Command-line interface: ``python -m wreckon report``, ``run`` and ``list``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wreckon import models, plans, streaming
from wreckon.config import ReportConfig
from wreckon.filesystem import contains
from wreckon.plans.report import run_report
from wreckon.session import build_session
from wreckon.sources.sinks import write_result
from wreckon.workspace import clean_up


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that take `spark`, then `source` or `data_dir`."""
    jobs = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    _is_job(member)
                    and member.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    jobs[name] = member
    return jobs


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="wreckon", description="Analyse road crash records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    report_parser = subparsers.add_parser(
        "report", help="from deliveries to the ten stored analyses"
    )
    report_parser.add_argument("config", help="a JSON file like examples/report.json")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument(
        "source", help="a data folder, or a JSON file that maps tables to locations"
    )
    run_parser.add_argument(
        "options", nargs="*", type=_option, metavar="name=value", help="job options"
    )

    for subparser in (report_parser, run_parser):
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result, not show it"
        )
        subparser.add_argument(
            "--format", default="csv", help="csv, json, parquet or orc"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the requested job and show or save its result."""
    if args.command == "report":
        config = ReportConfig.from_file(args.config)
        _check_safe_to_overwrite(
            spark, [config.deliveries, *config.outputs.values()], [args.save]
        )
        result_df = run_report(spark, config)
    else:
        job = find_jobs()[args.job]
        source = _parse_source(args.source)
        options = _coerce_options(job, args.options)
        input_paths = [source] if isinstance(source, str) else source.values()
        _check_safe_to_overwrite(
            spark, input_paths, [args.save, options.get("output_dir")]
        )
        result_df = job(spark, source, **options)
    if args.save:
        write_result(result_df, args.save, args.format)
    else:
        result_df.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command == "list":
        for name, job in find_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wreckon").setLevel(logging.INFO)
    with build_session({"spark.app.name": "wreckon"}) as spark:
        try:
            execute(spark, args)
        finally:
            clean_up(spark)


def _check_safe_to_overwrite(
    spark: SparkSession,
    protected_paths: Iterable[str],
    output_dirs: Iterable[str | None],
) -> None:
    """Raise ValueError if overwriting an output directory would delete a protected path."""
    for output_dir, path in product(filter(None, output_dirs), protected_paths):
        if contains(spark, output_dir, path):
            raise ValueError(f"Writing to {output_dir} would overwrite {path}.")


def _is_job(member: object) -> bool:
    parameters = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return parameters[:2] in (["spark", "source"], ["spark", "data_dir"])


def _parse_source(text: str) -> str | dict[str, str]:
    if not text.endswith(".json"):
        return text
    with open(text, encoding="utf-8") as file:
        return json.load(file)


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, value


def _coerce_options(job: Callable, options: Sequence[tuple[str, str]]) -> dict:
    """Parse option values as JSON, except those for string or unannotated job parameters."""
    annotations = inspect.get_annotations(job)
    return {
        name: (
            value
            if annotations.get(name, str) in (str, str | None)
            else json.loads(value)
        )
        for name, value in options
    }
