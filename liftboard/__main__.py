"""Command-line entry point: ``python -m liftboard JOB --source FOLDER [OPTIONS]``.

Options are generated from each job's keyword parameters. A dataclass parameter, such as ``Design``, expands to one
option per field.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from liftboard.catalog import JOBS

_OPTION_HELP = {
    "target": "warehouse folder; give the same one again to resume",
    "events_from": "event tables of the target to stage in place of the source's, separated by commas",
    "stored_in": "warehouse folder whose stored mart is read in place of the events; a stale one is refused",
    "as_of": "first day to predict",
    "section": "section of the site",
    "starts_at": "first instant of the test, UTC unless it has an offset",
    "ends_at": "last instant of the test, UTC unless it has an offset",
    "mde_relative": "smallest relative lift worth shipping",
    "alpha": "significance level; intervals cover 1 - alpha",
    "power": "wanted chance of finding the smallest useful lift",
    "arm_share": "share of the traffic that each arm is planned to get",
    "min_weeks": "shortest test to plan",
    "baseline_days": "days of history to measure before a test",
    "cost": "cost of the change",
    "value_per_contact": "revenue from one contact with a seller",
    "max_payback_days": "longest acceptable payback",
    "first_day": "first day of load 1",
    "days_per_load": "days that one load closes",
}


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def spark_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_TYPE_PARSERS = {datetime: instant, date: date.fromisoformat, float: float, int: int}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> None:
    if dataclasses.is_dataclass(param_type):
        for field in dataclasses.fields(param_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    help_text = (
        _OPTION_HELP[name]
        if default is None
        else f"{_OPTION_HELP[name]} (default: {default})"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_TYPE_PARSERS.get(param_type, str),
        default=default,
        help=help_text,
    )


def _get_option_value(args: argparse.Namespace, name: str, param_type: type) -> object:
    if dataclasses.is_dataclass(param_type):
        return param_type(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(param_type)
            }
        )
    return getattr(args, name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="liftboard", description="Run one product-analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet, instead of showing it",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=spark_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for param in _get_job_parameters(job):
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        job_kwargs = {
            param.name: _get_option_value(args, param.name, param.annotation)
            for param in _get_job_parameters(job)
        }
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("liftboard").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false", **dict(args.conf)}
    spark = (
        SparkSession.builder.appName(f"liftboard {args.job}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    result_df = job(spark, args.source, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
