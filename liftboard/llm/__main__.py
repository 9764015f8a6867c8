"""Command-line entry point: ``python -m liftboard.llm JOB --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from liftboard.__main__ import spark_setting
from liftboard.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="liftboard.llm", description="Run one corpus job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=spark_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    args = parser.parse_args(argv)
    spark_conf = {"spark.ui.enabled": "false", **dict(args.conf)}
    spark = (
        SparkSession.builder.appName(f"liftboard {args.job}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    JOBS[args.job](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
