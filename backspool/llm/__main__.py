"""The command line: run one corpus job and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from backspool.llm.jobs import JOBS
from backspool.session import build_session
from backspool.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m backspool.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="a folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    subparsers.choices["shard_documents"].add_argument(
        "--shards", required=True, help="a new folder for the shards"
    )
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "data", "output")
    )
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        job(spark, data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
