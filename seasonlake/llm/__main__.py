"""Run a predefined corpus query: ``python -m seasonlake.llm NAME --data DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seasonlake.llm import queries
from seasonlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seasonlake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the Parquet tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new Parquet folder to write"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
