"""Run a corpus operator over a folder of input tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendlake.llm import queries
from trendlake.session import build_session, single_machine_settings
from trendlake.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlake.llm", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine alone, with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.partition("\n")[0]
            )
            subparser.add_argument(
                "--data", required=True, help="folder of input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(
        overrides=single_machine_settings(args.cores) if args.cores else None
    )
    with scratch_scope(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
