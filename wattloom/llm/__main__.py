"""Run a ready-made query on a corpus folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattloom.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, and write or show its result."""
    queries_by_name = {
        name: query
        for name, query in vars(queries).items()
        if inspect.getmodule(query) is queries
    }
    parser = argparse.ArgumentParser(prog="python -m wattloom.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the corpus")
    parser.add_argument(
        "--output", help="new folder for the whole result; default print its first rows"
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](
        SparkSession.builder.appName(args.name).getOrCreate(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
