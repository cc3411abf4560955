"""Run a predefined corpus query and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmill.llm import queries
from reelmill.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query, creating a Spark session if none is given."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
    parser = argparse.ArgumentParser(prog="python -m reelmill.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--inputs", required=True, help="the folder of input tables")
    parser.add_argument(
        "--to-parquet", required=True, metavar="FOLDER", help="a new folder"
    )
    options = parser.parse_args(argv)
    result = queries_by_name[options.name](spark or build_session(), options.inputs)
    result.write.parquet(options.to_parquet)


if __name__ == "__main__":
    main()
