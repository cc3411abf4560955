"""Read and write sets of named results. Each new set atomically replaces the previous one."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmill.operators.sizes import create_local_dataframe
from reelmill.session import run_concurrently, store
from reelmill.sources.folders import VersionedFolder

ResultWriter = Callable[[str, DataFrame], DataFrame]


@contextmanager
def new_results(spark: SparkSession, folder: str) -> Iterator[ResultWriter]:
    """Yield a writer function that stores a named result and returns the stored DataFrame.

    Readers continue to see the previous result set until the block exits without error.
    """
    with VersionedFolder(spark, folder).new_version() as version_path:
        yield lambda name, df: store(df, f"{version_path}/{name}")


def write_results(
    spark: SparkSession,
    folder: str,
    result_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Compute results concurrently, write them as a new set and return the stored DataFrames."""
    with new_results(spark, folder) as write_result:
        return add_results(spark, write_result, result_builders)


def add_results(
    spark: SparkSession,
    write_result: ResultWriter,
    result_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Compute results concurrently, add them to a set and return the stored DataFrames."""

    def compute_and_write(name: str) -> DataFrame:
        return write_result(name, result_builders[name]())

    stored_dfs = run_concurrently(
        spark, [partial(compute_and_write, name) for name in result_builders]
    )
    return dict(zip(result_builders, stored_dfs))


def write_report(report_df: DataFrame, folder: str) -> DataFrame:
    """Write a set with a single result named ``report`` and return the stored DataFrame."""
    with new_results(report_df.sparkSession, folder) as write_result:
        return write_result("report", report_df)


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named result from the latest committed set."""
    return spark.read.parquet(f"{VersionedFolder(spark, folder).current()}/{name}")


def count_result_rows(
    spark: SparkSession, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each result, including empty results."""
    tagged_dfs = [df.select(lit(name), lit(1)) for name, df in results.items()]
    zero_counts_df = create_local_dataframe(
        spark, [(name, 0) for name in results], "name string, rows int"
    )
    union_df = reduce(DataFrame.union, tagged_dfs, zero_counts_df)
    return union_df.groupBy("name").agg(F.sum("rows").alias("row_count"))
