"""Read and write bucketed Parquet folders, which can be joined on their key without a shuffle.

Spark supports bucketing only through its catalog, so each folder is temporarily registered as an
external table. Dropping an external table does not delete its files.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.operators.sizes import input_bytes
from reelmill.session import BUCKET_BYTES, get_setting

# Spark allows at most 100,000 buckets.
_MAX_BUCKETS = 2**16
_MAX_GROWTH_FACTOR = 4


def bucket_count(
    stored_df: DataFrame, current_buckets: int | None = None
) -> int | None:
    """Return a bucket count based on the size of ``stored_df``, or None for a small table.

    Rebucketing shuffles the whole table, so ``current_buckets`` is kept until buckets exceed four
    times their target size. A join runs one task per bucket, so a table is not bucketed until it
    needs enough buckets to use all cores.
    """
    spark = stored_df.sparkSession
    required_buckets = input_bytes(stored_df) / get_setting(spark, BUCKET_BYTES)
    if current_buckets and required_buckets <= current_buckets * _MAX_GROWTH_FACTOR:
        return current_buckets
    if not current_buckets and required_buckets < spark.sparkContext.defaultParallelism:
        return None
    return min(2 ** math.ceil(math.log2(required_buckets)), _MAX_BUCKETS)


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int
) -> None:
    """Write a new folder with one file per bucket, without a shuffle if partitioning matches."""
    with _temporary_table(rows.sparkSession) as table_name:
        writer = rows.repartition(buckets, *key).write.bucketBy(buckets, *key)
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed``. The key and bucket count must match."""
    with _temporary_table(spark) as table_name:
        layout = f"USING parquet CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {layout} LOCATION {{path}}",
            path=path,
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelmill_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
