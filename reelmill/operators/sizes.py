"""Estimate DataFrame sizes without running a job, and create small local DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.session import MAX_BROADCAST_BYTES, get_setting


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files, or a very large value if a source has none.

    Spark's estimate for the DataFrame itself is unreliable: it counts an exploded array as one row.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast limit."""
    return input_bytes(rows) <= get_setting(rows.sparkSession, MAX_BROADCAST_BYTES)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema.toNullable())
