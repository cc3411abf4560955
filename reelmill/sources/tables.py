"""Read input tables from a folder with one ``<name>.parquet`` file or subfolder per table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmill.schemas import SCHEMAS
from reelmill.sources.folders import exists, is_file

FACT_TABLE = "videos_cleaned"

# A read-only table source: either a folder path or a mapping of table names to loaded DataFrames.
Tables = str | Mapping[str, DataFrame]


def has_table(spark: SparkSession, source: Tables, table_name: str) -> bool:
    """Return whether ``source`` contains the table."""
    return (
        table_name in source
        if isinstance(source, Mapping)
        else exists(spark, _get_table_path(source, table_name))
    )


def read_table(spark: SparkSession, source: Tables, table_name: str) -> DataFrame:
    """Read a table with its declared schema, or look it up if ``source`` is a mapping."""
    if not isinstance(source, Mapping):
        return spark.read.schema(SCHEMAS[table_name]).parquet(
            _get_table_path(source, table_name)
        )
    if table_name not in source:
        raise LookupError(
            f"The table {table_name} is needed, but only these are given: {list(source)}"
        )
    return source[table_name]


def read_fact(spark: SparkSession, source: Tables) -> DataFrame:
    """Read the fact table used by all reports."""
    return read_table(spark, source, FACT_TABLE)


def conform_to_schema(df: DataFrame, table_name: str, *extra_columns: str) -> DataFrame:
    """Select and cast the table's declared columns in schema order, then any ``extra_columns``."""
    cast_exprs = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in SCHEMAS[table_name]
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    path = _get_table_path(folder, table_name)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files a week older than the newest. Late files must not be dropped.
    reader = reader.option("maxFileAge", "36500d")
    # The file stream source accepts only folders and globs, so pass a single file as a glob.
    return reader.parquet(
        f"{folder}/{{{table_name}.parquet}}" if is_file(spark, path) else path
    )


def _get_table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"
