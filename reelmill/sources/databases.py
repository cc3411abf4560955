"""Read tables from the Spark catalog or a MySQL-compatible database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmill.schemas import KEYS
from reelmill.sources.tables import conform_to_schema

_JDBC_DEFAULTS = {
    # DATETIME columns are timezone-naive UTC and must not be converted via the session time zone.
    "preferTimestampNTZ": "true",
    # Without a cursor, the JDBC driver buffers a task's entire result set in memory.
    "useCursorFetch": "true",
    "fetchsize": "10000",
}


def read_catalog_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the catalog table or view ``source`` and conform it to the schema of ``table_name``."""
    return conform_to_schema(spark.table(source), table_name)


def read_database_table(
    spark: SparkSession,
    url: str,
    table_name: str,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a keyed table from the database at the JDBC ``url`` over parallel connections.

    The JDBC driver must be on the classpath. ``properties`` are passed to Spark's JDBC source
    and may include ``user`` and ``password``.
    """
    predicates = _build_partition_predicates(table_name, connections)
    options = {**_JDBC_DEFAULTS, **(properties or {})}
    return conform_to_schema(
        spark.read.jdbc(url, table_name, predicates=predicates, properties=options),
        table_name,
    )


def _build_partition_predicates(table_name: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that hash-partition the table so each row matches exactly one.

    Spark's built-in JDBC partitioning needs a numeric column, but these tables have string keys.
    """
    key_columns = ", ".join(KEYS[table_name])
    return [
        f"MOD(CRC32(CONCAT_WS(',', {key_columns})), {num_partitions}) = {partition}"
        for partition in range(num_partitions)
    ]
