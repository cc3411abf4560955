"""Write CSV exports that round-trip losslessly, and import manually edited exports."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, size, transform, when
from pyspark.sql.types import StructField, StructType

from reelmill.functions.csv_text import (
    split_csv_fields,
    field_value,
    has_unclosed_quote,
)
from reelmill.functions.numbers import parse_number
from reelmill.functions.times import parse_plain_time
from reelmill.schemas import FACT, SCHEMAS, TEXT, TIME, build_struct
from reelmill.sources.folders import VersionedFolder, write_bytes_atomically

MANIFEST = "current.json"

# The CSV dialect that spreadsheets and BI tools expect. By default, Spark escapes with backslashes
# and trims whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the file size to limit the work per read task.
_RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of UTF-8 CSV files with headers. Nulls are written as empty strings."""
    # Casting a timestamp to string includes fractional seconds only when they are nonzero.
    timestamp_columns = {
        f.name: col(f.name).cast("string") for f in df.schema if f.dataType == TIME
    }
    writer = df.withColumns(timestamp_columns).write.options(**_CSV_OPTIONS)
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on records that do not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_external_csv(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read externally produced CSV files whose header matches the named table's columns.

    Accepts any line ending and integers formatted like ``13.0``. Unparseable values become null.
    """
    schema = SCHEMAS[table_name]
    reader = spark.read.schema(build_struct(**dict.fromkeys(schema.names, TEXT)))
    raw_df = reader.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    return _parse_columns(raw_df, schema, fractions=True)


def export_csv(df: DataFrame, folder: str) -> str:
    """Publish ``df`` as the current export in ``folder`` and return the new version's path."""
    with VersionedFolder(df.sparkSession, folder).new_version() as path:
        write_csv(df, path)
    write_manifest(df.sparkSession, path, {"rows": path})
    return path


def write_manifest(
    spark: SparkSession, version_path: str, dataset_paths: Mapping[str, str]
) -> None:
    """Write a fixed-name manifest that points BI tools to a committed version and its datasets."""
    folder, _, version_name = version_path.rpartition("/")
    manifest = json.dumps(
        {"version": version_name, "data_sets": dict(dataset_paths)}, indent=2
    )
    write_bytes_atomically(spark, f"{folder}/{MANIFEST}", manifest.encode())


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current export in ``folder``."""
    return read_csv(spark, VersionedFolder(spark, folder).current(), schema)


@dataclass(frozen=True)
class CsvImport:
    """Typed fact ``rows``, plus malformed records (``broken``) with raw text and error reason."""

    rows: DataFrame
    broken: DataFrame


def parse_fact_records(records_df: DataFrame) -> CsvImport:
    """Validate and parse the ``(record_no, csv_text)`` records of a manually edited fact export.

    Header rows are skipped wherever they occur. A record is malformed if it has an unclosed quote
    or its field count differs from the fact schema. In valid records, unparseable numbers and
    timestamps become null.
    """
    fields = col("fields")
    # Explode a single-element array so the filters below do not re-evaluate the split.
    split_df = records_df.withColumn(
        "fields", explode(array(split_csv_fields(col("csv_text"))))
    )
    data_df = split_df.filter(~field_value(get(fields, 0)).eqNullSafe(FACT.names[0]))
    error_reason = when(
        has_unclosed_quote(col("csv_text"), fields), "unclosed_quote"
    ).when(size(fields) != len(FACT), "wrong_field_count")
    valid_df = data_df.filter(error_reason.isNull()).withColumn(
        "fields", transform(fields, field_value)
    )
    raw_df = valid_df.selectExpr(
        "record_no", *(f"fields[{i}] {name}" for i, name in enumerate(FACT.names))
    )
    malformed_df = data_df.filter(error_reason.isNotNull()).select(
        "record_no", "csv_text", error_reason.alias("reason")
    )
    return CsvImport(coerce_report_types(raw_df), malformed_df)


def coerce_report_types(raw_df: DataFrame) -> DataFrame:
    """Convert string columns to their fact schema types, filling null ``upload_hour`` with 0."""
    return _parse_columns(raw_df, FACT, fractions=False).fillna({"upload_hour": 0})


def _parse_columns(
    raw_df: DataFrame, schema: StructType, *, fractions: bool
) -> DataFrame:
    def parse_field(field: StructField) -> Column:
        raw_value = col(field.name)
        data_type = field.dataType
        if data_type == TIME:
            return parse_plain_time(raw_value, fractions=fractions)
        return parse_number(raw_value, data_type)

    return raw_df.withColumns(
        {f.name: parse_field(f) for f in schema if f.dataType != TEXT}
    )
