"""Read and write the JSON Lines backup of API responses.

Each line is an object with the request's ``endpoint``, ``category``, ``query``, ``page_token`` and
ID samples, plus the ``response``. Lines written by this module also include the call metadata:
run ID, sequence number and collection timestamp.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from reelmill.functions.json_text import (
    STRICT_JSON,
    is_json_object,
    get_json_string_field,
)
from reelmill.functions.lists import list_length, list_sum
from reelmill.functions.text import is_filled
from reelmill.functions.times import utc_literal
from reelmill.operators.ranking import add_row_numbers
from reelmill.schemas import (
    CALL_KEY,
    CALL_METADATA,
    ITEM,
    LONG,
    RESPONSE_LOG,
    SEARCH_ENDPOINT,
    TEXT,
    build_struct,
    get_field_types,
)

# Maps each JSON payload field to its response log column.
_PAYLOAD_FIELD_TO_COLUMN = {
    "query" if name == "search_text" else name: name
    for name in RESPONSE_LOG.names
    if name not in CALL_METADATA.names
}
_PAYLOAD_SCHEMA = build_struct(
    **{
        field: RESPONSE_LOG[column].dataType
        for field, column in _PAYLOAD_FIELD_TO_COLUMN.items()
    }
)
_LINE_WITH_METADATA_SCHEMA = build_struct(
    **get_field_types(CALL_METADATA), **get_field_types(_PAYLOAD_SCHEMA)
)
# Spark discards the whole array if any element is not an object, so read items as strings first.
_ENVELOPE_SCHEMA = build_struct(
    **get_field_types(_PAYLOAD_SCHEMA)
    | {"response": build_struct(nextPageToken=TEXT, items=ArrayType(TEXT))}
)
# The default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def append_response_log(log_df: DataFrame, path: str) -> None:
    """Append one UTF-8 line per log row to the backup, leaving existing files unchanged."""
    lines_df = log_df.withColumnsRenamed(
        {column: field for field, column in _PAYLOAD_FIELD_TO_COLUMN.items()}
    )
    lines_df.write.mode("append").option("timestampNTZFormat", _TIME_FORMAT).json(path)


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log rows written by ``append_response_log``, failing on malformed lines."""
    lines_df = (
        spark.read.schema(_LINE_WITH_METADATA_SCHEMA)
        .options(**STRICT_JSON, mode="FAILFAST")
        .json(path)
    )
    return lines_df.withColumnsRenamed(_PAYLOAD_FIELD_TO_COLUMN)


def read_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read ``append_response_log`` output as raw backup lines, tolerating malformed ones."""
    lines_df = spark.read.text(path).toDF("payload")
    metadata = from_json("payload", CALL_METADATA, STRICT_JSON)
    return lines_df.withColumn("stamp", metadata).select("stamp.*", "payload")


def read_lines_without_metadata(
    spark: SparkSession, path: str, run_id: int, collected_at: datetime
) -> DataFrame:
    """Read backup lines that lack call metadata, assigning the given run ID and timestamp.

    Sequence numbers start at 1, ordered by file path and then by position within the file.
    """
    lines_df = spark.read.text(path).select(
        col("value").alias("payload"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    return add_row_numbers(
        lines_df, [], ["file_path", "file_block_start", "place"], "seq"
    ).select(
        lit(run_id).cast(LONG).alias("run_id"),
        "seq",
        utc_literal(collected_at).alias("collected_at"),
        "payload",
    )


def parse_backup_lines(lines_df: DataFrame) -> DataFrame:
    """Parse backup lines into log rows, setting ``is_sound`` if a line is one complete JSON object.

    A malformed line keeps only its call metadata and ``broken_text``. Even the parseable prefix of
    a truncated line is discarded, since it would look like a response with fewer items. In a valid
    line, a non-object item keeps its position with null fields and does not affect other items.
    """
    payload = col("payload")
    is_valid = col("is_sound")
    payload_columns = [
        col(f"line.{field}").alias(column)
        for field, column in _PAYLOAD_FIELD_TO_COLUMN.items()
    ]
    malformed_text = when(~is_valid, payload).alias("broken_text")
    items = transform("response.items", lambda item: from_json(item, ITEM, STRICT_JSON))
    return (
        lines_df.withColumn("is_sound", is_json_object(payload))
        .withColumn(
            "line", when(is_valid, from_json(payload, _ENVELOPE_SCHEMA, STRICT_JSON))
        )
        .select(*CALL_METADATA.names, *payload_columns, is_valid, malformed_text)
        .withColumn("response", col("response").withField("items", items))
    )


def broken_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the deduplicated malformed backup lines in their raw form."""
    payload = col("broken_text").alias("payload")
    return (
        parsed_df.filter("NOT is_sound")
        .select(*CALL_METADATA.names, payload)
        .distinct()
    )


def describe_lines(parsed_df: DataFrame) -> DataFrame:
    """Summarize each distinct parsed backup line with its request parameters and returned IDs."""
    endpoint = col("endpoint")
    ids = col("response.items.id")
    search_ids = transform(
        ids, lambda item_id: get_json_string_field(item_id, "videoId")
    )
    item_ids = F.filter(
        when(endpoint == SEARCH_ENDPOINT, search_ids).otherwise(ids), is_filled
    )

    def null_if_malformed(value: Column) -> Column:
        return when(col("is_sound"), value)

    return parsed_df.select(
        *CALL_KEY,
        "is_sound",
        endpoint,
        "category",
        "search_text",
        col("response.nextPageToken").alias("next_page_token"),
        null_if_malformed(list_length(ids)).alias("item_count"),
        null_if_malformed(concat_ws(",", item_ids)).alias("item_ids"),
    ).distinct()


def compute_call_stats(log_df: DataFrame) -> DataFrame:
    """Count items, title characters and tags per log row, for reconciling a copy of the log."""
    items = col("response.items")
    return log_df.select(
        *CALL_METADATA.names,
        "endpoint",
        "category",
        list_length(items).cast(LONG).alias("item_count"),
        list_sum(items["snippet"]["title"], length).alias("title_chars"),
        list_sum(items["snippet"]["tags"], array_size).alias("tag_total"),
    )
