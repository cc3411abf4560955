"""Streams that monitor the response log for collection progress and newly discovered videos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.lists import list_length
from reelmill.functions.times import hour_start
from reelmill.operators.items import search_items
from reelmill.schemas import CALL_KEY, CHANNEL_ENDPOINT, SEARCH_ENDPOINT, VIDEO_ENDPOINT
from reelmill.sources.warehouse import Warehouse
from reelmill.streaming.runner import keep_step, start_stream, merge_batch_totals


def follow_progress(
    log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``collection_progress``: counts of calls and returned videos per hour and category.

    The state tracks the batch in which each call first arrived, so duplicates are ignored however
    late they are. Streaming ``dropDuplicates`` would also work, but it shuffles every duplicate of
    a call to one task, whereas partial aggregation combines them before the shuffle.
    """
    table = warehouse.table("collection_progress")
    endpoint = col("endpoint")
    video_count = when(
        endpoint == VIDEO_ENDPOINT, list_length(col("response.items.id"))
    )
    calls = log.select(
        *CALL_KEY,
        hour_start(col("collected_at")).alias("hour_start"),
        "category",
        (endpoint == SEARCH_ENDPOINT).cast("int").alias("search_calls"),
        (endpoint == VIDEO_ENDPOINT).cast("int").alias("video_calls"),
        (endpoint == CHANNEL_ENDPOINT).cast("int").alias("channel_calls"),
        video_count.otherwise(0).alias("video_items"),
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        current_timestamp().alias("batch_time"),
    )
    new_calls = (
        calls.groupBy(*CALL_KEY, *table.schema.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(table.schema.names)
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        table.replace(merge_batch_totals(table, batch_df, tag), tag)

    return start_stream(new_calls, warehouse, table.name, process_batch, every)


def discover_videos(
    log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``discovered_videos``: search hits that are not in the ``videos`` table.

    Each video has the run, category and timestamp of its earliest hit, even if that hit arrives
    last. Hits are aggregated to one row per video before the join with the stored table.
    """
    hits_by_video = (
        search_items(log)
        .groupBy("video_id")
        .agg(
            F.min(struct(*CALL_KEY, "category", "collected_at")).alias("first"),
            F.max("run_id").alias("last_run_id"),
        )
        .select(
            "video_id",
            col("first.run_id").alias("first_run_id"),
            "first.category",
            col("first.collected_at").alias("first_seen_at"),
            "last_run_id",
        )
    )
    table = warehouse.table("discovered_videos")
    videos = warehouse.table("videos")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        hits = keep_step(warehouse, tag, batch_df)
        existing_ids = videos.read(keys=hits).select("video_id")
        table.add_changes(hits.join(existing_ids, "video_id", "left_anti"), tag)

    return start_stream(hits_by_video, warehouse, table.name, process_batch, every)
