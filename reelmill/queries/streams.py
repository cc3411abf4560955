"""Streaming queries that process the available data in an input table and then stop."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.tables import stream_table
from reelmill.sources.warehouse import create_warehouse
from reelmill.streaming.ingest import incremental_ingest
from reelmill.streaming.monitoring import discover_videos, follow_progress
from reelmill.streaming.updates import follow_category_totals, follow_channels


def stream_ingest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the channels and videos tables and return the stored videos."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    incremental_ingest(
        stream_table(spark, data_dir, "response_log"), warehouse
    ).awaitTermination()
    return warehouse.read("videos").select(
        "video_id", "title", "channel_id", "category", "view_count", "collected_at"
    )


def stream_channel_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed channel updates with the stored channels and return ``live_channels``."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    follow_channels(
        stream_table(spark, data_dir, "channel_updates"), warehouse
    ).awaitTermination()
    return warehouse.read("live_channels")


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed video updates with the stored videos and return the totals per category."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    updates = stream_table(spark, data_dir, "video_updates")
    follow_category_totals(updates, warehouse).awaitTermination()
    return warehouse.read("live_category_totals")


def stream_collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and count API calls and returned videos per hour and category."""
    warehouse = create_warehouse(spark)
    follow_progress(
        stream_table(spark, data_dir, "response_log"), warehouse
    ).awaitTermination()
    return warehouse.read("collection_progress")


def stream_new_video_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the videos in search results that are not yet stored."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    discover_videos(
        stream_table(spark, data_dir, "response_log"), warehouse
    ).awaitTermination()
    return warehouse.read("discovered_videos")
