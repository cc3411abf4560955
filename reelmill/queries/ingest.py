"""Queries and ingestion jobs for the response log, its backup and the flat update tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import gaps, ingest, items
from reelmill.operators.cleaning import enrich_videos
from reelmill.plans import collection
from reelmill.plans.history import record_view_history
from reelmill.plans.imports import load_backup
from reelmill.session import new_work_folder
from reelmill.sources import backup
from reelmill.sources.tables import read_table
from reelmill.sources.warehouse import create_warehouse


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every video returned by a search, labelled with that search's category."""
    return items.search_hits(read_table(spark, data_dir, "response_log"))


def first_seen_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first search hit per run, which determines its category."""
    return ingest.get_first_search_hits(read_table(spark, data_dir, "response_log"))


def normalize_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw video items into typed rows with time, duration, tag, title and rate features."""
    return items.normalize_videos(read_table(spark, data_dir, "response_log"))


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw channel items into typed rows."""
    return items.normalize_channels(read_table(spark, data_dir, "response_log"))


def rejected_video_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video items that fail validation, with the rejection reason."""
    return items.get_rejected_video_items(read_table(spark, data_dir, "response_log"))


def category_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted videos within each run's quota, split equally across search categories."""
    category_count = read_table(spark, data_dir, "search_categories").count()
    return ingest.apply_category_quota(
        read_table(spark, data_dir, "response_log"), category_count
    )


def missing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels that are referenced by a run's videos but were not fetched in that run."""
    log = read_table(spark, data_dir, "response_log")
    return gaps.find_missing_channels(log, read_table(spark, data_dir, "channels"))


def unfetched_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that a run discovered but never received details for."""
    return gaps.unfetched_videos(read_table(spark, data_dir, "response_log"))


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the API requests needed to complete each run, in batches of up to 50 IDs."""
    return gaps.build_retry_requests(read_table(spark, data_dir, "response_log"))


def search_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, results and new videos for each run's searches, and flag if pages remain."""
    return gaps.search_paging(read_table(spark, data_dir, "response_log"))


def collection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and skipped videos and fetched channels per run, by category and in total."""
    return ingest.build_ingest_report(read_table(spark, data_dir, "response_log"))


def collect_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's channel details into the channels table and return the updated table."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    collection.collect_channels(read_table(spark, data_dir, "response_log"), warehouse)
    return warehouse.read("channels")


def collect_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert channels and videos from the log and return the stored videos with their metrics."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    collection.collect(read_table(spark, data_dir, "response_log"), warehouse)
    return warehouse.read("videos").select(
        "video_id",
        "title",
        "channel_id",
        "category",
        "published_at",
        "view_count",
        "like_count",
        "comment_count",
        "collected_at",
    )


def upsert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the channel updates into the channels table and return the updated table."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    collection.upsert_channels(
        read_table(spark, data_dir, "channel_updates"), warehouse
    )
    return warehouse.read("channels")


def upsert_channels_and_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the channel updates, then the video updates, and return the updated videos table."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    updates = (
        read_table(spark, data_dir, name)
        for name in ("channel_updates", "video_updates")
    )
    collection.upsert_channels_and_videos(*updates, warehouse)
    return warehouse.read("videos")


def video_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each video's view count snapshots with their deltas and return the history table."""
    log, updates = (
        read_table(spark, data_dir, name) for name in ("response_log", "video_updates")
    )
    return record_view_history(
        log, updates, create_warehouse(spark, start_from=data_dir)
    )


def append_response_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a new JSON Lines backup, read it back and return per-call statistics."""
    backup_dir = new_work_folder(spark, "backup")
    backup.append_response_log(read_table(spark, data_dir, "response_log"), backup_dir)
    return backup.compute_call_stats(backup.read_response_log(spark, backup_dir))


def read_response_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the backup, quarantine malformed lines and return a description of every line."""
    lines = read_table(spark, data_dir, "backup_lines")
    return backup.describe_lines(load_backup(lines, new_work_folder(spark, "backup")))


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild channels and videos from the backup alone and return the restored videos."""
    warehouse = create_warehouse(spark)
    collection.restore_backup(read_table(spark, data_dir, "backup_lines"), warehouse)
    return enrich_videos(warehouse.read("videos"), warehouse.read("channels")).select(
        "video_id",
        "title",
        "channel_id",
        "channel_name",
        "category",
        "view_count",
        "collected_at",
    )
