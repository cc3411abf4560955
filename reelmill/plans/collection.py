"""Jobs that ingest collected data into the channels and videos tables.

Channels are always written before videos, so a failure between the two writes never leaves a new
video orphaned. All jobs are idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from reelmill.operators.ingest import (
    check_update_channels,
    build_ingest_report,
    get_latest_channels,
    get_latest_valid_updates,
    get_latest_videos,
)
from reelmill.operators.items import Items, channel_items, detailed_items
from reelmill.operators.keyed import get_latest_updates
from reelmill.plans.imports import load_backup
from reelmill.session import materialize, run_concurrently
from reelmill.sources.results import write_report
from reelmill.sources.warehouse import Warehouse


def collect(log: DataFrame, warehouse: Warehouse, quota: int | None = None) -> None:
    """Upsert landed API responses into the channels table and then the videos table.

    If ``quota`` is set, a run stops adding batches to a category once it has that many videos.
    """
    _upsert_items(_materialize_items(log), warehouse, quota)


def collect_and_report(
    log: DataFrame, warehouse: Warehouse, quota: int | None = None
) -> DataFrame:
    """Ingest API responses and return the per-run ingest report, computed before any quota.

    The report is also written to ``results/collection``.
    """
    items = _materialize_items(log)
    folder = warehouse.path("results", "collection")
    _, report = run_concurrently(
        warehouse.spark,
        [
            lambda: _upsert_items(items, warehouse, quota),
            lambda: write_report(build_ingest_report(log, items), folder),
        ],
    )
    return report


def collect_channels(log: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the channel details from landed API responses into the channels table."""
    warehouse.table("channels").upsert(
        get_latest_channels(channel_items(log, details=True))
    )


def restore_backup(lines: DataFrame, warehouse: Warehouse) -> None:
    """Ingest the valid lines of a backup and quarantine malformed ones in ``results/restore``."""
    collect(load_backup(lines, warehouse.path("results", "restore")), warehouse)


def upsert_channels(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert flat channel rows. The latest update overwrites every column, even with nulls."""
    warehouse.table("channels").upsert(get_latest_updates(updates, ["channel_id"]))


def upsert_videos(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert flat video rows whose channel exists, and report how many updates were skipped.

    Channels are checked before deduplication so a skipped update cannot mask an earlier valid one.
    The single-row report is also written to ``results/video_updates``.
    """
    checked_updates = check_update_channels(updates, warehouse.read("channels"))
    latest_updates = get_latest_valid_updates(updates, checked_updates)
    skipped_count = checked_updates.filter("NOT has_channel").agg(
        count_distinct("update_id").alias("updates_skipped")
    )
    _, report = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table("videos").upsert(latest_updates),
            lambda: write_report(
                skipped_count, warehouse.path("results", "video_updates")
            ),
        ],
    )
    return report


def upsert_channels_and_videos(
    channel_updates: DataFrame, video_updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert flat channel rows, then flat video rows, and return the video update report."""
    upsert_channels(channel_updates, warehouse)
    return upsert_videos(video_updates, warehouse)


def _materialize_items(log: DataFrame) -> Items:
    """Materialize the log's items as flat tables so downstream steps read only what they need."""
    tasks = [partial(materialize, df) for df in detailed_items(log)]
    return Items(*run_concurrently(log.sparkSession, tasks))


def _upsert_items(items: Items, warehouse: Warehouse, quota: int | None) -> None:
    channels = warehouse.table("channels")
    videos = warehouse.table("videos")
    tasks = [
        lambda: channels.upsert(get_latest_channels(items.channels)),
        lambda: videos.stage(get_latest_videos(*items, quota)),
    ]
    _, staged = run_concurrently(warehouse.spark, tasks)
    videos.merge(staged)
