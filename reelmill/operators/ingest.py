"""Ingestion rules that determine which logged items are written to the tables.

Within a run, the first occurrence of a video or channel is kept, and a video is accepted only if
that run also fetched its channel. Across runs, the latest run takes precedence. Results are
independent of row order and of duplicate log rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    rank,
    struct,
    when,
)

from reelmill.operators.items import (
    Items,
    to_channel_rows,
    to_video_rows,
    channel_items,
    search_hits,
    video_items,
)
from reelmill.operators.joins import join_skewed
from reelmill.operators.keyed import deduplicate_by_key

# Target number of videos per run, across all categories.
RUN_TARGET = 500

RUN_CHANNEL_KEY = ["run_id", "channel_id"]
RUN_VIDEO_KEY = ["run_id", "video_id"]


def deduplicate_per_run(items: DataFrame, key: str) -> DataFrame:
    """Keep the first item for each video or channel in each run."""
    return deduplicate_by_key(items, ["run_id", key], ["seq", "item_pos"])


def get_first_search_hits(log: DataFrame) -> DataFrame:
    """Return each video's first search hit per run, which sets its category, with hit counts."""
    return (
        search_hits(log)
        .groupBy("run_id", "video_id")
        .agg(
            F.min(struct("seq", "item_pos", "category")).alias("first"),
            count("*").alias("hit_count"),
            count_distinct("category").alias("category_count"),
        )
        .select("run_id", "video_id", "first.*", "hit_count", "category_count")
    )


def with_channel_check(
    videos: DataFrame,
    channels: DataFrame,
    join_keys: Sequence[str] = ("channel_id",),
    *,
    spread_by: Sequence[str] = ("video_id",),
) -> DataFrame:
    """Add ``has_channel``, a foreign-key check against ``channels``, whose keys must be unique."""
    channel_keys = channels.select(*join_keys, lit(True).alias("has_channel"))
    joined = join_skewed(videos, channel_keys, join_keys, "left", spread_by=spread_by)
    return joined.fillna({"has_channel": False})


def videos_with_channel(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the videos whose ``channel_id`` exists in ``channels``."""
    channel_ids = channels.select("channel_id")
    valid_videos = join_skewed(
        videos, channel_ids, ["channel_id"], "left_semi", spread_by=["video_id"]
    )
    return valid_videos.select(videos.columns)


def check_video_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Deduplicate videos per run and add ``has_channel``, true if that run fetched the channel."""
    run_channels = channels.select(*RUN_CHANNEL_KEY).distinct()
    return with_channel_check(
        deduplicate_per_run(videos, "video_id"), run_channels, RUN_CHANNEL_KEY
    )


def get_latest_videos(
    videos: DataFrame, channels: DataFrame, quota: int | None = None
) -> DataFrame:
    """Return one table row per video, from the latest run that accepted it.

    The run is selected using only the ids, so titles and tags are shuffled once, not three times.
    """
    accepted = check_video_channels(videos, channels).filter("has_channel")
    if quota is not None:
        accepted = filter_within_quota(accepted, quota)
    latest_runs = accepted.groupBy("video_id").agg(F.max("run_id").alias("run_id"))
    latest = deduplicate_per_run(videos, "video_id").join(
        latest_runs.hint("merge"), RUN_VIDEO_KEY
    )
    return to_video_rows(latest).drop("seq", "item_pos")


def get_latest_channels(channels: DataFrame) -> DataFrame:
    """Return one table row per channel, from its first item in the latest run that fetched it."""
    latest = deduplicate_by_key(
        channels, ["channel_id"], [desc("run_id"), "seq", "item_pos"]
    )
    return to_channel_rows(latest).drop("seq", "item_pos")


def quota_per_category(category_count: int, target: int = RUN_TARGET) -> int:
    """Divide the run's target video count evenly across categories, rounding up."""
    return math.ceil(target / category_count) if category_count else 0


def filter_within_quota(accepted: DataFrame, quota: int) -> DataFrame:
    """Keep the items whose ``accepted_before`` count, per run and category, is below ``quota``.

    The quota is checked between batches, so the batch that exceeds it is kept in full. An item's
    rank by batch is one more than the number of items accepted in earlier batches. Filtering on
    rank lets Spark apply the limit before the shuffle.
    """
    batch_window = Window.partitionBy("run_id", "category").orderBy("seq")
    within_quota = accepted.withColumn("rank", rank().over(batch_window)).filter(
        col("rank") <= quota
    )
    return within_quota.withColumn(
        "accepted_before", (col("rank") - 1).cast("bigint")
    ).drop("rank")


def apply_category_quota(
    log: DataFrame, category_count: int, target: int = RUN_TARGET
) -> DataFrame:
    """Return each run's accepted videos within the per-category quota derived from ``target``."""
    accepted = check_video_channels(video_items(log), channel_items(log)).filter(
        "has_channel"
    )
    within_quota = filter_within_quota(
        accepted, quota_per_category(category_count, target)
    )
    return within_quota.select(
        "run_id", "video_id", "category", "seq", "accepted_before"
    )


def build_ingest_report(log: DataFrame, items: Items | None = None) -> DataFrame:
    """Count accepted videos, skipped videos and fetched channels per run and category.

    Each run also has a total row with a null category. Pass the log's materialized ``items`` to
    avoid parsing it again.
    """
    outcome = when(col("has_channel"), "videos_accepted").otherwise("videos_skipped")
    raw_videos, raw_channels = items or (video_items(log), channel_items(log))
    videos = check_video_channels(raw_videos, raw_channels)
    channels = deduplicate_per_run(raw_channels, "channel_id")
    events = (
        videos.select("run_id", "category", outcome.alias("event"))
        .union(channels.select("run_id", "category", lit("channels_fetched")))
        .union(log.select("run_id", "category", lit("call")))
    )
    counts = [
        count_if(col("event") == event).alias(event)
        for event in ("videos_accepted", "videos_skipped", "channels_fetched")
    ]
    grouping_sets = [["run_id", "category"], ["run_id"]]
    return events.groupingSets(grouping_sets, "run_id", "category").agg(*counts)


def check_update_channels(updates: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the ids of each distinct flat video update, with a ``has_channel`` flag."""
    ids = updates.select("update_id", "video_id", "channel_id").distinct()
    return with_channel_check(ids, channels, spread_by=["update_id"])


def get_latest_valid_updates(updates: DataFrame, checked_ids: DataFrame) -> DataFrame:
    """Return each video's latest update among those flagged ``has_channel`` in ``checked_ids``."""
    valid_by_video = checked_ids.filter("has_channel").groupBy("video_id")
    latest_ids = valid_by_video.agg(F.max("update_id").alias("update_id")).select(
        "update_id"
    )
    deduplicated = deduplicate_by_key(updates, ["update_id"], ["video_id"])
    return deduplicated.join(latest_ids.hint("merge"), "update_id")
