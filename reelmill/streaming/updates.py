"""Streams of flat update records. State holds the latest per key, so stale updates are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.cleaning import TIER_THRESHOLDS
from reelmill.sources.warehouse import Warehouse
from reelmill.streaming.runner import start_stream, sum_per_key, merge_batch_totals


def follow_channels(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_channels``: the stored channels, each with its latest update applied."""
    table = warehouse.table("live_channels")
    table.ensure(warehouse.read("channels").withColumn("last_update_id", lit(None)))
    latest_df = _get_latest_updates(updates, "channel_id").withColumnRenamed(
        "update_id", "last_update_id"
    )
    return start_stream(latest_df, warehouse, table.name, table.add_changes, every)


def follow_category_totals(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_category_totals`` as updates change videos' view counts and categories.

    ``live_video_counters`` holds each video's contribution. A batch subtracts its videos' previous
    contributions from the totals and adds the new ones. Both tables are read in their pre-batch
    state, so replays are idempotent.
    """
    counters = warehouse.table("live_video_counters")
    totals = warehouse.table("live_category_totals")
    counters.ensure(_select_counters(warehouse.read("videos")))
    if not totals.exists():
        totals.replace(sum_per_key(totals, _compute_signed_deltas(counters.read(), +1)))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_df = counters.add_changes(batch_df, tag)
        old_df = counters.read(before_tag=tag, keys=new_df)
        deltas = _compute_signed_deltas(new_df, +1).union(
            _compute_signed_deltas(old_df, -1)
        )
        totals.replace(
            merge_batch_totals(totals, deltas, tag).filter("video_count > 0"), tag
        )

    latest_df = _get_latest_updates(_select_counters(updates, "update_id"), "video_id")
    return start_stream(latest_df, warehouse, totals.name, process_batch, every)


def _get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    row = struct(*(name for name in updates.columns if name != key))
    return (
        updates.groupBy(key)
        .agg(max_by(row, "update_id").alias("last"))
        .select(key, "last.*")
    )


def _select_counters(videos: DataFrame, *also: str) -> DataFrame:
    return videos.select(
        "video_id", lower("category").alias("category"), "view_count", *also
    )


def _compute_signed_deltas(counters: DataFrame, sign: int) -> DataFrame:
    views = coalesce("view_count", lit(0))
    return counters.select(
        "category",
        lit(sign).alias("video_count"),
        (views * sign).alias("total_views"),
        when(views >= TIER_THRESHOLDS["Viral"], sign)
        .otherwise(0)
        .alias("viral_videos"),
    )
