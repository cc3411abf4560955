"""Flatten the response log into one row per search hit, video or channel."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
)

from reelmill.functions.json_text import get_json_string_field
from reelmill.functions.text import is_filled, strip_space
from reelmill.functions.times import parse_iso_time
from reelmill.operators.features import with_counts, with_video_features
from reelmill.schemas import (
    CALL_KEY,
    CHANNEL_ENDPOINT,
    CHANNELS,
    INT,
    LONG,
    SEARCH_ENDPOINT,
    VIDEO_ENDPOINT,
    VIDEOS,
)

ITEM_KEY = (*CALL_KEY, "item_pos")

# Output columns mapped to their field paths within an API item.
_VIDEO_IDENTITY_FIELDS = {
    "video_id": "id",
    "title": "snippet.title",
    "channel_id": "snippet.channelId",
    "published_text": "snippet.publishedAt",
}
_VIDEO_DETAIL_FIELDS = {
    "tags": "snippet.tags",
    "view_count": "statistics.viewCount",
    "like_count": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
    "duration": "contentDetails.duration",
}
_CHANNEL_IDENTITY_FIELDS = {"channel_id": "id"}
_CHANNEL_DETAIL_FIELDS = {
    "channel_name": "snippet.title",
    "country": "snippet.country",
    "subscriber_count": "statistics.subscriberCount",
    "total_video_count": "statistics.videoCount",
    "total_channel_views": "statistics.viewCount",
}

# Rejection reasons and their conditions for video items, in evaluation order.
_REJECTION_RULES = {
    "no_id": "coalesce(video_id, '') = ''",
    "no_title": "coalesce(title, '') = ''",
    "no_channel_id": "coalesce(channel_id, '') = ''",
    "no_publish_time": "coalesce(published_text, '') = ''",
    "bad_publish_time": "published_at IS NULL",
}


class Items(NamedTuple):
    """Valid video and channel items from a set of API calls, with their raw detail fields."""

    videos: DataFrame
    channels: DataFrame


def explode_items(
    log: DataFrame,
    endpoint: str,
    fields: Mapping[str, str],
    *,
    distinct_calls: bool = False,
) -> DataFrame:
    """Explode the endpoint's responses into one row per item, with ``item_pos`` and ``fields``.

    Fields are selected before the explode because Spark only prunes the other nested columns in
    that order. ``distinct_calls`` drops duplicate log rows at the cost of a shuffle, which callers
    that group the items anyway can skip.
    """
    array_exprs = [f"response.items.{path} AS {name}" for name, path in fields.items()]
    call_cols = [*CALL_KEY, "collected_at", "category", "search_text"]
    calls = log.filter(col("endpoint") == endpoint).selectExpr(*call_cols, *array_exprs)
    if distinct_calls:
        calls = calls.dropDuplicates(list(CALL_KEY))
    exploded = calls.select(
        "*", posexplode(arrays_zip(*fields)).alias("item_pos", "item")
    )
    return exploded.selectExpr(*call_cols, "item_pos", "item.*")


def search_items(log: DataFrame, *, distinct_calls: bool = False) -> DataFrame:
    """Return the search results that have a video id. Each inherits its search's category."""
    results = explode_items(
        log, SEARCH_ENDPOINT, {"item_id": "id"}, distinct_calls=distinct_calls
    )
    # This parses each id only once. A row filter would be pushed down and repeat the parsing.
    video_ids = F.filter(
        array(get_json_string_field(col("item_id"), "videoId")), is_filled
    )
    return results.withColumn("video_id", explode(video_ids)).drop("item_id")


def video_items(
    log: DataFrame, *, details: bool = False, distinct_calls: bool = False
) -> DataFrame:
    """Return the valid video items with ``published_at`` and, optionally, raw detail fields."""
    fields = _VIDEO_IDENTITY_FIELDS | (_VIDEO_DETAIL_FIELDS if details else {})
    items = explode_items(log, VIDEO_ENDPOINT, fields, distinct_calls=distinct_calls)
    return (
        _validate_video_items(items)
        .filter("reason IS NULL")
        .drop("reason", "published_text", "search_text")
    )


def channel_items(
    log: DataFrame, *, details: bool = False, distinct_calls: bool = False
) -> DataFrame:
    """Return the channel items that have an id, optionally with raw detail fields."""
    fields = _CHANNEL_IDENTITY_FIELDS | (_CHANNEL_DETAIL_FIELDS if details else {})
    items = explode_items(log, CHANNEL_ENDPOINT, fields, distinct_calls=distinct_calls)
    return items.filter(is_filled(col("channel_id"))).drop("search_text")


def detailed_items(log: DataFrame) -> Items:
    """Extract the video and channel items with all fields needed for ingestion."""
    return Items(video_items(log, details=True), channel_items(log, details=True))


def to_video_rows(items: DataFrame) -> DataFrame:
    """Convert detailed video items to the videos schema, preceded by ``ITEM_KEY`` columns."""
    return with_video_features(items).selectExpr(*ITEM_KEY, *VIDEOS.names)


def to_channel_rows(items: DataFrame) -> DataFrame:
    """Convert detailed channel items to the channels schema, preceded by ``ITEM_KEY`` columns."""
    count_types = dict(
        subscriber_count=LONG, total_video_count=INT, total_channel_views=LONG
    )
    return (
        with_counts(items, count_types)
        .withColumn("channel_name", coalesce(strip_space(col("channel_name")), lit("")))
        .selectExpr(*ITEM_KEY, *CHANNELS.names)
    )


def search_hits(log: DataFrame) -> DataFrame:
    """Return every video search hit with the category and text of its search."""
    hits = search_items(log, distinct_calls=True)
    return hits.select(*ITEM_KEY, "video_id", "category", "search_text")


def normalize_videos(log: DataFrame) -> DataFrame:
    """Return every valid video item as a typed row with time, tag, title and rate features."""
    return to_video_rows(video_items(log, details=True, distinct_calls=True))


def normalize_channels(log: DataFrame) -> DataFrame:
    """Return every channel item as a typed row."""
    return to_channel_rows(channel_items(log, details=True, distinct_calls=True))


def get_rejected_video_items(log: DataFrame) -> DataFrame:
    """Return the video items that fail validation, each with its first rejection reason."""
    return (
        _validate_video_items(
            explode_items(log, VIDEO_ENDPOINT, _VIDEO_IDENTITY_FIELDS)
        )
        .filter("reason IS NOT NULL")
        .select(*ITEM_KEY, col("video_id").alias("item_id"), "reason")
        .distinct()
    )


def _validate_video_items(items: DataFrame) -> DataFrame:
    """Add ``published_at`` and a rejection ``reason``, which is null for valid items."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _REJECTION_RULES.items()
    )
    parsed = items.withColumn("published_at", parse_iso_time(col("published_text")))
    return parsed.withColumn("reason", expr(f"CASE {cases} END"))
