"""Explicit schemas and primary keys for all tables. Reads never rely on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
# Timestamps are timezone-naive UTC, so results do not depend on the session time zone.
TIME = TimestampNTZType()
# Rates are percentages of views.
RATE = DecimalType(10, 4)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of field names to data types."""
    return {field.name: field.dataType for field in schema}


SEARCH_CATEGORIES = build_struct(category=TEXT, search_order=INT, search_text=TEXT)

CHANNELS = build_struct(
    channel_id=TEXT,
    channel_name=TEXT,
    subscriber_count=LONG,
    total_video_count=INT,
    total_channel_views=LONG,
    country=TEXT,
    collected_at=TIME,
)

_VIDEO_FEATURES = dict(
    category=TEXT,
    published_at=TIME,
    upload_hour=INT,
    upload_day=TEXT,
    view_count=LONG,
    like_count=LONG,
    comment_count=LONG,
    duration_seconds=INT,
    tags=TEXT,
    tag_count=INT,
    title_length=INT,
    title_word_count=INT,
    engagement_rate=RATE,
    like_to_view_ratio=RATE,
    comment_to_view_ratio=RATE,
)

VIDEOS = build_struct(
    video_id=TEXT, title=TEXT, channel_id=TEXT, **_VIDEO_FEATURES, collected_at=TIME
)

FACT = build_struct(
    video_id=TEXT,
    title=TEXT,
    channel_id=TEXT,
    channel_name=TEXT,
    **_VIDEO_FEATURES,
    subscriber_count=LONG,
    total_video_count=INT,
    total_channel_views=LONG,
    country=TEXT,
    performance_tier=TEXT,
    duration_category=TEXT,
    collected_at=TIME,
)

# Summary tables exported alongside the fact table. BI models depend on these columns.
CHANNELS_SUMMARY = build_struct(
    channel_id=TEXT,
    channel_name=TEXT,
    subscriber_count=LONG,
    total_video_count=INT,
    total_channel_views=LONG,
    country=TEXT,
    total_views=LONG,
    avg_views=DOUBLE,
    avg_engagement_rate=DOUBLE,
    videos_count=LONG,
)
CATEGORY_SUMMARY = build_struct(
    category=TEXT,
    total_videos=LONG,
    total_views=LONG,
    avg_views=DOUBLE,
    avg_engagement_rate=DOUBLE,
    viral_videos=LONG,
    pct_of_total_views=DOUBLE,
)
TIMING_ANALYSIS = build_struct(
    upload_day=TEXT,
    upload_hour=INT,
    videos_count=LONG,
    avg_engagement_rate=DOUBLE,
    avg_views=DOUBLE,
)
PERFORMANCE_TIERS = build_struct(
    category=TEXT,
    performance_tier=TEXT,
    videos_count=LONG,
    category_total_videos=LONG,
    pct_of_category=DOUBLE,
)

CHANNEL_UPDATES = build_struct(update_id=LONG, **get_field_types(CHANNELS))
VIDEO_UPDATES = build_struct(update_id=LONG, **get_field_types(VIDEOS))

SEARCH_ENDPOINT = "search.list"
VIDEO_ENDPOINT = "videos.list"
CHANNEL_ENDPOINT = "channels.list"

# All three endpoints share this item schema. A search item's id is an object, kept as raw JSON.
ITEM = build_struct(
    id=TEXT,
    snippet=build_struct(
        title=TEXT,
        channelId=TEXT,
        channelTitle=TEXT,
        publishedAt=TEXT,
        tags=ArrayType(TEXT),
        country=TEXT,
    ),
    statistics=build_struct(
        viewCount=TEXT,
        likeCount=TEXT,
        commentCount=TEXT,
        subscriberCount=TEXT,
        videoCount=TEXT,
    ),
    contentDetails=build_struct(duration=TEXT),
)

# The run ID and sequence number identify an API call; rows that share both are duplicates.
CALL_KEY = ("run_id", "seq")
CALL_METADATA = build_struct(run_id=LONG, seq=LONG, collected_at=TIME)

RESPONSE_LOG = build_struct(
    **get_field_types(CALL_METADATA),
    endpoint=TEXT,
    category=TEXT,
    search_text=TEXT,
    page_token=TEXT,
    video_ids_sample=ArrayType(TEXT),
    channel_ids_sample=ArrayType(TEXT),
    response=build_struct(nextPageToken=TEXT, items=ArrayType(ITEM)),
)

BACKUP_LINES = build_struct(**get_field_types(CALL_METADATA), payload=TEXT)
CSV_RECORDS = build_struct(record_no=LONG, csv_text=TEXT)

LIVE_CHANNELS = build_struct(**get_field_types(CHANNELS), last_update_id=LONG)
LIVE_VIDEO_COUNTERS = build_struct(video_id=TEXT, category=TEXT, view_count=LONG)
LIVE_CATEGORY_TOTALS = build_struct(
    category=TEXT, video_count=LONG, total_views=LONG, viral_videos=LONG
)

# The source run ID and row hash of each row written by the ingest stream.
INGESTED_CHANNELS = build_struct(channel_id=TEXT, run_id=LONG, row_hash=LONG)
INGESTED_VIDEOS = build_struct(video_id=TEXT, run_id=LONG, row_hash=LONG)

COLLECTION_PROGRESS = build_struct(
    hour_start=TIME,
    category=TEXT,
    search_calls=LONG,
    video_calls=LONG,
    channel_calls=LONG,
    video_items=LONG,
)

DISCOVERED_VIDEOS = build_struct(
    video_id=TEXT,
    first_run_id=LONG,
    category=TEXT,
    first_seen_at=TIME,
    last_run_id=LONG,
)

VIEW_HISTORY = build_struct(
    video_id=TEXT,
    collected_at=TIME,
    view_count=LONG,
    previous_at=TIME,
    views_gained=LONG,
    views_per_day=DOUBLE,
    is_latest=BooleanType(),
)

SCHEMAS = {
    "search_categories": SEARCH_CATEGORIES,
    "response_log": RESPONSE_LOG,
    "backup_lines": BACKUP_LINES,
    "csv_records": CSV_RECORDS,
    "channel_updates": CHANNEL_UPDATES,
    "video_updates": VIDEO_UPDATES,
    "channels": CHANNELS,
    "videos": VIDEOS,
    "videos_cleaned": FACT,
    "channels_summary": CHANNELS_SUMMARY,
    "category_summary": CATEGORY_SUMMARY,
    "timing_analysis": TIMING_ANALYSIS,
    "performance_tiers": PERFORMANCE_TIERS,
    "ingested_channels": INGESTED_CHANNELS,
    "ingested_videos": INGESTED_VIDEOS,
    "live_channels": LIVE_CHANNELS,
    "live_video_counters": LIVE_VIDEO_COUNTERS,
    "live_category_totals": LIVE_CATEGORY_TOTALS,
    "collection_progress": COLLECTION_PROGRESS,
    "discovered_videos": DISCOVERED_VIDEOS,
    "view_history": VIEW_HISTORY,
}

# Primary key columns of the tables that jobs maintain.
KEYS = {
    "channels": ("channel_id",),
    "videos": ("video_id",),
    "videos_cleaned": ("video_id",),
    "ingested_channels": ("channel_id",),
    "ingested_videos": ("video_id",),
    "live_channels": ("channel_id",),
    "live_video_counters": ("video_id",),
    "live_category_totals": ("category",),
    "collection_progress": ("hour_start", "category"),
    "discovered_videos": ("video_id",),
    "view_history": ("video_id", "collected_at"),
}
