"""Cleaning rules that transform stored videos and channels into fact rows."""

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from reelmill.functions.lists import NO_TAGS
from reelmill.functions.text import title_case
from reelmill.operators.ingest import with_channel_check
from reelmill.operators.joins import join_skewed
from reelmill.operators.quantiles import compute_percentiles
from reelmill.schemas import FACT, RATE
from reelmill.session import materialize

MIN_DURATION_SECONDS = 30
CAP_PERCENTILE = 99
# Minimum view count for each tier; videos below all thresholds are "Low".
TIER_THRESHOLDS = {"Viral": 1_000_000, "High": 100_000, "Medium": 10_000}
TIERS = (*TIER_THRESHOLDS, "Low")
# Maximum durations of "Short" and "Medium" videos; anything longer is "Long".
SHORT_SECONDS, MEDIUM_SECONDS = 180, 600

_ZERO_WHEN_MISSING = (
    "tag_count",
    "title_length",
    "title_word_count",
    "engagement_rate",
    "like_to_view_ratio",
    "comment_to_view_ratio",
    "subscriber_count",
    "total_video_count",
    "total_channel_views",
)


@dataclass(frozen=True)
class CleaningResult:
    """The output of a cleaning run: the fact ``rows`` and a single-row ``report``."""

    rows: DataFrame
    report: DataFrame


def clean_videos(videos: DataFrame, channels: DataFrame) -> CleaningResult:
    """Join videos to their channels, drop invalid rows, fill nulls, cap outliers and classify.

    Always pass the full set of uncleaned videos: the cap is data-dependent and would drift down if
    computed from already capped rates. A single pass over a few columns counts the rows per rate;
    the cap and all report metrics are derived from these counts.
    """
    # Flag null tags before the join, so profiling does not shuffle the tags just to count nulls.
    enriched = enrich_videos(
        videos.withColumn("lacks_tags", col("tags").isNull()), channels
    )
    profile = materialize(_profile_engagement_rates(enriched))
    cap = _compute_engagement_cap(profile)
    cleaned = (
        enriched.transform(valid_videos)
        .transform(fill_tags)
        .transform(standardize_category)
        .transform(cap_outliers, cap)
        .transform(with_performance_tier)
        .transform(with_duration_category)
        .transform(storage_defaults)
    )
    return CleaningResult(cleaned.select(FACT.names), _build_report(profile, cap))


def enrich_videos(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the channel's name, counters and country, dropping videos with no matching channel."""
    channel_details = channels.drop("collected_at")
    return join_skewed(videos, channel_details, ["channel_id"], spread_by=["video_id"])


def valid_videos(videos: DataFrame) -> DataFrame:
    """Keep videos that have views and meet the minimum duration."""
    return videos.filter(passes_cleaning())


def fill_tags(videos: DataFrame) -> DataFrame:
    """Fill null tags with ``NO_TAGS`` and null tag counts with 0. Empty tags are unchanged."""
    return videos.fillna({"tags": NO_TAGS, "tag_count": 0})


def standardize_category(videos: DataFrame) -> DataFrame:
    """Normalize categories to title case so that case variants group together."""
    return videos.withColumn("category", title_case(col("category")))


def cap_outliers(videos: DataFrame, cap: Decimal | None) -> DataFrame:
    """Clip engagement rates to at most ``cap``. Null rates stay null."""
    if cap is None:
        return videos
    rate = col("engagement_rate")
    rounded_cap = lit(cap.quantize(Decimal(1).scaleb(-RATE.scale), ROUND_HALF_UP)).cast(
        RATE
    )
    return videos.withColumn(
        "engagement_rate", when(rate > cap, rounded_cap).otherwise(rate)
    )


def with_performance_tier(videos: DataFrame) -> DataFrame:
    """Add the ``performance_tier`` column."""
    return videos.withColumn("performance_tier", performance_tier())


def with_duration_category(videos: DataFrame) -> DataFrame:
    """Add the ``duration_category`` column."""
    return videos.withColumn("duration_category", duration_category())


def storage_defaults(videos: DataFrame) -> DataFrame:
    """Fill nulls with 0 in the fact table's required measures. Likes and comments may stay null."""
    return videos.fillna(0, subset=list(_ZERO_WHEN_MISSING))


def stale_fact_rows(
    fact: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return fact rows whose video now fails cleaning. Cleaning never updates or deletes them."""
    reason = (
        when(~col("has_channel"), "no_channel")
        .when(~_has_views(), "no_views")
        .when(~_meets_min_duration(), "too_short")
    )
    invalid_videos = (
        with_channel_check(videos, channels)
        .select(
            "video_id",
            reason.alias("reason"),
            col("view_count").alias("current_view_count"),
        )
        .filter(col("reason").isNotNull())
    )
    return fact.join(invalid_videos, "video_id").select(
        "video_id",
        "reason",
        col("view_count").alias("fact_view_count"),
        col("collected_at").alias("fact_collected_at"),
        "current_view_count",
    )


def passes_cleaning() -> Column:
    """Return whether a video has views and meets the minimum duration. Never null."""
    return _has_views() & _meets_min_duration()


def performance_tier() -> Column:
    """Return a video's performance tier based on its view count."""
    cases = [
        when(col("view_count") >= min_views, tier)
        for tier, min_views in TIER_THRESHOLDS.items()
    ]
    return coalesce(*cases, lit("Low"))


def duration_category() -> Column:
    """Return a video's duration category, defaulting to "Medium" for a null duration."""
    seconds = col("duration_seconds")
    label = when(seconds <= SHORT_SECONDS, "Short").when(
        seconds > MEDIUM_SECONDS, "Long"
    )
    return label.otherwise("Medium")


def _has_views() -> Column:
    views = col("view_count")
    return views.isNotNull() & (views > 0)


def _meets_min_duration() -> Column:
    seconds = col("duration_seconds")
    return seconds.isNotNull() & (seconds >= MIN_DURATION_SECONDS)


def _profile_engagement_rates(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(passes_cleaning().alias("is_valid"), "engagement_rate").agg(
        count("*").alias("videos"),
        count_if("lacks_tags").alias("null_tags"),
        count_if(col("tag_count").isNull()).alias("null_tag_counts"),
    )


def _compute_engagement_cap(profile: DataFrame) -> Decimal | None:
    valid_rates = profile.filter("is_valid")
    row = compute_percentiles(
        valid_rates, "engagement_rate", {"cap": CAP_PERCENTILE}, weight="videos"
    ).first()
    return row.cap if row else None


def _build_report(profile: DataFrame, cap: Decimal | None) -> DataFrame:
    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    is_valid = col("is_valid")
    is_outlier = is_valid & (col("engagement_rate") > lit(cap))
    return profile.agg(
        sum_if("videos", lit(True)).alias("rows_before"),
        sum_if("videos", is_valid).alias("rows_after_filters"),
        sum_if("null_tags", is_valid).alias("nulls_fixed_tags"),
        sum_if("null_tag_counts", is_valid).alias("nulls_fixed_tag_count"),
        lit(cap).cast("double").alias("engagement_p99"),
        sum_if("videos", is_outlier).alias("outliers_capped"),
        sum_if("videos", is_valid).alias("rows_after"),
    )
