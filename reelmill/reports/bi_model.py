"""The BI model: four summary tables related to the fact table, and measures filtered by slicers.

Each summary excludes videos with a null in any of its grouping columns.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when, zeroifnull

from reelmill.functions.numbers import percent
from reelmill.operators import totals as T
from reelmill.operators.joins import join_skewed, join_summary
from reelmill.reports.timing import compute_latest_month_growth, with_month
from reelmill.reports.videos import VideoFilter
from reelmill.session import materialize

CHANNEL_PROFILE_COLUMNS = (
    *T.CHANNEL_KEYS,
    "subscriber_count",
    "total_video_count",
    "total_channel_views",
    "country",
)
SLICERS = {"category": "category", "tier": "performance_tier", "hour": "upload_hour"}

_TIER_KEYS = ("category", "performance_tier")
# Join keys that a BI tool uses to relate the fact table to each summary.
RELATIONSHIPS = {
    "channels_summary": ("channel_id",),
    "category_summary": ("category",),
    "performance_tiers": _TIER_KEYS,
    "timing_analysis": T.SLOT_KEYS,
}


def channels_summary(fact: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Compute totals and means per channel, sorted by mean engagement descending.

    ``keep_null_keys`` retains channels with a null grouping column, such as a missing country.
    """
    return _summarize_channels(fact, keep_null_keys).orderBy(
        desc("avg_engagement_rate"), "channel_id"
    )


def category_summary(rows: DataFrame) -> DataFrame:
    """Compute each category's KPIs and percentage of total views.

    The denominator includes the views of uncategorized videos.
    """
    overall_views = F.sum(T.total_views()).over(Window.partitionBy())
    view_share = when(
        overall_views > 0, percent(T.total_views(), overall_views)
    ).otherwise(0.0)
    return (
        T.aggregate_totals(rows, "category")
        .select(
            "category",
            col(T.VIDEO_COUNT).alias("total_videos"),
            T.total_views("bigint").alias("total_views"),
            T.mean_views().alias("avg_views"),
            T.mean_engagement().alias("avg_engagement_rate"),
            col(T.VIRAL_VIDEO_COUNT).alias("viral_videos"),
            view_share.alias("pct_of_total_views"),
        )
        .dropna(subset="category")
    )


def timing_analysis(rows: DataFrame) -> DataFrame:
    """Compute video count, mean engagement and mean views per weekday and hour that has videos."""
    return _summarize_upload_slots(rows).orderBy(*T.SLOT_KEYS)


def performance_tiers(rows: DataFrame) -> DataFrame:
    """Compute the count and percentage of videos per performance tier within each category."""
    category_total = F.sum(T.VIDEO_COUNT).over(Window.partitionBy("category"))
    return T.aggregate_totals(rows.dropna(subset=_TIER_KEYS), *_TIER_KEYS).select(
        *_TIER_KEYS,
        col(T.VIDEO_COUNT).alias("videos_count"),
        category_total.alias("category_total_videos"),
        percent(col(T.VIDEO_COUNT), category_total).alias("pct_of_category"),
    )


def compute_slice_measures(
    rows: DataFrame, slicers: Mapping[str, str] = SLICERS
) -> DataFrame:
    """Compute mean engagement and viral percentage for every slicer combination (a cube).

    ``slicers`` maps slicer names to columns, and ``by_<name>`` flags whether a slicer is active.
    Rows are pre-aggregated so that the fact rows are not replicated for each grouping set.
    """
    slices, keys = _aggregate_by_slicers(rows, slicers)
    return slices.select(
        *keys,
        col(T.VIDEO_COUNT).alias("video_count"),
        T.mean_engagement().alias("avg_engagement_rate"),
        T.viral_percent().alias("viral_pct"),
    )


def compute_slice_view_growth(
    fact: DataFrame,
    slicers: Mapping[str, str] = SLICERS,
    filters: VideoFilter = VideoFilter(),
) -> DataFrame:
    """Compute view growth in the latest publish month for every slicer combination.

    Only videos matching ``filters`` are included. Each slice has its own latest month, and null is
    treated as a regular slicer value. See ``compute_slice_measures`` for ``slicers``.
    """
    videos = with_month(fact.filter(filters.condition()))
    return compute_latest_month_growth(
        *_aggregate_by_slicers(videos, slicers, "month_start")
    )


def check_relationships(
    fact: DataFrame, summaries: Mapping[str, DataFrame]
) -> DataFrame:
    """For each summary, count duplicate keys and the videos that match one, multiple or no rows.

    As in a BI tool, a join key with a null or empty component never matches. Videos are
    pre-aggregated by key in a single scan, so large channels do not skew the joins.
    """
    match_count = col("matches")

    def sum_if(measure: Column | str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, zeroifnull(measure))))

    def check_relationship(summary_name: str, video_totals: DataFrame) -> DataFrame:
        join_keys = list(RELATIONSHIPS[summary_name])
        valid_keys = (
            summaries[summary_name].select(join_keys).replace("", None).dropna()
        )
        key_counts = valid_keys.groupBy(join_keys).agg(count("*").alias("matches"))
        return video_totals.join(key_counts, join_keys, "full").agg(
            lit(summary_name).alias("summary_name"),
            count_if(match_count > 1).alias("repeated_keys"),
            sum_if(T.VIDEO_COUNT, match_count == 1).alias("matched_videos"),
            sum_if(T.VIDEO_COUNT, match_count > 1).alias("ambiguous_videos"),
            sum_if(T.VIDEO_COUNT, match_count.isNull()).alias("unmatched_videos"),
            sum_if(T.total_views("bigint"), match_count.isNull()).alias(
                "unmatched_views"
            ),
        )

    totals_by_key = T.materialize_totals(fact, *RELATIONSHIPS.values())
    return reduce(
        DataFrame.union, map(check_relationship, RELATIONSHIPS, totals_by_key)
    )


def star_view(fact: DataFrame) -> DataFrame:
    """Enrich each video with the metrics of its channel, category, upload slot and tier.

    Left joins preserve videos that a summary excludes. Only the channel summary grows with the fact
    table and needs a shuffle; the other three come from a single scan and are broadcast.
    """
    slices = materialize(T.aggregate_totals(fact, *_TIER_KEYS, *T.SLOT_KEYS))
    channel_metrics = _alias_columns(
        channel_videos="videos_count",
        channel_total_views="total_views",
        channel_avg_engagement="avg_engagement_rate",
    )
    category_metrics = _alias_columns(
        category_videos="total_videos",
        category_total_views="total_views",
        category_avg_engagement="avg_engagement_rate",
    )
    slot_metrics = _alias_columns(
        slot_videos="videos_count",
        slot_avg_views="avg_views",
        slot_avg_engagement="avg_engagement_rate",
    )
    tier_metrics = _alias_columns(
        tier_videos="videos_count", tier_pct_of_category="pct_of_category"
    )

    channels = _summarize_channels(fact).select(
        *CHANNEL_PROFILE_COLUMNS, *channel_metrics
    )
    enriched = join_skewed(
        fact, channels, CHANNEL_PROFILE_COLUMNS, "left", spread_by=["video_id"]
    )
    for summary, join_keys, metrics in (
        (category_summary(slices), ["category"], category_metrics),
        (_summarize_upload_slots(slices), T.SLOT_KEYS, slot_metrics),
        (performance_tiers(slices), _TIER_KEYS, tier_metrics),
    ):
        lookup = summary.select(*join_keys, *metrics)
        enriched = join_summary(
            enriched, lookup, join_keys, "left", spread_by=["video_id"]
        )
    added_columns = [name for name in enriched.columns if name not in fact.columns]
    return enriched.select("video_id", "view_count", "engagement_rate", *added_columns)


def _aggregate_by_slicers(
    rows: DataFrame, slicers: Mapping[str, str], *extra_keys: str
) -> tuple[DataFrame, list[str]]:
    """Return totals for every slicer combination and the key columns that identify each slice."""
    columns = list(slicers.values())
    subsets = [
        keys for size in range(len(columns) + 1) for keys in combinations(columns, size)
    ]
    flag_renames = {f"by_{column}": f"by_{name}" for name, column in slicers.items()}
    slices = T.aggregate_by_grouping_sets(
        T.aggregate_totals(rows, *columns, *extra_keys),
        *(keys + extra_keys for keys in subsets),
    )
    return slices.withColumnsRenamed(flag_renames), [*flag_renames.values(), *columns]


def _summarize_channels(fact: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    videos = fact if keep_null_keys else fact.dropna(subset=CHANNEL_PROFILE_COLUMNS)
    return T.aggregate_totals(videos, *CHANNEL_PROFILE_COLUMNS).select(
        *CHANNEL_PROFILE_COLUMNS,
        T.total_views("bigint").alias("total_views"),
        T.mean_views().alias("avg_views"),
        T.mean_engagement().alias("avg_engagement_rate"),
        col(T.VIDEO_COUNT).alias("videos_count"),
    )


def _summarize_upload_slots(rows: DataFrame) -> DataFrame:
    return T.aggregate_totals(rows.dropna(subset=T.SLOT_KEYS), *T.SLOT_KEYS).select(
        *T.SLOT_KEYS,
        col(T.VIDEO_COUNT).alias("videos_count"),
        T.mean_engagement().alias("avg_engagement_rate"),
        T.mean_views().alias("avg_views"),
    )


def _alias_columns(**columns: str) -> list[Column]:
    return [col(source).alias(alias) for alias, source in columns.items()]
