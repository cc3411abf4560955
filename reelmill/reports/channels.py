"""Channel rankings. Rows are pre-aggregated by channel to avoid skew from large channels.

Ties are broken by ascending channel ID, then name. Rankings "by scope" are computed per category
and overall (under a null category), and exclude rows with a null channel name.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, ceil, col, count, desc, lit
from pyspark.sql.types import DecimalType

from reelmill.functions.aggregates import exact_stddev
from reelmill.functions.numbers import rounded_quotient
from reelmill.operators import totals as T
from reelmill.operators.joins import join_summary
from reelmill.operators.ranking import (
    GROUP_SIZE,
    add_row_numbers,
    rank_rows,
    get_top_n_per_group,
)
from reelmill.session import materialize

# Channel means are rounded to four decimal places before comparison with the category mean.
_MEAN_TYPE = DecimalType(23, 4)


def top_channels_by_engagement(
    rows: DataFrame, n: int = 10, min_videos: int = 5
) -> DataFrame:
    """Return the top ``n`` channels by mean engagement that have at least ``min_videos`` videos."""
    return (
        T.aggregate_totals(rows, *T.CHANNEL_KEYS)
        .select(
            *T.CHANNEL_KEYS,
            T.mean_engagement().alias("avg_engagement_rate"),
            col(T.VIDEO_COUNT).alias("video_count"),
        )
        .filter(col("video_count") >= min_videos)
        .orderBy(desc("avg_engagement_rate"), *_channel_sort_order())
        .limit(n)
    )


def leaderboard(rows: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` channels by mean engagement per scope, with no minimum video count."""
    metrics = {
        "avg_engagement": T.mean_engagement(),
        "total_views": T.total_views("bigint"),
        "video_count": col(T.VIDEO_COUNT),
    }
    channels = _aggregate_named_channels_by_scope(rows).withColumns(metrics)
    sort_order = [desc("avg_engagement"), *_channel_sort_order()]
    top_channels = get_top_n_per_group(
        channels, ["category"], sort_order, n, "board_rank"
    )
    return top_channels.select("category", "board_rank", *T.CHANNEL_KEYS, *metrics)


def get_rising_star_channels(
    rows: DataFrame, n: int = 5, min_videos: int = 3
) -> DataFrame:
    """Return the top ``n`` leaderboard channels per scope with at least ``min_videos`` videos."""
    eligible = leaderboard(rows).filter(col("video_count") >= min_videos)
    sort_order = [desc("avg_engagement"), desc("video_count"), *_channel_sort_order()]
    return get_top_n_per_group(
        eligible, ["category"], sort_order, n, "star_rank"
    ).select(
        "category",
        "star_rank",
        *T.CHANNEL_KEYS,
        "avg_engagement",
        "total_views",
        "video_count",
    )


def top_channels_by_views(rows: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` channels by total views per scope."""
    channels = _aggregate_named_channels_by_scope(rows).withColumn(
        "total_views", T.total_views("bigint")
    )
    sort_order = [desc("total_views"), *_channel_sort_order()]
    top_channels = get_top_n_per_group(
        channels, ["category"], sort_order, n, "views_rank"
    )
    return top_channels.select("category", "views_rank", *T.CHANNEL_KEYS, "total_views")


def channel_rank_by_views(rows: DataFrame) -> DataFrame:
    """Rank channels by total views within each category. Ties share a rank and leave gaps."""
    channels = T.aggregate_totals(rows, "category", *T.CHANNEL_KEYS).select(
        "category", *T.CHANNEL_KEYS, T.total_views("bigint").alias("total_views")
    )
    ranked = rank_rows(
        channels, ["category"], "total_views", T.CHANNEL_KEYS, "views_rank"
    )
    return ranked.orderBy("category", "views_rank", *_channel_sort_order())


def top_channel_quintile(rows: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Return the top ``fraction`` of channels by mean engagement in each category.

    The channel count is rounded up, and row numbers start at 1.
    """
    channels = T.aggregate_totals(rows, "category", *T.CHANNEL_KEYS).select(
        "category",
        *T.CHANNEL_KEYS,
        T.mean_views().alias("avg_views"),
        T.mean_engagement().alias("avg_engagement_rate"),
        col(T.VIDEO_COUNT).alias("video_count"),
        T.total_views("bigint").alias("total_views"),
    )
    # Use Decimal so floating-point error cannot push 20% of 15 just above 3 and round it up to 4.
    max_row_number = ceil(col(GROUP_SIZE) * lit(Decimal(str(fraction))))
    return (
        add_row_numbers(
            channels,
            ["category"],
            [desc("avg_engagement_rate"), *_channel_sort_order()],
            "rn",
        )
        .filter(col("rn") <= max_row_number)
        .select(*channels.columns, "rn")
        .orderBy("category", "rn")
    )


def channels_above_category(rows: DataFrame) -> DataFrame:
    """Return channels whose mean views exceed the average channel mean in their category.

    The category average weights channels equally, regardless of video count. Means are cast to
    decimal so that the comparison is exact.
    """
    mean = rounded_quotient(
        T.total_views(), col(T.NON_NULL_VIEWS_COUNT), _MEAN_TYPE.scale
    ).cast(_MEAN_TYPE)
    channel_totals = T.aggregate_totals(
        rows.dropna(subset="category"), "category", *T.CHANNEL_KEYS
    )
    channels = materialize(
        channel_totals.select("category", *T.CHANNEL_KEYS, mean.alias("mean"))
    )
    categories = channels.groupBy("category").agg(
        F.sum("mean").alias("sum_of_means"), count("mean").alias("channels")
    )
    category_mean = col("sum_of_means").cast("double") / col("channels")
    return (
        join_summary(channels, categories, ["category"], spread_by=["channel_id"])
        .filter(col("mean") * col("channels") > col("sum_of_means"))
        .select(
            "category",
            *T.CHANNEL_KEYS,
            col("mean").cast("double").alias("avg_channel_views"),
            category_mean.alias("avg_category_views"),
        )
        .orderBy("category", desc("avg_channel_views"), *_channel_sort_order())
    )


def consistent_channels(fact: DataFrame, n: int = 10, min_videos: int = 5) -> DataFrame:
    """Return the ``n`` channels with the lowest population standard deviation of views.

    Channels with fewer than ``min_videos`` videos are excluded.
    """
    return _rank_channels_by_view_stddev(fact, n, min_videos, sample=False)


def get_lowest_sample_stddev_channels(fact: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` named channels with the lowest sample standard deviation of views.

    There is no minimum video count. A channel with one video has a null sample standard deviation
    and sorts last.
    """
    return _rank_channels_by_view_stddev(
        fact.dropna(subset="channel_name"), n, min_videos=1, sample=True
    )


def channel_reach(fact: DataFrame) -> DataFrame:
    """Return the subscriber count and mean views per video for each named channel."""
    keys = [*T.CHANNEL_KEYS, "subscriber_count"]
    channel_totals = T.aggregate_totals(fact.dropna(subset=keys), *keys)
    return channel_totals.select(*keys, T.mean_views().alias("avg_video_views"))


def _rank_channels_by_view_stddev(
    fact: DataFrame, n: int, min_videos: int, *, sample: bool
) -> DataFrame:
    return (
        fact.groupBy(*T.CHANNEL_KEYS)
        .agg(
            exact_stddev(col("view_count"), sample=sample).alias("stddev_view_count"),
            count("*").alias("video_count"),
        )
        .filter(col("video_count") >= min_videos)
        .orderBy(asc_nulls_last("stddev_view_count"), *_channel_sort_order())
        .limit(n)
    )


def _aggregate_named_channels_by_scope(rows: DataFrame) -> DataFrame:
    return T.aggregate_by_scope(rows.dropna(subset=T.CHANNEL_KEYS), *T.CHANNEL_KEYS)


def _channel_sort_order() -> list[Column]:
    return [asc("channel_id"), asc_nulls_last("channel_name")]
