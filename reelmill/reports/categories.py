"""Reports that compare categories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from reelmill.functions.aggregates import top_by_score, nulls_last
from reelmill.functions.numbers import percent, rounded_percent
from reelmill.functions.times import weekday_number
from reelmill.operators import totals as T
from reelmill.operators.cleaning import TIERS
from reelmill.reports.timing import with_default_hour
from reelmill.reports.videos import category_top_videos


def category_averages(rows: DataFrame) -> DataFrame:
    """Compute mean engagement, views and like ratio per category, highest engagement first."""
    return (
        T.aggregate_totals(rows, "category")
        .select(
            "category",
            T.mean_engagement().alias("avg_engagement_rate"),
            T.mean_views().alias("avg_view_count"),
            T.mean_like_ratio().alias("avg_like_to_view_ratio"),
        )
        .orderBy(desc("avg_engagement_rate"), "category")
    )


def tier_crosstab(rows: DataFrame) -> DataFrame:
    """Pivot each category's video counts by performance tier, sorted by total videos descending."""
    tier_counts = [
        F.sum(
            when(col("performance_tier") == tier, col(T.VIDEO_COUNT)).otherwise(0)
        ).alias(f"{tier.lower()}_videos")
        for tier in TIERS
    ]
    return (
        T.aggregate_totals(rows, "category", "performance_tier")
        .groupBy("category")
        .agg(*tier_counts, F.sum(T.VIDEO_COUNT).alias("total_videos"))
        .orderBy(desc("total_videos"), "category")
    )


def category_view_share(rows: DataFrame) -> DataFrame:
    """Compute each category's views and percentage of total views, sorted by views descending.

    Percentages are rounded to two decimal places.
    """
    view_share = rounded_percent(
        T.total_views(), _sum_over_categories(T.total_views()), 2
    )
    return (
        T.aggregate_totals(rows, "category")
        .select(
            "category",
            T.total_views("bigint").alias("category_views"),
            view_share.cast("double").alias("pct_of_total_views"),
        )
        .orderBy(desc("category_views"), "category")
    )


def viral_share_by_category(rows: DataFrame) -> DataFrame:
    """Compute each category's share of all viral videos, omitting categories that have none."""
    viral = rows.filter(
        (col("performance_tier") == "Viral") & col("category").isNotNull()
    )
    return T.aggregate_totals(viral, "category").select(
        "category",
        col(T.VIDEO_COUNT).alias("viral_videos"),
        percent(col(T.VIDEO_COUNT), _sum_over_categories(T.VIDEO_COUNT)).alias(
            "pct_of_viral"
        ),
    )


def get_top_category_by_views(rows: DataFrame) -> DataFrame:
    """Return the most viewed category, breaking ties by name descending to match the BI measure."""
    return (
        T.aggregate_totals(rows.dropna(subset="category"), "category")
        .select("category", T.total_views("bigint").alias("total_views"))
        .orderBy(desc("total_views"), desc("category"))
        .limit(1)
    )


def category_kpis(rows: DataFrame) -> DataFrame:
    """Compute each category's video count, averages, viral percentage and best upload slot.

    A null hour defaults to 0. Ties between slots are broken by earliest day, then earliest hour.
    """
    day = col("upload_day")
    slots = T.aggregate_totals(
        with_default_hour(rows).dropna(subset="category"), "category", *T.SLOT_KEYS
    )
    best_slot = top_by_score(
        T.mean_engagement(),
        day.isNotNull(),
        day_number=weekday_number(day),
        day=day,
        hour=col("upload_hour"),
    )
    return (
        slots.groupBy("category")
        .agg(*T.sum_measures(), best_slot.alias("slot"))
        .select(
            "category",
            col(T.VIDEO_COUNT).alias("video_count"),
            T.mean_engagement().alias("avg_engagement"),
            T.mean_views().alias("avg_views"),
            T.viral_percent().alias("viral_pct"),
            col("slot.day").alias("best_day"),
            col("slot.hour").alias("best_hour"),
            col("slot.score").alias("best_slot_engagement"),
        )
    )


def category_deep_dive(
    fact: DataFrame, n: int = 5, slices: DataFrame | None = None
) -> DataFrame:
    """Return each category's top ``n`` videos by engagement, joined with the category KPIs.

    Pass the fact table's ``slice_totals`` as ``slices`` to avoid an extra scan.
    """
    kpis = category_kpis(fact if slices is None else slices)
    return category_top_videos(fact, n).join(kpis, "category")


def category_scorecard(fact: DataFrame) -> DataFrame:
    """Compute each category's video count, averages, top channel and best upload hour.

    Channels are ranked by total views and hours by mean views, both aggregated in a single pass.
    A null name or hour can rank first but sorts last in a tie. Uncategorized videos produce a row
    with null metrics so that the missing data is visible.
    """
    return _build_scorecard(
        T.aggregate_by_grouping_sets(
            fact, ["category", *T.CHANNEL_KEYS], ["category", "upload_hour"]
        )
    )


def build_scorecard_from_totals(
    channel_totals: DataFrame, slices: DataFrame
) -> DataFrame:
    """Build the category scorecard from precomputed ``channel_totals`` and ``slice_totals``."""
    channels = channel_totals.withColumn("by_upload_hour", lit(False))
    hours = T.aggregate_totals(slices, "category", "upload_hour").withColumn(
        "by_upload_hour", lit(True)
    )
    return _build_scorecard(channels.unionByName(hours, allowMissingColumns=True))


def _build_scorecard(channel_and_hour_totals: DataFrame) -> DataFrame:
    has_category = col("category").isNotNull()
    by_hour = col("by_upload_hour")
    is_channel = has_category & ~by_hour
    is_hour = has_category & by_hour
    top_channel = top_by_score(
        T.total_views(),
        is_channel,
        id=col("channel_id"),
        name=nulls_last(col("channel_name")),
    )
    best_hour = top_by_score(
        T.mean_views(), is_hour, hour=nulls_last(col("upload_hour"))
    )
    return (
        channel_and_hour_totals.groupBy("category")
        .agg(
            *T.sum_measures(where=is_hour),
            top_channel.alias("top"),
            best_hour.alias("best"),
        )
        .select(
            "category",
            col(T.VIDEO_COUNT).alias("total_videos"),
            T.mean_views().alias("avg_views"),
            T.mean_engagement().alias("avg_engagement_rate"),
            col("top.name.value").alias("top_channel_name"),
            col("best.hour.value").alias("best_upload_hour"),
        )
        .orderBy("category")
    )


def _sum_over_categories(measure: Column | str) -> Column:
    """Return the grand total of a measure over a DataFrame with one row per category."""
    return F.sum(measure).over(Window.partitionBy())
