"""Reports that list individual videos or compare them by title length and duration."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    coalesce,
    col,
    desc,
    lit,
    lower,
    pmod,
    when,
)

from reelmill.functions.numbers import (
    INTEGER_DECIMAL,
    percent,
    rate_units,
    integer_divide,
)
from reelmill.operators import totals as T
from reelmill.operators.joins import join_summary
from reelmill.operators.ranking import get_top_n_by_score, get_global_top_n

# Title length buckets with inclusive bounds. Any other length is "100+".
TITLE_LENGTH_BINS = ((0, 30), (31, 60), (61, 100))

_LISTING_COLUMNS = ("category", "video_id", "title", "channel_name", "engagement_rate")


@dataclass(frozen=True)
class VideoFilter:
    """Filter criteria for the video explorer. Empty or unset filters are ignored.

    ``search`` is matched case-insensitively anywhere in the title, as a Java regular expression
    or, if ``regex`` is false, as a literal substring. In a regex, a dot matches any character
    except a line feed, so it does match a carriage return. ``hours`` is an inclusive range, and a
    null upload hour is treated as 0.
    """

    search: str = ""
    categories: Sequence[str] = ()
    tiers: Sequence[str] = ()
    hours: Sequence[int] | None = None
    min_views: int | None = None
    regex: bool = True

    def condition(self) -> Column:
        """Build a predicate that is true for fact rows matching all filters."""
        predicate = lit(True)
        if self.min_views is not None:
            predicate &= col("view_count") >= self.min_views
        if self.hours:
            predicate &= coalesce("upload_hour", lit(0)).between(*self.hours)
        if self.categories:
            predicate &= col("category").isin(*self.categories)
        if self.tiers:
            predicate &= col("performance_tier").isin(*self.tiers)
        if self.search and self.regex:
            predicate &= col("title").rlike(f"(?iud){self.search}")
        elif self.search:
            predicate &= lower("title").contains(self.search.lower())
        return predicate


def filter_by_category(rows: DataFrame, category: str | None = None) -> DataFrame:
    """Filter rows to ``category``, if given. The result is valid input for any report."""
    return rows if category is None else rows.filter(col("category") == category)


def explore_videos(fact: DataFrame, filters: VideoFilter = VideoFilter()) -> DataFrame:
    """Return all videos matching the filters, sorted by descending engagement."""
    return (
        fact.filter(filters.condition())
        .select(
            "video_id",
            "title",
            "channel_name",
            "category",
            "view_count",
            "engagement_rate",
            "performance_tier",
        )
        .orderBy(*_engagement_sort_order())
    )


def top_videos_per_category(fact: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` videos by engagement per category, including the null category."""
    top_df = _get_top_by_engagement(fact.select(*_LISTING_COLUMNS), n, "rank")
    return top_df.orderBy("category", "rank").drop("rank")


def category_top_videos(fact: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` videos by engagement per non-null category, with rank, views and tier."""
    return _get_top_by_engagement(
        fact.dropna(subset="category"), n, "video_rank"
    ).select(
        "category",
        "video_rank",
        "video_id",
        "title",
        "channel_name",
        "view_count",
        "engagement_rate",
        "performance_tier",
    )


def above_category_average(
    fact: DataFrame, slices: DataFrame | None = None
) -> DataFrame:
    """Return the videos whose engagement is strictly above the exact mean of their category.

    An integer-scaled rate exceeds the mean if and only if it exceeds the mean's floor, so the
    comparison needs no floating point. Passing the table's ``slice_totals`` saves a scan.
    """
    valid_df = fact.dropna(subset=["category", "engagement_rate"])
    scaled_sum = col(T.SCALED_ENGAGEMENT_SUM)
    count = col(T.NON_NULL_ENGAGEMENT_COUNT)
    category_totals_df = T.aggregate_totals(
        valid_df if slices is None else slices, "category"
    )
    mean_floors_df = category_totals_df.filter(count > 0).select(
        "category",
        integer_divide(scaled_sum - pmod(scaled_sum, count), count).alias("mean_floor"),
    )
    return (
        join_summary(
            valid_df.select(*_LISTING_COLUMNS),
            mean_floors_df,
            ["category"],
            spread_by=["video_id"],
        )
        .filter(rate_units("engagement_rate") > col("mean_floor"))
        .select(*_LISTING_COLUMNS)
        .orderBy("category", *_engagement_sort_order())
    )


def most_viewed_videos(
    fact: DataFrame, n: int = 10, slices: DataFrame | None = None
) -> DataFrame:
    """Return the ``n`` most viewed videos and their combined percentage of total views.

    Passing the table's ``slice_totals`` saves a scan.
    """
    videos_df = fact.select("video_id", "title", "view_count")
    all_views = (
        T.aggregate_totals(fact if slices is None else slices)
        .select(T.total_views())
        .scalar()
    )
    top_views = F.sum(col("view_count").cast(INTEGER_DECIMAL)).over(
        Window.partitionBy()
    )
    share_pct = when(
        col("all_views") > 0, percent(top_views, col("all_views"))
    ).otherwise(0.0)
    return (
        get_global_top_n(videos_df, [desc("view_count"), "video_id"], n, "views_rank")
        .withColumn("all_views", all_views)
        .select("views_rank", *videos_df.columns, share_pct.alias("top_share_pct"))
    )


def view_concentration(fact: DataFrame, n: int = 10) -> DataFrame:
    """Return one row with the top ``n`` videos' percentage of total views, or 0 without views."""
    share_pct = coalesce(F.max("top_share_pct"), lit(0.0))
    return most_viewed_videos(fact, n).agg(share_pct.alias("top_share_pct"))


def views_by_title_length(rows: DataFrame) -> DataFrame:
    """Compute mean views and video count per title length bucket, shortest first."""
    bucket_bounds = {f"{low}-{high}": (low, high) for low, high in TITLE_LENGTH_BINS}
    overflow_label = f"{TITLE_LENGTH_BINS[-1][1]}+"
    bucket_exprs = [
        when(col("title_length").between(*bounds), label)
        for label, bounds in bucket_bounds.items()
    ]
    return (
        T.aggregate_totals(
            rows,
            coalesce(*bucket_exprs, lit(overflow_label)).alias("title_length_bucket"),
        )
        .select(
            "title_length_bucket",
            T.mean_views().alias("avg_views"),
            col(T.VIDEO_COUNT).alias("video_count"),
        )
        .orderBy(
            array_position(
                lit([*bucket_bounds, overflow_label]), col("title_length_bucket")
            )
        )
    )


def duration_performance(rows: DataFrame) -> DataFrame:
    """Compute video count, mean views and mean engagement per duration category.

    Rows are sorted by descending mean views.
    """
    return (
        T.aggregate_totals(rows, "duration_category")
        .select(
            "duration_category",
            col(T.VIDEO_COUNT).alias("video_count"),
            T.mean_views().alias("avg_views"),
            T.mean_engagement().alias("avg_engagement_rate"),
        )
        .orderBy(desc("avg_views"), "duration_category")
    )


def _get_top_by_engagement(fact: DataFrame, n: int, rank_col: str) -> DataFrame:
    return get_top_n_by_score(
        fact, ["category"], "engagement_rate", "video_id", n, rank_col
    )


def _engagement_sort_order() -> list[Column]:
    # Engagement is capped, so many videos tie at the maximum rate; video_id breaks the tie.
    return [desc("engagement_rate"), asc("video_id")]
