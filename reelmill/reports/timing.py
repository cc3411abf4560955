"""Reports on when videos are published: hours, weekdays, weeks and months, all in UTC."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    desc,
    greatest,
    lag,
    lead,
    row_number,
    when,
)

from reelmill.functions.numbers import percent, rounded_percent
from reelmill.functions.times import (
    WEEKDAYS,
    month_start,
    utc_literal,
    week_start,
    weekday_number,
)
from reelmill.operators import totals as T
from reelmill.operators.sizes import create_local_dataframe

HOURS = range(24)
RECENT_DAYS = 30


def with_default_hour(rows: DataFrame) -> DataFrame:
    """Fill null upload hours with 0, following the dashboard's convention."""
    return rows.fillna({"upload_hour": 0})


def views_by_hour(rows: DataFrame) -> DataFrame:
    """Compute mean views per upload hour, highest first."""
    return (
        T.aggregate_totals(rows, "upload_hour")
        .select("upload_hour", T.mean_views().alias("avg_view_count"))
        .orderBy(desc("avg_view_count"), "upload_hour")
    )


def best_hour(rows: DataFrame) -> DataFrame:
    """Return the upload hour with the highest mean views, breaking ties by earliest hour."""
    return views_by_hour(rows.dropna(subset="upload_hour")).limit(1)


def engagement_by_day(rows: DataFrame) -> DataFrame:
    """Compute mean engagement per upload weekday, highest first."""
    return (
        T.aggregate_totals(rows, "upload_day")
        .select("upload_day", T.mean_engagement().alias("avg_engagement_rate"))
        .orderBy(desc("avg_engagement_rate"), "upload_day")
    )


def day_ranking(rows: DataFrame) -> DataFrame:
    """Rank weekdays by mean engagement and include mean views. Ties are broken by earliest day."""
    day = col("upload_day")
    rank_window = Window.orderBy(T.mean_engagement().desc(), weekday_number(day), day)
    return T.aggregate_totals(rows.dropna(subset="upload_day"), day).select(
        day,
        row_number().over(rank_window).alias("day_rank"),
        T.mean_engagement().alias("avg_engagement"),
        T.mean_views().alias("avg_views"),
    )


def get_best_slot(rows: DataFrame) -> DataFrame:
    """Return the weekday and hour with the highest mean engagement, breaking ties by earliest slot.

    There is no minimum sample size, so the top slot may have only one video; check ``video_count``.
    """
    return (
        T.aggregate_totals(rows.dropna(subset=T.SLOT_KEYS), *T.SLOT_KEYS)
        .select(
            *T.SLOT_KEYS,
            T.mean_engagement().alias("avg_engagement"),
            col(T.VIDEO_COUNT).alias("video_count"),
        )
        .orderBy(
            desc("avg_engagement"), weekday_number(col("upload_day")), *T.SLOT_KEYS
        )
        .limit(1)
    )


def engagement_heatmap(rows: DataFrame) -> DataFrame:
    """Pivot mean engagement into seven weekday rows by 24 hour columns. Empty cells are null."""
    cells_df = T.aggregate_totals(
        rows.filter(col("upload_day").isin(*WEEKDAYS)), *T.SLOT_KEYS
    ).select(*T.SLOT_KEYS, T.mean_engagement().alias("mean"))
    weekdays_df = create_local_dataframe(
        rows.sparkSession, [(d, None, None) for d in WEEKDAYS], cells_df.schema
    )
    hour_exprs = [
        F.max(when(col("upload_hour") == hour, col("mean"))).alias(f"h{hour:02d}")
        for hour in HOURS
    ]
    return (
        cells_df.union(weekdays_df)
        .groupBy("upload_day", weekday_number(col("upload_day")).alias("day_no"))
        .agg(*hour_exprs)
        .orderBy("day_no")
    )


def running_video_total(rows: DataFrame) -> DataFrame:
    """Count videos published per day, with a running total. Null dates sort first."""
    cumulative_window = Window.orderBy("published_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        T.aggregate_totals(
            rows, col("published_at").cast("date").alias("published_date")
        )
        .select("published_date", col(T.VIDEO_COUNT).alias("videos_per_day"))
        .withColumn(
            "running_total_videos", F.sum("videos_per_day").over(cumulative_window)
        )
        .orderBy("published_date")
    )


def compute_weekly_growth(rows: DataFrame) -> DataFrame:
    """Compute week-over-week view growth by category and publish week.

    Views are lifetime views, not views gained in the week. The previous week is the most recent
    earlier week with videos. Videos without a publish date form a null week that sorts first.
    """
    views = col("weekly_views")
    previous_views = col("previous_week_views")
    week_window = Window.partitionBy("category").orderBy("week_start")
    growth_pct = rounded_percent(views - previous_views, previous_views, 2).cast(
        "double"
    )
    return (
        T.aggregate_totals(
            rows, "category", week_start(col("published_at")).alias("week_start")
        )
        .select("category", "week_start", T.total_views("bigint").alias("weekly_views"))
        .withColumn("previous_week_views", lag(views).over(week_window))
        .withColumn("week_over_week_growth_views", views - previous_views)
        .withColumn("week_over_week_growth_pct", growth_pct)
        .orderBy("category", "week_start")
    )


def month_over_month(
    fact: DataFrame, group_cols: Sequence[str] = ("category",)
) -> DataFrame:
    """Compare views for the latest publish month with the previous calendar month.

    Returns one row per combination of non-null ``group_cols`` values, each using its own latest
    month, plus an overall row in which those columns are null.
    """
    return compute_latest_month_growth(
        T.aggregate_by_scope(with_month(fact), "month_start", scope=group_cols),
        group_cols,
    )


def with_month(fact: DataFrame) -> DataFrame:
    """Derive ``month_start`` from ``published_at``, dropping rows where it is null."""
    dated_df = fact.dropna(subset="published_at")
    return dated_df.withColumn("month_start", month_start(col("published_at")))


def compute_latest_month_growth(
    monthly_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's latest month-over-month growth from its totals by ``month_start``."""
    month = col("month_start")
    current_views = T.total_views("bigint")
    previous_views = col("previous_views")
    month_window = Window.partitionBy(*group_cols).orderBy(month)
    is_consecutive_month = lag(month).over(month_window) == add_months(month, -1)
    lagged_views = when(is_consecutive_month, lag(current_views).over(month_window))
    return (
        monthly_df.withColumn("previous_views", lagged_views)
        .withColumn("next_month", lead(month).over(month_window))
        .filter(col("next_month").isNull())
        .select(
            *group_cols,
            month,
            current_views.alias("current_views"),
            previous_views,
            percent(current_views - previous_views, previous_views).alias("growth_pct"),
        )
    )


def recent_vs_older(
    rows: DataFrame, as_of: datetime | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Compare videos published since ``days`` before ``as_of`` (default: now) with all others."""
    is_recent = col("published_at") >= _period_start(as_of, days)
    period = when(is_recent, f"Last {days} days").otherwise("Older")
    return (
        T.aggregate_totals(rows, period.alias("period_group"))
        .select(
            "period_group",
            col(T.VIDEO_COUNT).alias("video_count"),
            T.mean_engagement().alias("avg_engagement_rate"),
            T.mean_views().alias("avg_views"),
        )
        .orderBy("period_group")
    )


def truncate_published_at(
    fact: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Truncate ``published_at`` to the day for pre-aggregation.

    Recent timestamps are clamped to the start of the recent period so they remain within it.
    """
    published_at = col("published_at")
    cutoff = _period_start(as_of, days)
    day_start = published_at.cast("date").cast("timestamp_ntz")
    return fact.withColumn(
        "published_at", greatest(day_start, when(published_at >= cutoff, cutoff))
    )


def _period_start(as_of: datetime | None, days: int) -> Column:
    return utc_literal((as_of or datetime.now(timezone.utc)) - timedelta(days=days))
