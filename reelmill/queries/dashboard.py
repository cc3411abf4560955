"""Queries for the dashboard panels, and the job that writes them all."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.analysis import refresh_dashboard
from reelmill.reports import categories, channels, overview, timing, videos
from reelmill.session import new_work_folder
from reelmill.sources.tables import read_fact

# The explorer's saved search: high-view how-to and top-N videos uploaded before 18:00.
SAVED_SEARCH = videos.VideoFilter(
    search="how.to|top [0-9]+",
    categories=("Tech", "Gaming", "Education"),
    tiers=("Viral", "High"),
    hours=(0, 17),
    min_views=250_000,
)


def dataset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's size and freshness, and the available filter options."""
    return overview.dataset_status(read_fact(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overview KPIs, the best category and hour, and the gap to the engagement benchmark."""
    return overview.dashboard_overview(read_fact(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video count, mean engagement, total views and the category with the most videos."""
    return overview.overview_kpis(read_fact(spark, data_dir))


def benchmark_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap between mean engagement and the benchmark, overall and per category."""
    return overview.benchmark_gap(read_fact(spark, data_dir))


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories available as filter options."""
    return overview.list_categories(read_fact(spark, data_dir))


def video_counts_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video counts and shares per category, performance tier and weekday."""
    return overview.count_by(read_fact(spark, data_dir))


def engagement_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement by weekday and hour. Null hours default to 0."""
    return timing.engagement_heatmap(
        timing.with_default_hour(read_fact(spark, data_dir))
    )


def best_upload_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday and hour with the highest engagement. Null hours default to 0."""
    return timing.get_best_slot(timing.with_default_hour(read_fact(spark, data_dir)))


def best_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload hour with the highest mean views. Null hours default to 0."""
    return timing.best_hour(timing.with_default_hour(read_fact(spark, data_dir)))


def day_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekdays by mean engagement."""
    return timing.day_ranking(read_fact(spark, data_dir))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 channels by engagement, overall and per category."""
    return channels.leaderboard(read_fact(spark, data_dir))


def top_channels_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 channels by views, overall and per category."""
    return channels.top_channels_by_views(read_fact(spark, data_dir))


def rising_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top leaderboard channels with at least three videos, overall and per category."""
    return channels.get_rising_star_channels(read_fact(spark, data_dir))


def explore_videos(
    spark: SparkSession, data_dir: str, filters: videos.VideoFilter = SAVED_SEARCH
) -> DataFrame:
    """Return the videos matching ``filters``, which defaults to the explorer's saved search."""
    return videos.explore_videos(read_fact(spark, data_dir), filters)


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's video count, means, viral percentage and best upload slot."""
    return categories.category_kpis(read_fact(spark, data_dir))


def category_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top 5 videos by engagement, with their views and tier."""
    return videos.category_top_videos(read_fact(spark, data_dir))


def category_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's KPIs, best upload slot and top 5 videos by engagement."""
    return categories.category_deep_dive(read_fact(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels and return their row counts."""
    folder = new_work_folder(spark, "dashboard")
    return refresh_dashboard(read_fact(spark, data_dir), folder, SAVED_SEARCH)
