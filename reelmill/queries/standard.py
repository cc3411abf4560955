"""The 20 standard reports on the fact table, plus the job that writes them all."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.analysis import run_standard_reports
from reelmill.reports import categories, channels, distributions, tags, timing, videos
from reelmill.session import new_work_folder
from reelmill.sources.tables import read_fact

# Reporting date for these predefined queries, fixed so that results are reproducible.
AS_OF = datetime(2025, 7, 1)


def top_videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by engagement in each category."""
    return videos.top_videos_per_category(read_fact(spark, data_dir))


def category_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean engagement, views and like ratio per category."""
    return categories.category_averages(read_fact(spark, data_dir))


def views_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean views per upload hour."""
    return timing.views_by_hour(read_fact(spark, data_dir))


def engagement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean engagement per upload weekday."""
    return timing.engagement_by_day(read_fact(spark, data_dir))


def tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos by category and performance tier."""
    return categories.tier_crosstab(read_fact(spark, data_dir))


def top_channels_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 channels by mean engagement among those with at least five videos."""
    return channels.top_channels_by_engagement(read_fact(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week view growth by category and publish week."""
    return timing.compute_weekly_growth(read_fact(spark, data_dir))


def channel_rank_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by total views within each category."""
    return channels.channel_rank_by_views(read_fact(spark, data_dir))


def running_video_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and running total of published videos."""
    return timing.running_video_total(read_fact(spark, data_dir))


def above_category_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos whose engagement exceeds their category's mean."""
    return videos.above_category_average(read_fact(spark, data_dir))


def channels_above_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels whose mean views exceed the average channel mean in their category."""
    return channels.channels_above_category(read_fact(spark, data_dir))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent tags."""
    return tags.get_top_tags(read_fact(spark, data_dir))


def engagement_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement range of each decile of videos."""
    return distributions.compute_engagement_deciles(read_fact(spark, data_dir))


def views_by_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean views per title length bucket."""
    return videos.views_by_title_length(read_fact(spark, data_dir))


def consistent_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 channels with the lowest standard deviation of views (minimum five videos)."""
    return channels.consistent_channels(read_fact(spark, data_dir))


def category_view_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's percentage of total views."""
    return categories.category_view_share(read_fact(spark, data_dir))


def recent_vs_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare videos from the 30 days before the reporting date with older videos."""
    return timing.recent_vs_older(read_fact(spark, data_dir), AS_OF)


def duration_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views and engagement for short, medium and long videos."""
    return videos.duration_performance(read_fact(spark, data_dir))


def top_channel_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20% of channels by mean engagement in each category."""
    return channels.top_channel_quintile(read_fact(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's video count, averages, top channel and best upload hour."""
    return categories.category_scorecard(read_fact(spark, data_dir))


def sql_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 20 standard reports and return their row counts."""
    output_dir = new_work_folder(spark, "reports")
    return run_standard_reports(read_fact(spark, data_dir), output_dir, AS_OF)
