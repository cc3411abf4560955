"""Queries for distributions, correlations, tags, estimates and models, plus the exploration job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.analysis import run_exploration
from reelmill.reports import (
    categories,
    channels,
    correlations,
    densities,
    distributions,
    estimates,
    overview,
    tags,
    videos,
    view_drivers,
    viral_scores,
)
from reelmill.session import new_work_folder
from reelmill.sources.tables import read_fact

# The viral model is trained on videos published before this cutoff and scores the later ones.
TRAINING_CUTOFF = datetime(2025, 1, 1)


def medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians of engagement, views and like ratio, and of engagement per category."""
    return distributions.compute_medians(read_fact(spark, data_dir))


def engagement_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of engagement, with the bin count derived from the data."""
    return distributions.compute_histogram(read_fact(spark, data_dir))


def views_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of views with 30 logarithmic bins."""
    return distributions.compute_log_histogram(read_fact(spark, data_dir))


def engagement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate of engagement."""
    return densities.density(read_fact(spark, data_dir))


def engagement_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement quartiles, whiskers and outlier counts per category."""
    return distributions.compute_box_stats(read_fact(spark, data_dir))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos whose engagement falls outside their category's outlier bounds."""
    return distributions.find_outliers(read_fact(spark, data_dir))


def views_violin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve and quartiles of views per performance tier."""
    return densities.compute_violin_stats(read_fact(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of eight video measures and flag strong correlations."""
    return correlations.correlation_matrix(read_fact(spark, data_dir))


def video_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute video-level correlations of views with likes and of subscribers with views."""
    return correlations.video_correlations(read_fact(spark, data_dir))


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber count and mean views of each channel."""
    return channels.channel_reach(read_fact(spark, data_dir))


def channel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the channel-level correlation between subscribers and mean views."""
    return correlations.channel_correlation(channel_reach(spark, data_dir))


def views_likes_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of views and likes, with their correlation over all videos."""
    return correlations.sample_scatter_points(read_fact(spark, data_dir))


def viral_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of all viral videos."""
    return categories.viral_share_by_category(read_fact(spark, data_dir))


def most_viewed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by views and their combined percentage of total views."""
    return videos.most_viewed_videos(read_fact(spark, data_dir))


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of total views that comes from the 10 most viewed videos."""
    return videos.view_concentration(read_fact(spark, data_dir))


def best_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category, duration bucket and weekday by mean engagement and by mean views."""
    return overview.best_groups(read_fact(spark, data_dir))


def steadiest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 channels, of any size, with the lowest sample standard deviation of views."""
    return channels.get_lowest_sample_stddev_channels(read_fact(spark, data_dir))


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean views and engagement for each tag used by at least five videos."""
    return tags.tag_performance(read_fact(spark, data_dir))


def tag_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recurring tags into themes by co-occurrence."""
    return tags.tag_themes(read_fact(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and 99th percentile of views, overall and per category."""
    return estimates.approx_view_quantiles(read_fact(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of channels and tags, overall and per category."""
    return estimates.approx_distinct_reach(read_fact(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that make up at least 0.2% of all tag occurrences, with approximate counts."""
    return estimates.approx_frequent_tags(read_fact(spark, data_dir))


def view_drivers_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model views as a function of subscribers, duration, title length and tag count."""
    return view_drivers.view_drivers_model(read_fact(spark, data_dir))


def viral_video_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each newer video's probability of going viral with a model trained on older ones."""
    return viral_scores.viral_video_scores(read_fact(spark, data_dir), TRAINING_CUTOFF)


def exploratory_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for the exploratory charts and return the 10 key findings."""
    return run_exploration(
        read_fact(spark, data_dir), new_work_folder(spark, "exploration")
    )
