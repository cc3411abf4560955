"""Jobs that compute multiple reports from one fact table snapshot and write them as one result set.

The table is not cached, because rereading a few Parquet columns is cheaper. Instead, reports that
only need totals reuse the same materialized aggregates, and so share a scan.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from reelmill.operators import totals as T
from reelmill.operators.sizes import create_local_dataframe
from reelmill.reports import (
    categories,
    channels,
    correlations,
    densities,
    distributions,
    overview,
    tags,
    timing,
    videos,
)
from reelmill.reports.insights import key_insights
from reelmill.reports.videos import VideoFilter
from reelmill.session import run_concurrently
from reelmill.sources.results import (
    add_results,
    new_results,
    count_result_rows,
    write_results,
)

_CATEGORY_ENGAGEMENT_GRAIN = ("category", "engagement_rate")


def run_standard_reports(
    fact: DataFrame, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Write the twenty standard reports and return each one's number, name and row count."""
    as_of = as_of or datetime.now(timezone.utc)
    by_channel, slices, by_rate, by_day, by_title_length = _materialize_report_totals(
        timing.truncate_published_at(fact, as_of),
        _CATEGORY_ENGAGEMENT_GRAIN,
        ("category", "published_at"),
        ("title_length",),
    )
    reports = {
        "top_videos_per_category": lambda: videos.top_videos_per_category(fact),
        "category_averages": lambda: categories.category_averages(slices),
        "views_by_hour": lambda: timing.views_by_hour(slices),
        "engagement_by_day": lambda: timing.engagement_by_day(slices),
        "tier_crosstab": lambda: categories.tier_crosstab(slices),
        "top_channels_by_engagement": lambda: channels.top_channels_by_engagement(
            by_channel
        ),
        "weekly_growth": lambda: timing.compute_weekly_growth(by_day),
        "channel_rank_by_views": lambda: channels.channel_rank_by_views(by_channel),
        "running_video_total": lambda: timing.running_video_total(by_day),
        "above_category_average": lambda: videos.above_category_average(fact, slices),
        "channels_above_category": lambda: channels.channels_above_category(by_channel),
        "top_tags": lambda: tags.get_top_tags(fact),
        "engagement_deciles": lambda: distributions.compute_engagement_deciles(by_rate),
        "views_by_title_length": lambda: videos.views_by_title_length(by_title_length),
        "consistent_channels": lambda: channels.consistent_channels(fact),
        "category_view_share": lambda: categories.category_view_share(slices),
        "recent_vs_older": lambda: timing.recent_vs_older(by_day, as_of),
        "duration_performance": lambda: videos.duration_performance(slices),
        "top_channel_quintile": lambda: channels.top_channel_quintile(by_channel),
        "category_scorecard": lambda: categories.build_scorecard_from_totals(
            by_channel, slices
        ),
    }
    spark = fact.sparkSession
    row_counts = count_result_rows(spark, write_results(spark, folder, reports))
    report_numbers = create_local_dataframe(
        spark, list(enumerate(reports, 1)), "report_no int, name string"
    )
    summary = report_numbers.join(row_counts, "name").withColumnRenamed(
        "name", "report_name"
    )
    return summary.select("report_no", "report_name", "row_count").orderBy("report_no")


def refresh_dashboard(
    fact: DataFrame, folder: str, explorer_filter: VideoFilter = VideoFilter()
) -> DataFrame:
    """Write the dashboard panels and return each one's page, name and row count.

    A null upload hour defaults to 0 in all panels.
    """
    fact = timing.with_default_hour(fact)
    by_channel, slices, by_rate = _materialize_report_totals(
        fact, _CATEGORY_ENGAGEMENT_GRAIN
    )
    slices_with_category = slices.dropna(subset="category")
    pages = {
        "sidebar": {"dataset_status": lambda: overview.dataset_status(fact)},
        "overview": {
            "dashboard_overview": lambda: overview.dashboard_overview(slices),
            "video_counts_by_dimension": lambda: overview.count_by(slices),
            "category_averages": lambda: categories.category_averages(
                slices_with_category
            ),
        },
        "timing": {
            "engagement_heatmap": lambda: timing.engagement_heatmap(slices),
            "best_upload_slot": lambda: timing.get_best_slot(slices),
            "views_by_hour": lambda: timing.views_by_hour(slices),
            "day_ranking": lambda: timing.day_ranking(slices),
        },
        "leaderboard": {
            "channel_leaderboard": lambda: channels.leaderboard(by_channel),
            "top_channels_by_views": lambda: channels.top_channels_by_views(by_channel),
            "rising_stars": lambda: channels.get_rising_star_channels(by_channel),
        },
        "explorer": {
            "explore_videos": lambda: videos.explore_videos(fact, explorer_filter)
        },
        "deep_dive": {
            "category_deep_dive": lambda: categories.category_deep_dive(
                fact, slices=slices
            ),
            "engagement_box_stats": lambda: distributions.compute_box_stats(by_rate),
        },
    }
    spark = fact.sparkSession
    panels = {
        name: compute for page in pages.values() for name, compute in page.items()
    }
    row_counts = count_result_rows(spark, write_results(spark, folder, panels))
    page_panels = [(page, name) for page, names in pages.items() for name in names]
    summary = create_local_dataframe(
        spark, page_panels, "page string, name string"
    ).join(row_counts, "name")
    return summary.withColumnRenamed("name", "panel").select(
        "page", "panel", "row_count"
    )


def run_exploration(fact: DataFrame, folder: str) -> DataFrame:
    """Write the exploratory chart data and the ten key insights, and return the insights.

    Groups with a null key are excluded because the charts cannot display them.
    """
    by_channel, slices, by_rate, by_views, by_like_ratio = _materialize_report_totals(
        fact,
        _CATEGORY_ENGAGEMENT_GRAIN,
        ("view_count",),
        ("like_to_view_ratio",),
        beside_channel="subscriber_count",
    )
    slices_with_category = slices.dropna(subset="category")
    slices_with_hour = slices.dropna(subset="upload_hour")
    channels_with_name = by_channel.dropna(subset="channel_name")
    charts = {
        "engagement_histogram": lambda: distributions.compute_histogram(by_rate),
        "engagement_box_stats": lambda: distributions.compute_box_stats(by_rate),
        "engagement_outliers": lambda: distributions.find_outliers(
            fact, counts=by_rate
        ),
        "engagement_density": lambda: densities.density(by_rate),
        "medians": lambda: distributions.compute_medians_from_totals(
            by_rate, by_views, by_like_ratio
        ),
        "views_log_histogram": lambda: distributions.compute_log_histogram(by_views),
        "views_violin": lambda: densities.compute_violin_stats(fact),
        "correlation_matrix": lambda: correlations.correlation_matrix(fact),
        "most_viewed_videos": lambda: videos.most_viewed_videos(fact, slices=slices),
        "engagement_heatmap": lambda: timing.engagement_heatmap(slices),
        "views_by_hour": lambda: timing.views_by_hour(slices_with_hour),
        "videos_by_weekday": lambda: overview.count_by(slices, ("upload_day",)),
        "category_averages": lambda: categories.category_averages(slices_with_category),
        "viral_share_by_category": lambda: categories.viral_share_by_category(slices),
        "top_channels_by_engagement": lambda: channels.top_channels_by_engagement(
            channels_with_name, 15, 1
        ),
        "channel_reach": lambda: channels.channel_reach(by_channel),
        "steadiest_channels": lambda: channels.get_lowest_sample_stddev_channels(fact),
    }
    with new_results(fact.sparkSession, folder) as write_result:
        results = add_results(fact.sparkSession, write_result, charts)
        reach = results["channel_reach"]
        matrix = results["correlation_matrix"]
        derived_reports = {
            "views_likes_scatter": lambda: correlations.sample_scatter_points(
                fact, matrix=matrix
            ),
            "channel_correlation": lambda: correlations.channel_correlation(reach),
            "key_insights": lambda: key_insights(
                slices,
                medians=results["medians"],
                steadiest_channels=results["steadiest_channels"],
                most_viewed_videos=results["most_viewed_videos"],
                correlation_matrix=matrix,
            ),
        }
        return add_results(fact.sparkSession, write_result, derived_reports)[
            "key_insights"
        ].orderBy("insight_no")


def _materialize_report_totals(
    fact: DataFrame, *grains: Sequence[str], beside_channel: str = "category"
) -> list[DataFrame]:
    """Materialize totals by channel (these grow with the table), by slice and by each grain."""
    tasks = [
        lambda: T.channel_totals(fact, beside_channel),
        lambda: T.materialize_totals(fact, T.SLICE_KEYS, *grains),
    ]
    by_channel, grain_totals = run_concurrently(fact.sparkSession, tasks)
    return [by_channel, *grain_totals]
