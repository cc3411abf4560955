"""The ten key findings of the exploratory analysis."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, format_string, lit

from reelmill.operators import totals as T
from reelmill.operators.sizes import create_local_dataframe
from reelmill.reports.overview import get_best_group
from reelmill.reports.timing import get_best_slot

# Finding descriptions, ordered by insight_no.
FINDINGS = (
    "Category with the highest mean engagement",
    "Category with the highest mean views",
    "Percent of videos that are viral",
    "Upload slot with the highest mean engagement",
    "Median engagement",
    "Median like ratio",
    "Duration class with the highest mean engagement",
    "Channel whose views deviate least",
    "Percent of all views in the most viewed videos",
    "Correlation of subscribers and views",
)


def key_insights(
    rows: DataFrame,
    *,
    medians: DataFrame,
    steadiest_channels: DataFrame,
    most_viewed_videos: DataFrame,
    correlation_matrix: DataFrame,
) -> DataFrame:
    """Build one ``(insight_no, label, figure)`` row per entry in ``FINDINGS``.

    Undefined values are null. Findings that would need a separate scan are read from the
    precomputed reports passed as keyword arguments.
    """

    def select_with_null_label(df: DataFrame, value: Column | str) -> DataFrame:
        return df.select(lit(None), value)

    def get_overall_median(metric: str) -> DataFrame:
        overall_df = medians.filter(
            (col("metric") == metric) & col("category").isNull()
        )
        return select_with_null_label(overall_df, "median_value")

    slot_label = format_string("%s %d:00", *T.SLOT_KEYS)
    lowest_stddev_df = (
        steadiest_channels.dropna()
        .orderBy("stddev_view_count", *T.CHANNEL_KEYS)
        .limit(1)
    )
    subscriber_view_corr_df = correlation_matrix.filter(
        (col("x_column") == "subscriber_count") & (col("y_column") == "view_count")
    )
    finding_dfs = [
        get_best_group(rows, "category", T.mean_engagement()),
        get_best_group(rows, "category", T.mean_views()),
        select_with_null_label(T.aggregate_totals(rows), T.viral_percent()),
        get_best_slot(rows).select(slot_label, "avg_engagement"),
        get_overall_median("engagement_rate"),
        get_overall_median("like_to_view_ratio"),
        get_best_group(rows, "duration_category", T.mean_engagement()),
        lowest_stddev_df.select("channel_name", "stddev_view_count"),
        select_with_null_label(
            most_viewed_videos, coalesce(F.max("top_share_pct"), lit(0.0))
        ),
        select_with_null_label(subscriber_view_corr_df, "pearson_r"),
    ]
    insight_numbers = range(1, len(finding_dfs) + 1)
    placeholders_df = create_local_dataframe(
        rows.sparkSession,
        [(number, None, None) for number in insight_numbers],
        "insight_no int, label string, figure double",
    )
    numbered_dfs = [
        df.select(lit(number), "*") for number, df in zip(insight_numbers, finding_dfs)
    ]
    return (
        reduce(DataFrame.union, numbered_dfs, placeholders_df)
        .groupBy("insight_no")
        .agg(F.max("label").alias("label"), F.max("figure").alias("figure"))
    )


def with_finding_descriptions(insights_df: DataFrame) -> DataFrame:
    """Replace ``insight_no`` in ``key_insights`` output with its ``finding`` description."""
    finding = element_at(lit(list(FINDINGS)), col("insight_no")).alias("finding")
    return insights_df.orderBy("insight_no").select(finding, "label", "figure")
