"""Tag reports. Tag matching is case-insensitive and accent-sensitive."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lower,
    split,
    trim,
)

from reelmill.functions.lists import distinct_tags
from reelmill.operators import totals as T
from reelmill.operators.components import connected_components
from reelmill.operators.joins import join_skewed
from reelmill.operators.tag_links import (
    find_similar_tag_pairs,
    build_tag_profiles,
    explode_tag_lists,
)
from reelmill.session import materialize


def get_top_tags(
    fact: DataFrame, n: int = 5, exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Return the ``n`` most frequent tags, counting duplicates within a video.

    The placeholder for missing tags is counted like any other tag unless it is in ``exclude``.
    """
    tag = col("tag")
    return (
        fact.select(explode(split(lower(trim("tags")), ",")).alias("tag"))
        .filter((trim(tag) != "") & ~tag.isin(*exclude))
        .groupBy(tag)
        .agg(count("*").alias("tag_usage_count"))
        .orderBy(desc("tag_usage_count"), tag)
        .limit(n)
    )


def tag_performance(fact: DataFrame, min_videos: int = 5) -> DataFrame:
    """Compute video count, channel count, mean views and mean engagement per tag.

    Tags with fewer than ``min_videos`` videos are excluded.
    """
    video_tags_df = fact.withColumn("tag", explode(distinct_tags(col("tags"))))
    return (
        T.aggregate_totals(video_tags_df, "tag", "channel_id")
        .groupBy("tag")
        .agg(*T.sum_measures(), count("channel_id").alias("channel_count"))
        .filter(col(T.VIDEO_COUNT) >= min_videos)
        .select(
            "tag",
            col(T.VIDEO_COUNT).alias("video_count"),
            "channel_count",
            T.mean_views().alias("avg_views"),
            T.mean_engagement().alias("avg_engagement_rate"),
        )
    )


def tag_themes(
    fact: DataFrame, min_videos: int = 5, similarity: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return the ``theme`` and ``theme_size`` of each tag with at least ``min_videos`` videos.

    Two tags are linked if the Jaccard similarity of their video sets is at least ``similarity``.
    A theme is a connected component of that graph, named after its lexicographically smallest tag.
    """
    tag_occurrences_df = explode_tag_lists(fact)
    profiles_df = materialize(
        build_tag_profiles(tag_occurrences_df, min_videos, similarity)
    )
    components_df = connected_components(
        find_similar_tag_pairs(tag_occurrences_df, profiles_df, similarity)
    )
    tags_df = materialize(
        profiles_df.join(components_df, col("twin") == col("node"), "left").select(
            "tag", "video_count", coalesce("component", "twin").alias("component")
        )
    )
    themes_df = tags_df.groupBy("component").agg(
        F.min("tag").alias("theme"), count("*").alias("theme_size")
    )
    tag_themes_df = join_skewed(tags_df, themes_df, ["component"], spread_by=["tag"])
    return tag_themes_df.select("tag", "video_count", "theme", "theme_size")
