"""Derive typed feature columns from the raw string fields of API items."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    hour,
    isnotnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import DataType

from reelmill.functions.lists import clean_tags, list_length
from reelmill.functions.numbers import INTEGER_DECIMAL, parse_counter, rounded_percent
from reelmill.functions.text import word_count
from reelmill.functions.times import parse_duration, weekday_name
from reelmill.schemas import LONG, RATE


def with_video_features(items: DataFrame) -> DataFrame:
    """Add all derived columns of the videos table to valid raw video items."""
    return (
        items.transform(with_upload_time)
        .transform(
            with_counts, dict(view_count=LONG, like_count=LONG, comment_count=LONG)
        )
        .transform(with_duration)
        .transform(with_tags)
        .transform(with_title_features)
        .transform(with_rates)
    )


def with_upload_time(videos: DataFrame) -> DataFrame:
    """Derive ``upload_hour`` and ``upload_day`` in UTC from ``published_at``."""
    published_at = col("published_at")
    return videos.withColumns(
        {"upload_hour": hour(published_at), "upload_day": weekday_name(published_at)}
    )


def with_counts(items: DataFrame, counters: Mapping[str, DataType]) -> DataFrame:
    """Parse string counters as integers. Hidden or unparseable counters become 0."""
    return items.withColumns(
        {
            name: parse_counter(col(name), data_type)
            for name, data_type in counters.items()
        }
    )


def with_duration(videos: DataFrame) -> DataFrame:
    """Replace the ISO ``duration`` with ``duration_seconds``, using 0 if it cannot be parsed."""
    return videos.withColumn("duration_seconds", parse_duration(col("duration"))).drop(
        "duration"
    )


def with_tags(videos: DataFrame) -> DataFrame:
    """Convert the ``tags`` array to a comma-separated string and add ``tag_count``.

    A null or empty array becomes null; an array of only blank tags becomes an empty string.
    """
    tags = col("tags")
    cleaned = videos.withColumn("tags", when(list_length(tags) > 0, clean_tags(tags)))
    return cleaned.withColumns(
        {"tags": array_join(tags, ","), "tag_count": list_length(tags)}
    )


def with_title_features(videos: DataFrame) -> DataFrame:
    """Add the title's length in code points and its word count."""
    title = col("title")
    return videos.withColumns(
        {"title_length": length(title), "title_word_count": word_count(title)}
    )


def with_rates(videos: DataFrame) -> DataFrame:
    """Add engagement (likes plus comments), like and comment rates as percentages of views.

    A rate is 0 if there are no views, and null if it overflows the column type.
    """
    likes = col("like_count")
    comments = col("comment_count")
    return videos.withColumns(
        {
            "engagement_rate": _rate_per_view(likes.cast(INTEGER_DECIMAL) + comments),
            "like_to_view_ratio": _rate_per_view(likes),
            "comment_to_view_ratio": _rate_per_view(comments),
        }
    )


def derived_column_rules(
    overflow: int | None = None,
) -> dict[str, tuple[Column, Column]]:
    """Map each row-level derived column to a non-null check on its inputs and its expression.

    Ratios that overflow the column type are set to ``overflow``.
    """

    def build_ratio_rule(count_col: str) -> tuple[Column, Column]:
        value = coalesce(_rate_per_view(col(count_col)), lit(overflow).cast(RATE))
        return isnotnull("view_count") & isnotnull(count_col), value

    published_at = col("published_at")
    title = col("title")
    return {
        "upload_hour": (published_at.isNotNull(), hour(published_at)),
        "upload_day": (published_at.isNotNull(), weekday_name(published_at)),
        "title_length": (title.isNotNull(), length(title)),
        "title_word_count": (title.isNotNull(), word_count(title)),
        "like_to_view_ratio": build_ratio_rule("like_count"),
        "comment_to_view_ratio": build_ratio_rule("comment_count"),
    }


def _rate_per_view(interactions: Column) -> Column:
    views = col("view_count")
    percent = rounded_percent(interactions, views, RATE.scale)
    return when(views > 0, percent).otherwise(0).try_cast(RATE)
