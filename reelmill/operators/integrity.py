"""Integrity checks for constraints that a database would enforce but Parquet does not.

The jobs maintain these constraints. The checks are for tables loaded or edited by other means.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from reelmill.operators.cleaning import (
    duration_category,
    passes_cleaning,
    performance_tier,
)
from reelmill.operators.features import derived_column_rules
from reelmill.operators.ingest import with_channel_check
from reelmill.schemas import KEYS

# Maps each derived column to the name of the rule that validates it.
_RULES = {
    "upload_hour": "hour_matches_time",
    "upload_day": "day_matches_time",
    "title_length": "length_matches_title",
    "title_word_count": "words_match_title",
    "like_to_view_ratio": "ratio_matches_likes",
    "comment_to_view_ratio": "ratio_matches_comments",
}


def table_integrity(
    channels: DataFrame, videos: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return the ``row_count`` and number of violations for each table and rule.

    A derived column violates its rule if its inputs are known but its value is wrong or missing.
    """
    fact_conditions = {
        **_video_violation_conditions(overflow=0),
        "passes_cleaning": ~passes_cleaning(),
        "tier_matches_views": ~performance_tier().eqNullSafe(col("performance_tier")),
        "class_matches_duration": ~duration_category().eqNullSafe(
            col("duration_category")
        ),
    }
    violation_counts = [
        _count_violations(channels, "channels", {}),
        _count_violations(
            with_channel_check(videos, channels),
            "videos",
            _video_violation_conditions(overflow=None),
        ),
        _count_violations(
            with_channel_check(fact, channels), "videos_cleaned", fact_conditions
        ),
    ]
    return reduce(DataFrame.union, violation_counts)


def _video_violation_conditions(overflow: int | None) -> dict[str, Column]:
    mismatches = {
        _RULES[name]: has_inputs & ~expected.eqNullSafe(col(name))
        for name, (has_inputs, expected) in derived_column_rules(overflow).items()
    }
    return {"channel_is_stored": ~col("has_channel"), **mismatches}


def _count_violations(
    df: DataFrame, table: str, conditions: Mapping[str, Column]
) -> DataFrame:
    (key,) = KEYS[table]
    counts = {
        "key_is_filled": count_if(col(key).isNull()),
        "key_is_unique": count(key) - count_distinct(key),
        **{rule: count_if(condition) for rule, condition in conditions.items()},
    }
    return (
        df.agg(
            count("*").alias("row_count"),
            *(c.alias(rule) for rule, c in counts.items())
        )
        .unpivot("row_count", list(counts), "rule", "violations")
        .select(lit(table).alias("table_name"), "rule", "row_count", "violations")
    )
