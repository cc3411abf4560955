"""Repair fact rows in place, including historical rows that cleaning no longer processes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when, zeroifnull

from reelmill.operators.cleaning import duration_category, performance_tier
from reelmill.operators.features import derived_column_rules
from reelmill.operators.joins import join_skewed
from reelmill.schemas import FACT

_CHANNEL_STRING_COLUMNS = ("channel_name", "country")
_CHANNEL_COUNT_COLUMNS = (
    "subscriber_count",
    "total_video_count",
    "total_channel_views",
)


def get_repaired_rows(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Return only the fact rows that need repair, with their corrected values.

    Channel attributes are refreshed if the channel exists in ``channels``, and derived columns are
    recomputed wherever all their inputs are known. The capped engagement rate is left unchanged.
    """
    channel_struct = struct(
        *_CHANNEL_STRING_COLUMNS,
        *(zeroifnull(c).alias(c) for c in _CHANNEL_COUNT_COLUMNS)
    )
    channel_lookup = channels.select("channel_id", channel_struct.alias("channel"))
    channel = col("channel")
    channel_cols = _CHANNEL_STRING_COLUMNS + _CHANNEL_COUNT_COLUMNS
    rules = {
        **{name: (channel.isNotNull(), channel[name]) for name in channel_cols},
        **derived_column_rules(overflow=0),
        "performance_tier": (isnotnull("view_count"), performance_tier()),
        "duration_category": (isnotnull("duration_seconds"), duration_category()),
    }
    return (
        join_skewed(
            fact, channel_lookup, ["channel_id"], "left", spread_by=["video_id"]
        )
        .withColumn("before", struct(*rules))
        .withColumns(
            {name: when(*rule).otherwise(col(name)) for name, rule in rules.items()}
        )
        .filter(~struct(*rules).eqNullSafe(col("before")))
        .select(FACT.names)
    )
