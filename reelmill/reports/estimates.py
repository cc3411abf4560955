"""Sketch-based approximations that need one scan and a shuffle size independent of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmill.functions.lists import distinct_tags
from reelmill.operators.totals import explode_scopes

# A KLL sketch of this size has a rank error under 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def approx_view_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate view count percentiles per category and overall (null category)."""
    sketches_df = explode_scopes(
        build_quantile_sketches(fact, "view_count", "category")
    )
    percentile_estimates = arrays_zip(lit(list(percentiles)), "estimates")
    return (
        estimate_quantiles_from_sketches(sketches_df, "category", percentiles)
        .select("*", inline(percentile_estimates).alias("pct", "views_estimate"))
        .select("category", "pct", "video_count", "views_estimate")
    )


def build_quantile_sketches(
    fact: DataFrame, value_col: str, group_col: str
) -> DataFrame:
    """Build partial KLL sketches of an integer column for each group.

    This avoids ``percentile_approx``, which would merge every partition's digest in a single task.
    """
    sketch = kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE)
    return (
        fact.select(group_col, value_col)
        .dropna(subset=value_col)
        .withColumn("part", _merge_group_id())
        .groupBy(group_col, "part")
        .agg(count("*").alias("videos"), sketch.alias("sketch"))
    )


def estimate_quantiles_from_sketches(
    sketches_df: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``video_count`` and an array of ``estimates``, one per percentile."""
    probabilities = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch"), probabilities
    )
    return sketches_df.groupBy(group_col).agg(
        F.sum("videos").alias("video_count"), estimates.alias("estimates")
    )


def approx_distinct_reach(fact: DataFrame) -> DataFrame:
    """Estimate distinct channel and tag counts per category and overall (null category)."""
    video_tags_df = fact.select(
        "category",
        "channel_id",
        posexplode_outer(distinct_tags(col("tags"))).alias("i", "tag"),
    )
    is_first_video_row = coalesce(col("i"), lit(0)) == 0
    agg_exprs = [
        count_if(is_first_video_row).alias("videos"),
        hll_sketch_agg(
            when(is_first_video_row, xxhash64("channel_id")), _HLL_BITS
        ).alias("ids"),
        hll_sketch_agg("tag", _HLL_BITS).alias("tags"),
    ]
    # Include empty sketches so the overall row is returned even when the table is empty.
    empty_sketches_df = video_tags_df.filter(lit(False)).agg(*agg_exprs)
    grouped = video_tags_df.withColumn("part", _merge_group_id()).groupBy(
        "category", "part"
    )
    return (
        explode_scopes(
            grouped.agg(*agg_exprs).unionByName(
                empty_sketches_df, allowMissingColumns=True
            )
        )
        .groupBy("category")
        .agg(
            F.sum("videos").alias("video_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("channels_estimate"),
            hll_sketch_estimate(hll_union_agg("tags")).alias("tags_estimate"),
        )
    )


def approx_frequent_tags(
    fact: DataFrame, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Find all tags with at least ``min_share`` of tag occurrences and estimate their video counts.

    Estimates are off by at most ``max_error`` of all occurrences, and no returned tag is more than
    that below ``min_share``. A frequent-items sketch with m counters has an error bound of 3.5/m.
    """
    num_counters = math.ceil(3.5 / (max_error / 2))
    threshold = min_share - max_error / 2
    max_results = math.ceil(1 / (min_share - max_error))
    sketch = call_function("approx_top_k_accumulate", "tag", lit(num_counters))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(num_counters))
    return (
        fact.select(explode(distinct_tags(col("tags"))).alias("tag"))
        .withColumn("part", _merge_group_id())
        .groupBy("part")
        .agg(count("*").alias("uses"), sketch.alias("sketch"))
        .groupBy(lit("all"))
        .agg(F.sum("uses").alias("uses"), merged_sketch.alias("sketch"))
        .select(
            "uses",
            inline(call_function("approx_top_k_estimate", "sketch", lit(max_results))),
        )
        .filter(col("count") >= col("uses") * threshold)
        .select(col("item").alias("tag"), col("count").alias("videos_estimate"))
    )


def _merge_group_id() -> Column:
    return spark_partition_id() % _MERGE_GROUPS
