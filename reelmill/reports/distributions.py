"""Exact medians, deciles, box plots and histograms, computed without a global sort.

Functions that take ``rows`` accept fact rows or pre-aggregated totals that retain the target column.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    inline,
    least,
    lit,
    log1p,
    nvl2,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from reelmill.functions.numbers import UNITS_PER_PERCENT, rate_units, integer_divide
from reelmill.operators import totals as T
from reelmill.operators.joins import join_summary
from reelmill.operators.quantiles import (
    RANKED_VALUES,
    VALUE_COUNT,
    compute_order_statistics,
    compute_percentiles,
)
from reelmill.operators.sizes import create_local_dataframe
from reelmill.schemas import INT

MAX_BINS = 200
MEDIAN_METRICS = ("engagement_rate", "view_count", "like_to_view_ratio")
QUARTILES = {"q1": 25, "q2": 50, "q3": 75}


def compute_medians(fact: DataFrame) -> DataFrame:
    """Compute overall median engagement, views and like ratio, plus median engagement by category.

    The overall rows have a null category. All medians share the same two scans.
    """
    return _aggregate_medians(_unpivot_metrics(fact, *MEDIAN_METRICS))


def compute_medians_from_totals(*metric_totals: DataFrame) -> DataFrame:
    """Compute the same result as ``compute_medians`` from pre-aggregated totals.

    Pass totals grouped by each of ``MEDIAN_METRICS``, in order, with the first also by category.
    """
    return _aggregate_medians(
        reduce(DataFrame.union, map(_unpivot_metrics, metric_totals, MEDIAN_METRICS))
    )


def _unpivot_metrics(rows: DataFrame, *metrics: str) -> DataFrame:
    def build_metric_struct(metric: str, category: Column, condition: Column) -> Column:
        value = when(
            condition, col(metric) if metric == "view_count" else rate_units(metric)
        )
        return struct(
            lit(metric).alias("metric"), category.alias("category"), value.alias("v")
        )

    structs = [
        build_metric_struct(metric, lit(None).cast("string"), lit(True))
        for metric in metrics
    ]
    if "engagement_rate" in metrics:
        structs.append(
            build_metric_struct(
                "engagement_rate", col("category"), col("category").isNotNull()
            )
        )
    return rows.select(T.videos_per_row(rows), inline(array(*structs)))


def _aggregate_medians(values_df: DataFrame) -> DataFrame:
    scale = when(col("metric") == "view_count", 1).otherwise(UNITS_PER_PERCENT)
    medians_df = compute_percentiles(
        values_df, "v", {"median": 50}, ["metric", "category"], T.VIDEO_COUNT
    ).select(
        "metric",
        "category",
        (col("median").cast("double") / scale).alias("median_value"),
    )
    placeholder_rows = [(name, None, None) for name in MEDIAN_METRICS]
    placeholders_df = create_local_dataframe(
        values_df.sparkSession, placeholder_rows, medians_df.schema
    )
    grouped = medians_df.union(placeholders_df).groupBy("metric", "category")
    return grouped.agg(F.max("median_value").alias("median_value"))


def compute_engagement_deciles(rows: DataFrame, n: int = 10) -> DataFrame:
    """Compute the engagement range and video count of ``n`` equal-frequency buckets.

    Buckets match ``ntile`` over ascending engagement: remainder rows go to the first buckets.
    Only the order statistics at the bucket boundaries are looked up.
    """

    def get_start_rank(count: Column, bucket: Column) -> Column:
        return (bucket - 1) * integer_divide(count, n) + least(bucket - 1, count % n)

    def get_boundary_ranks(count: Column) -> Column:
        start_ranks = transform(
            sequence(lit(1), lit(n + 1)), lambda b: get_start_rank(count, b)
        )
        return concat(start_ranks, transform(start_ranks, lambda rank: rank - 1))

    count = col(VALUE_COUNT)
    bucket = col("engagement_bucket")
    rates = col(RANKED_VALUES)
    start = get_start_rank(count, bucket)
    stop = get_start_rank(count, bucket + 1)
    buckets = sequence(lit(1), least(lit(n), count).cast(INT))
    values_df = rows.select("engagement_rate", T.videos_per_row(rows))
    return (
        compute_order_statistics(
            values_df, "engagement_rate", get_boundary_ranks, weight=T.VIDEO_COUNT
        )
        .withColumn("engagement_bucket", explode(buckets))
        .select(
            bucket,
            rates[start].alias("bucket_min_engagement"),
            rates[stop - 1].alias("bucket_max_engagement"),
            (stop - start).alias("video_count"),
        )
    )


def compute_box_stats(
    rows: DataFrame, value_col: str = "engagement_rate", group_col: str = "category"
) -> DataFrame:
    """Compute exact quartiles, whiskers (non-outlier min and max) and outlier count per group."""
    inlier_value = when(col("side").isNull(), col(value_col).cast("double"))
    return (
        _with_outlier_side(
            rows.select(group_col, value_col, T.videos_per_row(rows)),
            rows,
            value_col,
            group_col,
        )
        .groupBy(group_col)
        .agg(
            F.sum(T.VIDEO_COUNT).alias("video_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(nvl2("side", col(T.VIDEO_COUNT), lit(0))).alias("outlier_count"),
        )
    )


def find_outliers(
    fact: DataFrame,
    value_col: str = "engagement_rate",
    group_col: str = "category",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the videos outside their group's Tukey fences, with ``side`` set to low or high.

    Passing the table's totals by group and value as ``counts`` saves two scans.
    """
    videos_df = fact.select("video_id", group_col, value_col)
    flagged_df = _with_outlier_side(
        videos_df, fact if counts is None else counts, value_col, group_col
    )
    return flagged_df.dropna(subset="side").select(*videos_df.columns, "side")


def _with_outlier_side(
    videos_df: DataFrame, counts: DataFrame, value_col: str, group_col: str
) -> DataFrame:
    """Flag values more than 1.5 * IQR beyond the quartiles. A value on a fence is not an outlier."""
    videos_df = videos_df.dropna(subset=[group_col, value_col])
    values_df = counts.select(group_col, value_col, T.videos_per_row(counts)).dropna()
    q1 = col("q1")
    q3 = col("q3")
    value = col(value_col)
    fence_offset = (q3 - q1) * lit("1.5").cast("decimal(2,1)")
    # Compute fences as decimals and round once, so they compare equal to doubles of the same value.
    fences_df = compute_percentiles(
        values_df, value_col, QUARTILES, [group_col], T.VIDEO_COUNT
    ).select(
        group_col,
        *(col(name).cast("double") for name in QUARTILES),
        (q1 - fence_offset).cast("double").alias("low_fence"),
        (q3 + fence_offset).cast("double").alias("high_fence"),
    )
    side = when(value < col("low_fence"), "low").when(value > col("high_fence"), "high")
    return join_summary(
        videos_df, fences_df, [group_col], spread_by=videos_df.columns
    ).withColumn("side", side)


def compute_histogram(
    rows: DataFrame, rate_col: str = "engagement_rate", bins: int | None = None
) -> DataFrame:
    """Count videos in equal-width bins of a rate, including empty bins.

    ``bins`` defaults to the larger of the Sturges and Freedman-Diaconis bin counts.
    Binning uses integer arithmetic, so a value on an interior edge always falls in the upper bin.
    The last bin includes its upper edge.
    """
    values_df = rows.select(
        rate_units(rate_col).alias("units"), T.videos_per_row(rows)
    ).dropna()
    percentiles = {"low": 0, "q1": 25, "q3": 75, "high": 100}
    stats = compute_percentiles(
        values_df, "units", percentiles, weight=T.VIDEO_COUNT
    ).first()
    if stats is None:
        return _count_by_bin(values_df, lit(0), [])
    low = int(stats.low)
    span = int(stats.high - stats.low)
    if span == 0:
        bins = 1
    elif bins is None:
        bins = _choose_bin_count(
            stats[VALUE_COUNT], span, Fraction(stats.q3 - stats.q1)
        )
    bin_index = least(
        integer_divide((col("units") - low) * bins, span or 1), lit(bins - 1)
    )
    edges = [
        (low * bins + span * i) / (bins * UNITS_PER_PERCENT) for i in range(bins + 1)
    ]
    return _count_by_bin(values_df, bin_index, edges)


def _choose_bin_count(count: int, span: int, iqr: Fraction) -> int:
    """Return the smallest bin count satisfying Sturges and Freedman-Diaconis, up to ``MAX_BINS``.

    Compares powers instead of taking roots to avoid floating-point error.
    """
    for bins in range(1, MAX_BINS):
        meets_sturges = 2 ** (bins - 1) >= count
        meets_freedman_diaconis = (2 * iqr * bins) ** 3 >= span**3 * count
        if meets_sturges and (meets_freedman_diaconis or iqr == 0):
            return bins
    return MAX_BINS


def compute_log_histogram(
    rows: DataFrame, value_col: str = "view_count", bins: int = 30
) -> DataFrame:
    """Count videos in log-spaced bins of an integer column, ignoring non-positive values."""
    value = col(value_col)
    values_df = rows.filter(value > 0).select(value, T.videos_per_row(rows))
    low, high = values_df.agg(F.min(value), F.max(value)).first()
    if low == high:
        return _count_by_bin(values_df, lit(0), [] if low is None else [float(low)] * 2)
    # Logarithms are inexact, so they only locate the nearest edge; integer comparison picks the bin.
    lower_bounds = [
        _ceil_nth_root(low ** (bins - i) * high**i, bins) for i in range(bins + 1)
    ]
    position = log1p((value - low) / low) * (bins / math.log1p((high - low) / low))
    nearest_edge = rint(position).cast(INT)
    bin_index = when(
        value < get(lit(lower_bounds), nearest_edge), nearest_edge - 1
    ).otherwise(nearest_edge)
    edges = [low * (high / low) ** (i / bins) for i in range(bins)] + [float(high)]
    return _count_by_bin(values_df, least(bin_index, lit(bins - 1)), edges)


def _ceil_nth_root(number: int, degree: int) -> int:
    """Binary search for the smallest integer whose ``degree``-th power is at least ``number``."""
    low = 0
    high = 2 ** (number.bit_length() // degree + 1)
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if mid**degree >= number else (mid, high)
    return high


def _count_by_bin(
    values_df: DataFrame, bin_index: Column, edges: Sequence[float]
) -> DataFrame:
    bins_df = create_local_dataframe(
        values_df.sparkSession,
        [(i + 1, low, high) for i, (low, high) in enumerate(zip(edges, edges[1:]))],
        "bin_no int, bin_low double, bin_high double",
    )
    counts_df = values_df.groupBy((bin_index + 1).cast(INT).alias("bin_no")).agg(
        F.sum(T.VIDEO_COUNT).alias("video_count")
    )
    return (
        bins_df.join(counts_df, "bin_no", "left")
        .fillna({"video_count": 0})
        .orderBy("bin_no")
    )
