"""Gaussian kernel density estimation (KDE) with Scott's bandwidth, on a min-to-max grid.

Rows are first aggregated into weighted values, and each kernel is evaluated only at nearby grid
points. Evaluation cost therefore scales with the number of distinct values, not of videos.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from reelmill.operators import totals as T
from reelmill.operators.joins import join_summary
from reelmill.reports.estimates import (
    estimate_quantiles_from_sketches,
    build_quantile_sketches,
)
from reelmill.schemas import INT
from reelmill.session import materialize

GRID_POINTS = 200
# Densities below this threshold are reported as 0.
NEGLIGIBLE_DENSITY = 1e-30

# Beyond this many bandwidths a kernel is under 1e-55 of its peak.
_KERNEL_CUTOFF = 16
# At this resolution, replacing values with their bin centroid changes a density by well under 1%.
_BINS_PER_BANDWIDTH = 64

_KDE_PARAM_COLUMNS = ("videos", "low", "high", "bandwidth")


def density(
    rows: DataFrame, rate_col: str = "engagement_rate", num_points: int = GRID_POINTS
) -> DataFrame:
    """Compute the exact KDE curve of a rate, from fact rows or totals grouped by that rate.

    The result is empty if there are fewer than two distinct values.
    """
    value, weight = col("value"), col("weight")
    counts_df = T.aggregate_totals(
        rows.dropna(subset=rate_col), col(rate_col).cast("double").alias("value")
    )
    weighted_df = materialize(
        counts_df.select(value, col(T.VIDEO_COUNT).alias("weight"))
    )
    video_count = F.sum(weight)
    mean = weighted_df.agg(F.sum(weight * value) / F.sum(weight)).scalar()
    stddev = sqrt(try_divide(F.sum(weight * (value - mean) ** 2), video_count - 1))
    kde_params = weighted_df.agg(*_build_kde_param_exprs(video_count, stddev)).first()
    kde_input_df = weighted_df.withColumns(
        {name: lit(kde_params[name]).cast("double") for name in _KDE_PARAM_COLUMNS}
    )
    return _evaluate_kde(
        kde_input_df.filter(col("low") < col("high")), [], num_points
    ).orderBy("point_no")


def compute_violin_stats(
    fact: DataFrame,
    value_col: str = "view_count",
    group_col: str = "performance_tier",
    num_points: int = GRID_POINTS,
) -> DataFrame:
    """Approximate the KDE curve and quartiles of each group with at least two distinct values.

    View counts have high cardinality, so they are binned at a width far below the bandwidth.
    """
    values_df = fact.select(
        group_col, col(value_col).cast("double").alias("value")
    ).dropna()
    param_exprs = _build_kde_param_exprs(F.count("value"), stddev_samp("value"))
    params_df = (
        values_df.groupBy(group_col).agg(*param_exprs).filter(col("low") < col("high"))
    )
    bin_index = floor(
        (col("value") - col("low")) / col("bandwidth") * _BINS_PER_BANDWIDTH
    )
    weighted_df = (
        join_summary(values_df, params_df, [group_col], spread_by=["value"])
        .groupBy(group_col, bin_index.alias("cell"))
        .agg(
            avg("value").alias("value"),
            F.count("*").alias("weight"),
            *(F.max(name).alias(name) for name in _KDE_PARAM_COLUMNS),
        )
    )
    quartiles_df = estimate_quantiles_from_sketches(
        build_quantile_sketches(fact, value_col, group_col), group_col, (25, 50, 75)
    ).select(
        group_col,
        *(col("estimates")[i].cast("double").alias(f"q{i + 1}") for i in range(3)),
    )
    return (
        _evaluate_kde(weighted_df, [group_col], num_points)
        .join(quartiles_df, group_col)
        .orderBy(group_col, "point_no")
    )


def _build_kde_param_exprs(count: Column, stddev: Column) -> list[Column]:
    exprs = (count, F.min("value"), F.max("value"), stddev * F.pow(count, -0.2))
    return [expr.alias(name) for name, expr in zip(_KDE_PARAM_COLUMNS, exprs)]


def _evaluate_kde(
    weighted_df: DataFrame, group_cols: Sequence[str], num_points: int
) -> DataFrame:
    """Sum the weighted kernels at each grid point. Rows must include their group's KDE parameters."""
    value, low, high, bandwidth = (
        col(name) for name in ("value", "low", "high", "bandwidth")
    )
    index, last_index = col("index"), num_points - 1
    step = (high - low) / last_index
    grid_value = when(index == last_index, high).otherwise(low + index * step)

    # Evaluate values near the minimum over the full grid so every grid point has an output row.
    radius = when(value - low < bandwidth / _BINS_PER_BANDWIDTH, high - low).otherwise(
        bandwidth * _KERNEL_CUTOFF
    )
    grid_indices = sequence(
        greatest(floor((value - radius - low) / step), lit(0)).cast(INT),
        least(ceil((value + radius - low) / step), lit(last_index)).cast(INT),
    )
    distance = (grid_value - value) / bandwidth
    scale = col("weight") / (col("videos") * bandwidth * math.sqrt(2 * math.pi))
    kernel_sum = F.sum(scale * exp(-distance * distance / 2))
    return (
        weighted_df.withColumn("index", explode(grid_indices))
        .groupBy(*group_cols, (index + 1).alias("point_no"))
        .agg(
            F.max(grid_value).alias("grid_value"),
            when(kernel_sum >= NEGLIGIBLE_DENSITY, kernel_sum)
            .otherwise(0.0)
            .alias("density"),
        )
    )
