"""Pearson correlations between measures. A correlation is null if either column is constant."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from reelmill.functions.aggregates import pearson_corr
from reelmill.operators.moments import Moments, MomentSummary
from reelmill.operators.ranking import sample_by_hash
from reelmill.operators.sizes import create_local_dataframe

MEASURES = (
    "view_count",
    "like_count",
    "comment_count",
    "duration_seconds",
    "title_length",
    "tag_count",
    "engagement_rate",
    "subscriber_count",
)
KEY_PAIRS = (("view_count", "like_count"), ("subscriber_count", "view_count"))
STRONG_CORRELATION_THRESHOLD = 0.5


def compute_correlation(fact: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the Pearson correlation of two columns where both are non-null."""
    return fact.agg(*_build_correlation_exprs(x, y))


def video_correlations(
    fact: DataFrame, pairs: Sequence[tuple[str, str]] = KEY_PAIRS
) -> DataFrame:
    """Compute the Pearson correlation for each of a few column pairs in a single scan."""
    pair_structs = [
        struct(
            lit(x).alias("x_column"),
            lit(y).alias("y_column"),
            *_build_correlation_exprs(x, y)
        )
        for x, y in pairs
    ]
    return fact.agg(array(*pair_structs).alias("entries")).select(inline("entries"))


def _build_correlation_exprs(x: str, y: str) -> list[Column]:
    both_not_null = col(x).isNotNull() & col(y).isNotNull()
    r = pearson_corr(col(x), col(y))
    return [count_if(both_not_null).alias("pair_count"), r.alias("pearson_r")]


def channel_correlation(channel_reach: DataFrame) -> DataFrame:
    """Return one row with the channel-level correlation between subscribers and mean views.

    Expects the output of ``channel_reach``.
    """
    correlation = compute_correlation(
        channel_reach, "subscriber_count", "avg_video_views"
    )
    return correlation.withColumnRenamed("pair_count", "channel_count")


def correlation_matrix(fact: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the correlation of each ordered column pair over rows where both are non-null."""
    summary = MomentSummary(fact, {name: col(name) for name in columns})
    cells = []
    for x, y in product(columns, repeat=2):
        moments = summary.of(sorted([x, y]))
        r = _pearson_from_moments(moments)
        is_strong = r is not None and abs(r) > STRONG_CORRELATION_THRESHOLD
        cells.append((x, y, moments.count if moments else 0, r, is_strong))
    return create_local_dataframe(
        fact.sparkSession,
        cells,
        "x_column string, y_column string, pair_count bigint, pearson_r double, is_strong boolean",
    )


def _pearson_from_moments(moments: Moments | None) -> float | None:
    if moments is None or not moments.varies.all():
        return None
    (var_x, cov_xy), (_, var_y) = moments.covariance
    return max(-1.0, min(1.0, float(cov_xy / math.sqrt(var_x * var_y))))


def sample_scatter_points(
    fact: DataFrame,
    x: str = "view_count",
    y: str = "like_count",
    hue: str = "category",
    size: int = 2000,
    matrix: DataFrame | None = None,
) -> DataFrame:
    """Return a deterministic sample of ``size`` points, each with the correlation over all videos.

    Selects the videos whose IDs have the smallest MD5 digests, so the sample is independent of row
    order and changes little as the table grows. Pass the output of ``correlation_matrix``
    as ``matrix`` to avoid two scans.
    """
    points = fact.select("video_id", hue, x, y).dropna()
    if matrix is None:
        correlation = compute_correlation(fact, x, y).first()
    else:
        correlation = matrix.filter(
            (col("x_column") == x) & (col("y_column") == y)
        ).first()
    sample = sample_by_hash(points, "video_id", size, correlation.pair_count)
    return sample.withColumn("pearson_r", lit(correlation.pearson_r).cast("double"))
