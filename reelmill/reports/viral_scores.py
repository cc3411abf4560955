"""Predict the probability that a video reaches the viral tier from upload-time features.

The model is an additive logistic regression. Its main effect is linear in the channel's log
subscriber count. Each binned upload feature then adds a per-bin offset to the log-odds.

Training takes a single scan, which counts videos by feature, feature bin and subscriber bin. This
yields at most tens of thousands of rows regardless of table size. The counts are integers, so the
fitted model does not depend on row or task order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    greatest,
    lit,
    log10,
    pmod,
    posexplode,
    rint,
    when,
)

from reelmill.functions.times import utc_literal, weekday_number

_NUM_FEATURE_BINS = 64
_BINS_PER_DECADE = 10
# Prior standard deviations of the weights, in log-odds. The subscriber effect may be large, while
# feature offsets are shrunk toward zero unless enough videos support them.
_MAIN_PRIOR, _TRAIT_PRIOR = 5.0, 0.15
# Features are fitted independently, so down-weight them to avoid double-counting correlated ones.
_FEATURE_WEIGHT = 0.5
_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class ViralModel:
    """Log-odds coefficients: an intercept, a log10 subscriber slope and per-bin feature offsets."""

    base: float
    per_decade: float = 0.0
    if_subscribers_hidden: float = 0.0
    offsets: Sequence[Sequence[float]] = ()

    def probability(self) -> Column:
        """Return the predicted probability for a fact row. The result is never null."""
        log_subscribers = _log_transform("subscriber_count")
        main_effect = when(
            log_subscribers > 0, log_subscribers * self.per_decade
        ).otherwise(self.if_subscribers_hidden)
        feature_offsets = (
            get(_double_array_literal(row), bin_idx)
            for row, bin_idx in zip(self.offsets, _bin_features())
        )
        return 1 / (1 + exp(-sum(feature_offsets, main_effect + self.base)))


def viral_video_scores(fact_df: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on videos published before the cutoff and score those published at or after it."""
    is_training_row = col("published_at") < utc_literal(training_cutoff)
    model = fit_viral_model(fact_df.filter(is_training_row))
    return fact_df.filter(~is_training_row).select(
        "video_id",
        model.probability().alias("viral_score"),
        _is_viral().alias("is_viral"),
    )


def fit_viral_model(fact_df: DataFrame) -> ViralModel:
    """Fit the model on all rows, falling back to a smoothed base rate if either class is absent."""
    subscriber_bin = rint(_log_transform("subscriber_count") * _BINS_PER_DECADE).alias(
        "step"
    )
    counts_df = (
        fact_df.select(
            "*",
            subscriber_bin,
            posexplode(array(*_bin_features())).alias("trait", "level"),
        )
        .groupBy("trait", "level", "step")
        .agg(count("*"), count_if(_is_viral()))
    )
    feature_idx, bin_idx, subscriber_bins, video_counts, viral_counts = (
        np.array(sorted(counts_df.collect()), int).reshape(-1, 5).T
    )
    # The counts for any single feature include each video exactly once.
    is_first_feature = feature_idx == 0
    total_viral = viral_counts[is_first_feature].sum()
    total_non_viral = (video_counts - viral_counts)[is_first_feature].sum()
    if not total_viral or not total_non_viral:
        return ViralModel(math.log((total_viral + 1) / (total_non_viral + 1)))

    design_matrix = np.column_stack(
        [
            np.ones(len(subscriber_bins)),
            subscriber_bins / _BINS_PER_DECADE,
            subscriber_bins == 0,
        ]
    )
    weights = _fit_logistic_regression(
        design_matrix[is_first_feature],
        video_counts[is_first_feature],
        viral_counts[is_first_feature],
    )
    probs = _sigmoid(design_matrix @ weights)
    residuals, fisher_information = np.zeros(
        (2, feature_idx.max() + 1, _NUM_FEATURE_BINS)
    )
    np.add.at(residuals, (feature_idx, bin_idx), viral_counts - video_counts * probs)
    np.add.at(
        fisher_information, (feature_idx, bin_idx), video_counts * probs * (1 - probs)
    )
    offsets = _FEATURE_WEIGHT * residuals / (fisher_information + _TRAIT_PRIOR**-2)
    return ViralModel(*weights.tolist(), offsets.tolist())


def _fit_logistic_regression(
    design_matrix: np.ndarray, video_counts: np.ndarray, viral_counts: np.ndarray
) -> np.ndarray:
    weights = np.zeros(design_matrix.shape[1])
    penalty = np.eye(design_matrix.shape[1]) * _MAIN_PRIOR**-2
    for _ in range(_NEWTON_ITERATIONS):
        probs = _sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (viral_counts - video_counts * probs) - penalty @ weights
        )
        neg_hessian = (
            design_matrix.T * video_counts * probs * (1 - probs)
        ) @ design_matrix + penalty
        weights += np.linalg.solve(neg_hessian, gradient)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_features() -> list[Column]:
    """Map each feature to a bin below ``_NUM_FEATURE_BINS``, hashing the unbounded categories."""
    numeric_columns = ("duration_seconds", "title_length", "tag_count")
    bins = [
        pmod(F.hash("category"), lit(_NUM_FEATURE_BINS)),
        coalesce(pmod("upload_hour", lit(24)), lit(24)) / 3,
        weekday_number(col("upload_day")),
        *(rint(_log_transform(name) * 3) for name in numeric_columns),
    ]
    return [bin_idx.cast("int") for bin_idx in bins]


def _log_transform(column_name: str) -> Column:
    return log10(greatest(col(column_name), lit(0)) + 1.0)


def _double_array_literal(values: Sequence[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def _is_viral() -> Column:
    return col("performance_tier").eqNullSafe("Viral")
