"""Linear regression of view counts on video and channel features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log10

from reelmill.operators.moments import Moments, MomentSummary
from reelmill.operators.sizes import create_local_dataframe

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10


def view_drivers_model(fact: DataFrame) -> DataFrame:
    """Fit an OLS model of log views on log subscribers, log duration, title length and tag count.

    A single aggregation computes the covariances, reducing the fit to four linear equations.
    Coefficients are null if the solution is not unique or views are constant.
    """
    views, seconds, subscribers = map(
        col, ("view_count", "duration_seconds", "subscriber_count")
    )
    features = {
        "log_subscribers": log10(subscribers + 1.0),
        "log_duration": log10(seconds),
        "title_length": col("title_length"),
        "tag_count": col("tag_count"),
    }
    valid_df = fact.filter((views > 0) & (seconds > 0) & (subscribers >= 0))
    columns = {**features, "log_views": log10(views)}
    moments = MomentSummary(valid_df, columns).of(list(columns))
    coefficients, r_squared = _solve_least_squares(moments) or (
        [None] * len(columns),
        None,
    )
    count = moments.count if moments else 0
    return create_local_dataframe(
        fact.sparkSession,
        [
            (term, coef, r_squared, count)
            for term, coef in zip(["intercept", *features], coefficients)
        ],
        "term string, coefficient double, r_squared double, video_count bigint",
    )


def _solve_least_squares(moments: Moments | None) -> tuple[list[float], float] | None:
    """Regress the last column on the others and return ``([intercept, *slopes], r_squared)``."""
    if moments is None or not moments.varies.all():
        return None
    stddevs = np.sqrt(np.diag(moments.covariance))
    correlations = moments.covariance / np.outer(stddevs, stddevs)
    feature_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < _COLLINEARITY_TOLERANCE:
        return None
    standardized_coefs = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized_coefs * stddevs[-1] / stddevs[:-1]
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return [float(intercept), *slopes.tolist()], float(standardized_coefs @ target_corr)
