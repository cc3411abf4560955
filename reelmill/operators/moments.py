"""Single-pass means and covariances of multiple columns, for correlations and regressions."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# The aggregation returns one row per null pattern, so at most 2^12 rows are collected.
MAX_COLUMNS = 12

# Centring this many standard deviations from the mean loses four of a double's sixteen digits.
_MAX_OFFSET = 100


@dataclass(frozen=True)
class Moments:
    """Moments of a set of columns, over the rows where all of them are non-null."""

    count: int
    means: np.ndarray
    covariance: np.ndarray
    varies: np.ndarray


class MomentSummary:
    """Compute moments for any subset of the given columns, usually from a single aggregation.

    Sums of products are several times cheaper than a ``covar_pop`` for each pair. For numerical
    stability, each column is first centred on an estimate of its median. If an estimate is too
    far from the mean, the subset is aggregated again, centred on the actual means.
    """

    def __init__(self, rows: DataFrame, columns: Mapping[str, Column]):
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"At most {MAX_COLUMNS} columns can be summarised together."
            )
        self._values = rows.select(
            *(c.cast("double").alias(name) for name, c in columns.items())
        )
        self._sums = _CentredSums(self._values, _estimate_medians(self._values))

    def of(self, names: Sequence[str]) -> Moments | None:
        """Return the moments of ``names`` in order, or None if no row is non-null in them all."""
        moments = self._sums.moments(names)
        if moments is None:
            return None
        offsets = moments.means - [self._sums.centres[name] for name in names]
        exceeds_max_offset = offsets**2 > np.diag(moments.covariance) * _MAX_OFFSET**2
        if (exceeds_max_offset & moments.varies).any():
            means = dict(zip(names, moments.means.tolist()))
            return _CentredSums(self._values, means).moments(names)
        return moments


class _CentredSums:
    def __init__(self, df: DataFrame, centres: Mapping[str, float]):
        self.centres = centres
        self._names = names = list(centres)
        null_bitmask = " + ".join(
            f"int({x} IS NULL) * {2**i}" for i, x in enumerate(names)
        )
        lower_triangle = [(x, y) for i, x in enumerate(names) for y in names[: i + 1]]
        self._parts = (
            df.withColumns(
                {name: col(name) - centre for name, centre in centres.items()}
            )
            .groupBy(expr(null_bitmask).alias("missing"))
            .agg(
                F.count("*").alias("rows"),
                _to_array_column(f"sum({x})" for x in names).alias("sums"),
                _to_array_column(f"min({x})" for x in names).alias("lows"),
                _to_array_column(f"max({x})" for x in names).alias("highs"),
                _to_array_column(f"sum({x} * {y})" for x, y in lower_triangle).alias(
                    "products"
                ),
            )
            .orderBy("missing")
            .take(2**MAX_COLUMNS)
        )

    def moments(self, names: Sequence[str]) -> Moments | None:
        indices = [self._names.index(name) for name in names]
        partial_aggs = [
            p for p in self._parts if not any(p.missing >> i & 1 for i in indices)
        ]
        if not partial_aggs:
            return None

        def stack_field(field: str) -> np.ndarray:
            return np.array([agg[field] for agg in partial_aggs], dtype=float)

        num_cols = len(self._names)
        count = sum(agg.rows for agg in partial_aggs)
        products = np.empty((num_cols, num_cols))
        rows, columns = np.tril_indices(num_cols)
        products[rows, columns] = products[columns, rows] = stack_field("products").sum(
            axis=0
        )
        offsets = stack_field("sums").sum(axis=0) / count
        return Moments(
            count=count,
            means=(offsets + list(self.centres.values()))[indices],
            covariance=(products / count - np.outer(offsets, offsets))[
                np.ix_(indices, indices)
            ],
            varies=(stack_field("lows").min(axis=0) < stack_field("highs").max(axis=0))[
                indices
            ],
        )


def _estimate_medians(df: DataFrame) -> dict[str, float]:
    head = df.take(101)
    samples = {
        name: [row[name] for row in head if row[name] is not None]
        for name in df.columns
    }
    return {
        name: float(np.median(values)) if values else 0.0
        for name, values in samples.items()
    }


def _to_array_column(agg_exprs: Iterable[str]) -> Column:
    return expr(f"array({', '.join(agg_exprs)})")
