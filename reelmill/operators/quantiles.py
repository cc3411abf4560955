"""Exact order statistics and percentiles in two scans.

Spark's ``percentile`` holds every distinct value of a group in one task. Here the first scan
builds a histogram of narrow logarithmic buckets, a few thousand per group, to find the buckets
containing the target ranks. The second scan counts individual values within those buckets only.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    floor,
    lit,
    log1p,
    map_from_entries,
    signum,
    size,
    struct,
)

from reelmill.functions.numbers import integer_divide
from reelmill.operators.joins import join_summary

VALUE_COUNT = "value_count"
RANKED_VALUES = "ranked_values"

# Gives each bucket a relative width of about 0.4%.
_BUCKETS_PER_LOG_UNIT = 256


def compute_order_statistics(
    df: DataFrame,
    column: str,
    ranks_fn: Callable[[Column], Column],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the values at the requested ranks among each group's sorted, non-null values.

    ``ranks_fn`` maps a group's value count to an array of zero-based ranks. ``weight`` names a
    column of frequency weights. Each group with non-null values produces one row with its
    ``value_count`` and ``ranked_values``, a map from rank to value.
    """
    value = col(column)
    as_double = value.cast("double")
    values = df.filter(value.isNotNull()).select(
        *group_cols,
        value.alias("_value"),
        (col(weight) if weight else lit(1)).alias("_rows"),
        floor(
            signum(as_double) * log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT
        ).alias("_band"),
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_window = Window.partitionBy(*group_cols, "_band")
    ranks_in_range = F.filter(
        array_distinct(ranks_fn(col(VALUE_COUNT))),
        lambda rank: (rank >= col("_before")) & (rank < col("_before") + col("_rows")),
    )
    target_buckets = (
        values.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_before", F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")
        )
        .withColumn(VALUE_COUNT, F.sum("_rows").over(group_window))
        .filter(size(ranks_in_range) > 0)
        .drop("_rows")
    )
    offset_in_bucket = F.sum("_rows").over(bucket_window.orderBy("_value")) - col(
        "_rows"
    )
    return (
        join_summary(
            values,
            target_buckets,
            [*group_cols, "_band"],
            spread_by=["_value"],
            nulls_match=True,
        )
        .groupBy(*group_cols, VALUE_COUNT, "_band", "_before", "_value")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_before", col("_before") + offset_in_bucket)
        .withColumn("_rank", explode(ranks_in_range))
        .groupBy(*group_cols, VALUE_COUNT)
        .agg(
            map_from_entries(collect_list(struct("_rank", "_value"))).alias(
                RANKED_VALUES
            )
        )
    )


def compute_percentiles(
    df: DataFrame,
    column: str,
    percentiles: Mapping[str, int],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` and linearly interpolated percentiles, named as given.

    Percentile p lies at index p/100 * (n - 1) of the sorted values. For integers and decimals the
    result is an exact decimal, so comparisons against it need no tolerance.
    """

    def get_bounding_ranks(count: Column, percent: int) -> list[Column]:
        scaled_rank = (count - 1) * percent
        return [integer_divide(scaled_rank, 100), integer_divide(scaled_rank + 99, 100)]

    def get_required_ranks(count: Column) -> Column:
        return array(
            *(
                rank
                for p in percentiles.values()
                for rank in get_bounding_ranks(count, p)
            )
        )

    def interpolate(percent: int) -> Column:
        count = col(VALUE_COUNT)
        lower, upper = (
            col(RANKED_VALUES)[rank] for rank in get_bounding_ranks(count, percent)
        )
        fraction = ((count - 1) * percent % 100).cast("decimal(2,0)") * lit(
            Decimal("0.01")
        )
        return lower * (1 - fraction) + upper * fraction

    order_stats = compute_order_statistics(
        df, column, get_required_ranks, group_cols, weight
    )
    percentile_cols = [
        interpolate(percent).alias(name) for name, percent in percentiles.items()
    ]
    return order_stats.select(*group_cols, VALUE_COUNT, *percentile_cols)
