"""Additive aggregates of the fact table, used to derive counts, sums, means and shares.

Totals can be rolled up to a coarser grain. A report built on them therefore accepts either fact
rows or totals that retain its grouping columns, which lets a job scan the table once for many
reports. Spark's column pruning drops unused measures all the way down to the scan.

Rates are summed as scaled integers and divided once, so equal means produce identical doubles
and ties can be broken deterministically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    grouping,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from reelmill.functions.numbers import UNITS_PER_PERCENT, percent, rate_units_sql
from reelmill.session import materialize, new_work_folder
from reelmill.sources.folders import exists

VIDEO_COUNT = "n_videos"
VIRAL_VIDEO_COUNT = "n_viral"
NON_NULL_VIEWS_COUNT = "n_views"
SCALED_ENGAGEMENT_SUM = "sum_engagement"
NON_NULL_ENGAGEMENT_COUNT = "n_engagement"

# Reports group channels by both ID and name, since older rows may still have a previous name.
CHANNEL_KEYS = ("channel_id", "channel_name")
SLOT_KEYS = ("upload_day", "upload_hour")
SLICE_KEYS = ("category", "performance_tier", "duration_category", *SLOT_KEYS)

# Summing views' high and low bits separately is exact up to 2^83 and several times faster than decimal.
_LOW_BITS = 20

_FACT_MEASURES = {
    VIDEO_COUNT: "count(*)",
    VIRAL_VIDEO_COUNT: "count_if(performance_tier = 'Viral')",
    "sum_views_high": f"sum(shiftright(view_count, {_LOW_BITS}))",
    "sum_views_low": f"sum(view_count & {2**_LOW_BITS - 1})",
    NON_NULL_VIEWS_COUNT: "count(view_count)",
    SCALED_ENGAGEMENT_SUM: f"sum({rate_units_sql('engagement_rate')})",
    NON_NULL_ENGAGEMENT_COUNT: "count(engagement_rate)",
    "sum_like_ratio": f"sum({rate_units_sql('like_to_view_ratio')})",
    "n_like_ratio": "count(like_to_view_ratio)",
}


def aggregate_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate fact rows, or roll up finer-grained totals, grouped by ``keys``."""
    return df.groupBy(*keys).agg(*_build_measure_exprs(df))


def aggregate_by_grouping_sets(
    df: DataFrame, *grouping_sets: Sequence[str]
) -> DataFrame:
    """Aggregate several grains in one pass. ``by_<key>`` flags the rows grouped by that key."""
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    flags = [(grouping(key) == 0).alias(f"by_{key}") for key in keys]
    return df.groupingSets([list(keys) for keys in grouping_sets], *keys).agg(
        *flags, *_build_measure_exprs(df)
    )


def aggregate_by_scope(
    df: DataFrame, *keys: str, scope: Sequence[str] = ("category",)
) -> DataFrame:
    """Aggregate by ``keys`` within each non-null ``scope``, and overall with a null scope."""
    return aggregate_totals(
        explode_scopes(aggregate_totals(df, *scope, *keys), scope), *scope, *keys
    )


def slice_totals(fact: DataFrame) -> DataFrame:
    """Materialize totals by category, tier, duration category and upload slot for reuse."""
    return materialize(aggregate_totals(fact, *SLICE_KEYS))


def materialize_totals(
    fact: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Materialize totals for several distinct grouping sets in a single scan."""
    spark = fact.sparkSession
    totals_df = aggregate_by_grouping_sets(fact, *grouping_sets)
    flags = [name for name in totals_df.columns if name.startswith("by_")]
    # Partition by grain so that a coarse grain is read on its own and gets a small size estimate.
    grain_col = concat_ws("", *(col(flag).cast("int") for flag in flags))
    folder = new_work_folder(spark, "totals")
    totals_df.withColumn("grain", grain_col).drop(*flags).write.partitionBy(
        "grain"
    ).parquet(folder)

    def read_grain(keys: Sequence[str]) -> DataFrame:
        grain_id = "".join(str(int(flag.removeprefix("by_") in keys)) for flag in flags)
        path = f"{folder}/grain={grain_id}"
        schema = totals_df.select(*keys, *_FACT_MEASURES).schema
        return spark.read.schema(schema).parquet(
            path if exists(spark, path) else folder
        )

    return [read_grain(keys) for keys in grouping_sets]


def channel_totals(fact: DataFrame, beside: str = "category") -> DataFrame:
    """Materialize totals by channel and the ``beside`` column for reuse in channel rankings."""
    return materialize(aggregate_totals(fact, beside, *CHANNEL_KEYS))


def explode_scopes(df: DataFrame, scope: Sequence[str] = ("category",)) -> DataFrame:
    """Emit each row with a null (overall) scope, and again with its own scope if non-null."""
    has_scope = expr(" AND ".join(f"{name} IS NOT NULL" for name in scope) or "false")
    scope_flags = when(has_scope, lit([False, True])).otherwise(lit([False]))
    scope_cols = {name: when(col("is_own"), col(name)) for name in scope}
    return (
        df.withColumn("is_own", explode(scope_flags))
        .withColumns(scope_cols)
        .drop("is_own")
    )


def videos_per_row(df: DataFrame) -> Column:
    """Return the number of videos per row: the video count for totals, or 1 for fact rows."""
    return (col(VIDEO_COUNT) if VIDEO_COUNT in df.columns else lit(1)).alias(
        VIDEO_COUNT
    )


def total_views(data_type: str = "decimal(28,0)") -> Column:
    """Return the total views of a totals row. Reports that output this value use ``bigint``."""
    return col("sum_views_high").cast(data_type) * 2**_LOW_BITS + col("sum_views_low")


def mean_views() -> Column:
    """Return the mean view count of a totals row."""
    return try_divide(total_views("double"), NON_NULL_VIEWS_COUNT)


def mean_engagement() -> Column:
    """Return the mean engagement rate of a totals row."""
    return try_divide(
        SCALED_ENGAGEMENT_SUM, col(NON_NULL_ENGAGEMENT_COUNT) * UNITS_PER_PERCENT
    )


def mean_like_ratio() -> Column:
    """Return the mean like-to-view ratio of a totals row."""
    return try_divide("sum_like_ratio", col("n_like_ratio") * UNITS_PER_PERCENT)


def viral_percent() -> Column:
    """Return the percentage of viral videos in a totals row."""
    return percent(col(VIRAL_VIDEO_COUNT), col(VIDEO_COUNT))


def sum_measures(where: Column | None = None) -> list[Column]:
    """Build aggregate expressions that sum totals rows, optionally filtered by ``where``."""
    if where is None:
        return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in _FACT_MEASURES]
    return [
        zeroifnull(F.sum(when(where, col(name)))).alias(name) for name in _FACT_MEASURES
    ]


def _build_measure_exprs(df: DataFrame) -> list[Column]:
    if VIDEO_COUNT in df.columns:
        return sum_measures()
    return [expr(f"{measure} AS {name}") for name, measure in _FACT_MEASURES.items()]
