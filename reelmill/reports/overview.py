"""Summary metrics for the whole fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    when,
)

from reelmill.functions.aggregates import top_by_score
from reelmill.functions.numbers import percent
from reelmill.functions.times import weekday_number
from reelmill.operators import totals as T
from reelmill.reports.timing import with_default_hour

# Benchmark for the overall mean engagement rate, in percent.
ENGAGEMENT_BENCHMARK = 4.5

DIMENSIONS = ("category", "performance_tier", "upload_day")


def dashboard_overview(
    rows: DataFrame, benchmark: float = ENGAGEMENT_BENCHMARK
) -> DataFrame:
    """Return one row with totals, the most active and best categories, peak hour and benchmark gap.

    A null hour is treated as 0. Ties are broken by category name or hour, ascending.
    """
    is_hour_group = col("by_upload_hour")
    totals_df = T.aggregate_totals(with_default_hour(rows), "category", "upload_hour")
    return (
        T.aggregate_by_grouping_sets(totals_df, ["category"], ["upload_hour"])
        .agg(
            *T.sum_measures(where=is_hour_group),
            _best_category(col(T.VIDEO_COUNT)).alias("busiest"),
            _best_category(T.mean_engagement()).alias("best"),
            top_by_score(T.mean_views(), is_hour_group, hour=col("upload_hour")).alias(
                "peak"
            ),
        )
        .select(
            *_build_kpi_columns(),
            col("best.category").alias("best_category"),
            col("best.score").alias("best_category_engagement"),
            col("peak.hour").alias("peak_upload_hour"),
            *_compare_to_benchmark(benchmark),
        )
    )


def overview_kpis(rows: DataFrame) -> DataFrame:
    """Return one row with video count, mean engagement, total views and most active category."""
    most_active = _best_category(col(T.VIDEO_COUNT)).alias("busiest")
    return (
        T.aggregate_totals(rows, "category")
        .agg(*T.sum_measures(), most_active)
        .select(*_build_kpi_columns())
    )


def benchmark_gap(
    rows: DataFrame, benchmark: float = ENGAGEMENT_BENCHMARK
) -> DataFrame:
    """Compare mean engagement to the benchmark, per category and overall (null category).

    A mean equal to the benchmark is reported as above.
    """
    mean = T.mean_engagement().alias("avg_engagement_rate")
    return T.aggregate_by_scope(rows).select(
        "category", mean, *_compare_to_benchmark(benchmark)
    )


def list_categories(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null categories for filter options, in code point order."""
    return rows.select("category").dropna().distinct().orderBy("category")


def dataset_status(fact: DataFrame) -> DataFrame:
    """Return one row with row count, freshness, and the categories and max views for filters."""
    return (
        fact.groupBy("category")
        .agg(
            count("*").alias("videos"),
            F.max("collected_at").alias("collected_at"),
            F.max("view_count").alias("view_count"),
        )
        .agg(
            coalesce(F.sum("videos"), lit(0)).alias("video_count"),
            count("category").alias("category_count"),
            array_join(sort_array(collect_list("category")), "|").alias(
                "category_list"
            ),
            F.max("collected_at").alias("last_updated"),
            F.max("view_count").alias("max_views"),
        )
    )


def count_by(rows: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Count videos per dimension value, with their percentage of the dimension's non-null total.

    Weekdays are ordered from Monday, and other values by descending count.
    """
    dimension_total = F.sum(T.VIDEO_COUNT).over(Window.partitionBy("dimension"))
    counts_df = _aggregate_by_label(rows, dimensions).select(
        "dimension",
        "label",
        col(T.VIDEO_COUNT).alias("video_count"),
        percent(col(T.VIDEO_COUNT), dimension_total).alias("pct_of_dimension"),
    )
    return counts_df.sortWithinPartitions(
        "dimension", _day_number(), desc("video_count"), "label"
    )


def get_best_group(rows: DataFrame, dimension: str, score_expr: Column) -> DataFrame:
    """Return the ``dimension`` value whose totals maximize ``score_expr``, with its ``score``."""
    return (
        T.aggregate_totals(rows.dropna(subset=dimension), dimension)
        .select(dimension, score_expr.alias("score"))
        .orderBy(desc("score"), dimension)
        .limit(1)
    )


def best_groups(rows: DataFrame) -> DataFrame:
    """Return the top category, duration category and weekday by mean engagement and by mean views.

    Ties are broken by weekday (Monday first), then by ascending label.
    """
    mean_exprs = {"engagement_rate": T.mean_engagement(), "view_count": T.mean_views()}
    top_group = top_by_score(
        col("mean"), lit(True), day=_day_number(), label=col("label")
    )
    return (
        _aggregate_by_label(rows, ("category", "duration_category", "upload_day"))
        .withColumns(mean_exprs)
        .unpivot(["dimension", "label"], list(mean_exprs), "metric", "mean")
        .groupBy("dimension", "metric")
        .agg(top_group["label"].alias("label"), top_group["score"].alias("mean_value"))
    )


def _aggregate_by_label(rows: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Aggregate totals for each non-null ``label`` of each ``dimension`` in a single scan."""
    dimension_name = coalesce(*(when(col(f"by_{name}"), name) for name in dimensions))
    label = coalesce(*(col(name).cast("string") for name in dimensions))
    return (
        T.aggregate_by_grouping_sets(
            T.aggregate_totals(rows, *dimensions), *([name] for name in dimensions)
        )
        .withColumns({"dimension": dimension_name, "label": label})
        .dropna(subset="label")
    )


def _day_number() -> Column:
    return when(col("dimension") == "upload_day", weekday_number(col("label")))


def _best_category(score_expr: Column) -> Column:
    category = col("category")
    return top_by_score(score_expr, category.isNotNull(), category=category)


def _build_kpi_columns() -> list[Column]:
    return [
        col(T.VIDEO_COUNT).alias("total_videos"),
        T.mean_engagement().alias("avg_engagement_rate"),
        T.total_views("bigint").alias("total_views"),
        col("busiest.category").alias("most_active_category"),
    ]


def _compare_to_benchmark(benchmark: float) -> list[Column]:
    mean = T.mean_engagement()
    direction = when(mean >= benchmark, "above").when(mean < benchmark, "below")
    return [
        F.abs(mean - benchmark).alias("benchmark_gap"),
        direction.alias("benchmark_direction"),
    ]
