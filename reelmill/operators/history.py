"""Build the view count history, which upserts overwrite in the keyed tables."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, struct, when

from reelmill.functions.times import hour_start

_SECONDS_PER_DAY = 86_400


def view_history(*sources: DataFrame) -> DataFrame:
    """Return each video's view count snapshots, with the delta from the previous snapshot.

    A snapshot is any source row with a collection time and a positive view count (0 can also mean
    an unparseable counter). For equal timestamps the highest count is kept. Deltas can be negative.
    """
    collected_at = col("collected_at")
    views = col("view_count")
    snapshots = (
        reduce(
            DataFrame.union,
            (df.select("video_id", collected_at, views) for df in sources),
        )
        .filter(collected_at.isNotNull() & (views > 0))
        .groupBy("video_id", collected_at)
        .agg(F.max(views).alias("view_count"))
    )
    previous_at = col("previous.collected_at")
    view_delta = views - col("previous.view_count")
    # Avoid ``timestamp_diff``, which depends on the session time zone.
    days = (collected_at - previous_at).cast("decimal(20,6)").cast(
        "double"
    ) / _SECONDS_PER_DAY
    return _with_neighbours(snapshots).select(
        *snapshots.columns,
        previous_at.alias("previous_at"),
        view_delta.alias("views_gained"),
        (view_delta / days).alias("views_per_day"),
        col("next").isNull().alias("is_latest"),
    )


def _with_neighbours(snapshots: DataFrame) -> DataFrame:
    """Add the ``previous`` and ``next`` snapshots without sending a video's history to one task.

    Lag and lead are computed within each hour, then across each hour's first and last snapshots.
    """
    snapshot = struct("collected_at", "view_count")
    hour = hour_start(col("collected_at"))
    hour_window = Window.partitionBy("video_id", hour).orderBy("collected_at")
    is_interior = col("previous").isNotNull() & col("next").isNotNull()
    boundary_window = Window.partitionBy("video_id", when(is_interior, hour)).orderBy(
        "collected_at"
    )
    exprs = {"previous": lag(snapshot), "next": lead(snapshot)}
    within_hour = snapshots.withColumns(
        {name: expr.over(hour_window) for name, expr in exprs.items()}
    )
    return within_hour.withColumns(
        {
            name: coalesce(name, expr.over(boundary_window))
            for name, expr in exprs.items()
        }
    )
