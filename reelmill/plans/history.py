"""Job that records view count history before later upserts overwrite the counts."""

from pyspark.sql import DataFrame

from reelmill.operators.history import view_history
from reelmill.operators.items import to_video_rows, video_items
from reelmill.sources.tables import FACT_TABLE
from reelmill.sources.warehouse import Warehouse


def record_view_history(
    log: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add view count snapshots from the log, flat updates and stored tables to ``view_history``.

    Existing snapshots are retained, so the job is idempotent. Returns the updated table.
    """
    history = warehouse.table("view_history")
    logged_videos = to_video_rows(video_items(log, details=True))
    existing_dfs = map(warehouse.read, (history.name, "videos", FACT_TABLE))
    history.replace(view_history(logged_videos, updates, *existing_dfs))
    return history.read()
