"""Streaming ingestion that produces the same tables as a batch run over all data received so far.

Late data can change the outcome for earlier rows. A late channel fetch makes pending videos
eligible, and a late first occurrence can invalidate an accepted video. The stream therefore keeps
a journal of the items it has seen, and a ledger of the source run of each row it wrote:

* A batch whose runs are all newer than any previous run needs no lookup in either.
* Any other batch recomputes the affected keys within its own runs, and writes the rows that are
  newer than their ledger entries.
* Other runs are read only for retracted videos.

The stream retracts only rows that it wrote itself and that have not been overwritten since.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.ingest import (
    RUN_CHANNEL_KEY,
    RUN_VIDEO_KEY,
    get_latest_channels,
    get_latest_videos,
)
from reelmill.operators.items import ITEM_KEY, Items
from reelmill.operators.joins import join_skewed
from reelmill.operators.keyed import deduplicate_by_key
from reelmill.schemas import CHANNEL_ENDPOINT, VIDEO_ENDPOINT
from reelmill.session import run_concurrently
from reelmill.sources.tables import conform_to_schema
from reelmill.sources.warehouse import TOMBSTONE_COLUMN, Warehouse
from reelmill.streaming.journal import Journal
from reelmill.streaming.runner import keep_step, start_stream

STREAM_NAME = "ingest"


def incremental_ingest(
    log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``channels`` and ``videos`` as API responses arrive."""
    channels = _IngestState(warehouse, "channels")
    videos = _IngestState(warehouse, "videos")
    journal = Journal(warehouse)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Ingestion ignores duplicate calls, so a replayed batch can safely be journaled again.
        setup_tasks = [
            lambda: journal.add(batch_df),
            channels.table.ensure,
            videos.table.ensure,
        ]
        (batch, is_in_order), *_ = run_concurrently(warehouse.spark, setup_tasks)
        if is_in_order:
            channels.write(get_latest_channels(batch.channels), tag)
            videos.write(get_latest_videos(*batch), tag)
        else:
            reconcile_late_batch(batch, tag)

    def reconcile_late_batch(batch: Items, tag: str) -> None:
        materialize = partial(keep_step, warehouse, tag)
        run_items = journal.same_runs(batch)
        channel_keys = batch.channels.select(*RUN_CHANNEL_KEY)
        latest_channels = materialize(
            get_latest_channels(_filter_by_keys(run_items.channels, channel_keys))
        )
        channels.write(
            channels.newer(latest_channels, channels.entries(latest_channels, tag)), tag
        )

        affected_keys = _filter_by_keys(run_items.videos, channel_keys).select(
            *RUN_VIDEO_KEY
        )
        items = materialize(
            _filter_by_keys(
                run_items.videos,
                affected_keys.union(batch.videos.select(*RUN_VIDEO_KEY)),
            )
        )
        accepted = materialize(get_latest_videos(items, run_items.channels))
        entries = materialize(videos.entries(items, tag))
        retracted = materialize(_find_retracted_entries(entries, items, accepted))
        if retracted.isEmpty():
            videos.write(videos.newer(accepted, entries), tag)
            return
        history = journal.all_runs(batch)
        video_history = _filter_by_keys(history.videos, retracted.select("video_id"))
        fallbacks = materialize(
            get_latest_videos(materialize(video_history), history.channels)
        )
        videos.write(videos.newer(accepted, entries), tag)
        videos.take_back(retracted, fallbacks, tag)

    detail_calls = log.filter(col("endpoint").isin(VIDEO_ENDPOINT, CHANNEL_ENDPOINT))
    return start_stream(detail_calls, warehouse, STREAM_NAME, process_batch, every)


class _IngestState:
    """A target table and its ledger, which tracks the source ``run_id`` and ``row_hash`` per key.

    Both are read in their pre-batch state, so replays are idempotent.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name)
        self._ledger = warehouse.table(f"ingested_{name}")
        self._key = list(self.table.key)

    def entries(self, keys: DataFrame, tag: str) -> DataFrame:
        """Read the pre-batch ledger entries for the given keys."""
        return self._ledger.read(before_tag=tag, keys=keys.select(self._key).distinct())

    def newer(self, rows: DataFrame, entries: DataFrame) -> DataFrame:
        """Return rows that are new to the ledger, from a later run, or changed in the same run."""
        run_id = col("run_id")
        ledger_run_id = col("known_run")
        is_changed = (run_id == ledger_run_id) & (self._row_hash() != col("row_hash"))
        return (
            conform_to_schema(rows, self.table.name, "run_id")
            .join(entries.withColumnRenamed("run_id", "known_run"), self._key, "left")
            .filter(ledger_run_id.isNull() | (run_id > ledger_run_id) | is_changed)
        )

    def write(self, rows: DataFrame, tag: str) -> None:
        """Upsert ``rows``, which must include ``run_id``, and record them in the ledger."""
        stored_df = self.table.add_changes(rows, tag, also=["run_id"])
        self._ledger.add_changes(
            stored_df.withColumn("row_hash", self._row_hash()), tag
        )

    def take_back(self, retracted: DataFrame, fallbacks: DataFrame, tag: str) -> None:
        """Roll back each retracted row to its fallback or another job's row, or else delete it."""
        fallbacks = conform_to_schema(fallbacks, self.table.name, "run_id")
        tombstones = retracted.select(*self._key, lit(True).alias(TOMBSTONE_COLUMN))
        # Another job's row takes precedence over the run it overwrote, but not over later runs.
        restored_df = self._best(
            self._rows_from_elsewhere(retracted), fallbacks, tombstones
        )
        current_df = self.table.read(before_tag=tag, keys=retracted)
        unchanged_df = current_df.select(
            *self._key, self._row_hash().alias("row_hash")
        ).join(retracted, [*self._key, "row_hash"], "left_semi")
        self.table.add_changes(
            restored_df.join(unchanged_df, self._key, "left_semi"), tag
        )
        entries = self._best(
            fallbacks.withColumn("row_hash", self._row_hash()), tombstones
        )
        self._ledger.add_changes(entries, tag)

    def _rows_from_elsewhere(self, keys: DataFrame) -> DataFrame:
        """Return each key's latest row written by another job, with the ``run_id`` it overwrote."""
        external_dfs = [
            self.table.read(before_tag=tag, keys=keys)
            .join(self.entries(keys, tag), self._key, "left")
            .filter(~self._row_hash().eqNullSafe(col("row_hash")))
            .withColumn("turn", lit(index))
            for index, tag in enumerate(self.table.takeovers(STREAM_NAME))
        ]
        return deduplicate_by_key(
            reduce(DataFrame.union, external_dfs), self._key, [desc("turn")]
        )

    def _best(self, *dfs_by_priority: DataFrame) -> DataFrame:
        candidates = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (df.withColumn("choice", lit(i)) for i, df in enumerate(dfs_by_priority)),
        )
        order_by = [desc_nulls_last("run_id"), "choice"]
        return deduplicate_by_key(candidates, self._key, order_by).fillna(
            {TOMBSTONE_COLUMN: False}
        )

    def _row_hash(self) -> Column:
        return xxhash64(*self.table.schema.names)


def _find_retracted_entries(
    entries: DataFrame, items: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Find entries whose video is no longer accepted by their recomputed run or a later one."""
    accepted_runs = accepted.select("video_id", col("run_id").alias("accepted_run"))
    return (
        entries.join(items.select(*RUN_VIDEO_KEY).distinct(), RUN_VIDEO_KEY)
        .join(accepted_runs, "video_id", "left")
        .filter("accepted_run IS NULL OR accepted_run < run_id")
    )


def _filter_by_keys(items: DataFrame, keys: DataFrame) -> DataFrame:
    return join_skewed(
        items, keys.distinct(), keys.columns, "left_semi", spread_by=ITEM_KEY
    )
