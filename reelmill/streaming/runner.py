"""Helpers for running streaming queries that write micro-batches to warehouse tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.session import store
from reelmill.sources.folders import list_folder
from reelmill.sources.warehouse import Table, Warehouse

# The streams accept arbitrarily late data, so their state is unbounded and must stay off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


def make_batch_tag(stream: str, batch_id: int) -> str:
    """Build the tag for a batch's writes. The tag is stable across replays."""
    return f"{stream}-{batch_id}"


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its tag.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Without one, it
    processes all available data and stops. State is kept in RocksDB unless the session configures
    another state store provider.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _use_disk_state_store(rows.sparkSession):
        return (
            rows.writeStream.outputMode("update")
            .foreachBatch(
                lambda df, batch_id: process_batch(df, make_batch_tag(name, batch_id))
            )
            .option("checkpointLocation", warehouse.path("progress", name))
            .trigger(**trigger)
            .start()
        )


def keep_step(warehouse: Warehouse, tag: str, rows: DataFrame) -> DataFrame:
    """Materialize a batch's intermediate result where ``list_committed_step_dirs`` can find it."""
    return store(rows, warehouse.path("steps", tag, uuid.uuid4().hex))


def list_committed_step_dirs(warehouse: Warehouse) -> list[str]:
    """List the intermediate result directories of batches committed to a stream's checkpoint."""
    spark, last_committed = warehouse.spark, {}
    for stream in list_folder(spark, warehouse.path("progress")):
        commits = list_folder(spark, warehouse.path("progress", stream, "commits"))
        last_committed[stream] = max(map(int, filter(str.isdigit, commits)), default=-1)
    batches = (
        tag.rpartition("-")
        for tag in sorted(list_folder(spark, warehouse.path("steps")))
    )
    return [
        warehouse.path("steps", make_batch_tag(stream, int(batch_id)))
        for stream, _, batch_id in batches
        if int(batch_id) <= last_committed.get(stream, -1)
    ]


def merge_batch_totals(table: Table, deltas: DataFrame, tag: str) -> DataFrame:
    """Return the table's totals plus a batch's per-key ``deltas``, which have the same columns.

    The table is read in its pre-batch state, so a replay does not double count.
    """
    return sum_per_key(table, table.read(before_tag=tag).unionByName(deltas))


def sum_per_key(table: Table, partial_totals: DataFrame) -> DataFrame:
    """Group ``partial_totals`` by the table's key and sum all other columns."""
    sums = [
        F.sum(name).alias(name)
        for name in partial_totals.columns
        if name not in table.key
    ]
    return partial_totals.groupBy(*table.key).agg(*sums)


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults to any unset state store options.

    A query copies the session config when it starts, so the options can be unset afterwards.
    """
    with _start_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
