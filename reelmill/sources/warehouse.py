"""Keyed warehouse tables, stored as Parquet in versioned directories.

Plain Parquet has no ``MERGE``, so an upsert is an anti join and a union, written as a new
snapshot. Small upserts are stored as change sets and merged on read until a snapshot rewrite is
worth its cost; in the meantime, accumulated change sets are compacted into one. Large snapshots
are bucketed by key, so that neither the read-time nor the write-time join shuffles the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import BooleanType

from reelmill.operators.keyed import deduplicate_by_key, upsert
from reelmill.operators.sizes import input_bytes, is_small, create_local_dataframe
from reelmill.schemas import KEYS, SCHEMAS, build_struct, get_field_types
from reelmill.session import MAX_CHANGE_SETS, new_work_folder, get_setting, store
from reelmill.sources.buckets import bucket_count, read_bucketed, write_bucketed
from reelmill.sources.folders import Version, VersionedFolder, to_absolute_path
from reelmill.sources.tables import conform_to_schema, has_table, read_table

# A change row with this column set to true deletes the row with the same key.
TOMBSTONE_COLUMN = "_withdrawn"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
# A compacted change set that supersedes all change sets since the snapshot.
_MERGED = "merged"
# An upsert smaller than this fraction of the table size does not justify a rewrite.
_SMALL_CHANGE_RATIO = 0.02
# Compaction rewrites the snapshot only once the change sets total this fraction of its size.
_COMPACTION_RATIO = 0.25
# Up to this many keys are looked up with an IN filter, which enables bucket pruning.
_MAX_IN_LIST_KEYS = 1000


class Warehouse:
    """The root directory for a deployment's tables, results, exports and stream checkpoints.

    A table that has not been written yet falls back to the table of the same name in the
    read-only input directory ``start_from``, or is empty if there is none.
    """

    def __init__(self, spark: SparkSession, root: str, start_from: str | None = None):
        self.spark = spark
        self.root = to_absolute_path(spark, str(root))
        self.start_from = start_from

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def table(self, name: str) -> "Table":
        """Return the keyed table with the given name."""
        return Table(self, name)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a keyed table."""
        return self.table(name).read()

    def register_views(self) -> None:
        """Register the current state of each keyed table as a temporary view of the same name."""
        for name in KEYS:
            self.read(name).createOrReplaceTempView(name)


def create_warehouse(spark: SparkSession, start_from: str | None = None) -> Warehouse:
    """Create a warehouse in a new subdirectory of the cluster's shared work directory."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"), start_from)


@dataclass(frozen=True)
class StagedUpsert:
    """The ``rows`` of an upsert, written to ``path`` but not yet committed to the table."""

    rows: DataFrame
    path: str


@dataclass(frozen=True)
class _State:
    snapshot: Version | None
    change_sets: list[Version]

    @classmethod
    def after(cls, versions: list[Version]) -> "_State":
        snapshot, change_sets = None, []
        for version in versions:
            if version.labels["kind"] == _SNAPSHOT:
                snapshot, change_sets = version, []
            elif version.labels["kind"] == _MERGED:
                change_sets = [version]
            else:
                change_sets.append(version)
        return cls(snapshot, change_sets)

    @property
    def buckets(self) -> int | None:
        label = self.snapshot and self.snapshot.labels.get("buckets")
        return int(label) if label else None


class Table:
    """A table with one row per key: its latest snapshot, with any later change sets applied.

    Reads are snapshot-isolated, so later writes do not affect a DataFrame that was already read.
    Writes are atomic, so an interrupted write changes nothing. A write can be given a ``tag``,
    which allows time travel to the state before it.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = name
        self.schema = SCHEMAS[name]
        self.key = KEYS[name]
        self._start_from = warehouse.start_from
        self._folder = VersionedFolder(self.spark, warehouse.path("tables", name))

    def read(
        self, before_tag: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those from before the first write tagged ``before_tag``.

        If ``keys`` is given, only rows with a matching key are returned.
        """
        state = self._state(before_tag)
        snapshot_df = self._snapshot_rows(state)
        if keys is not None and state.buckets and len(self.key) == 1:
            key_values = [
                value for (value,) in keys.select(*self.key).take(_MAX_IN_LIST_KEYS + 1)
            ]
            if len(key_values) <= _MAX_IN_LIST_KEYS:
                snapshot_df = snapshot_df.filter(col(self.key[0]).isin(key_values))
        snapshot_df = self._only(keys, snapshot_df)
        if not state.change_sets:
            return snapshot_df
        changes = self._only(keys, self._net_changes(state))
        return self._applied(
            snapshot_df, changes, None if is_small(changes) else state.buckets
        )

    def exists(self) -> bool:
        """Return whether the table has a snapshot in this warehouse."""
        return self._state().snapshot is not None

    def ensure(self, rows: DataFrame | None = None) -> None:
        """Create the table if missing, with its declared schema and any materialized ``rows``."""
        if not self.exists():
            rows = self.read() if rows is None else rows
            self.replace(rows, buckets=bucket_count(rows))

    def replace(
        self, rows: DataFrame, tag: str | None = None, buckets: int | None = None
    ) -> None:
        """Overwrite the table by writing ``rows`` as a new snapshot."""
        rows = conform_to_schema(rows, self.name)
        with self._folder.new_version(kind=_SNAPSHOT, buckets=buckets, tag=tag) as path:
            if buckets:
                write_bucketed(rows, path, self.key, buckets)
            else:
                rows.write.parquet(path)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or fully replace rows from ``changes``, which must have one row per key."""
        self.merge(self.stage(changes))

    def stage(self, changes: DataFrame, *, bulk: bool = False) -> StagedUpsert:
        """Write the changes as an uncommitted version (the first phase of ``upsert``).

        Initial loads and ``bulk`` changes are expected to end up in a new snapshot, so they are
        staged in the shared work directory instead, to avoid a second copy in the warehouse.
        """
        in_place = not bulk and self.exists()
        path = (
            self._folder.next_path()
            if in_place
            else new_work_folder(self.spark, "step")
        )
        return StagedUpsert(
            store(_mark_not_deleted(conform_to_schema(changes, self.name)), path).drop(
                TOMBSTONE_COLUMN
            ),
            path,
        )

    def merge(self, staged: StagedUpsert) -> None:
        """Commit the staged changes to the table (the second phase of ``upsert``).

        Small changes are committed in place, unless a later version was written since staging.
        """
        state = self._state()
        is_large = (
            input_bytes(staged.rows) >= input_bytes(self.read()) * _SMALL_CHANGE_RATIO
        )
        if is_large or not state.snapshot:
            self._rewrite(state, None, _mark_not_deleted(staged.rows))
        elif self._folder.is_newest(staged.path):
            self._folder.commit(staged.path, kind=_CHANGES)
            self._settle(None)
        else:
            self.add_changes(staged.rows)

    def add_changes(
        self, changes: DataFrame, tag: str | None = None, also: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert by writing a change set, regardless of its size, and return the stored changes.

        Extra columns named in ``also`` are stored and returned, but are not part of the table.
        """
        if TOMBSTONE_COLUMN not in changes.columns:
            if (
                not also
                and not self._folder.versions()
                and not self._has_initial_rows()
            ):
                self.replace(changes, tag)
                return self.read()
            changes = _mark_not_deleted(changes)
        with self._folder.new_version(kind=_CHANGES, tag=tag) as path:
            stored_df = store(
                conform_to_schema(changes, self.name, TOMBSTONE_COLUMN, *also), path
            )
        self._settle(tag)
        return stored_df.drop(TOMBSTONE_COLUMN)

    def takeovers(self, stream: str) -> list[str]:
        """Return the first tag of each sequence of consecutive writes by ``stream``."""
        tags = [version.labels.get("tag", "") for version in self._folder.versions()]
        stream_tags = [tag if tag.startswith(f"{stream}-") else None for tag in tags]
        return [
            tag
            for prev_tag, tag in pairwise([None, *stream_tags])
            if tag and not prev_tag
        ]

    def expired(self, keep: int, *tags: str) -> list[str]:
        """List the version directories not referenced by any of the last ``keep`` table states.

        Also retains the states before the given ``tags`` and, for replay, before the last tag.
        """
        versions = self._folder.versions()
        last_tag = [
            version.labels["tag"] for version in versions if "tag" in version.labels
        ][-1:]
        states = [
            _State.after(versions[: index + 1])
            for index in range(len(versions))[-keep:]
        ]
        states += [self._state(tag) for tag in (*tags, *last_tag)]
        retained = (
            version
            for state in states
            for version in (state.snapshot, *state.change_sets)
        )
        return self._folder.paths_besides(filter(None, retained))

    def _state(self, before_tag: str | None = None) -> _State:
        versions = self._folder.versions()
        if before_tag:
            versions = list(
                takewhile(lambda v: v.labels.get("tag") != before_tag, versions)
            )
        return _State.after(versions)

    def _has_initial_rows(self) -> bool:
        return bool(self._start_from) and has_table(
            self.spark, self._start_from, self.name
        )

    def _snapshot_rows(self, state: _State) -> DataFrame:
        if state.snapshot is None and self._has_initial_rows():
            return read_table(self.spark, self._start_from, self.name)
        if state.snapshot is None:
            return create_local_dataframe(self.spark, [], self.schema)
        path = state.snapshot.path
        if state.buckets:
            return read_bucketed(self.spark, path, self.schema, self.key, state.buckets)
        return self.spark.read.schema(self.schema).parquet(path)

    def _net_changes(self, state: _State, *pending: DataFrame) -> DataFrame:
        """Return the latest change for each key across committed and ``pending`` change sets."""
        schema = build_struct(
            **get_field_types(self.schema), **{TOMBSTONE_COLUMN: BooleanType()}
        )
        reader = self.spark.read.schema(schema)
        change_dfs = [
            *(reader.parquet(version.path) for version in state.change_sets),
            *pending,
        ]
        if len(change_dfs) == 1:
            return change_dfs[0]
        indexed_dfs = (
            df.withColumn("_set", lit(index)) for index, df in enumerate(change_dfs)
        )
        return deduplicate_by_key(
            reduce(DataFrame.union, indexed_dfs), self.key, [desc("_set")]
        )

    def _only(self, keys: DataFrame | None, rows: DataFrame) -> DataFrame:
        return rows if keys is None else rows.join(keys, list(self.key), "left_semi")

    def _applied(
        self, rows: DataFrame, changes: DataFrame, buckets: int | None
    ) -> DataFrame:
        merged_df = upsert(_mark_not_deleted(rows), changes, self.key, buckets)
        return merged_df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def _settle(self, tag: str | None) -> None:
        """After a new change set, write the initial snapshot or run compaction if needed."""
        state = self._state()
        if not state.snapshot:
            self._rewrite(state, tag)
        elif len(state.change_sets) >= get_setting(self.spark, MAX_CHANGE_SETS):
            self._compact(state, tag)

    def _compact(self, state: _State, tag: str | None) -> None:
        changes = self._net_changes(state)
        if (
            input_bytes(changes)
            >= input_bytes(self._snapshot_rows(state)) * _COMPACTION_RATIO
        ):
            self._rewrite(state, tag)
        else:
            with self._folder.new_version(kind=_MERGED, tag=tag) as path:
                conform_to_schema(changes, self.name, TOMBSTONE_COLUMN).write.parquet(
                    path
                )

    def _rewrite(self, state: _State, tag: str | None, *pending: DataFrame) -> None:
        snapshot_df = self._snapshot_rows(state)
        changes = self._net_changes(state, *pending)
        buckets = bucket_count(
            max(snapshot_df, changes, key=input_bytes), state.buckets
        )
        self.replace(self._applied(snapshot_df, changes, buckets), tag, buckets)


def _mark_not_deleted(rows: DataFrame) -> DataFrame:
    return rows.withColumn(TOMBSTONE_COLUMN, lit(False))
