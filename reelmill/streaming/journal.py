"""A persistent journal of the items processed by the ingest stream, with lookup by run ID."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmill.operators.items import Items, detailed_items
from reelmill.session import MAX_CHANGE_SETS, run_concurrently, get_setting, store
from reelmill.sources.folders import Version, VersionedFolder
from reelmill.sources.warehouse import Warehouse

# A batch with more runs than this is looked up with a range filter instead of an IN filter.
_MAX_IN_LIST_RUNS = 1000


class Journal:
    """The valid items from all batches, stored in segments labelled with their run ID range.

    Each batch appends a segment. Once a level has enough segments, they are compacted into one
    segment at the next level, so the segment count grows logarithmically with the batch count.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = VersionedFolder(self._spark, warehouse.path("journal"))

    def add(self, calls: DataFrame) -> tuple[Items, bool]:
        """Append a batch. Return its items and whether its runs are newer than all prior runs."""
        items = detailed_items(calls)
        segments = self._merged_parts(items)
        path = self._folder.next_path()
        stored = self._store(
            Items(*(df.sortWithinPartitions("run_id") for df in items)), path
        )
        first_run, last_run = (
            _get_run_ids(stored).agg(F.min("run_id"), F.max("run_id")).first()
        )
        if first_run is None:
            return stored, True
        self._folder.commit(path, first_run=first_run, last_run=last_run)
        return stored, all(
            _get_run_range(segment)[1] < first_run for segment in segments
        )

    def same_runs(self, batch: Items) -> Items:
        """Read all journaled items for the runs present in ``batch``."""
        run_ids = [
            run for (run,) in _get_run_ids(batch).distinct().take(_MAX_IN_LIST_RUNS + 1)
        ]
        if len(run_ids) <= _MAX_IN_LIST_RUNS:
            ranges, predicate = [(run, run) for run in run_ids], col("run_id").isin(
                run_ids
            )
        else:
            ranges = [_get_run_ids(batch).agg(F.min("run_id"), F.max("run_id")).first()]
            predicate = col("run_id").between(*ranges[0])

        def overlaps(first_run: int, last_run: int) -> bool:
            return any(low <= last_run and first_run <= high for low, high in ranges)

        segments = [
            segment for segment in self._parts() if overlaps(*_get_run_range(segment))
        ]
        return self._read(segments, batch, predicate)

    def all_runs(self, batch: Items) -> Items:
        """Read all journaled items, using the schemas of ``batch``."""
        return self._read(self._parts(), batch, lit(True))

    def expired(self) -> list[str]:
        """List the directories of segments superseded by compaction or never committed."""
        return self._folder.paths_besides(self._parts())

    def _parts(self) -> list[Version]:
        segments = []
        for version in self._folder.versions():
            segments[len(segments) - int(version.labels.get("merges", 0)) :] = [version]
        return segments

    def _merged_parts(self, template: Items) -> list[Version]:
        while segments := self._parts():
            level = int(segments[-1].labels.get("level", 0))
            tier = [
                segment
                for segment in segments
                if int(segment.labels.get("level", 0)) == level
            ]
            if len(tier) < max(2, get_setting(self._spark, MAX_CHANGE_SETS)):
                break
            starts, ends = zip(*map(_get_run_range, tier))
            with self._folder.new_version(
                first_run=min(starts),
                last_run=max(ends),
                level=level + 1,
                merges=len(tier),
            ) as path:
                merged = self._read(tier, template, lit(True))
                self._store(
                    Items(*(df.sortWithinPartitions("run_id") for df in merged)), path
                )
        return segments

    def _store(self, items: Items, path: str) -> Items:
        writes = [
            partial(store, df, f"{path}/{kind}") for kind, df in items._asdict().items()
        ]
        return Items(*run_concurrently(self._spark, writes))

    def _read(
        self, segments: list[Version], template: Items, predicate: Column
    ) -> Items:
        def read_items(kind: str, template_df: DataFrame) -> DataFrame:
            paths = [f"{segment.path}/{kind}" for segment in segments]
            return (
                self._spark.read.schema(template_df.schema)
                .parquet(*paths)
                .filter(predicate)
            )

        return Items(*map(read_items, Items._fields, template))


def _get_run_ids(items: Items) -> DataFrame:
    return items.videos.select("run_id").union(items.channels.select("run_id"))


def _get_run_range(part: Version) -> tuple[int, int]:
    return int(part.labels["first_run"]), int(part.labels["last_run"])
