"""Streams must end up where the batch rules do, whatever the batches, restarts and replays."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmill.plans.retention import find_expired_folders
from reelmill.session import MAX_CHANGE_SETS
from reelmill.sources.tables import stream_table
from reelmill.sources.warehouse import create_warehouse
from reelmill.streaming import ingest, monitoring, runner, updates
from tests.awkward_tables import generate_edge_case_tables
from tests.building import append_table_file, corrupt_folders, write_tables
from tests.comparing import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    run_checks_concurrently,
    make_session,
)

# Each stream with its input table, and the SQL statement for each table that it keeps.
STREAMS = {
    ingest.incremental_ingest: (
        "response_log",
        dict(videos="collected_videos", channels="collect_channels"),
    ),
    monitoring.follow_progress: (
        "response_log",
        dict(collection_progress="stream_collection_progress"),
    ),
    monitoring.discover_videos: (
        "response_log",
        dict(discovered_videos="stream_new_video_discovery"),
    ),
    updates.follow_channels: (
        "channel_updates",
        dict(live_channels="stream_channel_upserts"),
    ),
    updates.follow_category_totals: (
        "video_updates",
        dict(live_category_totals="stream_category_totals"),
    ),
}


@pytest.fixture(scope="module")
def stopping():
    """The warehouses whose next batch is fully applied, but never recorded as done."""
    warehouses = set()

    def start_stream(rows, warehouse, name, apply_batch, every):
        def apply_and_maybe_stop(batch, tag):
            apply_batch(batch, tag)
            if warehouse in warehouses:
                warehouses.remove(warehouse)
                raise RuntimeError("stopped")

        return runner.start_stream(rows, warehouse, name, apply_and_maybe_stop, every)

    with pytest.MonkeyPatch.context() as patched:
        for module in (ingest, monitoring, updates):
            patched.setattr(module, "start_stream", start_stream)
        yield warehouses


@pytest.fixture(scope="module")
def runs(request, spark, stopping, tmp_path_factory):
    scratch = tmp_path_factory.mktemp("streams")

    def run_and_compare(start, settings):
        source, outputs = STREAMS[start]
        inputs = scratch / f"{start.__name__}-{len(settings)}"
        inputs.mkdir()
        tables = generate_edge_case_tables(seed=1)
        arrivals = tables.pop(source)
        write_tables(inputs, **tables)
        random.Random(0).shuffle(arrivals)
        files = [arrivals[i::4] for i in range(4)]
        session = make_session(spark, settings | {MAX_CHANGE_SETS: 3})
        warehouse = create_warehouse(session, start_from=str(inputs))

        def land_and_run(*new_files):
            for rows in new_files:
                append_table_file(inputs, source, rows)
            corrupt_folders(find_expired_folders(warehouse, keep=1))
            stream = stream_table(session, str(inputs), source, files_per_batch=1)
            start(stream, warehouse).awaitTermination()

        land_and_run(files[0])
        stopping.add(warehouse)
        with pytest.raises(StreamingQueryException, match="stopped"):
            land_and_run(files[1])
        land_and_run(*files[2:])
        land_and_run()

        assert len(list(Path(warehouse.path("progress")).glob("*/commits/[0-9]"))) == 4
        for table, statement in outputs.items():
            assert_matches_sql(warehouse.read(table), statement, inputs)

    yield from run_checks_concurrently(request, run_and_compare)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
@pytest.mark.parametrize("start", STREAMS)
def test_batches_restarts_and_a_replay_give_the_batch_result(
    request, runs, start, settings
):
    runs[request.node].result()
