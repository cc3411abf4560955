"""Tests for how late-arriving rows affect streaming output tables."""

from pathlib import Path

import pytest

from reelmill.plans.collection import upsert_videos
from reelmill.plans.retention import find_expired_folders
from reelmill.session import MAX_CHANGE_SETS
from reelmill.sources.tables import stream_table
from reelmill.streaming.ingest import incremental_ingest
from reelmill.streaming.journal import Journal
from reelmill.streaming.updates import follow_category_totals, follow_channels
from tests.building import (
    make_log_row,
    channel,
    make_channel_item,
    make_df,
    append_table_file,
    corrupt_folders,
    video,
    make_video_item,
    write_tables,
)
from tests.comparing import collect_rows, session_settings, collect_values


def make_complete_run_log(run_id, *video_ids):
    items = [make_video_item(video_id, title=f"run {run_id}") for video_id in video_ids]
    return make_log_row(run_id, 5, "videos", *items), make_log_row(
        run_id, 6, "channels", make_channel_item()
    )


def upsert(warehouse, *video_ids):
    rows = [
        video(video_id, title="upserted", update_id=i)
        for i, video_id in enumerate(video_ids)
    ]
    upsert_videos(make_df(warehouse.spark, "video_updates", rows), warehouse)


@pytest.fixture
def titles_after(spark, warehouse, inputs):
    """Return a function that appends log rows, ingests them and returns titles by video ID."""

    def run_ingest(*log_rows):
        append_table_file(inputs, "response_log", log_rows)
        log_df = stream_table(spark, str(inputs), "response_log")
        incremental_ingest(log_df, warehouse).awaitTermination()
        return dict(collect_rows(warehouse.read("videos"), "video_id", "title"))

    return run_ingest


def test_video_is_deferred_until_channel_arrives_and_older_run_does_not_overwrite(
    titles_after,
):
    assert (
        titles_after(make_log_row(5, 1, "videos", make_video_item(title="run 5"))) == {}
    )
    assert titles_after(make_log_row(5, 2, "channels", make_channel_item())) == dict(
        v1="run 5"
    )
    late_rows = make_log_row(
        3, 1, "videos", make_video_item(title="run 3")
    ), make_log_row(3, 2, "channels", make_channel_item())
    assert titles_after(*late_rows) == dict(v1="run 5")


def test_late_first_occurrence_retracts_accepted_video(titles_after, inputs):
    write_tables(inputs, videos=[video("stored", title="original")])
    ids = ("stored", "seen before", "new")
    assert titles_after(
        make_log_row(1, 1, "videos", make_video_item("seen before", title="run 1")),
        make_log_row(1, 2, "channels", make_channel_item()),
        make_log_row(
            2,
            5,
            "videos",
            *(make_video_item(video_id, title="run 2") for video_id in ids),
        ),
        make_log_row(2, 6, "channels", make_channel_item()),
    ) == dict.fromkeys(ids, "run 2")

    first_occurrence = make_log_row(
        2, 4, "videos", *(make_video_item(i, "c2", title="first") for i in ids)
    )
    assert titles_after(first_occurrence) == {
        "stored": "original",
        "seen before": "run 1",
    }
    assert titles_after(
        make_log_row(2, 7, "channels", make_channel_item("c2"))
    ) == dict.fromkeys(ids, "first")


def test_runs_older_than_current_batch_are_not_reread(titles_after, warehouse):
    titles_after(*make_complete_run_log(1, "v1"))
    corrupt_folders(Path(warehouse.path("journal")).glob("v*"))
    titles_after(*make_complete_run_log(2, "v2"))
    assert set(titles_after(make_log_row(2, 3, "videos", make_video_item("v3")))) == {
        "v1",
        "v2",
        "v3",
    }


def test_late_row_rereads_only_its_run_and_intermediate_results_expire(
    titles_after, warehouse
):
    titles_after(*make_complete_run_log(1, "v1"))
    titles_after(*make_complete_run_log(2, "v2"))
    corrupt_folders([warehouse.path("journal", "v000002")])
    late_row = make_log_row(
        1,
        7,
        "videos",
        make_video_item("v2", title="late"),
        make_video_item("v3", title="late"),
    )
    assert titles_after(late_row) == dict(v1="run 1", v2="run 2", v3="late")
    assert warehouse.path("steps", "ingest-2") in find_expired_folders(warehouse)


def test_rows_written_outside_stream_are_never_retracted(
    titles_after, warehouse, inputs
):
    write_tables(inputs, videos=[video("old", title="original")])
    first_batch = make_complete_run_log(1, "accepted", "repeated")
    titles_after(*first_batch)
    upsert(warehouse, "new", "old", "accepted", "repeated")
    orphan_items = [
        make_video_item(video_id, c)
        for video_id in ("new", "old", "accepted")
        for c in ("c2", "c3")
    ]
    titles = titles_after(make_log_row(1, 1, "videos", *orphan_items), *first_batch)
    assert titles == dict.fromkeys(["new", "old", "accepted", "repeated"], "upserted")


def test_retraction_restores_previous_row(titles_after, warehouse):
    titles_after(*make_complete_run_log(1, "run then upsert"))
    upsert(warehouse, "upsert", "run then upsert", "upsert then run")
    ids = ("upsert", "run then upsert", "upsert then run")
    titles = titles_after(
        *make_complete_run_log(2, "upsert then run"), *make_complete_run_log(3, *ids)
    )
    assert titles == dict.fromkeys(ids, "run 3")
    titles = titles_after(
        make_log_row(
            3, 1, "videos", *(make_video_item(video_id, "c2") for video_id in ids)
        )
    )
    assert titles == dict(zip(ids, ["upserted", "upserted", "run 2"]))


def test_journal_compaction_preserves_all_items(spark, warehouse):
    journal = Journal(warehouse)
    with session_settings(spark, {MAX_CHANGE_SETS: 2}):
        for run_id in range(5):
            batch, _ = journal.add(
                make_df(spark, "response_log", make_complete_run_log(run_id, "v1"))
            )
    corrupt_folders(journal.expired())
    items_df = journal.all_runs(batch).videos
    assert sorted(collect_values(items_df, "run_id")) == [0, 1, 2, 3, 4]
    assert len({Path(file).parent for file in items_df.inputFiles()}) == 2


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, warehouse, inputs
):
    append_table_file(inputs, "channel_updates", [channel(update_id=1)])
    query = follow_channels(
        stream_table(spark, str(inputs), "channel_updates"), warehouse
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_recategorizing_last_video_removes_old_category(spark, warehouse, inputs):
    write_tables(inputs, videos=[video(category="TECH", view_count=2_000_000)])
    append_table_file(
        inputs,
        "video_updates",
        [video(category="Gaming", view_count=None, update_id=1)],
    )
    updates_df = stream_table(spark, str(inputs), "video_updates")
    follow_category_totals(updates_df, warehouse).awaitTermination()
    assert collect_rows(warehouse.read("live_category_totals")) == [("gaming", 1, 0, 0)]


def test_running_stream_processes_new_files(spark, warehouse, inputs):
    append_table_file(
        inputs, "channel_updates", [channel(channel_name="first", update_id=1)]
    )
    updates_df = stream_table(spark, str(inputs), "channel_updates")
    query = follow_channels(updates_df, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_table_file(
            inputs, "channel_updates", [channel(channel_name="second", update_id=2)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    live_df = warehouse.read("live_channels")
    assert collect_rows(live_df, "channel_name", "last_update_id") == [("second", 2)]
