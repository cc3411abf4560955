"""End-to-end tests that run CLI commands in sequence, as a deployment would."""

import csv
import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from reelmill.cli import main
from reelmill.queries import get_all_queries
from reelmill.sources.csv_files import write_csv
from reelmill.sources.results import read_result
from reelmill.sources.warehouse import Warehouse
from tests.building import (
    COLLECTED_AT,
    make_log_row,
    channel,
    make_channel_item,
    make_fact_rows,
    make_df,
    append_table_file,
    video,
    make_video_item,
    write_tables,
)
from tests.comparing import collect_rows, collect_values

RESPONSE_LOG = [
    make_log_row(
        1,
        1,
        "videos",
        make_video_item("v1", title="How to"),
        make_video_item("v2", title="Top 10"),
    ),
    make_log_row(1, 2, "videos", make_video_item("v3")),
    make_log_row(1, 3, "channels", make_channel_item()),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, warehouse, capsys):
    """Provide a warehouse command runner that asserts the exit status and returns stdout."""

    def run_command(*args, expected_status=0, use_warehouse=True):
        warehouse_args = ["--warehouse", warehouse.root] if use_warehouse else []
        assert main([*map(str, args), *warehouse_args], spark) == expected_status
        return capsys.readouterr().out

    return run_command


def read_video_ids(warehouse, table="videos"):
    return sorted(collect_values(warehouse.read(table), "video_id"))


def read_csv_records(folder):
    files = Path(folder).glob("*.csv")
    return [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]


def test_list_does_not_require_spark_session(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )


def test_end_to_end_from_response_log_to_exports(run, inputs):
    write_tables(inputs, response_log=RESPONSE_LOG)
    first_export = run("refresh", "--inputs", inputs).strip()
    assert [
        r["total_videos"] for r in read_csv_records(f"{first_export}/category_summary")
    ] == ["3"]
    assert "rows_after_filters" in run("clean")
    second_export = run("export").strip()
    assert (
        second_export != first_export
        and len(read_csv_records(f"{second_export}/videos_cleaned")) == 3
    )
    manifest = json.loads(Path(second_export).with_name("current.json").read_text())
    assert manifest["data_sets"]["videos_cleaned"] == f"{second_export}/videos_cleaned"
    assert (manifest["version"], len(manifest["data_sets"])) == (
        Path(second_export).name,
        5,
    )
    expired_paths = run("expired", "--keep", 1).split()
    assert (
        first_export in expired_paths
        and second_export not in expired_paths
        and not run("expired")
    )
    assert "key_is_unique" in run("check")
    assert "3000" in run("sql", "SELECT sum(view_count) FROM videos_cleaned")


def test_run_target_limits_collected_videos(run, warehouse, inputs):
    search_category = dict(category="Tech", search_order=1, search_text="text")
    write_tables(inputs, response_log=RESPONSE_LOG, search_categories=[search_category])
    assert "videos_accepted" in run("collect", "--inputs", inputs, "--run-target", 1)
    assert read_video_ids(warehouse) == ["v1", "v2"]


def test_init_from_existing_tables_then_upsert(run, warehouse, inputs):
    write_tables(
        inputs,
        videos=[video("orphan", channel_id="gone")],
        channel_updates=[channel(update_id=1)],
        video_updates=[video(update_id=1)],
    )
    run("init", "--start-from", inputs)
    run("upsert", "--inputs", inputs)
    assert read_video_ids(warehouse) == ["orphan", "v1"]
    run("check", expected_status=1)


def test_restore_tolerates_truncated_line(spark, run, warehouse, inputs, tmp_path):
    write_tables(inputs, response_log=RESPONSE_LOG)
    run("backup", "--inputs", inputs, tmp_path / "backup", use_warehouse=False)
    # Synthetic test data: a deliberately truncated JSON line.
    (tmp_path / "backup" / "cut.json").write_text('{"run_id": 2, "seq": 1, "endp')
    run("restore", "--lines", tmp_path / "backup")
    assert read_video_ids(warehouse) == ["v1", "v2", "v3"]
    assert collect_values(warehouse.read("channels"), "collected_at") == [COLLECTED_AT]
    assert (
        read_result(spark, warehouse.path("results", "restore"), "broken_lines").count()
        == 1
    )


def test_lines_without_run_id_restore_as_single_run(run, warehouse, tmp_path):
    fields = ("endpoint", "category", "response")
    lines = [json.dumps({name: row[name] for name in fields}) for row in RESPONSE_LOG]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    run(
        "restore",
        "--lines",
        tmp_path / "lines.json",
        "--as-run",
        4,
        COLLECTED_AT.isoformat(),
    )
    assert (
        collect_values(warehouse.read("videos"), "collected_at") == [COLLECTED_AT] * 3
    )


def test_restore_and_salvage_read_raw_text_from_input_tables(
    spark, run, warehouse, inputs
):
    lines = [row | dict(payload=json.dumps(row, default=str)) for row in RESPONSE_LOG]
    records = [
        dict(record_no=1, csv_text="v9" + "," * 25),
        dict(record_no=2, csv_text="v8"),
    ]
    write_tables(inputs, backup_lines=lines, csv_records=records)
    run("restore", "--inputs", inputs)
    assert read_video_ids(warehouse) == ["v1", "v2", "v3"]
    run("salvage", "--inputs", inputs)
    salvaged_df = read_result(spark, warehouse.path("results", "salvage"), "rows")
    assert collect_values(salvaged_df, "video_id") == ["v9"]


def test_load_from_csv_and_catalog_table(spark, run, warehouse, tmp_path):
    records = [
        ",".join(channel()),
        'c1,"Old, name",1.0,,,NA,2024-01-01 00:00:00',
        'c1,"New\r\n""name""",13.0,,n/a,NA,2024-02-01 00:00:00',
        ",no key,,,,,",
    ]
    (tmp_path / "channels.csv").write_bytes("\r\n".join(records).encode())
    run("load", "channels", "--csv", tmp_path / "channels.csv")
    make_df(spark, "channels", [channel("c2")]).createOrReplaceTempView(
        "kept_elsewhere"
    )
    run("load", "channels", "--catalog-table", "kept_elsewhere")
    stored_rows = collect_rows(
        warehouse.read("channels"), "channel_name", "subscriber_count", "country"
    )
    assert sorted(stored_rows) == [('New\n"name"', 13, "NA"), ("name of c2", 100, "NA")]


def test_report_jobs_apply_cli_options(spark, run, warehouse, inputs):
    write_tables(
        inputs, videos_cleaned=make_fact_rows(dict(title="How to"), dict(title="Other"))
    )
    run("init", "--start-from", inputs)
    assert "category_scorecard" in run("reports", "--as-of", "2024-01-15")
    assert "leaderboard" in run(
        "dashboard", "--search", "^how", "--hours", 9, 9, "--tiers", "Low"
    )
    assert re.search("Upload slot.*Monday 9:00", run("explore"))

    def read_result_column(job, name, column):
        return collect_values(
            read_result(spark, warehouse.path("results", job), name), column
        )

    assert read_result_column("reports", "recent_vs_older", "period_group") == [
        "Last 30 days"
    ]
    assert read_result_column("dashboard", "explore_videos", "title") == ["How to"]


def test_stream_ingests_new_files_incrementally(run, warehouse, inputs):
    for log_rows, expected_ids in [
        (RESPONSE_LOG[:2], []),
        (RESPONSE_LOG[2:], ["v1", "v2", "v3"]),
    ]:
        append_table_file(inputs, "response_log", log_rows)
        run("stream", "ingest", "--inputs", inputs)
        assert read_video_ids(warehouse) == expected_ids


def test_query_writes_all_result_rows(run, inputs, tmp_path):
    write_tables(
        inputs,
        videos_cleaned=make_fact_rows(*(dict(channel_id=str(i)) for i in range(60))),
    )
    output_path = tmp_path / "out"
    run(
        "query",
        "channel_reach",
        "--inputs",
        inputs,
        "--to-csv",
        output_path,
        use_warehouse=False,
    )
    assert len(read_csv_records(output_path)) == 60


def test_query_applies_filters_to_warehouse_tables(spark, run, warehouse, tmp_path):
    rows = make_fact_rows(
        dict(
            title="How to fry",
            category="Food",
            view_count=10,
            published_at=datetime(2024, 1, 5),
        ),
        dict(
            title="Top 10",
            category="Food",
            view_count=30,
            published_at=datetime(2024, 2, 5),
        ),
        dict(
            title="how to code",
            view_count=500,
            published_at=datetime(2024, 2, 5),
            country="DE",
        ),
    )
    warehouse.table("videos_cleaned").replace(make_df(spark, "videos_cleaned", rows))

    def run_query(name, *options):
        run("query", name, *options, "--to-parquet", tmp_path / name)
        return spark.read.parquet(str(tmp_path / name))

    assert collect_rows(run_query("best_hour", "--category", "Food")) == [(9, 20.0)]
    matches_df = run_query("explore_videos", "--search", "how.to", "--min-views", 11)
    assert collect_values(matches_df, "title") == ["how to code"]
    growth_df = run_query("month_over_month", "--by", "country")
    assert dict(collect_rows(growth_df, "country", "growth_pct")) == {
        None: 5200,
        "NA": 200,
        "DE": None,
    }
    with pytest.raises(LookupError, match="response_log"):
        run_query("search_hits")
    with pytest.raises(SystemExit, match="no --by"):
        run_query("medians", "--by")


def test_csv_round_trip_preserves_fractional_seconds(spark, run, warehouse, tmp_path):
    timestamp = datetime(2024, 1, 5, 9, 30, 0, 250)
    write_csv(
        make_df(spark, "channels", [channel(collected_at=timestamp)]),
        str(tmp_path / "csv"),
    )
    run("load", "channels", "--csv", tmp_path / "csv")
    assert collect_values(warehouse.read("channels"), "collected_at") == [timestamp]


def test_restore_skips_malformed_items_and_keeps_the_rest(
    spark, run, warehouse, inputs
):
    # Synthetic backup with deliberately malformed items in the middle of the video list.
    items = [
        make_video_item("v1"),
        "junk",
        7,
        [],
        None,
        make_video_item("v2", tags="not a list"),
    ]
    log_rows = [
        make_log_row(1, 1, "videos", *items),
        make_log_row(1, 2, "channels", make_channel_item()),
    ]
    write_tables(
        inputs,
        backup_lines=[
            row | dict(payload=json.dumps(row, default=str)) for row in log_rows
        ],
    )
    run("restore", "--inputs", inputs)
    assert read_video_ids(warehouse) == ["v1", "v2"]
    backup_df = get_all_queries()["read_response_backup"](spark, str(inputs))
    assert collect_rows(backup_df.filter("seq = 1"), "item_count", "item_ids") == [
        (6, "v1,v2")
    ]


def test_repair_fixes_check_violations_and_is_idempotent(spark, run, warehouse):
    rows = make_fact_rows(
        dict(upload_hour=None, channel_name="old name", title_length=99),
        dict(title=None, title_length=99, like_count=None, like_to_view_ratio=7),
        dict(like_count=10**12, performance_tier="Viral"),
    )
    warehouse.table("channels").replace(make_df(spark, "channels", [channel()]))
    warehouse.table("videos_cleaned").replace(make_df(spark, "videos_cleaned", rows))
    assert re.search(r"channels_summary\| +1\| +0\| +3\|", run("publish"))
    assert [run("repair").strip() for _ in range(2)] == [
        "Rows changed: 2",
        "Rows changed: 0",
    ]
    columns = "upload_hour channel_name title_length like_to_view_ratio performance_tier".split()
    assert collect_rows(
        warehouse.read("videos_cleaned").orderBy("video_id"), *columns
    ) == [
        (9, "name of c1", 7, 1, "Low"),
        (9, "name of c1", 99, 7, "Low"),
        (9, "name of c1", 7, 0, "Low"),
    ]
    run("check")


def test_history_retains_snapshots_removed_from_inputs(run, warehouse, inputs):
    # These dates span a DST transition in the session time zone, which must not affect the result.
    timestamps = [
        datetime(2025, 3, day, 0, minute) for day in (9, 10) for minute in (0, 18, 36)
    ]
    snapshots = [
        *zip(timestamps, [10, 11, 13, 52, 51, 59]),
        (timestamps[0], 9),
        (timestamps[1], 0),
        (None, 5),
    ]
    for batch in (snapshots[3:], snapshots[:3]):
        updates = [
            video(collected_at=timestamp, view_count=views)
            for timestamp, views in batch
        ]
        write_tables(inputs, response_log=[], video_updates=updates)
        run("history", "--inputs", inputs)
    history_df = warehouse.read("view_history").orderBy("collected_at")
    assert collect_values(history_df, "previous_at") == [None, *timestamps[:-1]]
    assert collect_values(history_df, "views_per_day") == [None, 80, 160, 40, -80, 640]
    assert collect_values(history_df, "is_latest") == [False] * 5 + [True]
