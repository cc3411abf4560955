"""Tests for batch job outputs, idempotency and failure recovery."""

from pathlib import Path

import pytest

from reelmill.plans import analysis, collection, exports
from reelmill.plans.cleaning import refresh_fact
from reelmill.plans.refresh import get_bundle_folder, refresh_all
from reelmill.queries import load_sql
from reelmill.queries.dashboard import SAVED_SEARCH
from reelmill.queries.standard import AS_OF
from reelmill.schemas import FACT
from reelmill.sources.csv_files import read_export
from reelmill.sources.folders import VersionedFolder
from reelmill.sources.results import read_result
from reelmill.sources.tables import read_fact, read_table
from reelmill.sources.warehouse import Table, Warehouse
from tests.building import channel, fact, make_fact_rows, make_df, video, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_values,
)


def test_refresh_all_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, awkward_folder, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), start_from=awkward_folder)
    log_df = read_table(spark, awkward_folder, "response_log")
    original_replace = Table.replace

    def fail_on_fact_table(table, *args):
        if table.name == "videos_cleaned":
            raise RuntimeError("stopped")
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "replace", fail_on_fact_table)
        refresh_all(log_df, warehouse)

    for _ in range(2):
        refresh_all(log_df, warehouse)
        outputs = {
            "collect_channels": warehouse.read("channels"),
            "collected_videos": warehouse.read("videos"),
            "collection_report": read_result(
                spark, warehouse.path("results/collection"), "report"
            ),
            "end_to_end_refresh": exports.read_bundle(
                spark, get_bundle_folder(warehouse)
            )["category_summary"],
        }
        for query_name, df in outputs.items():
            assert_matches_sql(df, query_name, awkward_folder)


def test_cleaning_job_writes_table_report_and_export(spark, tmp_path, awkward_folder):
    warehouse = Warehouse(spark, str(tmp_path), start_from=awkward_folder)
    assert_matches_sql(refresh_fact(warehouse), "cleaning_report", awkward_folder)
    assert_matches_sql(
        warehouse.read("videos_cleaned"), "refreshed_fact", awkward_folder
    )
    exported_df = read_export(spark, warehouse.path("exports", "cleaned_videos"), FACT)
    expected = run_sql(load_sql("clean_videos"), awkward_folder)
    assert sorted(collect_values(exported_df, "video_id")) == sorted(
        expected["video_id"].to_pylist()
    )


def test_existing_fact_row_is_retained_when_video_fails_validation(warehouse, inputs):
    existing_rows = make_fact_rows(dict(video_id="v1", view_count=500))
    write_tables(
        inputs,
        channels=[channel()],
        videos=[video(view_count=0)],
        videos_cleaned=existing_rows,
    )
    refresh_fact(warehouse)
    assert collect_rows(warehouse.read("videos_cleaned"), "video_id", "view_count") == [
        ("v1", 500)
    ]


def test_upsert_reports_orphan_update_and_applies_earlier_valid_update(
    spark, warehouse, inputs
):
    write_tables(inputs, channels=[channel()])
    orphan = video(title="later", channel_id="unknown", update_id=2)
    updates_df = make_df(
        spark, "video_updates", [video(title="earlier", update_id=1), orphan, orphan]
    )
    for _ in range(2):
        assert collect_rows(collection.upsert_videos(updates_df, warehouse)) == [(1,)]
        assert collect_values(warehouse.read("videos"), "title") == ["earlier"]


def test_restore_backup_is_idempotent(spark, warehouse, awkward_folder):
    def restore_and_collect():
        collection.restore_backup(
            read_table(spark, awkward_folder, "backup_lines"), warehouse
        )
        return collect_rows(warehouse.read("channels")) + collect_rows(
            warehouse.read("videos")
        )

    first_result = restore_and_collect()
    assert first_result
    assert_same_rows(restore_and_collect(), first_result)


def test_exported_bundle_round_trips(spark, tmp_path, awkward_folder):
    folder = str(tmp_path)
    fact_df = read_fact(spark, awkward_folder)
    exports.export_bundle(fact_df, folder)
    bundle = exports.read_bundle(spark, folder)
    assert_matches_sql(bundle.pop("videos_cleaned"), "export_fact_csv", awkward_folder)
    for name, df in bundle.items():
        assert_matches_sql(df, name, awkward_folder)


def test_empty_table_produces_five_header_only_exports(spark, tmp_path):
    path = exports.export_bundle(fact(spark, title=[]), str(tmp_path))
    headers = {
        file.parent.name: file.read_text() for file in Path(path).glob("*/*.csv")
    }
    bundle = exports.read_bundle(spark, str(tmp_path))
    assert len(headers) == 5
    assert headers == {name: ",".join(df.columns) + "\n" for name, df in bundle.items()}


def read_stored_results(spark, folder):
    version_dir = Path(VersionedFolder(spark, folder).current())
    return {
        p.name: read_result(spark, folder, p.name)
        for p in version_dir.iterdir()
        if p.is_dir()
    }


def test_run_standard_reports_writes_all_reports(spark, tmp_path, awkward_folder):
    analysis.run_standard_reports(
        read_fact(spark, awkward_folder), str(tmp_path), AS_OF
    )
    reports = read_stored_results(spark, str(tmp_path))
    assert len(reports) == 20
    for name, df in reports.items():
        assert_matches_sql(df, name, awkward_folder)


def test_refresh_dashboard_writes_all_panels(spark, tmp_path, awkward_folder):
    analysis.refresh_dashboard(
        read_fact(spark, awkward_folder), str(tmp_path), SAVED_SEARCH
    )
    panels = read_stored_results(spark, str(tmp_path))
    assert len(panels) == 14
    assert None not in collect_values(panels.pop("views_by_hour"), "upload_hour")
    assert None not in collect_values(panels.pop("category_averages"), "category")
    for name, df in panels.items():
        assert_matches_sql(df, name, awkward_folder)


def test_run_exploration_writes_all_charts(spark, tmp_path, awkward_folder):
    analysis.run_exploration(read_fact(spark, awkward_folder), str(tmp_path))
    charts = read_stored_results(spark, str(tmp_path))
    assert charts.pop("top_channels_by_engagement").count() == 15
    assert charts.pop("engagement_heatmap").count() == 7
    assert_matches_sql(
        charts.pop("key_insights"), "exploratory_analysis", awkward_folder
    )
    for name in (
        "views_by_hour",
        "category_averages",
        "videos_by_weekday",
        "views_violin",
    ):
        chart_data = collect_rows(charts.pop(name))
        assert chart_data and not any(None in row for row in chart_data)
    for name, chart_data in charts.items():
        assert_matches_sql(chart_data, name, awkward_folder)
