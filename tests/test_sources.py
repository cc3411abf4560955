"""Tests for CSV and JSON Lines round trips and warehouse table guarantees."""

import csv
import io
import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, expr, lit, raise_error

from reelmill.plans.imports import load_backup, load_fact_records
from reelmill.schemas import CHANNELS, FACT, INT, LONG, RATE, TIME
from reelmill.session import MAX_CHANGE_SETS
from reelmill.sources import backup
from reelmill.sources.csv_files import export_csv, parse_fact_records, read_export
from reelmill.sources.databases import read_database_table
from reelmill.sources.results import read_result, count_result_rows, write_results
from reelmill.sources.tables import read_table
from reelmill.sources.warehouse import TOMBSTONE_COLUMN
from tests.building import COLLECTED_AT, channel, fact, make_df, video, write_tables
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    get_sample_folder,
    session_settings,
    collect_values,
)


def inject_write_failure(df, column):
    """Return a DataFrame that raises when written, simulating an interrupted job."""
    return df.withColumn(
        column, raise_error(lit("stopped")).cast("string")
    ).repartition(2)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(0)
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "'",
        "📈",
        "﻿",
        "\0",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(1500)]
    texts += ["NA", "null", "NULL", "\\N", '""', "video_id", "x" * 100_000]
    df = fact(spark, video_id=texts, title=texts[::-1])
    path = export_csv(df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_export(spark, str(tmp_path), FACT)), collect_rows(df)
    )

    stdlib_titles = []
    for file in Path(path).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            stdlib_titles += [record["title"] for record in csv.DictReader(lines)]
    assert sorted(stdlib_titles) == sorted(texts)


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    df = fact(
        spark,
        view_count=[2**63 - 1, 0, None],
        engagement_rate=["999999.9999", "0", None],
        published_at=[datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1, 1, 1), None],
    )
    export_csv(df, str(tmp_path))
    assert_same_rows(
        collect_rows(read_export(spark, str(tmp_path), FACT)), collect_rows(df)
    )


def test_export_replaces_previous_export_atomically(spark, tmp_path):
    folder = str(tmp_path)
    export_csv(fact(spark, title=["first"]), folder)
    export_csv(fact(spark, title=["second"]), folder)
    with pytest.raises(Exception, match="stopped"):
        export_csv(inject_write_failure(fact(spark, title=["third"]), "tags"), folder)
    assert collect_values(read_export(spark, folder, FACT), "title") == ["second"]


def cast_in_python(text, data_type):
    if data_type == TIME:
        try:
            format_match = re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text)
            return datetime.fromisoformat(text) if format_match else None
        except ValueError:
            return None
    if data_type not in (INT, LONG, RATE):
        return text or None
    if not re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text):
        return None
    number = Decimal(text)
    if data_type == RATE:
        in_range = abs(number) < Decimal("999999.99995")
        return number.quantize(Decimal("0.0001"), ROUND_HALF_UP) if in_range else None
    limit = 2**31 if data_type == INT else 2**63
    return int(number) if number == int(number) and -limit <= number < limit else None


def test_edited_records_parse_same_as_python_csv_reader(spark):
    records_df = read_table(spark, get_sample_folder("sf0.1"), "csv_records")
    expected = []
    for record_no, text in collect_rows(records_df):
        try:
            (fields,) = csv.reader(io.StringIO(text, newline=""), strict=True)
        except (csv.Error, ValueError):
            continue
        if len(fields) == len(FACT) and fields[0] != "video_id":
            row = {
                f.name: cast_in_python(text, f.dataType)
                for f, text in zip(FACT, fields)
            }
            row["upload_hour"] = row["upload_hour"] or 0
            expected.append((record_no, *row.values()))
    assert_same_rows(collect_rows(parse_fact_records(records_df).rows), expected)


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic records, most of them deliberately malformed.
    valid = 'v1,"a ""b"",\nc\\"' + "," * 24
    texts = [
        valid,
        ",".join(FACT.names),
        '"video_id",x',
        valid + ",",
        valid[:-1],
        valid + '"x',
        "",
    ]
    records = [dict(record_no=i, csv_text=text) for i, text in enumerate(texts)]
    valid_df = load_fact_records(make_df(spark, "csv_records", records), str(tmp_path))
    actual = collect_rows(valid_df, "record_no", "title", "upload_hour", "tags")
    assert actual == [(0, 'a "b",\nc\\', 0, None)]
    assert sorted(
        collect_rows(read_result(spark, str(tmp_path), "broken_records"))
    ) == [
        (3, texts[3], "wrong_field_count"),
        (4, texts[4], "wrong_field_count"),
        (5, texts[5], "unclosed_quote"),
        (6, "", "wrong_field_count"),
    ]


def test_valid_record_does_not_mask_malformed_record_with_same_record_no(
    spark_as_if_large, tmp_path
):
    # Synthetic records; the short ones are deliberately malformed.
    texts = ["v1" + "," * 25, "v1,short"]
    records = [
        dict(record_no=number, csv_text=text) for number in (None, 1) for text in texts
    ]
    valid_df = load_fact_records(
        make_df(spark_as_if_large, "csv_records", records), str(tmp_path)
    )
    malformed_df = read_result(spark_as_if_large, str(tmp_path), "broken_records")
    assert valid_df.count() == 2
    assert_same_rows(
        collect_rows(malformed_df, "record_no", "csv_text"),
        [(None, texts[1]), (1, texts[1])],
    )


def test_backup_round_trips_and_append_preserves_existing_files(
    spark, tmp_path, awkward_folder
):
    log_df = read_table(spark, awkward_folder, "response_log").withColumns(
        {
            "collected_at": col("collected_at") + expr("INTERVAL 1 MICROSECOND"),
            "search_text": lit(' "a"\\\n'),
        }
    )
    backup.append_response_log(log_df, str(tmp_path))
    existing_files = {file: file.read_bytes() for file in tmp_path.glob("*.json")}
    backup.append_response_log(log_df, str(tmp_path))
    assert all(file.read_bytes() == content for file, content in existing_files.items())
    assert_same_rows(
        collect_rows(backup.read_response_log(spark, str(tmp_path))),
        collect_rows(log_df) * 2,
    )


def test_lines_without_run_metadata_are_numbered_in_file_order(spark, tmp_path):
    lines = [
        json.dumps(dict(endpoint="search.list", query=str(i))) for i in range(1, 301)
    ]
    (tmp_path / "a.json").write_text("\n".join(lines[:100]))
    (tmp_path / "b.json").write_text("\n".join(lines[100:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = backup.read_lines_without_metadata(
            spark, str(tmp_path), 7, COLLECTED_AT
        )
    parsed_df = backup.parse_backup_lines(lines_df)
    actual = collect_rows(parsed_df, "run_id", "seq", "collected_at", "search_text")
    assert sorted(actual) == [(7, i, COLLECTED_AT, str(i)) for i in range(1, 301)]


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic lines: one valid but with an unexpected structure, one deliberately truncated.
    payloads = [
        '{"category": "Tech", "response": "none"}',
        '{"category": "Tech", "response": {',
    ]
    metadata = dict(run_id=1, collected_at=COLLECTED_AT)
    lines = [
        dict(metadata, seq=seq, payload=payload) for seq, payload in enumerate(payloads)
    ]
    calls_df = load_backup(make_df(spark, "backup_lines", lines), str(tmp_path))
    assert sorted(collect_rows(calls_df, "is_sound", "category")) == [
        (False, None),
        (True, "Tech"),
    ]
    assert (
        collect_values(read_result(spark, str(tmp_path), "broken_lines"), "payload")
        == payloads[1:]
    )


def make_channels_df(spark, **names_by_id):
    rows = [channel(key, channel_name=name) for key, name in names_by_id.items()]
    return make_df(spark, "channels", rows)


def collect_channel_names(df):
    return dict(collect_rows(df, "channel_id", "channel_name"))


def test_table_is_created_once_with_declared_schema(spark, warehouse):
    table = warehouse.table("channels")
    table.ensure()
    table.ensure(make_channels_df(spark, a="too late"))
    (snapshot,) = Path(warehouse.path("tables", "channels")).glob("v*")
    assert spark.read.parquet(str(snapshot)).schema == CHANNELS
    assert table.read().isEmpty()


def test_upsert_replaces_whole_rows_with_snapshot_isolation(spark, warehouse, inputs):
    write_tables(inputs, channels=[channel(key, channel_name="stored") for key in "ab"])
    table = warehouse.table("channels")
    table.ensure()
    before_df = table.read()
    table.upsert(make_channels_df(spark, b=None, c="new"))
    assert collect_channel_names(table.read()) == dict(a="stored", b=None, c="new")
    assert collect_channel_names(before_df) == dict(a="stored", b="stored")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("channels")
    table.upsert(make_channels_df(spark, a="first"))
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stopped"):
            write(inject_write_failure(make_channels_df(spark, a="lost"), "country"))
    # Simulate a crash just before the commit: complete data files with no commit marker.
    make_channels_df(spark, a="lost").write.parquet(
        warehouse.path("tables", "channels", "v000009")
    )
    assert collect_channel_names(table.read()) == dict(a="first")
    table.upsert(make_channels_df(spark, b="second"))
    assert collect_channel_names(table.read()) == dict(a="first", b="second")


@pytest.fixture
def large_channels(spark, warehouse):
    """Return a channels table large enough that a few rows count as a small change set."""
    table = warehouse.table("channels")
    table.ensure(read_table(spark, get_sample_folder("sf0.1"), "channels"))
    return table


def test_small_upsert_is_written_once_and_visible_only_after_merge(
    spark, large_channels
):
    changes_df = make_channels_df(spark, a="new")
    staged = large_channels.stage(changes_df)
    assert collect_channel_names(large_channels.read(keys=changes_df)) == {}
    large_channels.merge(staged)
    assert collect_channel_names(large_channels.read(keys=changes_df)) == dict(a="new")
    assert set(staged.rows.inputFiles()) < set(large_channels.read().inputFiles())


def test_staged_changes_overwrite_rows_written_before_merge(spark, large_channels):
    staged = large_channels.stage(make_channels_df(spark, a="last"))
    interim_df = make_channels_df(spark, a="1", b="1")
    large_channels.upsert(interim_df)
    large_channels.merge(staged)
    assert collect_channel_names(large_channels.read(keys=interim_df)) == dict(
        a="last", b="1"
    )


@pytest.mark.parametrize("bulk", [False, True])
def test_rewrite_expires_only_changes_staged_in_table(spark, warehouse, bulk):
    table = warehouse.table("channels")
    table.upsert(make_channels_df(spark, a="first"))
    staged = table.stage(make_channels_df(spark, a="second"), bulk=bulk)
    table.merge(staged)
    assert collect_channel_names(table.read()) == dict(a="second")
    assert table.expired(2) == ([] if bulk else [staged.path])


def test_small_change_sets_accumulate_until_compaction(spark, warehouse):
    table = warehouse.table("channels")
    table.replace(make_channels_df(spark, a="0", b="0"))

    def count_snapshots():
        return len(
            list(
                Path(warehouse.path("tables", "channels")).glob("_commits/v*snapshot*")
            )
        )

    with session_settings(spark, {MAX_CHANGE_SETS: 4}):
        table.add_changes(make_channels_df(spark, a="1", c="1"), "one")
        table.add_changes(make_channels_df(spark, a="2"), "two")
        table.add_changes(
            make_channels_df(spark, b="gone").withColumn(TOMBSTONE_COLUMN, lit(True)),
            "three",
        )
        assert (collect_channel_names(table.read()), count_snapshots()) == (
            dict(a="2", c="1"),
            1,
        )
        table.add_changes(make_channels_df(spark, c="4"), "four")
    assert (collect_channel_names(table.read()), count_snapshots()) == (
        dict(a="2", c="4"),
        2,
    )
    assert collect_channel_names(table.read(before_tag="two")) == dict(
        a="1", b="0", c="1"
    )
    assert collect_channel_names(
        table.read(before_tag="two", keys=make_channels_df(spark, a="", z=""))
    ) == dict(a="1")


def test_many_small_batches_do_not_rewrite_large_snapshot(spark, warehouse):
    table = warehouse.table("videos")
    initial_df = read_table(spark, get_sample_folder("sf0.1"), "videos")
    table.ensure(initial_df)
    table.add_changes(initial_df.limit(1).withColumn(TOMBSTONE_COLUMN, lit(True)))
    for i in range(40):
        table.add_changes(
            make_df(spark, "videos", [video(f"v{i % 35}", title=f"#{i}")])
        )
    commits_dir = Path(warehouse.path("tables", "videos", "_commits"))
    assert [
        len(list(commits_dir.glob(f"v*{kind}*"))) for kind in ("snapshot", "merged")
    ] == [1, 1]
    added_df = table.read().filter("video_id RLIKE '^v[0-9]+$'")
    assert set(collect_values(added_df, "title")) == {f"#{i}" for i in range(5, 40)}
    assert table.read().count() == initial_df.count() - 1 + 35


def test_tables_can_be_queried_with_sql(spark, warehouse):
    warehouse.table("channels").upsert(make_channels_df(spark, a="x"))
    warehouse.register_views()
    assert collect_rows(
        spark.sql("SELECT channel_id FROM channels ANTI JOIN videos USING (channel_id)")
    )


def test_write_results_replaces_all_results_atomically(spark, tmp_path):
    folder = str(tmp_path)
    results = write_results(
        spark, folder, dict(a=lambda: spark.range(2), b=lambda: spark.range(0))
    )
    assert dict(collect_rows(count_result_rows(spark, results))) == dict(a=2, b=0)
    failing_builders = dict(
        a=lambda: spark.range(5), b=lambda: inject_write_failure(spark.range(1), "id")
    )
    with pytest.raises(Exception, match="stopped"):
        write_results(spark, folder, failing_builders)
    assert read_result(spark, folder, "a").count() == 2


def test_only_folders_unreferenced_by_retained_versions_expire(spark, warehouse):
    table = warehouse.table("channels")
    for version in range(1, 8):
        write = table.replace if version % 2 else table.add_changes
        write(make_channels_df(spark, a=str(version)), f"write-{version}")

    def get_expired_versions(*args):
        return [int(path[-1]) for path in table.expired(*args)]

    assert get_expired_versions(1) == [1, 2, 3, 4]
    assert get_expired_versions(1, "write-2") == [2, 3, 4]
    assert get_expired_versions(4) == [1, 2]


def test_partitioned_jdbc_read_returns_each_row_once(spark, monkeypatch):
    df = make_df(
        spark, "channels", [channel(key) for key in [None, "", *map(str, range(50))]]
    )

    # Stub JDBC source: apply each partition predicate to df and return all columns as strings.
    def stub_jdbc(reader, url, table, predicates, properties):
        partitions = [df.filter(predicate) for predicate in predicates]
        assert len(partitions) == 3 and not any(
            partition.isEmpty() for partition in partitions
        )
        string_columns = [col(name).cast("string") for name in df.columns]
        return reduce(DataFrame.union, partitions).select(string_columns)

    monkeypatch.setattr(DataFrameReader, "jdbc", stub_jdbc)
    result_df = read_database_table(spark, "jdbc:made-up", "channels", connections=3)
    assert_same_rows(collect_rows(result_df), collect_rows(df))
