"""Builders for small test input tables. All IDs, titles and metrics are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmill.schemas import RATE, SCHEMAS

COLLECTED_AT = datetime(2025, 10, 1, 12)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from row dicts, using the declared schema. Missing columns are null."""
    rate_columns = [
        field.name for field in SCHEMAS[table_name] if field.dataType == RATE
    ]
    decimal_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in rate_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(decimal_rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    """Build a DataFrame from row dicts, using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write each table as one Parquet file."""
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )


def append_table_file(folder, table_name, rows):
    """Atomically add a Parquet file to a table directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def corrupt_folders(folders):
    """Overwrite the folders' Parquet files with invalid data, so that any read fails the test."""
    for folder in folders:
        for file in Path(folder).rglob("*.parquet"):
            file.write_text("not Parquet")


def channel(channel_id="c1", **overrides):
    """Build a row for the channels table."""
    defaults = dict(
        channel_id=channel_id,
        channel_name=f"name of {channel_id}",
        subscriber_count=100,
        total_video_count=10,
        total_channel_views=1000,
        country="NA",
        collected_at=COLLECTED_AT,
    )
    return defaults | overrides


def video(video_id="v1", **overrides):
    """Build a row for the videos table, with defaults that pass cleaning."""
    defaults = dict(
        video_id=video_id,
        title="A title",
        channel_id="c1",
        category="Tech",
        published_at=datetime(2024, 1, 1, 9),
        upload_hour=9,
        upload_day="Monday",
        view_count=1000,
        like_count=10,
        comment_count=0,
        duration_seconds=60,
        tags="a,b",
        tag_count=2,
        title_length=7,
        title_word_count=2,
        engagement_rate=1,
        like_to_view_ratio=1,
        comment_to_view_ratio=0,
        collected_at=COLLECTED_AT,
    )
    return defaults | overrides


def make_fact_rows(*row_overrides):
    """Build one fact row per dict of overrides, with ascending video IDs."""
    fact_fields = dict(performance_tier="Low", duration_category="Short")
    return [
        video(f"v{i:05d}")
        | channel(overrides.get("channel_id", "c1"))
        | fact_fields
        | overrides
        for i, overrides in enumerate(row_overrides)
    ]


def fact(spark, **columns):
    """Build a fact DataFrame from equal-length value lists, with defaults in all other columns."""
    row_overrides = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return make_df(spark, "videos_cleaned", make_fact_rows(*row_overrides))


def make_video_item(
    video_id="v1", channel_id="c1", *, duration="PT1M", statistics=None, **snippet
):
    """Build a videos.list response item."""
    defaults = dict(
        title="A title", channelId=channel_id, publishedAt="2024-01-01T09:00:00Z"
    )
    return dict(
        id=video_id,
        snippet=defaults | snippet,
        statistics=statistics
        or dict(viewCount="1000", likeCount="10", commentCount="0"),
        contentDetails=dict(duration=duration),
    )


def make_channel_item(channel_id="c1", *, statistics=None, **snippet):
    """An item of a channels.list response."""
    defaults = dict(title=f"name of {channel_id}")
    return dict(id=channel_id, snippet=defaults | snippet, statistics=statistics)


def search_item(video_id):
    """Build a search.list response item."""
    return dict(id=f'{{"kind": "video", "videoId": "{video_id}"}}')


def make_log_row(
    run_id, seq, endpoint, *items, category="Tech", collected_at=COLLECTED_AT
):
    """Build a response log row for the ``search``, ``videos`` or ``channels`` endpoint."""
    return dict(
        run_id=run_id,
        seq=seq,
        collected_at=collected_at,
        endpoint=f"{endpoint}.list",
        category=category,
        response=dict(items=list(items)),
    )
