"""Tests for response log flattening and ingestion rules."""

from datetime import datetime
from decimal import Decimal

from reelmill.operators import gaps, ingest, items
from tests.building import (
    make_log_row,
    channel,
    make_channel_item,
    make_df,
    search_item,
    make_video_item,
)
from tests.comparing import assert_same_rows, collect_rows


def make_response_log_df(spark, *log_rows):
    return make_df(spark, "response_log", log_rows)


def collect_normalized_videos(spark, videos, *columns):
    df = items.normalize_videos(
        make_response_log_df(spark, make_log_row(1, 1, "videos", *videos))
    )
    return collect_rows(df.orderBy("item_pos"), *columns)


def test_upload_time_is_in_utc(spark):
    videos = [make_video_item(publishedAt="2024-01-01T01:00:00+05:30")]
    actual = collect_normalized_videos(
        spark, videos, "published_at", "upload_hour", "upload_day"
    )
    assert actual == [(datetime(2023, 12, 31, 19, 30), 19, "Sunday")]


def test_missing_and_blank_tag_lists_differ(spark):
    tag_lists = [[" a ", "", None, "b"], None, [], [" "], ["a,b"]]
    actual = collect_normalized_videos(
        spark, [make_video_item(tags=tags) for tags in tag_lists], "tags", "tag_count"
    )
    assert actual == [("a,b", 2), (None, 0), (None, 0), ("", 0), ("a,b", 1)]


def test_title_length_counts_code_points(spark):
    videos = [make_video_item(title=title) for title in ("a📈", "a b", "  ")]
    assert collect_normalized_videos(
        spark, videos, "title_length", "title_word_count"
    ) == [(2, 1), (3, 2), (2, 0)]


def test_rates_are_zero_without_views_and_null_on_overflow(spark):
    counters = [("3", "1", "1"), ("0", "5", "5"), ("1", str(2**63 - 1), "1")]
    counter_names = ("viewCount", "likeCount", "commentCount")
    videos = [
        make_video_item(statistics=dict(zip(counter_names, values)))
        for values in counters
    ]
    rate_columns = ("engagement_rate", "like_to_view_ratio", "comment_to_view_ratio")
    assert collect_normalized_videos(spark, videos, *rate_columns) == [
        (Decimal("66.6667"), Decimal("33.3333"), Decimal("33.3333")),
        (0, 0, 0),
        (None, None, 100),
    ]


def test_channel_requires_only_id(spark):
    log_df = make_response_log_df(
        spark, make_log_row(1, 1, "channels", dict(id=""), None, dict(id="c1"))
    )
    columns = (
        "item_pos",
        "channel_name",
        "subscriber_count",
        "total_video_count",
        "country",
    )
    assert collect_rows(items.normalize_channels(log_df), *columns) == [
        (2, "", 0, 0, None)
    ]


def test_rejected_item_reports_first_failed_validation(spark):
    batch = make_log_row(
        1,
        1,
        "videos",
        make_video_item(title=" "),
        None,
        dict(id="v2"),
        make_video_item("v3", "", publishedAt=None),
        make_video_item("v4", publishedAt=""),
        make_video_item("v5", publishedAt="2024-02-30"),
    )
    rejected_df = items.get_rejected_video_items(
        make_response_log_df(spark, batch, batch)
    ).orderBy("item_pos")
    assert collect_rows(rejected_df, "item_id", "reason") == [
        (None, "no_id"),
        ("v2", "no_title"),
        ("v3", "no_channel_id"),
        ("v4", "no_publish_time"),
        ("v5", "bad_publish_time"),
    ]


def test_first_search_hit_determines_video_category(spark):
    log_df = make_response_log_df(
        spark,
        make_log_row(1, 5, "search", search_item("v1"), category="Finance"),
        make_log_row(
            1, 2, "search", dict(id=None), search_item("v1"), search_item("v1")
        ),
        make_log_row(2, 9, "search", search_item("v1"), category="Gaming"),
    )
    expected = [(1, "v1", 2, 1, "Tech", 3, 2), (2, "v1", 9, 0, "Gaming", 1, 1)]
    assert_same_rows(collect_rows(ingest.get_first_search_hits(log_df)), expected)


def test_keeps_first_item_per_run_only_if_channel_was_fetched(spark):
    log_df = make_response_log_df(
        spark,
        make_log_row(1, 1, "videos", make_video_item(title="accepted")),
        make_log_row(
            1, 2, "channels", make_channel_item("c1"), make_channel_item("c2")
        ),
        make_log_row(
            2,
            1,
            "videos",
            make_video_item("v1", "c2", title="channel not fetched in this run"),
        ),
        make_log_row(
            2, 2, "videos", make_video_item(title="not the first"), category="Gaming"
        ),
        make_log_row(2, 3, "channels", make_channel_item("c1"), category="Gaming"),
    )
    latest_df = ingest.get_latest_videos(
        items.video_items(log_df, details=True), items.channel_items(log_df)
    )
    assert collect_rows(latest_df, "video_id", "title") == [("v1", "accepted")]
    stored_channels_df = make_df(spark, "channels", [channel("c2")])
    assert collect_rows(gaps.find_missing_channels(log_df, stored_channels_df)) == [
        (2, "c2", 1, True)
    ]
    assert_same_rows(
        collect_rows(ingest.build_ingest_report(log_df).filter("run_id = 2")),
        [(2, "Tech", 0, 1, 0), (2, "Gaming", 0, 0, 1), (2, None, 0, 1, 1)],
    )


def test_category_quota_keeps_entire_batch_that_exceeds_limit(spark):
    batches = [
        make_log_row(
            1, seq, "videos", *(make_video_item(f"v{seq}-{i}") for i in range(50))
        )
        for seq in (1, 2, 3)
    ]
    log_df = make_response_log_df(
        spark, *batches, batches[0], make_log_row(1, 4, "channels", make_channel_item())
    )
    batch_counts_df = (
        ingest.apply_category_quota(log_df, category_count=6)
        .groupBy("seq", "accepted_before")
        .count()
    )
    assert_same_rows(collect_rows(batch_counts_df), [(1, 0, 50), (2, 50, 50)])
    assert ingest.apply_category_quota(log_df, category_count=10).count() == 50


def test_retry_requests_cover_missing_items_per_run(spark):
    log_df = make_response_log_df(
        spark,
        make_log_row(1, 1, "search", *map(search_item, ["v5", "v4", "v3", "v2", "v1"])),
        make_log_row(
            1,
            2,
            "videos",
            make_video_item("v1", "c1"),
            make_video_item("v2", "c2", title=""),
        ),
        make_log_row(2, 1, "videos", make_video_item("v3")),
        make_log_row(2, 2, "channels", make_channel_item("c1")),
    )
    assert sorted(collect_rows(gaps.build_retry_requests(log_df, size=2))) == [
        (1, "Tech", "channels.list", 1, 1, "c1"),
        (1, "Tech", "videos.list", 1, 2, "v3,v4"),
        (1, "Tech", "videos.list", 2, 1, "v5"),
    ]
