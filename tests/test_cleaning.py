"""Boundary tests for the cleaning rules."""

from decimal import Decimal

from reelmill.operators import cleaning
from tests.building import channel, fact, make_df, video
from tests.comparing import collect_rows, collect_values


def run_clean_videos(spark, row_overrides, channels=(channel(),)):
    videos = [
        video(f"v{i:03d}", **overrides) for i, overrides in enumerate(row_overrides)
    ]
    return cleaning.clean_videos(
        make_df(spark, "videos", videos), make_df(spark, "channels", channels)
    )


def test_video_requires_views_min_duration_and_matching_channel(spark):
    invalid_cases = [
        dict(view_count=None),
        dict(view_count=0),
        dict(duration_seconds=None),
        dict(duration_seconds=29),
        dict(channel_id="C1"),
    ]
    result = run_clean_videos(
        spark, [dict(view_count=1, duration_seconds=30), *invalid_cases]
    )
    assert collect_values(result.rows, "video_id") == ["v000"]
    assert collect_rows(
        result.report, "rows_before", "rows_after_filters", "rows_after"
    ) == [(5, 1, 1)]


def test_engagement_cap_is_interpolated_p99_of_valid_rows(spark):
    rate_overrides = [dict(engagement_rate=rate) for rate in [*range(1, 101), None]]
    result = run_clean_videos(
        spark, [*rate_overrides, dict(engagement_rate=5000, view_count=0)]
    )
    assert collect_rows(result.report, "engagement_p99", "outliers_capped") == [
        (99.01, 1)
    ]
    assert sorted(collect_values(result.rows, "engagement_rate")) == [
        *range(100),
        Decimal("99.01"),
    ]


def test_capped_engagement_rate_rounds_half_up(spark):
    result = run_clean_videos(
        spark, [dict(engagement_rate=rate) for rate in ["1.0002"] * 50 + ["1.0003"]]
    )
    assert collect_rows(result.report, "engagement_p99", "outliers_capped") == [
        (1.00025, 1)
    ]
    assert max(collect_values(result.rows, "engagement_rate")) == Decimal("1.0003")


def test_fills_nulls_except_like_count_and_upload_hour(spark):
    null_fields = dict.fromkeys(
        ["tags", "tag_count", "engagement_rate", "like_count", "upload_hour"]
    )
    result = run_clean_videos(
        spark,
        [null_fields, null_fields | dict(tags="")],
        [channel(subscriber_count=None)],
    )
    assert collect_rows(
        result.rows.orderBy("video_id"), *null_fields, "subscriber_count"
    ) == [
        ("no_tags", 0, 0, None, None, 0),
        ("", 0, 0, None, None, 0),
    ]
    assert collect_rows(result.report) == [(2, 2, 1, 2, None, 0, 2)]


def test_performance_tier_lower_bounds_are_inclusive(spark):
    videos_df = fact(
        spark, view_count=[9_999, 10_000, 99_999, 100_000, 1_000_000, None]
    )
    tiers = collect_values(
        cleaning.with_performance_tier(videos_df), "performance_tier"
    )
    assert tiers == ["Low", "Medium", "Medium", "High", "Viral", "Low"]


def test_duration_category_upper_bounds_are_inclusive(spark):
    videos_df = fact(spark, duration_seconds=[180, 181, 600, 601, None])
    categories = collect_values(
        cleaning.with_duration_category(videos_df), "duration_category"
    )
    assert categories == ["Short", "Medium", "Medium", "Long", "Medium"]
