"""Report edge cases that sample data rarely covers: ties, boundaries, parameters and sort order."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmill.operators import totals as T
from reelmill.reports import (
    bi_model,
    categories,
    channels,
    distributions,
    overview,
    tags,
    timing,
    videos,
)
from reelmill.reports.videos import VideoFilter
from reelmill.sources.tables import read_fact
from tests.building import fact
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    get_sample_folder,
    collect_values,
)


@pytest.fixture(scope="module")
def sample(spark):
    return read_fact(spark, get_sample_folder("sf0.001"))


@pytest.mark.parametrize(
    "report, group, column, descending",
    [
        (categories.category_averages, None, "avg_engagement_rate", True),
        (categories.tier_crosstab, None, "total_videos", True),
        (categories.category_view_share, None, "category_views", True),
        (timing.views_by_hour, None, "avg_view_count", True),
        (timing.engagement_by_day, None, "avg_engagement_rate", True),
        (timing.running_video_total, None, "running_total_videos", False),
        (videos.duration_performance, None, "avg_views", True),
        (videos.explore_videos, None, "engagement_rate", True),
        (bi_model.channels_summary, None, "avg_engagement_rate", True),
        (bi_model.timing_analysis, "upload_day", "upload_hour", False),
        (videos.top_videos_per_category, "category", "engagement_rate", True),
        (videos.above_category_average, "category", "engagement_rate", True),
        (channels.channels_above_category, "category", "avg_channel_views", True),
        (channels.channel_rank_by_views, "category", "views_rank", False),
        (channels.top_channel_quintile, "category", "rn", False),
    ],
)
def test_report_sort_order(sample, report, group, column, descending):
    sort_keys = [
        (row[group] or "" if group else "", -row[column] if descending else row[column])
        for row in report(sample).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "share, reports",
    [
        (
            T.slice_totals,
            [
                categories.category_averages,
                categories.tier_crosstab,
                categories.category_kpis,
                overview.dashboard_overview,
                overview.count_by,
                timing.engagement_heatmap,
                videos.duration_performance,
            ],
        ),
        (
            T.channel_totals,
            [
                channels.leaderboard,
                channels.channels_above_category,
                channels.top_channel_quintile,
            ],
        ),
    ],
)
def test_preaggregated_totals_produce_same_reports_as_fact_rows(sample, share, reports):
    totals_df = share(sample)
    for report in reports:
        assert_same_rows(collect_rows(report(totals_df)), collect_rows(report(sample)))


def test_equal_means_tie_despite_floating_point_error(spark):
    df = fact(
        spark, channel_id=list("abbb"), engagement_rate=["0.1", "0.1", "0.1", "0.1"]
    )
    assert collect_values(
        channels.top_channels_by_engagement(df, 2, 1), "channel_id"
    ) == ["a", "b"]
    assert videos.above_category_average(df).isEmpty()


def test_category_average_weights_channels_equally(spark):
    df = fact(spark, channel_id=list("AAABC"), view_count=[10, 10, 10, 100, 50])
    actual = collect_rows(
        channels.channels_above_category(df), "channel_id", "avg_category_views"
    )
    assert actual == [("B", pytest.approx(160 / 3))]


def test_top_quintile_size_is_rounded_up(spark):
    labels = ["one"] + ["five"] * 5 + ["six"] * 6 + [None] * 15
    df = fact(spark, category=labels, channel_id=[f"c{i}" for i in range(len(labels))])
    counts_df = channels.top_channel_quintile(df).groupBy("category").count()
    assert dict(collect_rows(counts_df)) == {"one": 1, "five": 1, "six": 2, None: 3}


def test_rising_stars_exclude_channels_outside_leaderboard(spark):
    ids = [f"single {i}" for i in range(19)] + ["20th"] * 3 + ["21st"] * 3
    df = fact(spark, channel_id=ids, engagement_rate=[9] * 19 + [5] * 3 + [4] * 3)
    assert set(collect_values(channels.get_rising_star_channels(df), "channel_id")) == {
        "20th"
    }


def test_single_video_channel_has_null_stddev_and_sorts_last(spark):
    df = fact(spark, channel_id=list("abb"), view_count=[5, 1, 3])
    actual = collect_rows(
        channels.get_lowest_sample_stddev_channels(df),
        "channel_id",
        "stddev_view_count",
    )
    assert actual == [("b", pytest.approx(2**0.5)), ("a", None)]


def test_scorecard_null_key_can_rank_first_but_loses_ties(spark):
    df = fact(
        spark,
        category=["tie", "tie", "win", "win", None],
        channel_name=[None, "z", None, "z", "z"],
        upload_hour=[None, 23, None, 23, 23],
        view_count=[5, 5, 6, 5, 5],
    )
    columns = ("category", "total_videos", "top_channel_name", "best_upload_hour")
    assert collect_rows(categories.category_scorecard(df), *columns) == [
        (None, 0, None, None),
        ("tie", 2, "z", 23),
        ("win", 2, None, None),
    ]


def test_top_category_breaks_ties_by_name_descending(spark):
    df = fact(spark, category=["a", "b"])
    assert collect_rows(categories.get_top_category_by_views(df)) == [("b", 1000)]


def test_weekly_growth_skips_empty_weeks(spark):
    timestamps = [datetime(2024, 1, 7, 23), datetime(2024, 1, 15)]
    df = fact(spark, published_at=timestamps, view_count=[100, 150])
    assert collect_rows(
        timing.compute_weekly_growth(df), "week_start", "week_over_week_growth_pct"
    ) == [
        (date(2024, 1, 1), None),
        (date(2024, 1, 15), 50.0),
    ]


def test_month_over_month_compares_consecutive_calendar_months(spark):
    df = fact(
        spark,
        category=["a", "a", "b", "b"],
        published_at=[
            datetime(2024, *day, 12) for day in [(1, 31), (2, 29), (1, 1), (3, 1)]
        ],
        view_count=[100, 150, 1, 30],
    )
    actual = dict(collect_rows(timing.month_over_month(df), "category", "growth_pct"))
    assert actual == {"a": 50.0, "b": None, None: -80.0}


def test_recent_period_has_inclusive_start_and_no_upper_bound(spark):
    timestamps = [
        datetime(2024, 1, 3),
        datetime(2099, 1, 1),
        datetime(2024, 1, 2, 23, 59, 59),
        None,
    ]
    result_df = timing.recent_vs_older(
        fact(spark, published_at=timestamps), datetime(2024, 1, 10), days=7
    )
    assert collect_rows(result_df, "period_group", "video_count") == [
        ("Last 7 days", 2),
        ("Older", 2),
    ]


def test_best_slot_breaks_ties_by_earliest_weekday_and_hour(spark):
    df = fact(
        spark,
        upload_day=["Friday", "Tuesday", "Tuesday", "Any"],
        upload_hour=[1, 9, 8, 0],
    )
    assert collect_rows(timing.get_best_slot(df), *T.SLOT_KEYS) == [("Tuesday", 8)]


def test_count_by_sorts_weekdays_from_monday_and_other_values_by_frequency(spark):
    df = fact(
        spark, upload_day=["Friday", "Friday", "Monday"], category=["b", "b", "a"]
    )
    for dimension, labels in dict(
        upload_day=["Monday", "Friday"], category=["b", "a"]
    ).items():
        assert collect_values(overview.count_by(df, (dimension,)), "label") == labels


def test_any_column_can_be_a_slicer(spark):
    df = fact(spark, country=["NA", None], performance_tier=["Viral", "Low"])
    result_df = bi_model.compute_slice_measures(df, {"place": "country"})
    expected = [(False, None, 50.0), (True, "NA", 100.0), (True, None, 0.0)]
    assert_same_rows(
        collect_rows(result_df, "by_place", "country", "viral_pct"), expected
    )


def test_zero_benchmark_gap_counts_as_above(spark):
    result_df = overview.dashboard_overview(
        fact(spark, engagement_rate=["4.4", "4.5", "4.6"])
    )
    assert collect_rows(result_df, "benchmark_gap", "benchmark_direction") == [
        (0.0, "above")
    ]


@pytest.mark.parametrize(
    "filters, expected",
    [
        (VideoFilter(), ["ABC", "a.c", "a\nc", "ÉTÉ", None]),
        (VideoFilter(search="a.c"), ["ABC", "a.c"]),
        (VideoFilter(search="A.C", regex=False), ["a.c"]),
        (VideoFilter(search="été"), ["ÉTÉ"]),
        (VideoFilter(hours=(0, 1)), ["ABC", "a.c"]),
        (VideoFilter(categories=["tech"]), []),
    ],
)
def test_explorer_filters(spark, filters, expected):
    df = fact(
        spark, title=["ABC", "a.c", "a\nc", "ÉTÉ", None], upload_hour=[None, 1, 2, 3, 4]
    )
    assert collect_values(videos.explore_videos(df, filters), "title") == expected


def test_regex_dot_matches_any_character_except_line_feed(spark):
    titles = ["a\rc", "a\u2028c", "a\x85c", "a\nc"]
    result_df = videos.explore_videos(
        fact(spark, title=titles), VideoFilter(search="a.c")
    )
    assert collect_values(result_df, "title") == titles[:-1]


def test_slice_view_growth_filters_before_aggregating(spark):
    months = [datetime(2024, month, 28) for month in (1, 2, 2, 3)]
    countries = [None, None, "a", "a"]
    df = fact(spark, published_at=months, view_count=[10, 15, 25, 1], country=countries)
    result_df = bi_model.compute_slice_view_growth(
        df, {"land": "country"}, VideoFilter(min_views=10)
    )
    assert_same_rows(
        collect_rows(result_df, "by_land", "country", "growth_pct"),
        [(False, None, 300.0), (True, None, 50.0), (True, "a", None)],
    )


def test_category_filter_restricts_report_to_one_category(spark):
    df = fact(spark, category=["a", "b"], tags=["no_tags,X,x", "y"])
    assert collect_rows(tags.get_top_tags(videos.filter_by_category(df, "a"))) == [
        ("x", 2),
        ("no_tags", 1),
    ]
    unfiltered_df = videos.filter_by_category(df)
    assert collect_values(
        tags.get_top_tags(unfiltered_df, exclude=("no_tags",)), "tag"
    ) == ["x", "y"]


def test_channels_summary_drops_null_country_unless_keep_null_keys(spark):
    df = fact(spark, country=[None, ""])
    assert collect_values(bi_model.channels_summary(df), "country") == [""]
    assert bi_model.channels_summary(df, keep_null_keys=True).count() == 2


@pytest.mark.parametrize("count, sizes", [(23, [3] * 3 + [2] * 7), (4, [1] * 4)])
def test_remainder_rows_are_assigned_to_first_deciles(spark, count, sizes):
    deciles_df = distributions.compute_engagement_deciles(
        fact(spark, engagement_rate=range(count))
    )
    assert collect_values(deciles_df, "video_count") == sizes


def test_rate_on_iqr_fence_is_not_an_outlier(spark):
    rates = ["0.0999", "0.1", "0.4", "0.4", "0.5", "0.6", "0.6", "0.9", "0.9001"]
    df = fact(spark, engagement_rate=rates)
    assert collect_rows(distributions.compute_box_stats(df)) == [
        ("Tech", 9, 0.4, 0.5, 0.6, 0.1, 0.9, 2)
    ]
    actual = collect_rows(distributions.find_outliers(df), "engagement_rate", "side")
    assert sorted(actual) == [(Decimal("0.0999"), "low"), (Decimal("0.9001"), "high")]


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    rates_df = fact(spark, engagement_rate=["0", "0.0999", "0.1", "0.2", "0.3"])
    assert collect_values(
        distributions.compute_histogram(rates_df, bins=3), "video_count"
    ) == [2, 1, 2]
    views_df = fact(spark, view_count=[0, 1, 9, 10, 999, 1000, 100_000])
    assert collect_values(
        distributions.compute_log_histogram(views_df, bins=5), "video_count"
    ) == [2, 1, 1, 1, 1]


def test_equal_values_produce_single_bin(spark):
    df = fact(spark, view_count=[7, 7], engagement_rate=[2, 2])
    assert collect_rows(distributions.compute_histogram(df)) == [(1, 2.0, 2.0, 2)]
    assert collect_rows(distributions.compute_log_histogram(df)) == [(1, 7.0, 7.0, 2)]
