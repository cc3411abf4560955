"""Query tests on small synthetic tables, with expected results calculated by hand."""

import math

import pytest

from reelmill.queries import get_all_queries
from reelmill.reports import categories, channels, videos
from tests.building import (
    COLLECTED_AT,
    make_log_row,
    channel,
    fact,
    make_fact_rows,
    make_df,
    search_item,
    video,
    make_video_item,
)
from tests.comparing import assert_same_rows, collect_rows

COLUMNS = (
    "channel_id category upload_day upload_hour view_count like_count engagement_rate"
    " title_length performance_tier duration_category subscriber_count"
).split()
# Ties: Monday and Friday on engagement, Art and Tech on video count, hours 0 and 9 on
# average views, and the top two videos on views.
VIDEOS = [
    ("c1", "Tech", "Monday", 9, 100, 10, 6, 30, "Viral", "Short", 50),
    ("c1", "Tech", "Friday", 9, 300, 30, 3, 31, "Low", "Short", 50),
    ("c2", "Art", "Friday", None, 300, None, 9, 100, "Viral", "Long", 10),
    ("c2", "Art", None, 0, 100, 10, 1, 101, "Viral", "Long", 10),
    ("c3", None, "Sunday", 23, 0, 0, 1, None, "Viral", "Long", 30),
]
IDS = [f"v{index:05d}" for index in range(len(VIDEOS))]

EXPECTED = {
    "views_by_title_length": [
        ("0-30", 100.0, 1),
        ("31-60", 300.0, 1),
        ("61-100", 300.0, 1),
        ("100+", 50.0, 2),
    ],
    "dataset_status": [(5, 2, "Art|Tech", COLLECTED_AT, 300)],
    "overview_kpis": [(5, 4.0, 800, "Art")],
    "benchmark_gap": [
        (None, 4.0, 0.5, "below"),
        ("Art", 5.0, 0.5, "above"),
        ("Tech", 4.5, 0.0, "above"),
    ],
    "list_categories": [("Art",), ("Tech",)],
    "best_hour": [(0, 200.0)],
    "day_ranking": [
        ("Monday", 1, 6.0, 100.0),
        ("Friday", 2, 6.0, 300.0),
        ("Sunday", 3, 1.0, 0.0),
    ],
    "top_channels_by_views": [
        (None, 1, "c1", "name of c1", 400),
        (None, 2, "c2", "name of c2", 400),
        (None, 3, "c3", "name of c3", 0),
        ("Art", 1, "c2", "name of c2", 400),
        ("Tech", 1, "c1", "name of c1", 400),
    ],
    "category_top_videos": [
        ("Art", 1, IDS[2], "A title", "name of c2", 300, 9, "Viral"),
        ("Art", 2, IDS[3], "A title", "name of c2", 100, 1, "Viral"),
        ("Tech", 1, IDS[0], "A title", "name of c1", 100, 6, "Viral"),
        ("Tech", 2, IDS[1], "A title", "name of c1", 300, 3, "Low"),
    ],
    "performance_tiers": [
        ("Art", "Viral", 2, 2, 100.0),
        ("Tech", "Low", 1, 2, 50.0),
        ("Tech", "Viral", 1, 2, 50.0),
    ],
    "video_correlations": [
        ("view_count", "like_count", 4, 1.0),
        ("subscriber_count", "view_count", 5, 0.0),
    ],
    "channel_correlation": [(3, 0.0)],
    "viral_share_by_category": [("Art", 2, 200 / 3), ("Tech", 1, 100 / 3)],
    "best_groups": [
        ("category", "engagement_rate", "Art", 5.0),
        ("category", "view_count", "Art", 200.0),
        ("duration_category", "engagement_rate", "Short", 4.5),
        ("duration_category", "view_count", "Short", 200.0),
        ("upload_day", "engagement_rate", "Monday", 6.0),
        ("upload_day", "view_count", "Friday", 300.0),
    ],
}


@pytest.fixture(scope="module")
def ask(spark):
    """Return a function that runs a query by name; `videos_cleaned` defaults to `VIDEOS`."""

    def run_query(name, **tables):
        tables.setdefault(
            "videos_cleaned", make_fact_rows(*(dict(zip(COLUMNS, v)) for v in VIDEOS))
        )
        return get_all_queries()[name](
            spark, {t: make_df(spark, t, rows) for t, rows in tables.items()}
        )

    return run_query


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(ask, name):
    assert_same_rows(collect_rows(ask(name)), EXPECTED[name])


def test_deep_dive_repeats_category_metrics_on_each_video(ask):
    columns = "video_id video_rank avg_engagement viral_pct best_day best_hour".split()
    assert sorted(collect_rows(ask("category_deep_dive"), *columns)) == [
        (IDS[0], 1, 4.5, 50, "Monday", 9),
        (IDS[1], 2, 4.5, 50, "Monday", 9),
        (IDS[2], 1, 5, 100, "Friday", 0),
        (IDS[3], 2, 5, 100, "Friday", 0),
    ]


def test_star_view_keeps_videos_without_matching_summary_rows(ask):
    columns = "channel_total_views category_avg_engagement slot_avg_views tier_pct_of_category"
    assert collect_rows(ask("star_view").orderBy("video_id"), *columns.split()) == [
        (400, 4.5, 100, 50),
        (400, 4.5, 300, 50),
        (400, 5, None, 100),
        (400, 5, None, 100),
        (0, None, 0, None),
    ]


def test_correlation_matrix_excludes_nulls_pairwise(ask):
    cells = {row[:2]: row[2:] for row in collect_rows(ask("correlation_matrix"))}
    assert len(cells) == 64
    assert cells["like_count", "view_count"] == (4, pytest.approx(1), True)
    assert cells["view_count", "engagement_rate"] == (
        5,
        pytest.approx(1100 / math.sqrt(72_000 * 48)),
        True,
    )
    assert cells["tag_count", "view_count"] == (5, None, False)


def test_most_viewed_videos_breaks_ties_at_cutoff_by_video_id(ask):
    rows = make_fact_rows(*(dict(view_count=views) for views in [10] * 11 + [90]))
    actual = collect_rows(
        ask("most_viewed_videos", videos_cleaned=rows), "video_id", "top_share_pct"
    )
    assert actual == [(f"v{index:05d}", 90) for index in [11, *range(9)]]
    assert collect_rows(ask("view_concentration", videos_cleaned=rows)) == [(90,)]


def test_view_shares_and_averages_do_not_overflow_int64(spark):
    fact_df = fact(spark, view_count=[2**62] * 4, category=["a", "b", "c", "d"])
    assert collect_rows(videos.view_concentration(fact_df, n=3)) == [(75,)]
    assert set(
        collect_rows(categories.category_view_share(fact_df), "pct_of_total_views")
    ) == {(25,)}
    assert collect_rows(channels.channel_reach(fact_df), "avg_video_views") == [
        (2**62,)
    ]


def test_channel_stddev_is_numerically_stable_and_requires_five_videos(ask):
    views = {
        "b": [1, 2, 4, 8, 19],
        "a": [10**15 + 7 + n for n in (1, 2, 4, 8, 19)],
        "c": [5] * 4,
    }
    rows = make_fact_rows(
        *(dict(channel_id=c, view_count=n) for c in views for n in views[c])
    )
    result_df = ask("consistent_channels", videos_cleaned=rows)
    actual = collect_rows(result_df, "channel_id", "stddev_view_count")
    assert actual == [("a", math.sqrt(42.96)), ("b", math.sqrt(42.96))]


def test_tag_performance_deduplicates_tags_per_video_and_requires_five_videos(ask):
    tags = ["x,X, x ,rare", "x,rare", "X,rare", "x,rare", "x", "no_tags"]
    rows = make_fact_rows(
        *(
            dict(tags=t, view_count=10 * n, channel_id=f"c{n % 2}")
            for n, t in enumerate(tags)
        )
    )
    assert collect_rows(ask("tag_performance", videos_cleaned=rows)) == [
        ("x", 5, 2, 20, 1)
    ]


def test_channel_joins_drop_orphans_and_stale_fact_rows_report_reasons(ask):
    video_rows = [
        video("sound", duration_seconds=30),
        video("orphan", channel_id="C1", view_count=0),
        video("unseen", view_count=None),
        video("short", duration_seconds=29),
    ]
    tables = dict(
        videos=video_rows,
        channels=[channel(country=None, collected_at=None)],
        videos_cleaned=make_fact_rows(
            *(dict(video_id=row["video_id"]) for row in video_rows)
        ),
    )
    matched_ids = [("short",), ("sound",), ("unseen",)]
    assert (
        sorted(collect_rows(ask("videos_with_channel", **tables), "video_id"))
        == matched_ids
    )
    enriched = collect_rows(
        ask("enrich_videos", **tables), "channel_name", "country", "collected_at"
    )
    assert enriched == [("name of c1", None, COLLECTED_AT)] * 3
    stale_reasons = dict(
        collect_rows(ask("stale_fact_rows", **tables), "video_id", "reason")
    )
    assert stale_reasons == dict(
        orphan="no_channel", unseen="no_views", short="too_short"
    )


def test_null_derived_column_is_a_violation_unless_source_is_null(ask):
    video_rows = [
        video("a", upload_hour=None, title_length=8),
        video("a", upload_hour=10, upload_day=None, like_to_view_ratio=None),
        video(
            None,
            title_word_count=None,
            comment_to_view_ratio=0.0001,
            channel_id="unknown",
        ),
        video("b", published_at=None, upload_hour=None, title=None, view_count=None),
    ]
    valid_tables = dict(channels=[channel()], videos_cleaned=make_fact_rows({}))
    result_df = ask("table_integrity", videos=video_rows, **valid_tables)
    assert dict(
        collect_rows(result_df.filter("violations > 0"), "rule", "violations")
    ) == dict(
        key_is_filled=1,
        key_is_unique=1,
        channel_is_stored=1,
        hour_matches_time=2,
        day_matches_time=1,
        length_matches_title=1,
        words_match_title=1,
        ratio_matches_likes=1,
        ratio_matches_comments=1,
    )


def test_pagination_and_unfetched_videos_are_computed_per_run(ask):
    first_page = make_log_row(1, 1, "search", search_item("a"), search_item("b"))
    first_page["response"]["nextPageToken"] = "more"
    log_rows = [
        first_page,
        first_page,
        make_log_row(1, 2, "search", search_item("b"), search_item("c"), dict(id="{}")),
        make_log_row(1, 3, "videos", make_video_item("a")),
        first_page | dict(run_id=2),
        make_log_row(2, 2, "videos", make_video_item("b"), make_video_item("c")),
    ]
    unfetched = collect_rows(
        ask("unfetched_videos", response_log=log_rows), "run_id", "video_id"
    )
    assert sorted(unfetched) == [(1, "b"), (1, "c"), (2, "a")]
    assert sorted(collect_rows(ask("search_paging", response_log=log_rows))) == [
        (1, "Tech", 2, 5, False, 3),
        (2, "Tech", 1, 2, True, 2),
    ]
