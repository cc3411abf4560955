"""Tests that estimates stay within their documented error bounds of the exact result."""

import numpy as np
import pytest

from reelmill.queries import load_sql
from reelmill.reports import densities, estimates
from reelmill.sources.tables import read_fact
from tests.building import fact
from tests.comparing import collect_rows, run_sql, get_sample_folder


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_sample_folder("sf0.1") if request.param == "sample" else awkward_folder


@pytest.fixture(scope="module")
def table(spark, folder):
    return read_fact(spark, folder).repartition(16, "video_id")


@pytest.fixture(scope="module")
def videos(folder):
    return run_sql("SELECT * FROM videos_cleaned", folder).to_pandas()


@pytest.fixture(scope="module")
def tag_uses(folder):
    return run_sql(load_sql("video_tags"), folder).to_pandas()


def filter_by_category(pdf, category):
    return pdf if category is None else pdf[pdf.category == category]


def assert_near_quantile(estimate, values, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def exact_density(values, grid):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_means = [
        np.exp(-(((point - values) / bandwidth) ** 2) / 2).mean() for point in grid
    ]
    return np.array(kernel_means) / (bandwidth * np.sqrt(2 * np.pi))


def test_view_quantiles_are_within_error_bounds(table, videos):
    actual = collect_rows(estimates.approx_view_quantiles(table))
    assert len(actual) == 4 * (videos.category.nunique() + 1)
    for category, percentile, video_count, estimate in actual:
        views = filter_by_category(videos, category).view_count.to_numpy()
        assert video_count == len(views) and estimate in views
        assert_near_quantile(estimate, views, percentile / 100)


def test_distinct_channel_and_tag_counts_are_within_error_bounds(
    table, videos, tag_uses
):
    actual = collect_rows(estimates.approx_distinct_reach(table))
    assert len(actual) == videos.category.nunique() + 1
    for category, video_count, channel_count, tag_count in actual:
        category_videos = filter_by_category(videos, category)
        assert video_count == len(category_videos)
        assert channel_count == pytest.approx(
            category_videos.channel_id.nunique(), rel=0.05, abs=2
        )
        assert tag_count == pytest.approx(
            filter_by_category(tag_uses, category).tag.nunique(), rel=0.05, abs=2
        )


def test_frequent_tag_counts_are_within_error_bounds(table, tag_uses):
    estimated_counts = dict(collect_rows(estimates.approx_frequent_tags(table)))
    exact_counts = tag_uses.tag.value_counts()
    total = len(tag_uses)
    assert set(exact_counts[exact_counts >= 0.002 * total].index) <= set(
        estimated_counts
    )
    for tag, estimate in estimated_counts.items():
        assert exact_counts[tag] >= 0.001 * total
        assert abs(estimate - exact_counts[tag]) <= 0.001 * total


def test_violin_stats_are_within_error_bounds(table, videos):
    curves = densities.compute_violin_stats(table).toPandas()
    assert set(curves.performance_tier) == set(videos.performance_tier)
    for tier, curve in curves.groupby("performance_tier"):
        views = videos[videos.performance_tier == tier].view_count.to_numpy(float)
        grid = np.linspace(views.min(), views.max(), 200)
        exact = exact_density(views, grid)
        assert list(curve.point_no) == list(range(1, 201))
        assert curve.grid_value.to_numpy() == pytest.approx(grid)
        assert curve.density.to_numpy() == pytest.approx(exact, abs=0.01 * exact.max())
        for column, quantile in dict(q1=0.25, q2=0.5, q3=0.75).items():
            (estimate,) = set(curve[column])
            assert_near_quantile(estimate, views, quantile)


def test_density_includes_all_grid_points_across_wide_gap(spark):
    rates = [1] * 400 + [2] * 400 + [5000]
    curve = densities.density(fact(spark, engagement_rate=rates)).toPandas()
    exact = exact_density(np.array(rates, dtype=float), np.linspace(1, 5000, 200))
    expected = np.where(exact < densities.NEGLIGIBLE_DENSITY, 0, exact)
    assert 0 in expected and curve.density.to_numpy() == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_density_is_empty_for_constant_values(spark):
    videos_df = fact(
        spark, view_count=[7, 7, 9], performance_tier=["Low", "Low", "High"]
    )
    assert (
        densities.density(videos_df).isEmpty()
        and densities.compute_violin_stats(videos_df).isEmpty()
    )


def test_handles_empty_and_untagged_inputs(spark):
    empty_df = fact(spark, tags=[])
    untagged_df = fact(spark, tags=["no_tags"], category=[None])
    assert collect_rows(estimates.approx_distinct_reach(empty_df)) == [(None, 0, 0, 0)]
    assert collect_rows(estimates.approx_distinct_reach(untagged_df)) == [
        (None, 1, 1, 0)
    ]
    assert estimates.approx_frequent_tags(untagged_df).isEmpty()
    assert estimates.approx_view_quantiles(empty_df).isEmpty()
    assert densities.compute_violin_stats(empty_df).isEmpty()
