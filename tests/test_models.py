"""Tests for the linear regression (against NumPy) and the classifier (on held-out videos)."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from reelmill.reports.view_drivers import view_drivers_model
from reelmill.reports.viral_scores import viral_video_scores
from reelmill.sources.tables import read_fact
from tests.building import fact
from tests.comparing import collect_rows, get_sample_folder, collect_values

SPLIT_DATE = datetime(2025, 1, 1)


def test_linear_regression_matches_numpy_least_squares(spark, awkward_folder):
    for folder in (get_sample_folder("sf0.01"), awkward_folder):
        fact_df = read_fact(spark, folder)
        videos_pdf = fact_df.where("view_count > 0").toPandas()
        design_matrix = np.column_stack(
            [
                np.ones(len(videos_pdf)),
                np.log10(1 + videos_pdf.subscriber_count),
                np.log10(videos_pdf.duration_seconds),
                videos_pdf.title_length,
                videos_pdf.tag_count,
            ]
        )
        target = np.log10(videos_pdf.view_count.to_numpy())
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, target)
        result_df = view_drivers_model(fact_df)
        assert collect_values(result_df, "coefficient") == pytest.approx(
            coefficients, rel=1e-8
        )
        r_squared = pytest.approx(1 - rss / (target.var() * len(videos_pdf)))
        assert (
            collect_rows(result_df, "r_squared", "video_count")
            == [(r_squared, len(videos_pdf))] * 5
        )


@pytest.mark.parametrize(
    "flaw",
    [
        dict(tag_count=[7, 3, 9, 3, 11, 19, 5, 13]),
        dict(duration_seconds=[61] * 8),
        dict(view_count=[777] * 8),
    ],
    ids=["dependent terms", "constant term", "constant views"],
)
def test_degenerate_regression_returns_nulls(spark, flaw):
    columns = dict(
        view_count=[5, 80, 13, 2100, 34, 55, 890, 144],
        subscriber_count=[0, 10, 5, 300, 20, 70, 1, 9],
        duration_seconds=[30, 45, 600, 90, 31, 77, 250, 62],
        title_length=[3, 1, 4, 1, 5, 9, 2, 6],
        tag_count=[2, 7, 1, 8, 2, 8, 1, 8],
    )
    assert None not in collect_values(
        view_drivers_model(fact(spark, **columns)), "coefficient"
    )
    result_df = view_drivers_model(fact(spark, **columns | flaw))
    assert (
        collect_rows(result_df, "coefficient", "r_squared", "video_count")
        == [(None, None, 8)] * 5
    )


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(scores, labels):
    return -np.where(labels, np.log(scores), np.log(1 - scores)).mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_scores_meet_baselines_on_holdout_set(spark, scale):
    fact_df = read_fact(spark, get_sample_folder(scale))
    videos_pdf = fact_df.toPandas()
    scored_pdf = (
        viral_video_scores(fact_df, SPLIT_DATE)
        .toPandas()
        .merge(videos_pdf, on="video_id")
    )
    assert len(scored_pdf) == (videos_pdf.published_at >= SPLIT_DATE).sum()
    labels = scored_pdf.is_viral
    baseline_auc = area_under_curve(scored_pdf.subscriber_count, labels)
    assert area_under_curve(scored_pdf.viral_score, labels) >= baseline_auc - 0.02
    base_rate = (
        videos_pdf[videos_pdf.published_at < SPLIT_DATE].performance_tier == "Viral"
    ).mean()
    assert log_loss(scored_pdf.viral_score, labels) < log_loss(base_rate, labels)


def test_scores_are_deterministic_and_free_of_target_leakage(spark, awkward_folder):
    fact_df = read_fact(spark, awkward_folder)
    is_holdout = expr("published_at >= TIMESTAMP_NTZ '2025-01-01'")
    perturbed_df = fact_df.repartition(5, "title").withColumns(
        {
            "performance_tier": when(is_holdout, "Viral").otherwise(
                col("performance_tier")
            ),
            **dict.fromkeys(
                ["view_count", "like_count", "total_channel_views"], lit(1)
            ),
        }
    )
    scores, perturbed_scores = (
        dict(
            collect_rows(viral_video_scores(df, SPLIT_DATE), "video_id", "viral_score")
        )
        for df in (fact_df, perturbed_df)
    )
    assert scores == perturbed_scores
    assert len(set(scores.values())) > 1 and all(
        0 < score < 1 for score in scores.values()
    )


def test_classifier_learns_predictive_feature_and_handles_nulls(spark):
    categories = ["lucky", "other"] * 1000
    tiers = ["Viral", "Low"] * 900 + ["Low", "Viral"] * 100
    fact_df = fact(
        spark,
        category=[*categories, "lucky", None, "other"],
        performance_tier=[*tiers, None, None, None],
        subscriber_count=[100] * 2001 + [None, 100],
        published_at=[datetime(2024, 1, 1)] * 2000 + [SPLIT_DATE] * 3,
    )
    scored_df = viral_video_scores(fact_df, SPLIT_DATE).orderBy("video_id")
    lucky_score, unknown_score, other_score = collect_values(scored_df, "viral_score")
    assert lucky_score > 0.6 > unknown_score > 0.4 > other_score


@pytest.mark.parametrize(
    "older, score", [([], 0.5), (["Low"] * 8, 0.1), (["Viral"] * 2, 0.75)]
)
def test_score_falls_back_to_smoothed_base_rate_when_class_is_missing(
    spark, older, score
):
    publish_times = [datetime(2024, 1, 1)] * len(older) + [SPLIT_DATE, None]
    fact_df = fact(
        spark, performance_tier=[*older, "Low", "Viral"], published_at=publish_times
    )
    assert collect_values(viral_video_scores(fact_df, SPLIT_DATE), "viral_score") == [
        pytest.approx(score)
    ]
