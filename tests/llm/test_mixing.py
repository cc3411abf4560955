"""Tests for resampling sources to target mixture weights."""

from collections import Counter

import pytest

from reelmill.llm.mixing import (
    Mixture,
    mix_sources,
    plan_copies,
    compute_source_targets,
)
from reelmill.operators.sizes import create_local_dataframe
from tests.comparing import collect_rows
from tests.llm.corpora import with_clashing_columns


def make_corpus_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 70, "é": 820, None: 100}
    docs_df = make_corpus_df(
        spark, [(0, source, "w " * size) for source, size in sizes.items()]
    )
    targets_df = compute_source_targets(docs_df, Mixture((5, 2, 1)))
    # "Z" and null are capped first. "a" would then get two thirds of 670, so it is capped too.
    assert {
        row[0]: row[1:]
        for row in collect_rows(targets_df, "source", "weight", "target", "rate")
    } == {
        "Z": (5, 30, 3),
        "a": (2, 210, 3),
        "é": (1, 460, 460 / 820),
        None: (5, 300, 3),
    }


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(
    spark, spark_as_if_large
):
    rows = [(n, "small" if n < 2000 else "large", "one two") for n in range(10_000)]
    mixture = Mixture({"small": 1, "large": 1})
    copy_counts = Counter(
        collect_rows(mix_sources(make_corpus_df(spark, rows), mixture))
    )
    assert {copy_counts[row] for row in rows[:2000]} == {2, 3}
    assert {copy_counts[row] for row in rows[2000:]} == {0, 1}
    for source_rows in (rows[:2000], rows[2000:]):
        assert sum(copy_counts[row] for row in source_rows) == pytest.approx(
            5000, rel=0.03
        )
    remixed_df = mix_sources(
        make_corpus_df(spark_as_if_large, rows[::-1]).repartition(3), mixture
    )
    assert Counter(collect_rows(remixed_df)) == copy_counts


def test_handles_edge_case_rows_and_extra_columns(spark):
    rows = [
        (None, None, "a\u00a0b\vc"),
        (None, None, "a\u00a0b\vc"),
        (1, None, None),
        (2, None, "w " * 99_996),
        (3, "blank", " "),
        (4, "unnamed", "w " * 100_000),
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    mixture = Mixture({None: 1, "blank": 9})
    copy_plan = collect_rows(
        plan_copies(docs_df, mixture), "row.doc_id", "size", "copies", "row.size"
    )
    assert Counter(copy_plan) == {
        (None, 2, 2, "mine"): 2,
        (1, 0, 2, "mine"): 1,
        (2, 99_996, 2, "mine"): 1,
        (3, 0, 0, "mine"): 1,
        (4, 100_000, 0, "mine"): 1,
    }
    assert mix_sources(docs_df, mixture).columns == docs_df.columns


def test_caps_every_source_when_budget_is_unreachable(spark):
    docs_df = make_corpus_df(spark, [(1, "a", "x"), (2, "b", "x y")])
    assert sorted(
        collect_rows(compute_source_targets(docs_df, Mixture([1], budget=10)), "target")
    ) == [(3,), (6,)]


def test_handles_empty_input(spark):
    assert (
        collect_rows(mix_sources(make_corpus_df(spark, []), Mixture((5, 2, 1)))) == []
    )
