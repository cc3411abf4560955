"""Tests for tag similarity and themes, including a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from reelmill.operators.tag_links import (
    find_similar_tag_pairs,
    build_tag_profiles,
    explode_tag_lists,
)
from reelmill.reports.tags import tag_themes
from tests.building import fact
from tests.comparing import collect_rows


def generate_random_tag_lists(seed):
    """Generate tag lists, some duplicated, sized so that many pairs co-occur only in long lists."""
    rng = random.Random(seed)
    vocabulary = [f"t{i:03d}" for i in range(250)]
    weights = [1 / (i + 4) for i in range(len(vocabulary))]
    sizes = [rng.choice([1, 2, 3, 5, 8, 15, 25, 40, 150]) for _ in range(120)]
    tag_lists = [set(rng.choices(vocabulary, weights, k=size)) for size in sizes]
    return tag_lists + rng.choices(tag_lists, k=20)


@pytest.mark.parametrize(
    "seed, similarity", [(0, "1/5"), (1, "1/5"), (2, "1/3"), (3, "1/2")]
)
def test_similar_tag_pairs_match_brute_force_jaccard(spark, seed, similarity):
    similarity, tag_lists = Fraction(similarity), generate_random_tag_lists(seed)
    videos_by_tag = defaultdict(set)
    for video_id, tags in enumerate(tag_lists):
        for tag in tags:
            videos_by_tag[tag].add(video_id)
    canonical_tags = {
        frozenset(videos_by_tag[tag]): tag
        for tag in sorted(videos_by_tag, reverse=True)
    }
    expected = [
        tuple(sorted([a, b]))
        for (x, a), (y, b) in combinations(canonical_tags.items(), 2)
        if min(len(x), len(y)) >= 3 and len(x & y) >= similarity * len(x | y)
    ]

    exploded_df = explode_tag_lists(
        fact(spark, tags=[",".join(sorted(tags)) for tags in tag_lists])
    )
    actual = collect_rows(
        find_similar_tag_pairs(
            exploded_df, build_tag_profiles(exploded_df, 3, similarity), similarity
        )
    )
    assert expected and sorted(tuple(sorted(pair)) for pair in actual) == sorted(
        expected
    )


def test_themes_are_transitive_and_threshold_is_inclusive(spark):
    chain = ["a,b"] * 5 + ["b,c"] * 5 + ["c,D"] * 5
    at_threshold = ["p,q"] * 2 + ["p"] * 4 + ["q"] * 4
    below_threshold = ["x,y"] * 2 + ["x"] * 4 + ["y"] * 5
    df = fact(
        spark, tags=[*chain, *at_threshold, *below_threshold, "rare,a", "no_tags"]
    )
    actual = {
        tag: (theme, size) for tag, _, theme, size in collect_rows(tag_themes(df))
    }
    singletons = dict(x=("x", 1), y=("y", 1))
    assert (
        actual
        == dict.fromkeys("abcd", ("a", 4)) | dict.fromkeys("pq", ("p", 2)) | singletons
    )


def test_tag_with_many_candidates_requiring_verification(spark_as_if_large):
    # Each candidate co-occurs with the hub in one short list and must share a long one to match.
    candidates = [f"p{i:02d}" for i in range(88)]
    short_lists = [["hub", *candidates[start::8]] for start in range(8)]
    long_lists = [["hub", *candidates[:60]]]
    tag_lists = [
        *short_lists,
        *long_lists,
        *([tag] for tag in candidates),
        *([tag] for tag in candidates[60:]),
    ]
    df = fact(spark_as_if_large, tags=[",".join(tags) for tags in tag_lists])
    exploded_df = explode_tag_lists(df)
    threshold = Fraction(1, 5)
    pairs = collect_rows(
        find_similar_tag_pairs(
            exploded_df, build_tag_profiles(exploded_df, 3, threshold), threshold
        )
    )
    assert (
        sorted(rare_tag for rare_tag, common_tag in pairs if common_tag == "hub")
        == candidates[:60]
    )


def test_large_repeated_tag_list_avoids_pair_explosion(spark):
    shared_tags = ",".join(f"t{i:05d}" for i in range(30_000))
    themes_df = tag_themes(
        fact(spark, tags=[f"{shared_tags},own {i}" for i in range(6)])
    )
    assert collect_rows(themes_df.groupBy("theme", "theme_size").count()) == [
        ("t00000", 30_000, 30_000)
    ]
