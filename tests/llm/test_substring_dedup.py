"""Tests for substring deduplication against a brute-force sliding-window reference."""

import pytest

from reelmill.llm import substring_dedup
from reelmill.llm.substring_dedup import remove_repeated_spans
from reelmill.operators.sizes import create_local_dataframe
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    sort_rows_null_safe,
    prose,
    with_clashing_columns,
    words_of,
)


def compute_reference_results(texts, window):
    seen, results = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (passage := " ".join(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def collect_dedup_results(spark, texts, window):
    return sorted(
        collect_rows(
            remove_repeated_spans(make_documents_df(spark, texts), window).drop("spans")
        )
    )


@pytest.mark.parametrize("window", [1, 7])
def test_matches_reference_on_highly_branching_graph(spark, window):
    texts = [prose(seed, 5 * seed, vocabulary=3) for seed in range(30)]
    assert collect_dedup_results(spark, texts, window) == compute_reference_results(
        texts, window
    )


def test_matches_reference_on_long_periodic_and_edge_case_texts(spark):
    long_text = prose(1, 100_000)
    passage = prose(2, 20)
    prefix = passage.rpartition(" ")[0]
    edge_cases = [
        None,
        "",
        " \t",
        "few words",
        "few words",
        passage.upper(),
        passage.replace(" ", "\r\n"),
    ]
    texts = [
        long_text,
        passage,
        f"x {prefix} y",
        *edge_cases,
        "a " * 3000,
        "a b c " * 900,
        apply_random_edits(long_text, 3, 40),
    ]
    assert collect_dedup_results(spark, texts, 20) == compute_reference_results(
        texts, 20
    )


def test_matches_reference_on_heavily_duplicated_passage(spark_as_if_large):
    passage = prose(0, 60)
    texts = [
        f"{prose(n, 9)} {passage if n % 3 == 2 else ''} end{n}" for n in range(1, 1500)
    ]
    assert collect_dedup_results(
        spark_as_if_large, texts, 20
    ) == compute_reference_results(texts, 20)


def test_duplicate_across_tiles_is_merged_into_one_span(spark):
    text = prose(1, 5000)
    texts_df = make_documents_df(spark, [f"x {text}", f"a b {text} c"]).toDF(
        "key", "text"
    )
    paths_df = substring_dedup._tile_paths(texts_df, 20, words=10_000, seed=0)
    assert paths_df.count() == 5
    assert collect_rows(substring_dedup._merge_paths(paths_df, 20)) == [
        (1, 2, 5002, 0, 1, 5001)
    ]


def test_hash_collision_does_not_remove_unique_text(spark, monkeypatch):
    original_tile_paths = substring_dedup._tile_paths
    seeds = []

    def collide_on_first_seed(texts, window, words, seed):
        seeds.append(seed)
        paths_df = original_tile_paths(texts, window, words, seed)
        return (
            paths_df
            if seed
            else create_local_dataframe(spark, [(1, 0, 1, 0, 0)], paths_df.schema)
        )

    monkeypatch.setattr(substring_dedup, "_tile_paths", collide_on_first_seed)
    result_df = remove_repeated_spans(
        make_documents_df(spark, ["a b c", "x y z a b c"]), window=3
    )
    assert sorted(collect_rows(result_df, "text", "spans")) == [
        ("a b c", []),
        ("x y z", [(3, 6)]),
    ]
    assert seeds == [0, 1]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, ["a b c", "a b", "a b"], [None, 7, 7])
    )
    actual = collect_rows(remove_repeated_spans(docs_df, window=2), "doc_id", "text")
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        [(7, "a b"), (7, ""), (None, "c")]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(spark, [], 20) == []
