"""Tests for line deduplication against a brute-force edit distance reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmill.llm import line_dedup
from reelmill.llm.line_dedup import remove_repeated_lines, within_edit_distance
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


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        row = [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
        prev_row = row
    return prev_row[-1]


def compute_reference_removals(texts, max_edits, min_words):
    def is_duplicate(left, right):
        is_short = min(len(left), len(right)) < min_words
        return left == right or (
            not is_short and edit_distance(left, right) <= max_edits
        )

    seen_lines, removals = [], []
    for doc_id, text in enumerate(texts):
        removals.append((doc_id, []))
        for line_index, words in enumerate(map(words_of, text.split("\n"))):
            if words and any(
                is_duplicate(words, seen_line) for seen_line in seen_lines
            ):
                removals[-1][1].append(line_index)
            seen_lines.append(words)
    return removals


@given(st.text("ab", max_size=6), st.text("ab", max_size=6), st.integers(0, 3))
def test_bounded_edit_distance_matches_reference(left, right, max_edits):
    assert within_edit_distance(list(left), list(right), max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removed_lines_match_brute_force_reference(spark, max_edits):
    rng = random.Random(max_edits)
    # With a small vocabulary, many lines share a variant but exceed the edit distance limit.
    base_lines = [prose(seed, rng.randrange(1, 12), vocabulary=4) for seed in range(40)]
    lines = [
        apply_random_edits(rng.choice(base_lines), n, rng.randrange(4), vocabulary=4)
        for n in range(300)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, 300, 6)]
    result_df = remove_repeated_lines(
        make_documents_df(spark, texts), max_edits, min_words=4
    )
    assert sorted(
        collect_rows(result_df, "doc_id", "removed_lines")
    ) == compute_reference_removals(texts, max_edits, 4)


def test_deduplicates_lines_in_edge_case_and_long_texts(spark):
    long_line = prose(1, 200_000)
    texts = [
        "Posted on 3 May by Ann\n\nThanks\n \n",
        "Posted  on 4 May by Ann\r\n\nthanks\nThanks\n ",
        "Posted on 4 May by Bob",
        None,
        "",
        f"{long_line}\n{apply_random_edits(long_line, 2, 1)}",
    ]
    assert sorted(
        collect_rows(remove_repeated_lines(make_documents_df(spark, texts)))
    ) == [
        (0, 5, 0, [], texts[0]),
        (1, 5, 2, [0, 3], "\nthanks\n "),
        (2, 1, 1, [0], ""),
        (3, 0, 0, [], None),
        (4, 1, 0, [], ""),
        (5, 2, 1, [1], long_line),
    ]


def test_keeps_first_occurrence_of_lines_differing_only_by_counter(spark_as_if_large):
    texts = [
        f"You are visitor number {doc_id} of this page\nown{doc_id}"
        for doc_id in range(2000)
    ]
    result_df = remove_repeated_lines(make_documents_df(spark_as_if_large, texts))
    expected = [texts[0], *(f"own{doc_id}" for doc_id in range(1, 2000))]
    assert sorted(collect_rows(result_df, "doc_id", "text")) == list(
        enumerate(expected)
    )


def test_retries_with_new_seed_after_hash_collision(spark, monkeypatch):
    original_matches, seeds = line_dedup._matches, []

    def collide_on_first_call(texts, *args):
        seeds.append(args[-1])
        matches_df = original_matches(texts, *args)
        false_matches_df = create_local_dataframe(
            spark, [(1, 0, 0, 0), (2, 0, 0, 0)], matches_df.schema
        )
        return matches_df if len(seeds) > 1 else false_matches_df

    monkeypatch.setattr(line_dedup, "_matches", collide_on_first_call)
    result_df = remove_repeated_lines(
        make_documents_df(spark, ["a b c", "x y z", "x y z"])
    )
    assert sorted(collect_rows(result_df, "doc_id", "removed_lines")) == [
        (0, []),
        (1, []),
        (2, [0]),
    ]
    assert seeds == [0, 1]


def test_detects_duplicates_when_hashes_collide_for_every_seed(spark):
    # The Thue-Morse sequence and its complement have the same polynomial hash modulo 2^64.
    sequence, complement = (
        " ".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    )
    result_df = remove_repeated_lines(
        make_documents_df(spark, [sequence, complement, complement])
    )
    assert sorted(collect_rows(result_df, "doc_id", "removed_lines")) == [
        (0, []),
        (1, []),
        (2, [0]),
    ]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, ["a\nb", "a", "a"], [None, 7, 7])
    )
    actual = collect_rows(remove_repeated_lines(docs_df), "doc_id", "text")
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        [(7, "a"), (7, ""), (None, "b")]
    )


def test_handles_empty_input(spark):
    assert collect_rows(remove_repeated_lines(make_documents_df(spark, []))) == []
