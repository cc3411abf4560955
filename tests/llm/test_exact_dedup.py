"""Tests for exact deduplication using content-defined chunking."""

import hashlib

import pytest

from reelmill.llm import exact_dedup
from reelmill.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    split_into_chunks,
)
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows_null_safe,
    prose,
    with_clashing_columns,
)


def test_chunks_round_trip_and_are_stable_after_insertion():
    text = prose(1, 20_000).encode()
    texts = [text, b"something new " + text, b"", b"a" * 50_000]
    chunks = list(split_into_chunks(texts, 256))
    assert [b"".join(text_chunks) for text_chunks in chunks] == texts
    assert len(set(chunks[0]) - set(chunks[1])) <= 3 < len(chunks[0]) / 100
    assert max(len(chunk) for text_chunks in chunks for chunk in text_chunks) <= 8 * 256


def test_chunks_do_not_depend_on_other_texts_in_batch():
    texts = [prose(seed, seed).encode() for seed in range(60)]
    unbatched_chunks = [next(split_into_chunks([text], 4)) for text in texts]
    assert list(split_into_chunks(texts, 4)) == unbatched_chunks


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_groups_by_whitespace_normalized_text_despite_collisions(
    spark, monkeypatch, digest_bits
):
    monkeypatch.setattr(exact_dedup, "_DIGEST_BITS", digest_bits)
    long_text = prose(2, 200_000)
    cases = [
        ("a b", 0),
        ("a \t\r\n\v\fb", 0),
        (" a b", 2),
        ("A b", 3),
        ("a\u00a0b", 4),
        (None, 5),
        ("", 5),
        ("\n", 7),
        (long_text, 8),
        (long_text.replace(" ", "\n\n"), 8),
        (long_text + "x", 10),
        ("b a", 11),
    ]
    groups_df = exact_duplicate_groups(
        make_documents_df(spark, [text for text, _ in cases])
    )
    keep_ids = [keep_id for _, keep_id in cases]
    rows = sorted(collect_rows(groups_df))
    assert [row[:4] for row in rows] == [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]
    assert rows[1][4] == hashlib.sha256(b"a b").hexdigest()
    assert rows[5][4] == hashlib.sha256(b"").hexdigest()


def test_handles_skewed_duplicate_group(spark_as_if_large):
    texts = [
        "the same" if doc_id % 3 == 1 else prose(doc_id, 3) for doc_id in range(3000)
    ]
    groups_df = exact_duplicate_groups(make_documents_df(spark_as_if_large, texts))
    assert set(
        collect_rows(groups_df.filter("group_size > 1"), "keep_id", "group_size")
    ) == {(1, 1000)}


def test_deduplicates_with_null_and_duplicate_ids_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, list("aaabcc"), [None, 5, 5, 5, None, None])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows_null_safe(collect_rows(deduped_df, "text", "doc_id", "key")) == [
        ("a", 5, "mine"),
        ("b", 5, "mine"),
        ("c", None, "mine"),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(exact_duplicate_groups(make_documents_df(spark, []))) == []
