"""Tests for word hashing, batched shuffles, checkpointing and document ordering."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmill.llm import hashing
from reelmill.llm.documents import assign_document_keys
from reelmill.llm.parcels import Parcels, salt_duplicates
from reelmill.llm.steps import keep, map_texts, slice_by_size
from reelmill.session import get_shared_folder
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import make_documents_df

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\0",
    b" ",
    b"\t",
    b"\r",
    b"\x0e",
    b"\xa0",
    b"12345678",
    b"x" * 31,
]


@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hashing.hash_words(texts)
    words = [word for text in texts for word in text.split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_rolling_hash_depends_on_word_order_but_not_offset():
    hasher = hashing.RollingHasher(hashing.hash_words([b"a b c a b b a"])[0])
    first, repeated, swapped = hasher(np.array([0, 3, 5]), np.array([2, 5, 7]))
    assert first == repeated != swapped


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_within_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


def test_salting_keeps_one_unsalted_row_per_value():
    row_indices, salts = salt_duplicates(
        np.array([7, 3, 7, 7, 5], np.uint64), block_key=0
    )
    assert row_indices[salts == 0].tolist() == [0, 1, 4]
    assert row_indices[salts != 0].tolist() == [0, 2, 3]


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_single_and_multi_stage_shuffles_route_records_to_correct_buckets(
    spark, fan_out
):
    shuffler = Parcels({"value": "int64"}, buckets=20, fan_out=fan_out)

    def pack_records(batch, texts):
        for doc_id in batch["doc_id"].to_pylist():
            values = np.arange(100 * doc_id, 100 * doc_id + 100)
            yield shuffler.wrap({"value": -values}, values.astype(np.uint64))

    packed_df = map_texts(
        make_documents_df(spark, [""] * 10), pack_records, shuffler.schema
    )
    buckets_df = shuffler.deliver(
        packed_df, lambda bucket: [[np.sort(-bucket["value"])]], "values array<long>"
    )
    assert sorted(collect_values(buckets_df, "values")) == [
        list(range(i, 1000, 20)) for i in range(20)
    ]


def test_checkpoint_writes_to_shared_folder_and_preserves_settings(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    checkpoint_df = keep(spark.range(5).distinct())
    assert all(get_shared_folder(spark) in path for path in checkpoint_df.inputFiles())
    assert (checkpoint_df.count(), spark.conf.get(config_key)) == (5, original_value)


def test_document_keys_are_unique_and_ordered_by_id_nulls_last(spark):
    keyed_df = assign_document_keys(
        make_documents_df(spark, list("abccd"), [None, 9, 2, 2, -4])
    )
    rows = sorted(collect_rows(keyed_df, "key", "doc_id", "text"))
    assert [row[1:] for row in rows] == [
        (-4, "d"),
        (2, "c"),
        (2, "c"),
        (9, "b"),
        (None, "a"),
    ]
    assert len({row[0] for row in rows}) == 5
