"""Tests for tokenization, packing plans and the round trip from documents to sequences."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm.packing import assemble_sequences, pack_pieces
from reelmill.llm.packing_plan import plan_layouts, group_lengths
from reelmill.llm.tokens import ID_TYPE, tokenize_and_split
from reelmill.operators.sizes import create_local_dataframe
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows_null_safe,
    prose,
    with_clashing_columns,
)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_and_count_sequences(histogram, capacity, groups=256):
    """Assert that the plan places each piece exactly once and return its sequence count."""
    layouts = plan_layouts(histogram, capacity, groups)
    placed_counts = Counter()
    for layout in layouts:
        assert 0 < sum(length * count for length, count in layout.contents) <= capacity
        for length, count in layout.contents:
            placed_counts[length] += count * layout.count
    assert placed_counts == Counter(histogram)
    return sum(layout.count for layout in layouts)


def test_group_lengths_balances_piece_counts_and_rounds_up():
    assert group_lengths({90: 1, 80: 4, 70: 1, 60: 3}, 3) == {
        90: {90: 1, 80: 2},
        80: {80: 2, 70: 1},
        60: {60: 3},
    }


@given(st.dictionaries(st.integers(1, 100), st.integers(1, 10**12)), st.integers(1, 40))
def test_plan_places_each_piece_exactly_once(histogram, groups):
    validate_and_count_sequences(histogram, 100, groups)


def test_plan_is_optimal_on_best_fit_worst_case():
    assert (
        validate_and_count_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 900
    )


def test_rounding_slack_is_filled_with_longer_piece():
    # Every length has an exact complement, but coarse grouping hides these pairs.
    assert (
        validate_and_count_sequences(dict.fromkeys(range(300, 701), 10), 1000, groups=8)
        == 2005
    )


def test_trillion_pieces_pack_close_to_lower_bound():
    rng = random.Random(1)
    sample = Counter(int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(100_000))
    histogram = {length: count * 10**7 for length, count in sample.items()}
    total_tokens = sum(length * count for length, count in histogram.items())
    assert validate_and_count_sequences(histogram, 2048) < 1.003 * total_tokens / 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_sequences(spark_as_if_large, name):
    unicode_text = "It's ΟΔΟΣ\u00a0e\u0301 \u0301x\x1c\0 😀 <|endoftext|>!"
    edge_cases = [None, "", " \n", unicode_text, "a " * 63, "a " * 64]
    texts = [
        *edge_cases,
        prose(1, 20_000),
        *(prose(n, n % 17) for n in range(200)),
        "twice",
        "twice",
    ]
    doc_ids = [*range(len(texts) - 3), None, 7, 7]
    docs_df = with_clashing_columns(
        make_documents_df(spark_as_if_large, texts, doc_ids)
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, get_tokenizer_path(name), 64), 64
    )

    tokenizer, expected = Tokenizer.from_file(get_tokenizer_path(name)), []
    for doc_id, text in zip(doc_ids, texts):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = range(0, len(tokens), 64)
        expected += [
            (doc_id, start // 64, start, tokens[start : start + 64]) for start in starts
        ]
    sequences = {
        sequence_id: np.frombuffer(token_bytes, ID_TYPE).tolist()
        for sequence_id, token_bytes in collect_rows(
            assemble_sequences(packed_df), "sequence_id", "ids"
        )
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(expected)
    lengths = [len(tokens) for tokens in sequences.values()]
    assert sum(lengths) == sum(len(piece[-1]) for piece in expected)
    assert max(lengths) <= 64 and len(lengths) < sum(lengths) / 64 + 15


def test_preserves_extra_columns_and_overwrites_existing_offsets(spark):
    schema = "doc_id long, length int, offset string, number string"
    pieces_df = create_local_dataframe(
        spark, [(1, 4, "old", "x"), (2, 6, "old", "y")], schema
    )
    actual = collect_rows(
        pack_pieces(with_clashing_columns(pieces_df), 10), "offset", "number", "row"
    )
    assert sorted(actual) == [(0, "y", "mine"), (6, "x", "mine")]


def test_rejects_pieces_with_invalid_length(spark):
    pieces_df = create_local_dataframe(
        spark, [(1, 11), (2, None), (3, 0), (4, 10)], "doc_id long, length int"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            pack_pieces(
                tokenize_and_split(
                    make_documents_df(spark, []), get_tokenizer_path(), 8
                ),
                8,
            )
        )
        == []
    )
