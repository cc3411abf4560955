"""Tests for language identification with hyperdimensional profiles, using synthetic sentences."""

from collections import Counter
from hashlib import shake_128

import numpy as np
import pytest

from reelmill.llm.language_id import (
    identify_languages,
    filter_identified,
    train_languages,
)
from reelmill.operators.sizes import create_local_dataframe
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import make_documents_df, with_clashing_columns

TRAINING_SAMPLES = [
    (
        "en",
        "The weather was fine, and the children were playing in the garden with their friends.",
    ),
    (
        "de",
        "Das Wetter war schön, und die Kinder spielten mit ihren Freunden draußen im Garten.",
    ),
    ("ru", "Погода была хорошая, и дети играли в саду со своими друзьями."),
]


def make_training_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [(None, "words without a label"), ("xx", None), ("yy", "123 !")]
    return train_languages(
        with_clashing_columns(
            make_training_df(spark, TRAINING_SAMPLES + invalid_samples)
        )
    )


def compute_reference_profile(text):
    def encode_letter(letter):
        digest = shake_128(ord(letter).to_bytes(4, "little")).digest(512)
        return 1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(int)

    letters = "".join(char.lower() if char.isalpha() else "\0" for char in f" {text} ")
    trigram_counts = Counter(
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != "\0"
    )
    return sum(
        round(2 * count**0.5)
        * encode_letter(a)
        * np.roll(encode_letter(b), 1)
        * np.roll(encode_letter(c), 2)
        for (a, b, c), count in trigram_counts.items()
    )


def test_prototypes_and_scores_match_reference_implementation(spark, model):
    assert model.languages == ["de", "en", "ru"]
    assert model.prototypes.tolist() == [
        compute_reference_profile(t).tolist() for _, t in sorted(TRAINING_SAMPLES)
    ]
    profile = compute_reference_profile("the other garden")
    en_prototype = model.prototypes[1]
    cosine = (
        profile @ en_prototype / np.linalg.norm(profile) / np.linalg.norm(en_prototype)
    )
    predictions_df = identify_languages(
        make_documents_df(spark, ["The other garden."]), model
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [
        ("en", pytest.approx(cosine))
    ]


def test_handles_edge_case_texts_duplicate_rows_and_extra_columns(spark, model):
    mostly_german = "the children " * 1000 + "die Kinder spielten " * 100_000
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ½ _ 😀", "und"),
        ("ДЕТИ", "ru"),
        ("ДЕТИ", "ru"),
    ]
    cases.append((mostly_german, "de"))
    docs_df = with_clashing_columns(
        make_documents_df(spark, [text for text, _ in cases], [None] * 6)
    )
    actual = collect_rows(
        identify_languages(docs_df, model), "text", "lang_pred", "score", "key"
    )
    assert [row[:2] for row in actual] == cases
    assert all(
        (score == 0) == (lang == "und") and score <= 1 for _, lang, score, _ in actual
    )


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = train_languages(
        make_training_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert collect_values(
        identify_languages(make_documents_df(spark, ["words"]), tied_model), "lang_pred"
    ) == ["a"]


def test_filters_out_texts_with_unidentified_language(spark, model):
    docs_df = with_clashing_columns(
        make_documents_df(spark, ["in the garden", None, "42", "天気が良かった"])
    )
    filtered_df = filter_identified(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "doc_id", "score") == [(0, "mine")]


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_languages(make_training_df(spark, []))
    docs_df = make_documents_df(spark, ["word", "42"])
    assert collect_values(identify_languages(docs_df, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_values(filter_identified(docs_df, empty_model), "text") == ["word"]
    assert collect_rows(identify_languages(make_documents_df(spark, []), model)) == []
