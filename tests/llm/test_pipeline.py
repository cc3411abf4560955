"""Per-stage and end-to-end tests for the corpus pipeline."""

import re
from collections import Counter

import corpus_pipeline
from reelmill.llm.steps import keep
from reelmill.operators.sizes import create_local_dataframe
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import prose, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_alphabetic_text(seed, num_words):
    return re.sub(
        "[0-9]", lambda match: "aeiounrstl"[int(match[0])], prose(seed, num_words)
    )


def test_each_stage_processes_previous_stage_output(spark):
    base_text = make_alphabetic_text(1, 200)
    long_text = make_alphabetic_text(2, 30_000)
    rows = [
        (1, base_text, "xx", "a", None),
        (1, base_text, "xx", "a", None),
        (2, base_text.replace(" ", "\n"), None, "a", 0),
        (3, f"{base_text} wait", "xx", "b", 0),
        (4, None, "xx", "a", 0),
        (5, "", "xx", "a", 0),
        (6, "12 34 !?", None, None, 0),
        (None, make_alphabetic_text(3, 50), None, "a", 0),
        (8, long_text, "xx", None, 0),
    ]
    docs_df = input_df = with_clashing_columns(
        create_local_dataframe(spark, rows, SCHEMA)
    )
    *document_stages, (_, packing_stage) = corpus_pipeline.STAGES
    counts_by_stage = {}
    for name, stage in document_stages:
        docs_df = keep(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_df.dtypes
        counts_by_stage[name] = Counter(collect_values(docs_df, "doc_id"))
    assert counts_by_stage == {
        "language_id": {1: 2, 2: 1, 3: 1, None: 1, 8: 1},
        "exact_dedup": {1: 1, 3: 1, None: 1, 8: 1},
        "near_dedup": {1: 1, None: 1, 8: 1},
        "mixing": {1: 3, None: 3, 8: 1},
    }
    pieces = collect_rows(
        packing_stage(spark, docs_df, "unused"),
        "doc_id",
        "piece",
        "sequence_id",
        "offset",
    )
    assert (
        Counter(doc_id for doc_id, piece, *_ in pieces if piece == 0)
        == counts_by_stage["mixing"]
    )
    assert len({piece[2:] for piece in pieces}) == len(pieces)


def test_empty_input_passes_through_all_stages(spark, inputs):
    create_local_dataframe(spark, [], SCHEMA).write.parquet(
        str(inputs / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(inputs))
    assert (
        packed_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert collect_rows(packed_df) == []
