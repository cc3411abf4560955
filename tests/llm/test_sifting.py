"""Tests for Bloom filtering before a join and the shuffles it avoids in corpus deduplication."""

import re

import pytest

import corpus_pipeline
from reelmill.llm.sifting import split_by_bloom_filter
from reelmill.llm.steps import keep
from reelmill.session import MAX_BROADCAST_BYTES
from tests.comparing import make_session, collect_values
from tests.llm.corpora import make_documents_df, prose

BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}


def measure_shuffle_bytes(df, capsys):
    """Execute the DataFrame and return the total uncompressed shuffle size in its final plan."""
    df.collect()
    df.explain("formatted")
    plan = capsys.readouterr().out
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", plan
    )
    return sum(float(size) * BYTES_PER_UNIT[unit] for size, unit in sizes)


@pytest.mark.parametrize(
    ("limit", "most_candidates"), [(2**20, 3000), (3200, 9000), (0, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most_candidates):
    session = make_session(spark, {MAX_BROADCAST_BYTES: limit})
    splits = split_by_bloom_filter(
        session.range(-10_000, 10_000), session.range(-10_000, 10_000, 10), "id"
    )
    assert [df.columns for df in splits] == [["id"], ["id"]]
    candidate_ids, unmatched_ids = (collect_values(df, "id") for df in splits)
    assert sorted([*candidate_ids, *unmatched_ids]) == list(range(-10_000, 10_000))
    assert all(key % 10 for key in unmatched_ids)
    assert len(candidate_ids) <= most_candidates


def test_empty_lookup_returns_no_candidates(spark):
    assert [
        df.count() for df in split_by_bloom_filter(spark.range(9), spark.range(0), "id")
    ] == [0, 9]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.exact_dedup, corpus_pipeline.near_dedup]
)
def test_unique_texts_are_not_shuffled(spark, monkeypatch, capsys, stage):
    # Simulate a large corpus, where the duplicate keys are too large for a broadcast join.
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [prose(seed, 4000) for seed in range(200)]
    docs_df = keep(
        make_documents_df(
            session, [*texts, *(text.replace(" ", "\n") for text in texts[:4])]
        )
    )
    written_dfs = []
    original_write = type(docs_df).write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(type(docs_df), "write", property(record_write))
    deduplicated_df = keep(stage(session, docs_df, "unused"))
    assert sorted(collect_values(deduplicated_df, "text")) == sorted(texts)
    assert (
        0
        < sum(measure_shuffle_bytes(df, capsys) for df in written_dfs)
        < sum(map(len, texts)) / 3
    )
