"""Tests for M-tree vector search against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from reelmill.llm import mtree
from reelmill.llm.vector_search import build_index, quantize, search_index
from reelmill.operators.sizes import create_local_dataframe
from tests.comparing import collect_rows
from tests.llm.corpora import with_clashing_columns


def make_quantized_vectors_df(spark, rows):
    embeddings_df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )
    return quantize(with_clashing_columns(embeddings_df))


def compute_reference_top_k(rows, query_ids, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("largest", [1, 3, 1000, 10**9])
def test_deep_tree_search_is_exact_with_ties_and_large_scores(largest):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (1500, 4))
    ids = np.arange(1500)
    pages, sphere = mtree.build_tree(ids, vectors, page_size=4)
    result = mtree.search_tree(pages, sphere, vectors[:100], 5, None)
    expected = np.argsort(-(vectors[:100] @ vectors.T), kind="stable")[:, :5]
    assert result.ids.tolist() == expected.tolist()
    assert max(len(page.targets) for page in pages) <= 4


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-1000, 1000, (64, 16)), 256, axis=0)
    vectors += rng.integers(-20, 20, vectors.shape)
    pages, sphere = mtree.build_tree(np.arange(len(vectors)), vectors, page_size=16)
    for query in vectors[::2000]:
        result = mtree.search_tree(pages, sphere, query[None], 10, None)
        assert result.scores[0].tolist() == sorted(vectors @ query, reverse=True)[:10]
        assert result.computed < len(vectors) / 10


def test_sharded_search_with_query_blocks_matches_reference(spark_as_if_large):
    embeddings = np.random.default_rng(2).normal(size=(600, 6))
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist()))
    vectors_df = make_quantized_vectors_df(spark_as_if_large, rows)
    index = build_index(vectors_df, shard_rows=50, page_size=4)
    result_df = search_index(index, vectors_df.filter("vec_id % 20 = 0"), block_rows=8)
    assert sorted(collect_rows(result_df)) == list(
        compute_reference_top_k(rows, range(0, 600, 20), 10)
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (-3, [0.0, 0.0]),
        (0, [-0.0001, 1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.5] * 5000),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0]),
        (1, [0.5, 9.0]),
    ]
    vectors_df = make_quantized_vectors_df(spark, valid_rows + ignored_rows)
    result_df = search_index(build_index(vectors_df), vectors_df)
    assert sorted(collect_rows(result_df)) == list(
        compute_reference_top_k(valid_rows, [-3, 0, 1, 2, 3], 10)
    )


def test_handles_empty_and_single_row_inputs(spark):
    empty_df = make_quantized_vectors_df(spark, [])
    single_df = make_quantized_vectors_df(spark, [(1, [1.0])])
    assert collect_rows(search_index(build_index(empty_df), single_df)) == []
    index = build_index(single_df)
    assert (
        collect_rows(search_index(index, empty_df))
        == collect_rows(search_index(index, single_df))
        == []
    )
    assert collect_rows(search_index(index, single_df, skip_own_id=False)) == [
        (1, 1, 1, 1024**2)
    ]
