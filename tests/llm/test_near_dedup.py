"""Tests for SuperMinHash and near-duplicate grouping against brute-force references."""

from fractions import Fraction

import numpy as np
import pytest

from reelmill.llm import hashing, superminhash
from reelmill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from reelmill.llm.near_links import SimilarityConfig
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    sort_rows_null_safe,
    prose,
    with_clashing_columns,
)


def compute_reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature from each element's full permutation, with no early exit."""
    signature = [2**64] * num_slots
    for element in elements:
        perm = list(range(num_slots))
        seeds = np.array(
            [(element + (r + 1) * hashing.BASE) % 2**64 for r in range(num_slots)], "u8"
        )
        for rank, random_bits in enumerate(hashing.mix64(seeds).tolist()):
            swap_index = rank + (random_bits >> 32) * (num_slots - rank) // 2**32
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            signature[perm[rank]] = min(
                signature[perm[rank]], rank * 2**32 + random_bits % 2**32
            )
    return signature


def compute_reference_groups(texts, threshold):
    """Return each text's shingle count and connected component by all-pairs Jaccard similarity."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    components = list(range(len(texts)))
    for left_id, left in enumerate(shingle_sets):
        for right_id, right in enumerate(shingle_sets[:left_id]):
            overlap = len(left & right)
            if overlap and overlap >= Fraction(str(threshold)) * (
                len(left) + len(right) - overlap
            ):
                min_id, max_id = sorted([components[left_id], components[right_id]])
                components = [
                    min_id if component == max_id else component
                    for component in components
                ]
    return [
        (i, len(shingle_sets[i]), component, i == component)
        for i, component in enumerate(components)
    ]


def collect_duplicate_groups(spark, texts, config):
    groups_df = near_duplicate_groups(make_documents_df(spark, texts), config)
    return sorted(
        collect_rows(groups_df, "doc_id", "n_shingles", "component_id", "kept")
    )


@pytest.mark.parametrize("cells", [2**23, 400])
def test_early_exit_and_batching_do_not_change_signatures(monkeypatch, cells):
    monkeypatch.setattr(superminhash, "_SHUFFLE_CELLS", cells)
    sets = [hashing.mix64(np.arange(size) + 7 * size) for size in (1, 2, 9, 60, 400)]
    expected = [compute_reference_signature(elements.tolist(), 16) for elements in sets]
    assert superminhash.compute_signatures(sets, 16).tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = hashing.mix64(np.arange(1, 80_001)).reshape(2000, 40)
    overlapping_sets = unions[:, :30], unions[:, 10:]
    left, right = (
        superminhash.compute_signatures(list(sets), 64) for sets in overlapping_sets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 64)


@pytest.mark.parametrize("size", [20, 200])
def test_pairs_exactly_at_threshold_share_an_lsh_band(size):
    unions = hashing.mix64(np.arange(1, 2000 * size + 1)).reshape(2000, size)
    rows_per_band = superminhash.rows_per_band(0.85, 256)
    left, right = (
        superminhash.band_buckets(
            superminhash.compute_signatures(list(sets), 256), rows_per_band
        )
        for sets in (unions, unions[:, : size * 85 // 100])
    )
    assert (left == right).any(axis=1).all()


def test_groups_match_reference_for_chains_threshold_boundary_and_edge_cases(spark):
    chain_words = prose(1, 300).split()
    long_text = prose(2, 300_000)
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    words = prose(3, 24).split()
    # The prefixes have 20, 17 and 14 shingles: 17/20 equals the threshold and 14/17 is below it.
    prefixes = [" ".join(words[:count]) for count in (24, 21, 18)]
    edge_cases = [
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE",
        "Été",
        "été",
        "a " * 50,
        "a " * 5,
    ]
    texts = [
        *chain[::2],
        *prefixes,
        *edge_cases,
        long_text,
        apply_random_edits(long_text, 4, 30),
        *chain[1::2],
        chain[0],
    ]
    assert collect_duplicate_groups(
        spark, texts, SimilarityConfig(0.85)
    ) == compute_reference_groups(texts, 0.85)


def test_cluster_spanning_multiple_tiles_stays_connected(spark_as_if_large):
    base_text = prose(1, 150)
    variants = [apply_random_edits(base_text, seed, seed % 8) for seed in range(120)]
    # Each of these is similar to only one outlier variant, which is likely to be in another tile.
    outlier_variants = [
        apply_random_edits(text, 1000 + seed, 1)
        for seed, text in enumerate(variants[7::8])
    ]
    truncated = [" ".join(text.split()[:-20]) for text in variants[::9]]
    texts = [
        *outlier_variants,
        *variants,
        *truncated,
        *(prose(seed, 40) for seed in range(2, 100)),
    ]
    config = SimilarityConfig(0.8, tile_documents=8)
    assert collect_duplicate_groups(
        spark_as_if_large, texts, config
    ) == compute_reference_groups(texts, 0.8)


def test_deduplicates_with_null_and_duplicate_ids_and_preserves_columns(spark):
    text = prose(1, 100)
    docs_df = make_documents_df(
        spark, [text + " more", text, text, None, None], [None, 5, 5, 5, None]
    )
    docs_df = with_clashing_columns(docs_df)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(5, text, "mine"), (5, None, "mine"), (None, None, "mine")]
    assert sort_rows_null_safe(
        collect_rows(deduped_df, "doc_id", "text", "kept")
    ) == sort_rows_null_safe(expected)


def test_handles_empty_input(spark):
    assert collect_duplicate_groups(spark, [], SimilarityConfig()) == []
