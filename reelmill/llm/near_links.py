"""Verify near-duplicate candidates that share an LSH band bucket.

Buckets containing the same few documents are grouped into a pool, so each text is shuffled once
rather than once per band or candidate pair. Each task processes one tile (a bounded partition of a
pool): it compares full shingle sets using union-find, skips pairs that are already in the same
component, and returns one link per document.

A pool too large for one tile is split into several, and its most central document, the pivot, is
replicated to each. This merges a duplicate cluster of any size in linear time. An exact pass then
handles documents not connected to the pivot: tiles are compared pairwise unless all their
documents are already connected or their shingle counts rule out any match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelmill.llm.documents import join_annotations
from reelmill.llm.hashing import (
    enumerate_lists,
    is_group_start,
    repeated,
    mix64,
    start_offsets,
)
from reelmill.llm.parcels import Parcels, RecordArrays, take
from reelmill.llm.sifting import split_by_bloom_filter
from reelmill.llm.steps import Columns, keep, map_groups, map_texts
from reelmill.llm.superminhash import shingle_hashes
from reelmill.operators.joins import join_groups, join_skewed
from reelmill.operators.ranking import add_row_numbers

_TILE_SHINGLES = 2**18
_PIVOT_REPLICAS_PER_TASK = 2**14
_SHINGLE_DTYPES = {"shingle": "uint64", "pool": "int64", "key": "int64"}
_LINK_SCHEMA = "pool long, key long, root long, settled boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection."""

    # Minimum Jaccard similarity of two shingle sets, interpreted as an exact decimal.
    threshold: float = 0.8
    shingle_words: int = 5
    signature_slots: int = 256
    # Approximate number of short documents a task verifies at a time. Does not affect the result.
    tile_documents: int = 128

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.signature_slots, self.tile_documents) < 1:
            raise ValueError(
                "shingle_words, signature_slots and tile_documents must be at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_verified_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``key``-to-``root`` links that connect all near duplicates sharing a bucket.

    ``members`` has one row per document and shared ``bucket``, with the document's ``key`` and
    ``n_shingles`` and the bucket's ``size`` and ``leader`` (minimum key). Each root also links to
    itself.
    """
    leader_pools = members.groupBy("key").agg(F.min("leader")).toDF("leader", "pool")
    pool_members = keep(
        join_skewed(members, leader_pools, ["leader"], spread_by=["key"])
        .groupBy("pool", "key", "n_shingles")
        .agg(collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality"))
    )
    candidates, _ = split_by_bloom_filter(texts, pool_members, "key")
    pooled_docs = keep(join_annotations(candidates, pool_members))
    doc_weight = greatest(
        least(col("n_shingles"), lit(_TILE_SHINGLES)),
        lit(_TILE_SHINGLES // similarity.tile_documents),
    )
    large_pools = keep(
        pooled_docs.groupBy("pool")
        .agg(
            ceil(F.sum(doc_weight) / _TILE_SHINGLES).alias("tiles"),
            count("*").alias("documents"),
            F.max(struct("centrality", "key"))["key"].alias("pivot"),
        )
        .filter(col("tiles") > 1)
    )
    pooled_docs = join_groups(
        pooled_docs, large_pools, ["pool"], "left", spread_by=["key"], size="documents"
    )
    links = _links_within_tiles(pooled_docs, similarity)
    if num_tiles := large_pools.agg(F.sum("tiles")).first()[0]:
        eligible_docs = _with_max_match_size(
            pooled_docs.filter("tiles > 1"), num_tiles, similarity
        )
        links = links.union(_links_across_tiles(eligible_docs, links, similarity))
    return links.select("key", "root")


def _links_within_tiles(
    pooled_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_pivot = col("key").eqNullSafe(col("pivot"))
    num_tiles = coalesce("tiles", lit(1))
    non_pivots = pooled_docs.filter(~is_pivot).withColumn(
        "tile", pmod(xxhash64("key"), num_tiles)
    )
    first_tile = col("tile")
    step = lit(_PIVOT_REPLICAS_PER_TASK)
    pivots = (
        pooled_docs.filter(is_pivot)
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1, step)))
        .repartition("pool", "tile")
        .withColumn(
            "tile",
            explode(sequence(first_tile, least(first_tile + step, num_tiles) - 1)),
        )
    )
    tiled_docs = non_pivots.union(pivots).withColumn("settled", is_pivot)
    return _run_union_find(tiled_docs, ["tile"], similarity)


def _links_across_tiles(
    candidates: DataFrame, links: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    join_keys = ["pool", "key"]
    settled = links.filter("settled").select(*join_keys, "settled").distinct()
    candidates = keep(
        candidates.join(settled, join_keys, "left").fillna({"settled": False})
    )
    order_by = ["settled", "n_shingles", "largest_partner", "key"]
    tile_id = floor((col("place") - 1) / ceil(col("documents") / col("tiles")))
    tiled_docs = add_row_numbers(candidates, ["pool"], order_by, "place").withColumn(
        "tile", tile_id
    )

    tile_stats = keep(
        tiled_docs.groupBy("pool", "tile").agg(
            every("settled").alias("settled"),
            F.min("n_shingles").alias("smallest"),
            F.max("largest_partner").alias("largest_partner"),
        )
    )
    # Settled tiles (fully connected to the pivot) sort last and are never the low side of a pair.
    unsettled_tiles = tile_stats.filter("NOT settled").selectExpr(
        "pool",
        "tile AS low",
        "smallest AS low_smallest",
        "largest_partner AS low_largest_partner",
    )
    tile_pairs = keep(
        join_skewed(tile_stats, unsettled_tiles, ["pool"], spread_by=["tile"])
        .filter("low <= tile")
        .filter("low_smallest <= largest_partner AND smallest <= low_largest_partner")
        .selectExpr("pool", "low", "tile AS high")
        .withColumn("tile", explode(array_distinct(array("low", "high"))))
    )
    tile_pair_docs = join_skewed(
        tile_pairs, tiled_docs, ["pool", "tile"], spread_by=["low", "high"]
    )
    return _run_union_find(tile_pair_docs, ["low", "high"], similarity)


def _with_max_match_size(
    pooled_docs: DataFrame, num_tiles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Drop documents that cannot match, and add an upper bound on a match's shingle count.

    A shingle unique to one document in its pool counts toward every union but no intersection.
    """
    parcels = Parcels.sized_for(
        pooled_docs.sparkSession, _SHINGLE_DTYPES, num_tiles * _TILE_SHINGLES
    )
    texts = pooled_docs.select("pool", "key", "text").sortWithinPartitions(
        "pool", "key"
    )
    shingle_parcels = map_texts(
        texts, partial(_emit_shingles, parcels, similarity), parcels.schema
    )
    unshared_counts = (
        parcels.deliver(
            shingle_parcels,
            _count_unshared_shingles,
            "pool long, key long, unshared long",
        )
        .groupBy("pool", "key")
        .agg(F.sum("unshared").alias("unshared"))
    )
    numerator, denominator = similarity.ratio
    shared_sql = "(n_shingles - coalesce(unshared, 0))"
    return (
        pooled_docs.join(unshared_counts, ["pool", "key"], "left")
        .filter(f"{shared_sql} * {denominator} >= n_shingles * {numerator}")
        .withColumn(
            "largest_partner",
            expr(
                f"{shared_sql} * {numerator + denominator} DIV {numerator} - n_shingles"
            ),
        )
    )


def _emit_shingles(
    parcels: Parcels,
    similarity: SimilarityConfig,
    block: pa.RecordBatch,
    texts: list[bytes],
) -> Iterator[Columns]:
    shingle_sets = shingle_hashes(
        [text.lower() for text in texts], similarity.shingle_words
    )
    sizes = [len(shingles) for shingles in shingle_sets]
    records = {
        name: np.repeat(block[name].to_numpy(), sizes) for name in ("pool", "key")
    }
    records["shingle"] = np.concatenate(shingle_sets) + mix64(records["pool"])
    # Two documents are enough to prove a shingle is shared, so emit it at most twice per block.
    order = np.argsort(records["shingle"])
    is_first = is_group_start(records["shingle"][order])
    emitted = take(records, order[is_first | np.roll(is_first, 1)])
    yield parcels.wrap(emitted, emitted["shingle"])


def _count_unshared_shingles(held: RecordArrays) -> Columns:
    doc_keys = np.column_stack([held["pool"], held["key"]])
    unshared_doc_keys = np.delete(doc_keys, repeated(held["shingle"]), axis=0)
    members, counts = np.unique(unshared_doc_keys, axis=0, return_counts=True)
    return *members.T, counts


def _run_union_find(
    tiled_docs: DataFrame, group_cols: list[str], similarity: SimilarityConfig
) -> DataFrame:
    text = col("text").cast("binary")
    tiles = tiled_docs.select(
        "pool", *group_cols, "key", "pivot", "settled", "buckets", text
    )
    return keep(
        map_groups(
            tiles,
            ["pool", *group_cols],
            partial(_union_find_tile, similarity),
            _LINK_SCHEMA,
        )
    )


def _union_find_tile(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    """Run union-find on a tile. Documents marked ``settled`` are already connected to the pivot."""
    keys = tile["key"].to_numpy()
    settled = tile["settled"].to_numpy()
    shingle_bits, sizes = _build_bitsets(
        *_encode_shingles(tile["text"].to_pylist(), similarity.shingle_words)
    )
    bucket_lists = tile["buckets"].combine_chunks()
    bucket_bits, _ = _build_bitsets(
        bucket_lists.value_parent_indices().to_numpy(),
        _dictionary_encode(bucket_lists.flatten()),
    )
    numerator, denominator = similarity.ratio

    roots = keys.copy()
    roots[settled] = keys[settled][:1]
    for i in range(1, len(keys)):
        shares_bucket = (bucket_bits[:i] & bucket_bits[i]).any(axis=1)
        candidates = np.flatnonzero(shares_bucket & (roots[:i] != roots[i]))
        overlap = np.bitwise_count(shingle_bits[candidates] & shingle_bits[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            overlap * denominator
            >= (sizes[candidates] + sizes[i] - overlap) * numerator
        ]
        if len(matches):
            merged_roots = roots[[i, *matches]]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()

    if settled.any():
        settled = roots == roots[settled][0]
        roots[settled] = tile["pivot"][0].as_py()
    is_linked = np.isin(roots, roots[roots != keys]) | settled
    return (
        tile["pool"].to_numpy()[is_linked],
        keys[is_linked],
        roots[is_linked],
        settled[is_linked],
    )


def _encode_shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's document index and a collision-free ID for its word sequence."""
    word_lists = (text.lower().split() for text in texts)
    padded = [
        pa.array(words + [b""] * (size - len(words)), pa.large_binary())
        for words in word_lists
    ]
    words = _dictionary_encode(pa.concat_arrays(padded))
    word_counts = np.array([len(doc) for doc in padded])
    doc_indices, positions = enumerate_lists(word_counts - size + 1)
    starts = start_offsets(word_counts)[doc_indices] + positions
    shingle_ids = words[starts]
    for offset in range(1, size):
        shingle_ids = _dictionary_encode(
            pa.array(shingle_ids * len(words) + words[starts + offset])
        )
    return doc_indices, shingle_ids


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_bitsets(
    doc_indices: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's bitset and distinct item count. Only shared items get a bit."""
    num_docs = doc_indices.max() + 1
    entries = np.sort(items * num_docs + doc_indices)
    items, doc_indices = np.divmod(entries[is_group_start(entries)], num_docs)
    is_shared = np.bincount(items)[items] > 1
    bit_positions = np.cumsum(is_group_start(items[is_shared]))
    width = bit_positions.max(initial=0) // 64 + 1
    bits = np.zeros(num_docs * width, np.uint64)
    masks = 1 << (bit_positions % 64).view(np.uint64)
    np.add.at(bits, doc_indices[is_shared] * width + bit_positions // 64, masks)
    return bits.reshape(num_docs, width), np.bincount(doc_indices)
