"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find."""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_set, count, explode

from reelmill.llm import superminhash
from reelmill.llm.documents import (
    mark_first_in_group,
    select_kept_rows,
    assign_document_keys,
)
from reelmill.llm.near_links import SimilarityConfig, find_verified_links
from reelmill.llm.sifting import split_by_bloom_filter
from reelmill.llm.steps import Columns, keep, map_texts
from reelmill.operators.components import connected_components
from reelmill.operators.joins import join_groups, join_skewed


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Each document is represented by its set of word shingles, with ASCII letters lowercased; a text
    shorter than a shingle forms a single shingle. Every link is verified on the full sets, and the
    similarity threshold is inclusive. Banding misses a link with probability at most
    ``superminhash.FALSE_NEGATIVE_RATE``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its group), ``kept`` and ``group_size``. Exactly one row per group is kept, even among
    duplicate rows; null ids sort last. Null or blank text has no shingles and forms its own group.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    groups = _find_duplicate_groups(assign_document_keys(docs), similarity)
    component_id = col("keep_id").alias("component_id")
    return groups.select("doc_id", "n_shingles", component_id, "kept", "group_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all columns unchanged."""
    keyed_docs = assign_document_keys(docs)
    return select_kept_rows(keyed_docs, _find_duplicate_groups(keyed_docs, similarity))


def _find_duplicate_groups(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketches = keep(
        map_texts(
            keyed_docs.select("key", "doc_id", "text"),
            partial(_compute_sketches, similarity),
            "key long, doc_id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    non_empty = sketches.filter("n_shingles > 0")
    exact_links = _link_exact_duplicates(non_empty)
    deduplicated = non_empty.join(exact_links.filter("key != root"), "key", "left_anti")
    near_links = find_verified_links(
        _bucket_members(deduplicated), keyed_docs.select("key", "text"), similarity
    )

    grouped = sketches.join(
        _merge_trees(near_links.union(exact_links)), "key", "left"
    ).select(
        "key", "doc_id", "n_shingles", coalesce("component", "key").alias("component")
    )
    return mark_first_in_group(keep(grouped), "component")


def _compute_sketches(
    similarity: SimilarityConfig, block: pa.RecordBatch, texts: list[bytes]
) -> Iterator[Columns]:
    texts = [text.lower() for text in texts]
    shingle_sets = superminhash.shingle_hashes(texts, similarity.shingle_words)
    signatures = superminhash.compute_signatures(
        shingle_sets, similarity.signature_slots
    )
    rows_per_band = superminhash.rows_per_band(
        similarity.threshold, similarity.signature_slots
    )
    digests = [hashlib.sha256(text).digest() for text in texts]
    buckets = list(superminhash.band_buckets(signatures, rows_per_band))
    yield block["key"], block["doc_id"], [
        len(shingles) for shingles in shingle_sets
    ], digests, buckets


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link identical texts to their first occurrence, the only one used in similarity search."""
    return keep(
        _filter_shared_values(sketches, "digest").selectExpr("key", "leader AS root")
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    entries = sketches.select("key", "n_shingles", explode("buckets").alias("bucket"))
    return keep(_filter_shared_values(entries, "bucket"))


def _filter_shared_values(df: DataFrame, group_col: str) -> DataFrame:
    """Keep rows with a non-unique ``group_col``, adding group ``size`` and ``leader`` (min key)."""
    groups = df.groupBy(group_col).agg(
        F.min("key").alias("leader"), count("*").alias("size")
    )
    duplicate_groups = keep(groups.filter("size > 1"))
    candidates, _ = split_by_bloom_filter(df, duplicate_groups, group_col)
    return join_groups(
        candidates, duplicate_groups, [group_col], spread_by=["key"], size="size"
    )


def _merge_trees(links: DataFrame) -> DataFrame:
    """Assign each key a ``component``. Only the roots of trees sharing a key still need merging."""
    roots_by_key = keep(links.groupBy("key").agg(collect_set("root").alias("roots")))
    roots_by_key = roots_by_key.withColumn("node", array_min("roots"))
    root_edges = roots_by_key.select(
        col("node").alias("a"), explode("roots").alias("b")
    )
    components = connected_components(root_edges.filter("a != b").distinct())
    assignments = join_skewed(
        roots_by_key, components, ["node"], "left", spread_by=["key"]
    )
    return assignments.select("key", coalesce("component", "node").alias("component"))
