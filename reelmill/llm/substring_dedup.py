"""Substring deduplication by compacting a word-level de Bruijn graph.

Every window of k words (k-mer) is an edge from the node of its first k - 1 words to the node of
its last k - 1 words, and a document is a walk along these edges.

1. Group edges by hash. Label each repeated edge with its source position: the document and word
   offset of its previous occurrence. This avoids skew, because no position is the source of many
   others, however common the passage is. Drop all other edges.
2. Compact consecutive edges into paths where their sources are also consecutive, meaning the walk
   does not branch off the earlier one. This is done within each tile of a document first, then
   across tiles by joining path ends to path starts.
3. Each path identifies a span and its source. Read both from the texts and compare them, so a
   hash collision never causes a false removal.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_set,
    inline,
    lead,
    lit,
    octet_length,
)

from reelmill.llm import hashing
from reelmill.llm.documents import join_annotations, assign_document_keys
from reelmill.llm.parcels import Parcels, RecordArrays, salt_duplicates, take
from reelmill.llm.steps import Columns, keep, map_texts

_EDGE_DTYPES = {"kmer": "uint64", "key": "int64", "start": "int32"}
_REPEAT_DTYPES = {
    "key": "int64",
    "start": "int32",
    "source_key": "int64",
    "source_start": "int32",
}
_PATH_SCHEMA = "key long, start int, edges int, source_key long, source_start int"
_NODE_KEY = ["key", "start", "source_key", "source_start"]
_SPAN = ["key", "start", "end"]
_SOURCE = ["source_key", "source_start", "source_end"]
_TILE_WORDS = 1024
_BYTES_PER_WORD = 6
_BLOCK_BYTES = 2**22
_SEEDS = range(8)


def remove_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at an earlier position.

    Earlier means in an earlier document (see ``assign_document_keys``) or earlier in the same one.
    Windows are matched against the input, so the first occurrence of a passage is always kept.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the
    remaining words joined by spaces) and ``spans`` (the removed word ranges ``[start, end)``).
    Null or blank text has no words and becomes an empty string. Text shorter than the window is
    kept in full, and longer text is searched without truncation. Among duplicate rows, one counts
    as the first occurrence. Other columns are ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed_docs = assign_document_keys(docs)
    texts = keyed_docs.select("key", "text")
    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    for seed in _SEEDS:
        spans = _merge_paths(
            keep(_tile_paths(texts, window, estimated_words, seed)), window
        )
        deduped = _read_and_remove_spans(keyed_docs, spans)
        # A hash collision can also hide a true source, so retry with a new seed on any mismatch.
        if _all_spans_verified(spans, deduped.select("key", inline("readings"))):
            return deduped.drop("key", "readings").withColumn(
                "text", col("text").cast("string")
            )
    raise RuntimeError(
        "Spans keep differing from their sources: the input changes between reads."
    )


def _tile_paths(texts: DataFrame, window: int, words: float, seed: int) -> DataFrame:
    edges = Parcels.sized_for(texts.sparkSession, _EDGE_DTYPES, words)
    repeats = Parcels.sized_for(texts.sparkSession, _REPEAT_DTYPES, words)
    # Sort by key so a block's first edge is its earliest and task retries produce the same blocks.
    sorted_texts = texts.sortWithinPartitions("key")
    by_kmer = map_texts(
        sorted_texts,
        partial(_emit_edges, edges, window, seed),
        edges.schema,
        _BLOCK_BYTES,
    )
    by_tile = edges.deliver(
        by_kmer, partial(_find_repeated_edges, repeats), repeats.schema
    )
    return repeats.deliver(by_tile, _compact_tiles, _PATH_SCHEMA)


def _emit_edges(
    parcels: Parcels, window: int, seed: int, block: pa.RecordBatch, texts: list[bytes]
) -> Iterator[Columns]:
    keys = block["key"].to_numpy()
    word_hashes, word_counts = hashing.hash_words(texts, seed)
    doc_indices, starts = hashing.enumerate_lists(
        np.maximum(word_counts - window + 1, 0)
    )
    offsets = hashing.start_offsets(word_counts)[doc_indices] + starts
    kmers = hashing.RollingHasher(word_hashes)(offsets, offsets + window)
    # Bucket by a second hash, so the effective hash width grows with the corpus.
    bucket_hashes = hashing.RollingHasher(word_hashes, hashing.OTHER_BASE)(
        offsets, offsets + window
    )
    rows, salts = salt_duplicates(kmers + bucket_hashes, keys[0])
    edges = {
        "kmer": kmers[rows] + salts,
        "key": keys[doc_indices[rows]],
        "start": starts[rows],
    }
    yield parcels.wrap(edges, (bucket_hashes[rows] + salts) >> 16)


def _find_repeated_edges(parcels: Parcels, edges: RecordArrays) -> Columns:
    edges = take(edges, hashing.repeated(edges["kmer"]))
    edges = take(edges, np.lexsort((edges["start"], edges["key"], edges["kmer"])))
    repeat_indices = np.flatnonzero(~hashing.is_group_start(edges.pop("kmer")))
    repeats = take(edges, repeat_indices)
    sources = take(edges, repeat_indices - 1)
    tile_keys = hashing.mix64(repeats["key"]) + (
        repeats["start"] // _TILE_WORDS
    ).astype(np.uint64)
    records = {
        **repeats,
        "source_key": sources["key"],
        "source_start": sources["start"],
    }
    return parcels.wrap(records, tile_keys)


def _compact_tiles(edges: RecordArrays) -> Columns:
    edges = take(edges, np.lexsort((edges["start"], edges["key"])))
    indices = np.arange(len(edges["key"]))
    is_path_start = hashing.is_group_start(
        edges["key"],
        edges["start"] - indices,
        edges["source_key"],
        edges["source_start"] - indices,
    )
    paths = take(edges, is_path_start)
    lengths = np.diff(indices[is_path_start], append=len(indices))
    return (
        paths["key"],
        paths["start"],
        lengths,
        paths["source_key"],
        paths["source_start"],
    )


def _merge_paths(paths: DataFrame, window: int) -> DataFrame:
    """Merge adjacent paths into maximal word spans, bounded by the nodes unmatched in the join."""
    path_starts = paths.select(*_NODE_KEY, lit(True).alias("opens"))
    last_node = {name: col(name) + col("edges") for name in ("start", "source_start")}
    path_ends = paths.withColumns(last_node).select(
        *_NODE_KEY, lit(True).alias("closes")
    )
    bounds = path_starts.join(path_ends, _NODE_KEY, "full").filter(
        "opens IS NULL OR closes IS NULL"
    )
    doc_window = Window.partitionBy("key").orderBy("start", asc_nulls_first("opens"))
    spans = bounds.withColumn("end", lead("start").over(doc_window) + (window - 1))
    source_end = col("source_start") + col("end") - col("start")
    return keep(
        spans.filter("opens")
        .withColumn("source_end", source_end)
        .select(*_SPAN, *_SOURCE)
    )


def _read_and_remove_spans(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each text's spans and compute span and source digests (``readings``) in one shuffle."""
    removals = spans.select(*_SPAN, lit(1).alias("goes"))
    annotations = (
        removals.union(spans.select(*_SOURCE, lit(0)))
        .groupBy("key")
        .agg(collect_set(array("start", "end", "goes")).alias("places"))
    )
    schema = (
        "key long, doc_id long, n_words long, n_removed long, text binary,"
        " spans array<struct<start: long, end: long>>,"
        " readings array<struct<start: int, end: int, digest: binary>>"
    )
    return keep(
        map_texts(
            join_annotations(keyed_docs.drop("row"), annotations, "left"),
            _edit_texts,
            schema,
        )
    )


def _all_spans_verified(spans: DataFrame, digests: DataFrame) -> bool:
    """Return whether every span's digest matches the digest of its source."""
    joined = spans.join(digests, _SPAN).join(
        digests.toDF(*_SOURCE, "source_digest"), _SOURCE
    )
    return joined.filter("digest = source_digest").count() == spans.count()


def _edit_texts(block: pa.RecordBatch, texts: list[bytes]) -> Iterator[Columns]:
    rows = map(_edit_text, texts, block["places"].to_pylist())
    yield block["key"], block["doc_id"], *zip(*rows)


def _edit_text(text: bytes, places: list[list[int]] | None) -> tuple:
    words = text.split()
    kept_words = []
    removed_spans = []
    digests = set()
    cursor = 0
    for start, end, should_remove in sorted(places or ()):
        digests.add((start, end, hashlib.sha256(b" ".join(words[start:end])).digest()))
        if should_remove:
            if start > cursor or not removed_spans:
                kept_words += words[cursor:start]
                removed_spans.append({"start": start})
            cursor = removed_spans[-1]["end"] = max(cursor, end)
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        b" ".join(kept_words),
        removed_spans,
        sorted(digests),
    )
