"""Exact deduplication using content-defined chunking.

A text is split wherever the preceding eight bytes hash below a threshold, so identical passages
produce identical chunks regardless of position. A document's fingerprint (the ``recipe`` column)
is the ordered list of its chunk digests, about 1% of its size. A unique fingerprint implies a
unique document. Chunks of the remaining documents are deduplicated by content, and each task
shuffles a chunk only once, however many of its documents contain it. This reveals any digest
collisions, which are resolved by appending the chunk contents to the affected fingerprints.
Correctness never depends on hashes being collision-free.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, sort_array

from reelmill.llm import hashing
from reelmill.llm.documents import (
    mark_first_in_group,
    select_kept_rows,
    assign_document_keys,
)
from reelmill.llm.sifting import split_by_bloom_filter
from reelmill.llm.steps import Columns, keep, map_texts
from reelmill.operators.joins import join_summary

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACES = re.compile(b"  +")
_DIGEST_BITS = 64


def exact_duplicate_groups(docs: DataFrame, chunk_bytes: int = 1024) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's lowest id),
    ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text. Exactly one row per
    group is kept, even among identical rows; null ids sort last. Null texts are treated as empty,
    and long texts are compared in full. Other columns are ignored, and empty input gives empty
    output. ``chunk_bytes``, the target chunk size, affects only performance.
    """
    groups = _find_duplicate_groups(assign_document_keys(docs), chunk_bytes)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = 1024) -> DataFrame:
    """Return the rows kept by ``exact_duplicate_groups``, with all columns unchanged."""
    keyed_docs = assign_document_keys(docs)
    return select_kept_rows(keyed_docs, _find_duplicate_groups(keyed_docs, chunk_bytes))


def split_into_chunks(texts: list[bytes], chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield each text's chunks, sized 0.25 to 8 times ``chunk_bytes``; the last may be shorter."""
    min_size = max(8, chunk_bytes // 4)
    max_size = 8 * chunk_bytes
    windows = hashing.byte_windows(b"".join([*texts, bytes(8)]))
    candidates = (
        np.flatnonzero(windows * hashing.BASE <= (2**64 - 1) // chunk_bytes) + 8
    )
    offsets = np.cumsum([0, *map(len, texts)])
    for text, start, (low, high) in zip(
        texts, offsets, pairwise(np.searchsorted(candidates, offsets))
    ):
        boundaries = [0]
        for candidate in [*(candidates[low:high] - start).tolist(), len(text)]:
            boundaries += range(boundaries[-1] + max_size, candidate, max_size)
            if candidate - boundaries[-1] >= min_size or candidate == len(text):
                boundaries.append(candidate)
        yield [
            text[chunk_start:chunk_end]
            for chunk_start, chunk_end in pairwise(boundaries)
        ]


def _find_duplicate_groups(keyed_docs: DataFrame, chunk_bytes: int) -> DataFrame:
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    fingerprints = keep(
        map_texts(
            keyed_docs.select("key", "doc_id", "text"),
            partial(_fingerprint_documents, chunk_bytes, _DIGEST_BITS),
            "key long, doc_id long, text_sha256 string, recipe binary",
        )
    )
    groups = keep(mark_first_in_group(fingerprints, "recipe").drop("recipe"))

    # Re-chunking only the texts that share a fingerprint is cheaper than storing every chunk.
    candidates, _ = split_by_bloom_filter(
        keyed_docs.select("key", "text"), groups.filter("group_size > 1"), "key"
    )
    chunks = map_texts(
        candidates,
        partial(_emit_chunks, chunk_bytes, _DIGEST_BITS),
        "key long, place long, digest binary, chunk binary",
    )
    chunks_per_digest = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    collisions = keep(chunks_per_digest.filter(col("count") > 1))
    if collisions.isEmpty():
        return groups

    # Resolve the rare digest collisions by appending the chunk contents to the fingerprint.
    encoded_chunk = concat_ws(":", "place", F.hex("chunk"))
    colliding_chunks = (
        join_summary(chunks, collisions, ["digest"], spread_by=["key", "place"])
        .groupBy("key")
        .agg(sort_array(collect_list(encoded_chunk)).alias("spelling"))
    )
    extended_fingerprint = concat_ws(" ", F.hex("recipe"), "spelling")
    resolved = fingerprints.join(colliding_chunks, "key", "left").withColumn(
        "recipe", extended_fingerprint
    )
    return mark_first_in_group(keep(resolved.drop("spelling")), "recipe").drop("recipe")


def _fingerprint_documents(
    chunk_bytes: int, digest_bits: int, block: pa.RecordBatch, texts: list[bytes]
) -> Iterator[Columns]:
    texts = _normalise_whitespace(texts)
    checksums = [hashlib.sha256(text).hexdigest() for text in texts]
    chunk_lists = split_into_chunks(texts, chunk_bytes)
    fingerprints = [b"".join(_digests(chunks, digest_bits)) for chunks in chunk_lists]
    yield block["key"], block["doc_id"], checksums, fingerprints


def _emit_chunks(
    chunk_bytes: int, digest_bits: int, block: pa.RecordBatch, texts: list[bytes]
) -> Iterator[Columns]:
    chunk_lists = list(split_into_chunks(_normalise_whitespace(texts), chunk_bytes))
    doc_indices, positions = hashing.enumerate_lists(
        np.array([len(chunks) for chunks in chunk_lists])
    )
    chunks = list(chain.from_iterable(chunk_lists))
    yield block["key"].take(doc_indices), positions, _digests(
        chunks, digest_bits
    ), chunks


def _normalise_whitespace(texts: list[bytes]) -> list[bytes]:
    return [_SPACES.sub(b" ", text.translate(_WHITESPACE_TO_SPACE)) for text in texts]


def _digests(chunks: list[bytes], bits: int) -> list[bytes]:
    return [
        (xxhash.xxh3_64_intdigest(chunk) >> 64 - bits).to_bytes(8, "big")
        for chunk in chunks
    ]
