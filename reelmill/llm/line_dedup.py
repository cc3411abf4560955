"""Fuzzy line deduplication using a deletion-neighbourhood join.

Edit distance is measured in words, since boilerplate varies by a date, a name or a counter. Two
lines are within k edits only if deleting at most k words from each yields the same variant. Each
line therefore emits the hashes of all its variants, the variants are grouped by hash, and the edit
distance of each candidate pair is verified against the original text.

A variant also records the gaps (positions) where words were deleted. Deletions from both lines at
the same gap count as one substitution, and all others as one edit each (Bocek, Hunt and Stiller,
"Fast similarity search in large dictionaries", 2007). Each line can thus select a single earlier
match within the edit limit, avoiding an all-pairs comparison of the lines that share a variant.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    transform,
)

from reelmill.llm import hashing
from reelmill.llm.documents import join_annotations, assign_document_keys
from reelmill.llm.parcels import Parcels, RecordArrays, salt_duplicates, take
from reelmill.llm.steps import Columns, keep, map_texts, slice_by_size
from reelmill.operators.joins import join_skewed

_MATCH_DTYPES = {
    "key": "int64",
    "line": "int32",
    "source_key": "int64",
    "source_line": "int32",
}
_OWN = ["key", "line"]
_SOURCE = ["source_key", "source_line"]
_BYTES_PER_WORD = 6
_BLOCK_BYTES = 2**22
_VARIANT_BATCH_SIZE = 2**20
# A variant's full hash determines its bucket; the upper 48 bits identify it within the bucket.
_UNSENT_BITS = 16
_SEEDS = range(2)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """Remove every line that is within ``max_edits`` word edits of any earlier line of the input.

    Lines are split on line feeds and compared word by word, case-sensitively. They are ordered by
    document (see ``assign_document_keys``), then by position. Lines with fewer than ``min_words``
    words require an exact match, and blank lines are always kept. A line of n words has about
    n ** max_edits variants. Every match is verified; a hash collision triggers another search but
    never causes a missed duplicate.

    Returns one row per input row with ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines``
    (zero-based indices) and ``text`` (the remaining lines, unchanged). Null text stays null and has
    no lines, empty text has one, and long texts and lines are not truncated. Among duplicate rows,
    one is treated as the first. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    keyed_docs = assign_document_keys(docs)
    texts = keyed_docs.select("key", "text")
    duplicates = _find_repeated_lines(texts, max_edits, min_words)
    removals = keep(
        duplicates.groupBy("key").agg(sort_array(collect_list("line")).alias("gone"))
    )

    lines = col("lines")
    removed_indices = coalesce("gone", array().cast("array<int>"))
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_indices
    )
    return (
        join_annotations(keyed_docs, removals, "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            "doc_id",
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            array_size(removed_indices).cast("long").alias("n_removed"),
            removed_indices.alias("removed_lines"),
            array_join(transform(retained_indices, lambda i: lines[i]), "\n").alias(
                "text"
            ),
        )
    )


def within_edit_distance(left: list[bytes], right: list[bytes], max_edits: int) -> bool:
    """Return whether the Levenshtein distance between the lists is at most ``max_edits``."""
    if left == right:
        return True
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return False
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    prefix_len = next(mismatches, min(len(left), len(right)))
    return any(
        within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _find_repeated_lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the ``key`` and ``line`` of each line within the edit limit of an earlier line."""
    duplicate_dfs, unresolved = [], None
    for seed in _SEEDS:
        matches = _matches(texts, max_edits, min_words, seed)
        if unresolved is not None:
            matches = matches.join(unresolved, _OWN, "left_semi")
        checked_matches = keep(
            _verify_matches(keep(matches), texts, max_edits, min_words)
        )
        duplicate_dfs.append(checked_matches.filter("holds").select(*_OWN))
        # A false positive can mask a true match, so retry those lines with another hash seed.
        unresolved = checked_matches.filter("NOT holds").select(*_OWN)
        if unresolved.isEmpty():
            break
    else:
        duplicate_dfs.append(
            _find_repeats_exhaustively(unresolved, texts, max_edits, min_words)
        )
    return reduce(DataFrame.union, duplicate_dfs)


def _find_repeats_exhaustively(
    unresolved: DataFrame, texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Compare unresolved lines with all earlier ones, as some word patterns collide on any seed."""
    lines = texts.select("key", posexplode(split("text", "\n")).alias("line", "text"))
    lines = lines.withColumn("text", col("text").cast("binary"))
    pairs = lines.toDF(*_SOURCE, "source_text").join(
        keep(lines.join(unresolved, _OWN, "left_semi")),
        expr("source_key < key OR (source_key = key AND source_line < line)"),
    )
    return (
        _compare_line_pairs(pairs, max_edits, min_words)
        .filter("holds")
        .select(*_OWN)
        .distinct()
    )


def _matches(texts: DataFrame, max_edits: int, min_words: int, seed: int) -> DataFrame:
    """Find at most one earlier candidate match per line by joining on variant hashes."""
    per_text_estimate = aggregate(
        split("text", "\n"),
        lit(0.0),
        lambda acc, line: acc
        + F.pow(octet_length(line) / _BYTES_PER_WORD + 1, max_edits),
    )
    estimated_count = (
        texts.agg(F.sum(per_text_estimate)).first()[0] or 0
    ) / math.factorial(max_edits)
    gaps = [f"gap{i}" for i in range(max_edits)]
    fields = {
        "variant": "uint64",
        "key": "int64",
        "line": "int32",
        **dict.fromkeys(gaps, "int32"),
    }
    variants = Parcels.sized_for(texts.sparkSession, fields, estimated_count)
    matches = Parcels.sized_for(texts.sparkSession, _MATCH_DTYPES, estimated_count)

    # Sort by key so each block starts with its earliest line and task retries get the same blocks.
    emit = partial(_emit_variants, variants, gaps, min_words, seed)
    by_variant = map_texts(
        texts.sortWithinPartitions("key"), emit, variants.schema, _BLOCK_BYTES
    )
    by_line = variants.deliver(
        by_variant, partial(_join_variants, matches, gaps), matches.schema
    )
    schema = "key long, line int, source_key long, source_line int"
    return matches.deliver(by_line, _earliest_matches, schema)


def _emit_variants(
    parcels: Parcels,
    gaps: list[str],
    min_words: int,
    seed: int,
    block: pa.RecordBatch,
    texts: list[bytes],
) -> Iterator[Columns]:
    keys = block["key"].to_numpy()
    text_ids, line_numbers = hashing.enumerate_lists(
        np.array([text.count(b"\n") + 1 for text in texts])
    )
    word_hashes, counts = hashing.hash_words(b"\n".join(texts).split(b"\n"), seed)
    for variants in _deletion_neighbourhoods(
        hashing.RollingHasher(word_hashes), counts, gaps, min_words
    ):
        rows, salts = salt_duplicates(_hash_variants_with_gaps(variants, gaps), keys[0])
        records = take(variants, rows)
        hashes = hashing.mix64(records["variant"] + salts)
        lines = records["line"]
        records.update(
            variant=hashes >> _UNSENT_BITS,
            key=keys[text_ids][lines],
            line=line_numbers[lines],
        )
        yield parcels.wrap(records, hashes)


def _deletion_neighbourhoods(
    hasher: hashing.RollingHasher, counts: np.ndarray, gaps: list[str], min_words: int
) -> Iterator[RecordArrays]:
    """Yield each ``variant`` of each ``line`` with its one-based deletion gaps (0 if unused)."""
    starts = hashing.start_offsets(counts)
    ends = np.cumsum(counts)

    def expand_variants(
        variants: RecordArrays, suffix_starts: np.ndarray, n_deleted: int
    ) -> Iterator[RecordArrays]:
        # Delete left to right: only the suffix after a variant's last deletion is eligible.
        yield variants
        if n_deleted == len(gaps):
            return
        suffix_lengths = ends[variants["line"]] - suffix_starts
        for batch_slice in slice_by_size(suffix_lengths, _VARIANT_BATCH_SIZE):
            parents, offsets = hashing.enumerate_lists(suffix_lengths[batch_slice])
            children = take(take(variants, batch_slice), parents)
            word_pos = suffix_starts[batch_slice][parents] + offsets
            end = ends[children["line"]]
            prefix_len = word_pos - starts[children["line"]] - n_deleted
            suffix_hash_delta = hasher(word_pos + 1, end) - hasher(word_pos, end)
            children["variant"] += suffix_hash_delta * hasher.powers[prefix_len]
            children[gaps[n_deleted]] = prefix_len + 1
            yield from expand_variants(children, word_pos + 1, n_deleted + 1)

    # Short lines get no deletions, and their hash is offset to avoid matching longer lines' variants.
    is_short = counts < min_words
    full_lines = {
        "variant": hasher(starts, ends) + is_short,
        "line": np.arange(len(counts)),
    }
    full_lines.update(dict.fromkeys(gaps, np.zeros(len(counts), np.int32)))
    return expand_variants(
        take(full_lines, counts > 0), np.where(is_short, ends, starts)[counts > 0], 0
    )


def _hash_variants_with_gaps(variants: RecordArrays, gaps: list[str]) -> np.ndarray:
    """Hash each variant together with the given gaps, independent of gap order."""
    return sum((hashing.mix64(variants[gap]) for gap in gaps), variants["variant"])


def _join_variants(
    parcels: Parcels, gaps: list[str], variants: RecordArrays
) -> Columns:
    variants = take(variants, hashing.repeated(variants["variant"]))
    variants = take(variants, np.lexsort((variants["line"], variants["key"])))
    n_variants = len(variants["key"])
    deletions = sum((variants[gap] > 0 for gap in gaps), np.zeros(n_variants, int))

    # Index each variant under every subset of its gaps. For two entries with the same variant and
    # subset, the edit distance is at most their total deletions minus the subset size.
    entries = []
    for size in range(len(gaps) + 1):
        for subset in combinations(range(len(gaps)), size):
            rows = np.flatnonzero(deletions > max(subset, default=-1))
            join_keys = _hash_variants_with_gaps(variants, [gaps[i] for i in subset])[
                rows
            ]
            entries.append((rows, join_keys, len(gaps) + size - deletions[rows]))
    rows, join_keys, max_deletions = map(np.concatenate, zip(*entries))
    unique_keys, groups = np.unique(join_keys, return_inverse=True)
    earliest = np.full((len(gaps) + 1, len(unique_keys)), n_variants)
    np.minimum.at(earliest.ravel(), deletions[rows] * len(unique_keys) + groups, rows)
    source_rows = np.arange(n_variants)
    np.minimum.at(
        source_rows, rows, np.minimum.accumulate(earliest)[max_deletions, groups]
    )

    key, line = variants["key"], variants["line"]
    matches = {
        "key": key,
        "line": line,
        "source_key": key[source_rows],
        "source_line": line[source_rows],
    }
    matches = take(
        matches, (matches["source_key"] != key) | (matches["source_line"] != line)
    )
    return parcels.wrap(
        matches, hashing.mix64(matches["key"]) + matches["line"].view(np.uint32)
    )


def _earliest_matches(matches: RecordArrays) -> Columns:
    matches = take(
        matches, np.lexsort([matches[name] for name in reversed(_MATCH_DTYPES)])
    )
    return list(
        take(matches, hashing.is_group_start(matches["key"], matches["line"])).values()
    )


def _verify_matches(
    matches: DataFrame, texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Verify candidate matches against the text. Return ``key``, ``line`` and a ``holds`` flag."""
    line_refs = matches.select(*_OWN).union(matches.select(*_SOURCE))
    lines_by_key = line_refs.groupBy("key").agg(collect_set("line").alias("lines"))
    schema = "key long, line int, text binary"
    lines = keep(map_texts(join_annotations(texts, lines_by_key), _read_lines, schema))
    sources = lines.toDF(*_SOURCE, "source_text")
    pairs = join_skewed(matches, sources, _SOURCE, spread_by=_OWN).join(lines, _OWN)
    return _compare_line_pairs(pairs, max_edits, min_words)


def _compare_line_pairs(pairs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    compare = partial(_compare_lines, max_edits, min_words)
    return map_texts(pairs, compare, "key long, line int, holds boolean")


def _read_lines(block: pa.RecordBatch, texts: list[bytes]) -> Iterator[Columns]:
    rows = []
    for key, text, line_numbers in zip(
        block["key"].to_pylist(), texts, block["lines"].to_pylist()
    ):
        lines = text.split(b"\n")
        rows += [(key, line_number, lines[line_number]) for line_number in line_numbers]
    yield list(zip(*rows))


def _compare_lines(
    max_edits: int, min_words: int, block: pa.RecordBatch, lines: list[bytes]
) -> Iterator[Columns]:
    def is_near_duplicate(line: bytes, source: bytes) -> bool:
        left, right = line.split(), source.split()
        is_short = min(len(left), len(right)) < min_words
        return within_edit_distance(left, right, 0 if is_short else max_edits)

    pairs = zip(lines, block["source_text"].to_pylist())
    is_match = [
        line == source or is_near_duplicate(line, source) for line, source in pairs
    ]
    yield block["key"], block["line"], is_match
