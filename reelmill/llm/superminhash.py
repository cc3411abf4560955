"""SuperMinHash signatures and LSH banding for word shingles.

Based on Ertl, "SuperMinHash - a new minwise hashing algorithm for Jaccard similarity estimation"
(2017). Each element permutes the signature's slots and generates a value between j and j + 1 for
the j-th slot; each slot keeps its minimum. Because an element uses each rank only once, slots are
distributed more evenly than with independent hashes, which lowers the variance of the estimate.
"""

import numpy as np

from reelmill.llm import hashing
from reelmill.llm.steps import slice_by_size

# Maximum probability that a pair at the threshold shares no band. Far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-5

_EMPTY_SLOT = np.uint64(2**64 - 1)
_SHUFFLE_CELLS = 2**23


def shingle_hashes(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. A too-short, non-blank text is one shingle."""
    word_hashes, word_counts = hashing.hash_words(texts)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    doc_indices, positions = hashing.enumerate_lists(shingle_counts)
    starts = hashing.start_offsets(word_counts)[doc_indices] + positions
    hashes = hashing.RollingHasher(word_hashes)(
        starts, starts + np.minimum(word_counts, shingle_words)[doc_indices]
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(shingle_counts)[:-1]))
    return [shingles[hashing.is_group_start(shingles)] for shingles in sorted_hashes]


def compute_signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """Compute one signature per set. Each value packs its rank above a 32-bit fraction."""
    # A union's signature is the element-wise minimum over its subsets, so large sets are chunked.
    chunk_size = max(1, _SHUFFLE_CELLS // slots)
    chunks = [
        (set_index, elements[start : start + chunk_size])
        for set_index, elements in enumerate(sets)
        for start in range(0, len(elements), chunk_size)
    ]
    # Batch chunks of similar size together, since they finish at similar ranks.
    chunks.sort(key=lambda chunk: len(chunk[1]))
    sizes = np.array([len(elements) for _, elements in chunks], int)
    signatures = np.full((len(sets), slots), _EMPTY_SLOT)
    for batch in slice_by_size(sizes, chunk_size):
        set_indices, elements = zip(*chunks[batch])
        np.minimum.at(
            signatures,
            list(set_indices),
            _compute_signature_batch(np.concatenate(elements), sizes[batch], slots),
        )
    return signatures


def rows_per_band(threshold: float, slots: int) -> int:
    """Return the largest band size (fewest false positives) that meets ``FALSE_NEGATIVE_RATE``."""
    sizes = range(1, slots + 1)
    valid_sizes = (
        rows
        for rows in sizes
        if (1 - threshold**rows) ** (slots // rows) <= FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


def band_buckets(signed: np.ndarray, rows: int) -> np.ndarray:
    """Return each signature's LSH buckets by hashing the index and values of each band."""
    num_bands = signed.shape[1] // rows
    salted_values = signed[:, : num_bands * rows] + hashing.mix64(
        np.arange(num_bands * rows)
    )
    return (
        hashing.mix64(salted_values)
        .reshape(-1, num_bands, rows)
        .sum(axis=2)
        .view(np.int64)
    )


def _compute_signature_batch(
    elements: np.ndarray, sizes: np.ndarray, slots: int
) -> np.ndarray:
    """Compute signatures with a Fisher-Yates shuffle vectorized over elements, one rank per step."""
    signatures = np.full((len(sizes), slots), _EMPTY_SLOT)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * slots
    for rank in range(slots):
        random_bits = hashing.mix64(elements + (rank + 1) * hashing.BASE % 2**64)
        swap_indices = (
            offsets + rank + ((random_bits >> 32) * (slots - rank) >> 32).view(np.int64)
        )
        target_slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_indices * slots + target_slots,
            random_bits & 0xFFFFFFFF | rank << 32,
        )

        # Early stop: no later rank can improve a signature that has no empty slot.
        is_active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_indices]
        if not is_active.any():
            break
        if not is_active.all():
            elements = elements[is_active]
            set_indices = set_indices[is_active]
            offsets = offsets[is_active]
    return signatures
