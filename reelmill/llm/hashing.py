"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

import numpy as np
import xxhash

# The multipliers are odd so that they are invertible modulo 2^64.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xC2B2AE3D27D4EB4F
# Words up to this length are hashed in vectorized 8-byte chunks; longer words individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that spreads integers uniformly."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_words(texts: list[bytes], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order, and the word count of each text."""
    joined = b" ".join([b"", *texts, b" " * 8])
    byte_values = np.frombuffer(joined, np.uint8)
    is_whitespace = (byte_values == 0x20) | (byte_values - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    windows = byte_windows(joined)
    hashes = (lengths + (seed << 32)).view(np.uint64) * BASE
    hashes = mix64(
        hashes ^ (windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = windows[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for word_idx, start, length in zip(pending, starts[pending], lengths[pending]):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            joined[start : start + length], seed
        )

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def byte_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy uint64 view of every 8-byte sliding window in ``data``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class RollingHasher:
    """Polynomial rolling hash that hashes any span of consecutive words in constant time."""

    def __init__(self, word_hashes: np.ndarray, base: int = BASE):
        count = len(word_hashes)
        self.powers = _powers(base, count + 1)
        self._inverse_powers = _powers(pow(base, -1, 2**64), count + 1)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(word_hashes * self.powers[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each list's start offset in a flattened array, given the list lengths."""
    return np.cumsum(counts) - counts


def enumerate_lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and position within that list for each item of a flattened array."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        list_indices,
        np.arange(len(list_indices)) - start_offsets(counts)[list_indices],
    )


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def repeated(values: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all values that occur more than once."""
    order = np.argsort(values)
    repeat_positions = np.flatnonzero(~is_group_start(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_positions]] = is_duplicate[
        order[repeat_positions - 1]
    ] = True
    return np.flatnonzero(is_duplicate)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)
