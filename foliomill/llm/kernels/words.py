"""Vectorised 64-bit hashing of the words and word n-grams in a batch of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliomill.llm.kernels.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    segment_sums,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_IS_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Hashes(NamedTuple):
    """The concatenated hashes of a batch of texts, with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_whitespace_tokens(texts: pa.Array) -> Hashes:
    """Split on ASCII whitespace and hash each token, lowercasing A to Z only."""
    data, offsets = flatten_bytes(texts)
    is_upper = data - np.uint8(ord("A")) < 26
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    return _hash_tokens(data | (is_upper.view(np.uint8) << 5), offsets, in_word)


def hash_alphanumeric_tokens(texts: pa.Array) -> Hashes:
    """Hash lowercased alphanumeric tokens, treating punctuation as a delimiter."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = _IS_ALPHANUMERIC.take(data)
    # U+0080 to U+00BF and U+2000 to U+2FFF: no-break spaces, quotes, dashes and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return _hash_tokens(data, offsets, in_word)


def hash_shingles(words: Hashes, width: int) -> Hashes:
    """Hash each text's ``width``-word shingles. A shorter, non-empty text yields one shingle."""
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross into the next one.
    starts = words.offsets[:-1] + np.arange(len(n_words)) * (width - 1)
    padded = np.zeros(len(words.values) + (len(n_words) + 1) * (width - 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.values
    length = len(padded) - width + 1
    rolling = padded[:length].copy()
    for step in range(1, width):
        rolling ^= rolling >> np.uint64(29)
        rolling *= _HASH_MULTIPLIER
        rolling += padded[step : step + length]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return Hashes(
        mix64(rolling[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )


def distinct(hashes: Hashes) -> Hashes:
    """Deduplicate each text's hashes and return them in ascending order."""
    values = hashes.values.copy()
    bounds = hashes.offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[hashes.offsets] = True
    return Hashes(
        values[is_new[:-1]], sizes_to_offsets(segment_sums(is_new[:-1], hashes.offsets))
    )


def make_chunk_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads up to the first eight bytes of each byte range as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return (
        lambda starts, lengths: windows[starts]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def _hash_tokens(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Hashes:
    """Hash each contiguous run of ``in_word`` bytes in eight-byte chunks."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts

    read = make_chunk_reader(data)

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            read(positions, bytes_left) + bytes_left.view(np.uint64) * _HASH_MULTIPLIER
        )

    values = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_extra)
    skip = 8 * concat_ranges(np.ones_like(long_idx), n_extra)
    extra_hashes = hash_chunks(starts[word_idx] + skip, lengths[word_idx] - skip)
    values[long_idx] += segment_sums(extra_hashes, sizes_to_offsets(n_extra))
    return Hashes(values, np.searchsorted(starts, offsets))
