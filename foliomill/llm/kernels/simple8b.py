"""Simple-8b (Anh and Moffat, 2010) compression for token ids, vectorised over blocks.

A 64-bit word holds a 4-bit selector and 60 bits of equal-width codes. An id is encoded as id + 1.
An id too wide for ``escape_bits`` is encoded as the escape code 0, so that it does not widen
adjacent codes, and is packed with the block's other escaped ids in a separate stream.
"""

from typing import NamedTuple

import numpy as np

from foliomill.llm.kernels.arrays import sizes_to_offsets, segment_sums

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)
_IDS_PER_BATCH = 2**19


class PackedStream(NamedTuple):
    """Packed words, and the offset of each block's first word."""

    words: np.ndarray
    offsets: np.ndarray

    def blocks(self, start: int, stop: int) -> np.ndarray:
        """Unpack the values in blocks ``[start, stop)``."""
        return unpack(self.words[self.offsets[start] : self.offsets[stop]])


def encode(
    ids: np.ndarray, block_ids: int, escape_bits: int
) -> tuple[PackedStream, PackedStream]:
    """Encode uint32 ``ids`` as code and escaped-id streams, in independently decodable blocks."""
    step = block_ids * max(1, _IDS_PER_BATCH // block_ids)
    parts = [
        _encode_blocks(ids[start : start + step], block_ids, escape_bits)
        for start in range(0, max(len(ids), 1), step)
    ]
    codes, escaped = map(_concatenate, zip(*parts))
    return codes, escaped


def decode(
    codes: PackedStream, escaped: PackedStream, start: int, stop: int
) -> np.ndarray:
    """Decode the ids in blocks ``[start, stop)``."""
    values = codes.blocks(start, stop)
    ids = values - np.uint32(1)
    ids[np.flatnonzero(values == 0)] = escaped.blocks(start, stop)
    return ids


def pack(values: np.ndarray, bounds: np.ndarray) -> PackedStream:
    """Greedily pack ``values`` into words. No word crosses a block boundary in ``bounds``."""
    selector_at = _choose_densest_selectors(values, bounds)
    is_word_start = np.zeros(len(values), bool)
    position, end = bounds[:-1], bounds[1:]
    while (unfinished := position < end).any():
        position = position[unfinished]
        end = end[unfinished]
        is_word_start[position] = True
        position = position + COUNTS[selector_at[position]]

    word_starts = np.flatnonzero(is_word_start)
    selectors = selector_at[word_starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector, indices in _group_by_selector(selectors):
        payload = np.zeros(len(indices), np.uint64)
        starts = word_starts[indices]
        for slot in range(COUNTS[selector]):
            shift = np.uint64(slot * WIDTHS[selector])
            payload |= values[starts + slot].astype(np.uint64) << shift
        words[indices] |= payload
    return PackedStream(words, np.searchsorted(word_starts, bounds))


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack the values in ``words``, processing all words with the same selector at once."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = sizes_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint32)
    for selector, indices in _group_by_selector(selectors):
        payload = words[indices]
        starts = offsets[indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            values[starts + slot] = (payload >> np.uint64(slot * width)) & np.uint64(
                2**width - 1
            )
    return values


def _encode_blocks(
    ids: np.ndarray, block_ids: int, escape_bits: int
) -> tuple[PackedStream, PackedStream]:
    bounds = np.append(np.arange(0, len(ids), block_ids), len(ids))
    is_escaped = ids >= 2**escape_bits - 1
    codes = np.where(is_escaped, np.uint32(0), ids + np.uint32(1))
    return pack(codes, bounds), pack(
        ids[is_escaped], sizes_to_offsets(segment_sums(is_escaped, bounds))
    )


def _concatenate(streams: tuple[PackedStream, ...]) -> PackedStream:
    sizes = np.concatenate([np.diff(stream.offsets) for stream in streams])
    return PackedStream(
        np.concatenate([stream.words for stream in streams]), sizes_to_offsets(sizes)
    )


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping zero-run selectors since they have no payload."""
    used = np.flatnonzero(
        (np.bincount(selectors, minlength=len(WIDTHS)) > 0) & (WIDTHS > 0)
    )
    return [
        (selector, np.flatnonzero(selectors == selector)) for selector in used.tolist()
    ]


def _choose_densest_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position within its block."""
    last_selector = len(COUNTS) - 1
    selectors = np.full(len(values), last_selector, np.uint8)
    max_widths = np.frexp(values)[1].astype(np.uint8)
    # Give each block's first value a sentinel width so that no earlier word can include it.
    lookahead_widths = np.concatenate([max_widths, np.full(COUNTS[0], 255, np.uint8)])
    lookahead_widths[bounds] = 255
    for selector in reversed(range(last_selector)):
        for slot in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                max_widths, lookahead_widths[slot : slot + len(values)], out=max_widths
            )
        fits = max_widths <= int(WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits.view(np.uint8)
    return selectors
