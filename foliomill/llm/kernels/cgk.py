"""Find passages within a word-level edit distance of known items, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a text: each step
emits the current word, and advances if a random bit derived from that word and step is set. Walks
over similar texts resynchronise after an edit, so a small edit distance gives a small Hamming
distance. Each LSH table samples a few positions of one embedding, and a window is a candidate for
the items that match it at those positions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from foliomill.llm.kernels import arrays
from foliomill.llm.kernels.words import Hashes, hash_alphanumeric_tokens

_SAMPLES = 3
# Items are chunked because walks over longer texts diverge too much. At least one chunk of a match
# has an edit rate no higher than that of the whole match.
_CHUNK_WORDS = 64
_LENGTH_BUCKET_RATIO = 1.25
_TRIALS = 1000
_TABLES_PER_BATCH = 16
_CELLS_PER_BATCH = 2**16
_EDIT_COST = 2**32


class LshTables(NamedTuple):
    """LSH parameters, indexed by step and table.

    ``coins`` determine the walk's random bits, and ``weights`` are nonzero at sampled positions.
    """

    coins: np.ndarray
    weights: np.ndarray

    def signatures(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the sampled positions for each window and table. ``words`` must be padded."""
        position = np.repeat(starts[:, None], self.coins.shape[1], axis=1)
        signatures = np.zeros(position.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            emitted = words.take(position)
            sampled = np.flatnonzero(weights)
            signatures[:, sampled] += emitted[:, sampled] * weights[sampled]
            emitted *= coins
            position += emitted.view(np.int64) < 0
        return signatures


def build_lsh_tables(
    min_length: int, max_length: int, edit_rate: float, recall: float
) -> LshTables:
    """Build enough tables to reach ``recall`` on maximally edited random items of these lengths."""
    rng = np.random.default_rng([min_length, max_length])
    n_steps = 2 * min_length
    items, edited = _generate_trial_texts(rng, min_length, max_length, edit_rate)
    starts = np.arange(_TRIALS) * items.shape[1]
    # Leave a margin of two standard errors so that sampling noise does not end the search early.
    max_misses = max(
        0, _TRIALS * (1 - recall) - 2 * np.sqrt(_TRIALS * recall * (1 - recall))
    )
    tables: list[LshTables] = []
    while not tables or len(starts) > max_misses:
        coins, weights = _random_word_hashes(rng, (2, n_steps, _TABLES_PER_BATCH))
        priority = rng.random(coins.shape)
        # Limit the first table to steps that cannot pass an item's end, so it finds all exact copies.
        priority[min_length:, 0] = np.inf
        weights[
            (priority.argsort(axis=0).argsort(axis=0) >= _SAMPLES) | np.isinf(priority)
        ] = 0
        tables.append(LshTables(coins, weights))
        item_sigs, edited_sigs = (
            tables[-1].signatures(x.ravel(), starts) for x in (items, edited)
        )
        starts = starts[(item_sigs != edited_sigs).all(axis=1)]
    return LshTables(*(np.hstack(parts) for parts in zip(*tables)))


class _LengthBucket:
    """LSH tables for chunks of similar length, which share a window size."""

    def __init__(
        self, chunks: Hashes, chunk_ids: np.ndarray, edit_rate: float, recall: float
    ):
        lengths = np.diff(chunks.offsets)[chunk_ids]
        max_edits = _max_edit_distance(lengths, edit_rate)
        self.tables = build_lsh_tables(
            int(lengths.min()), int(lengths.max()), edit_rate, recall
        )
        # An edit changes at most two word bigrams.
        self.least_pairs = int((lengths - 1 - 2 * max_edits).min())
        self.span = int((lengths + max_edits).max())

        starts = np.arange(len(chunk_ids)) * (2 * _CHUNK_WORDS + 1)
        padded = np.zeros(starts[-1] + 2 * _CHUNK_WORDS + 1, np.uint64)
        padded[arrays.concat_ranges(starts, lengths)] = chunks.values[
            arrays.concat_ranges(chunks.offsets[chunk_ids], lengths)
        ]
        signatures = self.tables.signatures(padded, starts)
        order = np.argsort(signatures, axis=None)
        self._signatures = signatures.ravel()[order]
        self._pieces = chunk_ids[order // signatures.shape[1]].astype(np.int32)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window, chunk) pairs that collide in any table, as parallel arrays."""
        signatures = self.tables.signatures(words, starts).ravel()
        first = np.searchsorted(self._signatures, signatures)
        hits = np.flatnonzero(self._signatures.take(first, mode="clip") == signatures)
        counts = (
            np.searchsorted(self._signatures, signatures[hits], "right") - first[hits]
        )
        windows = starts[hits // self.tables.coins.shape[1]]
        return (
            np.repeat(windows, counts),
            self._pieces[arrays.concat_ranges(first[hits], counts)],
        )


class ItemIndex:
    """LSH index over the CGK-embedded ``texts`` of benchmark items."""

    def __init__(
        self, keys: pa.Array, texts: pa.Array, edit_rate: float, recall: float
    ):
        self._keys = keys
        self._items = hash_alphanumeric_tokens(texts)
        self._lengths = np.diff(self._items.offsets)
        self._edits = _max_edit_distance(self._lengths, edit_rate)

        n_chunks = -(-self._lengths // _CHUNK_WORDS)
        self._item_of = item = np.repeat(np.arange(len(n_chunks)), n_chunks)
        chunk_index = arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
        self._lead = chunk_index * self._lengths[item] // n_chunks[item]
        bounds = np.append(
            self._items.offsets[item] + self._lead, len(self._items.values)
        )
        chunks = Hashes(self._items.values, bounds)
        bucket_ids = (np.log(np.diff(bounds)) // np.log(_LENGTH_BUCKET_RATIO)).astype(
            int
        )
        self._classes = [
            _LengthBucket(
                chunks, np.flatnonzero(bucket_ids == bucket_id), edit_rate, recall
            )
            for bucket_id in np.unique(bucket_ids)
        ]

        self._pair_bits = min(26, (64 * len(self._items.values) + 1).bit_length())
        self._is_known_pair = np.zeros(2**self._pair_bits, bool)
        self._is_known_pair[self._pair_slots(self._items.values)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the closest matching passage for every item found in each text."""
        words = hash_alphanumeric_tokens(texts)
        text, item, block = self._candidates(words)
        length = self._lengths[item]
        max_edits = self._edits[item]
        text_start = words.offsets[text]
        start = np.maximum(text_start + block * length - max_edits, text_start)
        stop = np.minimum(
            text_start + (block + 2) * length + max_edits, words.offsets[text + 1]
        )

        distance, first, end = alignments = np.zeros((3, len(item)), np.int64)
        by_length = np.argsort(length, kind="stable")
        for rows in arrays.iter_slices(
            arrays.sizes_to_offsets(length[by_length]), _CELLS_PER_BATCH // 4
        ):
            rows = by_length[rows]
            patterns = _to_padded_matrix(
                self._items.values, self._items.offsets[item[rows]], length[rows]
            )
            regions = _to_padded_matrix(words.values, start[rows], (stop - start)[rows])
            alignments[:, rows] = find_closest_passages(patterns, length[rows], regions)
        n_words, first = (
            np.minimum(end, stop - start) - first,
            first + start - text_start,
        )

        matches = np.flatnonzero(distance <= max_edits)
        matches = matches[
            np.lexsort([column[matches] for column in (first, distance, item, text)])
        ]
        best = matches[arrays.run_start_mask(text[matches], item[matches])]
        leaks = pa.StructArray.from_arrays(
            [self._keys.take(item[best]), distance[best], first[best], n_words[best]],
            ["item", "distance", "first_word", "n_words"],
        )
        return arrays.to_list_array(
            leaks, np.searchsorted(text[best], np.arange(len(texts) + 1))
        )

    def _candidates(self, words: Hashes) -> np.ndarray:
        """Return distinct (text, item, block) candidates.

        ``block`` is the item-length block of words in which the item may start. Windows with too
        few known bigrams to match any item are filtered out before embedding.
        """
        padded = np.append(words.values, np.ones(2 * _CHUNK_WORDS + 1, np.uint64))
        n_known = arrays.sizes_to_offsets(
            self._is_known_pair[self._pair_slots(padded)]
        ).astype(np.int32)
        n_windows = len(words.values)
        candidates = [np.zeros((3, 0), np.int64)]
        for bucket in self._classes:
            bigram_counts = (
                n_known[bucket.span : bucket.span + n_windows] - n_known[:n_windows]
            )
            starts = np.flatnonzero(bigram_counts >= bucket.least_pairs)
            batch_size = max(1, _CELLS_PER_BATCH // bucket.tables.coins.shape[1])
            for offset in range(0, len(starts), batch_size):
                window, chunk = bucket.collisions(
                    padded, starts[offset : offset + batch_size]
                )
                text = np.searchsorted(words.offsets, window, "right") - 1
                item = self._item_of[chunk]
                block = (
                    window - words.offsets[text] - self._lead[chunk]
                ) // self._lengths[item]
                candidates.append(
                    _deduplicate_columns(np.stack([text, item, np.maximum(block, 0)]))
                )
        return _deduplicate_columns(np.hstack(candidates))

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        bigram_hashes = words[:-1] * np.uint64(3) + words[1:]
        return (bigram_hashes >> np.uint64(64 - self._pair_bits)).view(np.int64)


def find_items(texts: pa.Array, index: Broadcast) -> pa.Array:
    """Run ``ItemIndex.search`` on a batch of any size, one slice at a time."""
    parts = [texts[rows] for rows in arrays.iter_text_slices(texts)] or [texts]
    return pa.concat_arrays([index.value.search(part) for part in parts])


def find_closest_passages(
    items: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the edit distance and bounds of the passage in each region closest to its item.

    Uses Sellers' algorithm (1980). Each cell stores its cost in the high bits and its passage's
    start in the low bits.
    """
    columns = np.arange(regions.shape[1] + 1)
    cells = np.tile(columns, (len(items), 1))
    gap_costs = columns * _EDIT_COST
    result = np.zeros((3, len(items)), np.int64)
    for prefix_length, word in enumerate(items.T, start=1):
        diagonal = cells[:, :-1] + (regions != word[:, None]) * _EDIT_COST
        cells += _EDIT_COST
        np.minimum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.minimum.accumulate(cells - gap_costs, axis=1) + gap_costs
        if (finished := np.flatnonzero(lengths == prefix_length)).size:
            last_row = cells[finished]
            result[:, finished] = *np.divmod(
                last_row.min(axis=1), _EDIT_COST
            ), last_row.argmin(axis=1)
    return result


def _max_edit_distance(lengths: np.ndarray, edit_rate: float) -> np.ndarray:
    return np.floor(lengths * edit_rate + 1e-9).astype(np.int64)


def _deduplicate_columns(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix[:, np.lexsort(matrix)]
    return matrix[:, arrays.run_start_mask(*matrix)]


def _to_padded_matrix(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Stack slices of ``values`` as the rows of a zero-padded matrix."""
    columns = np.arange(sizes.max())
    rows = values.take(starts[:, None] + columns, mode="clip")
    return np.where(columns < sizes[:, None], rows, np.uint64(0))


def _random_word_hashes(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)


def _generate_trial_texts(
    rng: np.random.Generator, min_length: int, max_length: int, edit_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate zero-padded random items, and randomly edited copies padded with random words."""
    items, edited = _random_word_hashes(rng, (2, _TRIALS, 2 * max_length + 1))
    lengths = rng.integers(min_length, max_length + 1, _TRIALS)
    for row, (length, n_edits) in enumerate(
        zip(lengths, _max_edit_distance(lengths, edit_rate))
    ):
        items[row, length:] = 0
        words = items[row, :length].tolist()
        for pos in np.sort(rng.choice(length, n_edits, replace=False))[::-1]:
            random_word = int(edited[row, pos])
            words[pos : pos + 1] = ([], [random_word], [random_word, words[pos]])[
                random_word % 3
            ]
        edited[row, : len(words)] = np.array(words, np.uint64)
    return items, edited
