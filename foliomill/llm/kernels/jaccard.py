"""Build shingle sets, order their tokens by global frequency, and choose adaptive prefixes.

A corpus has one shingle per word, far too many for a Spark row each. Shingles are shuffled in
packed blocks: one row holds all the ``(set, value)`` entries that a task sends to one partition.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from foliomill.llm.kernels import arrays, words

SHUFFLE_BLOCK_SCHEMA = "partition int, sets binary, sizes binary, entries binary"
SKETCH_WORDS = 8

# A token is a shingle hash. A ranked token has one extra leading byte for its frequency level.
_TOKEN_BYTES = 6
_LEVEL_SHIFT = np.uint64(8 * _TOKEN_BYTES)
_LEVELS_PER_DOUBLING = 7
_LOCAL_FREQUENCY_THRESHOLD = 3
_MAX_PREFIX_MATCHES = 8
# Cost of verifying one shingle of a candidate, relative to joining one prefix row.
_VERIFICATION_COST = 0.25


class HotTokens:
    """Tokens too frequent to count in one partition, with a lower bound on their frequency."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self._tokens = tokens[order].view(np.uint64)
        self._counts = counts[order]
        self._mask = np.uint64(2 ** (8 * len(tokens) + 2**16).bit_length() - 1)
        self._maybe = np.zeros(int(self._mask) + 1, bool)
        self._maybe[self._tokens & self._mask] = True

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the hot tokens in ``tokens``."""
        candidates = np.flatnonzero(self._maybe[(tokens & self._mask).view(np.int64)])
        nearest = np.searchsorted(self._tokens, tokens[candidates], "right") - 1
        is_hot = self._tokens[nearest] == tokens[candidates]
        return candidates[is_hot], self._counts[nearest[is_hot]]


def profile(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Replace the last column (text) with the size and digest of its shingle set.

    The first row of each slice also reports the tokens that are frequent in the slice.
    """
    for batch in batches:
        for rows in arrays.iter_text_slices(batch.columns[-1]):
            *other_cols, texts = batch[rows].columns
            sets, set_ids = _build_shingle_sets(texts, width)
            sizes = np.diff(sets.offsets)
            tokens, counts = np.unique(
                _explode_distinct_sets(sets, set_ids)[1], return_counts=True
            )
            is_frequent = counts >= _LOCAL_FREQUENCY_THRESHOLD
            frequent_tokens = pa.StructArray.from_arrays(
                [tokens[is_frequent].view(np.int64), counts[is_frequent]],
                ["token", "count"],
            )
            list_offsets = np.append(0, np.full(len(texts), len(frequent_tokens)))
            columns = [
                sizes,
                pa.array(set_ids.view(np.int64), mask=sizes == 0),
                arrays.to_list_array(frequent_tokens, list_offsets),
            ]
            names = [*batch.schema.names[:-1], "n_shingles", "set_id", "frequent"]
            yield pa.record_batch([*other_cols, *columns], names)


def send_tokens(
    batches: Iterable[pa.RecordBatch],
    width: int,
    hot: Broadcast,
    partitions: int,
    wanted: range,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Hash-partition tokens for counting, emitting only the partitions ``wanted`` in this pass.

    Hot tokens are partitioned by set id instead, to avoid skew.
    """
    buffer: list[tuple[np.ndarray, ...]] = []

    def flush_buffer() -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*buffer)]
        buffer.clear()
        return _pack_shuffle_blocks(*columns, _TOKEN_BYTES)

    for batch in batches:
        for rows in arrays.iter_text_slices(batch["text"]):
            set_ids, tokens = _explode_distinct_sets(
                *_build_shingle_sets(batch["text"][rows], width)
            )
            partition_ids = _hash_partition(tokens, partitions)
            hot_indices, _ = hot.value.find(tokens)
            partition_ids[hot_indices] = _hash_partition(
                set_ids[hot_indices], partitions
            )
            selected = np.flatnonzero(
                (partition_ids >= wanted.start) & (partition_ids < wanted.stop)
            )
            buffer.append(
                (partition_ids[selected], set_ids[selected], tokens[selected])
            )
            if sum(len(entries[0]) for entries in buffer) >= capacity:
                yield flush_buffer()
    if buffer:
        yield flush_buffer()


def rank_shared_tokens(
    blocks: Iterable[pa.RecordBatch], hot: Broadcast, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Count distinct sets per token, then emit the shared tokens ranked and partitioned by set."""
    set_ids, tokens = _unpack_shuffle_blocks(blocks, _TOKEN_BYTES)
    order = np.argsort(tokens)
    tokens = tokens[order]
    may_be_shared = ~arrays.run_start_mask(tokens)
    may_be_shared[:-1] |= may_be_shared[1:]
    may_be_shared[hot.value.find(tokens)[0]] = True
    tokens, set_ids = _sorted_distinct(
        tokens[may_be_shared], set_ids[order[may_be_shared]]
    )

    n_sets = np.diff(arrays.run_offsets(tokens))
    frequency = np.repeat(n_sets, n_sets)
    hot_indices, counts = hot.value.find(tokens)
    frequency[hot_indices] = counts
    level = np.minimum(np.rint(_LEVELS_PER_DOUBLING * np.log2(frequency)), 255).astype(
        np.uint64
    )
    shared = level > 0
    set_ids, ranked = _sorted_distinct(
        set_ids[shared], (level << _LEVEL_SHIFT | tokens)[shared]
    )
    yield _pack_shuffle_blocks(
        _hash_partition(set_ids, partitions), set_ids, ranked, _TOKEN_BYTES + 1
    )


def send_sizes(
    batches: Iterable[pa.RecordBatch], partitions: int
) -> Iterator[pa.RecordBatch]:
    """Partition set sizes by set id, as level-0 values that sort before each set's tokens."""
    for batch in batches:
        set_ids, sizes = _sorted_distinct(
            *(c.to_numpy().view(np.uint64) for c in batch.columns)
        )
        yield _pack_shuffle_blocks(
            _hash_partition(set_ids, partitions), set_ids, sizes, _TOKEN_BYTES + 1
        )


def choose_prefixes(
    blocks: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Choose a prefix for each set that has enough shared tokens to reach ``threshold``.

    Emits ``(set_id, n, matches, prefix, tokens, sketch)`` rows, where ``tokens`` holds the set's
    shared tokens, rarest first, and ``prefix`` is the prefix length.
    """
    set_ids, values = _sorted_distinct(
        *_unpack_shuffle_blocks(blocks, _TOKEN_BYTES + 1)
    )
    offsets = arrays.run_offsets(set_ids)
    starts = offsets[:-1]
    n_shared = np.diff(offsets) - 1
    sizes = values[starts].view(np.int64)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_match = n_shared >= min_overlap
    starts = starts[can_match]
    n_shared = n_shared[can_match]
    sizes = sizes[can_match]
    slack = n_shared - min_overlap[can_match]

    tokens = values[arrays.concat_ranges(starts + 1, n_shared)]
    offsets = arrays.sizes_to_offsets(n_shared)
    fanout = np.exp2((tokens >> _LEVEL_SHIFT) / _LEVELS_PER_DOUBLING) - 1
    matches = choose_prefix_match_counts(fanout, offsets, slack, sizes)
    columns = {
        "set_id": set_ids[starts].view(np.int64),
        "n": sizes,
        "matches": matches.astype(np.int32),
        "prefix": (slack + matches).astype(np.int32),
        "tokens": arrays.to_list_array(tokens.view(np.int64), offsets),
        "sketch": _build_parity_sketches(tokens, offsets),
    }
    yield pa.record_batch(columns)


def choose_prefix_match_counts(
    fanout: np.ndarray, offsets: np.ndarray, slack: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the number of required prefix matches that minimises each set's estimated cost.

    Requiring ``m`` matches takes a prefix of ``slack + m`` tokens. Each token adds ``fanout`` rows
    to the join, but at most one in ``m`` joined rows yields a candidate, and there are never more
    candidates than with the shortest prefix.
    """
    cumulative_fanout = np.append(0, np.cumsum(fanout))
    matches = np.arange(1, _MAX_PREFIX_MATCHES + 1)
    starts = offsets[:-1, None]
    stops = offsets[1:, None]
    prefix_ends = starts + slack[:, None] + matches
    n_join_rows = (
        cumulative_fanout[np.minimum(prefix_ends, stops)] - cumulative_fanout[starts]
    )
    n_candidates = np.minimum(n_join_rows[:, :1], n_join_rows / matches)
    cost = n_join_rows + n_candidates * sizes[:, None] * _VERIFICATION_COST
    return np.where(prefix_ends <= stops, cost, np.inf).argmin(axis=1) + 1


def _build_parity_sketches(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set.

    Each token flips one bit, so the Hamming distance between two sketches is a lower bound on the
    size of the sets' symmetric difference.
    """
    sketches = np.zeros((len(offsets) - 1) * SKETCH_WORDS, np.uint64)
    word, bit = np.divmod(tokens % np.uint64(64 * SKETCH_WORDS), np.uint64(64))
    indices = arrays.offsets_to_segment_ids(offsets) * SKETCH_WORDS + word.view(
        np.int64
    )
    np.bitwise_xor.at(sketches, indices, np.uint64(1) << bit)
    return arrays.to_list_array(
        sketches.view(np.int64), np.arange(len(offsets)) * SKETCH_WORDS
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[words.Hashes, np.ndarray]:
    sets = words.distinct(
        words.hash_shingles(words.hash_whitespace_tokens(texts), width)
    )
    return sets, words.mix64(arrays.segment_sums(sets.values, sets.offsets))


def _explode_distinct_sets(
    sets: words.Hashes, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the sets and explode them into ``(set, token)`` entries."""
    _, unique_indices = np.unique(set_ids, return_index=True)
    sizes = np.diff(sets.offsets)[unique_indices]
    hashes = sets.values[arrays.concat_ranges(sets.offsets[unique_indices], sizes)]
    return np.repeat(set_ids[unique_indices], sizes), hashes >> (
        np.uint64(64) - _LEVEL_SHIFT
    )


def _hash_partition(hashes: np.ndarray, partitions: int) -> np.ndarray:
    return (hashes % np.uint64(partitions)).astype(np.min_scalar_type(partitions))


def _sorted_distinct(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((minor, major))
    major, minor = major[order], minor[order]
    is_first = arrays.run_start_mask(major, minor)
    return major[is_first], minor[is_first]


def _pack_shuffle_blocks(
    partition_ids: np.ndarray, set_ids: np.ndarray, values: np.ndarray, value_bytes: int
) -> pa.RecordBatch:
    """Pack entries into one block per target partition, run-length encoding the set ids."""
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    set_ids = set_ids[order]
    entries = (
        values[order]
        .astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :value_bytes]
    )
    runs = arrays.run_offsets(partition_ids, set_ids)
    block_offsets = arrays.run_offsets(partition_ids)
    first_runs = np.searchsorted(runs, block_offsets)
    columns = {
        "sets": arrays.to_binary_array(set_ids[runs[:-1]], first_runs),
        "sizes": arrays.to_binary_array(np.diff(runs).astype(np.uint32), first_runs),
        "entries": arrays.to_binary_array(entries.ravel(), block_offsets * value_bytes),
    }
    columns = {name: column.cast(pa.binary()) for name, column in columns.items()}
    return pa.record_batch(
        {"partition": partition_ids[block_offsets[:-1]].astype(np.int32), **columns}
    )


def _unpack_shuffle_blocks(
    blocks: Iterable[pa.RecordBatch], value_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack all of a partition's blocks into ``(set, value)`` entries."""
    buffers = {name: bytearray() for name in ("sets", "sizes", "entries")}
    for batch in blocks:
        for name, buffer in buffers.items():
            buffer += arrays.flatten_bytes(batch[name])[0].data
    entries = np.frombuffer(buffers["entries"], np.uint8).reshape(-1, value_bytes)
    values = np.zeros((len(entries), 8), np.uint8)
    values[:, :value_bytes] = entries
    set_ids = np.frombuffer(buffers["sets"], np.uint64)
    return (
        np.repeat(set_ids, np.frombuffer(buffers["sizes"], np.uint32)),
        values.view("<u8")[:, 0],
    )
