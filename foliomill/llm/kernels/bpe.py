"""Byte-level BPE encoding of text batches, and merging of separately encoded chunks."""

import os
from collections.abc import Iterable, Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from foliomill.llm.kernels import arrays, words

_CACHE_SLOTS = 2**20
_CACHED_BYTES = 15
_CACHED_IDS = 8
# The tokenizers library uses over 100 bytes of memory per byte of input.
_BYTES_PER_CALL = 2**12
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# The pre-tokenizer looks at most four characters (four bytes each) past an added token.
_PRETOKENIZER_REACH = 16


class _TokenCache:
    """Direct-mapped cache of token ids for short pieces. A collision evicts the older entry."""

    def __init__(self, unused_id: int):
        self._unused_id = unused_id
        self._keys = np.zeros((_CACHE_SLOTS, 2), np.uint64)
        self._ids = np.zeros((_CACHE_SLOTS, _CACHED_IDS), np.min_scalar_type(unused_id))

    def find(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask for ``pieces`` and the packed token ids of the hits."""
        keys, slots, is_cacheable = self._address(pieces)
        is_hit = is_cacheable & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        rows = self._ids.take(slots[is_hit], axis=0)
        is_id = rows != self._unused_id
        offsets = arrays.sizes_to_offsets(is_id.sum(axis=1))
        return is_hit, arrays.to_binary_array(rows[is_id].astype(np.int32), offsets)

    def store(self, pieces: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Cache the ``pieces`` that are within the byte and token count limits."""
        (keys, slots, is_cacheable), counts = self._address(pieces), np.diff(offsets)
        selected = np.flatnonzero(is_cacheable & (counts <= _CACHED_IDS))
        selected = selected[np.unique(slots[selected], return_index=True)[1]]
        rows = np.full((len(selected), _CACHED_IDS), self._unused_id, self._ids.dtype)
        is_id = np.arange(_CACHED_IDS) < counts[selected, None]
        rows[is_id] = ids[arrays.concat_ranges(offsets[selected], counts[selected])]
        self._keys[slots[selected]], self._ids[slots[selected]] = keys[selected], rows

    @staticmethod
    def _address(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's cache key, its slot, and whether it is short enough to cache.

        The key holds the piece's bytes and length, so a hash collision cannot cause a false hit.
        """
        data, offsets = arrays.flatten_bytes(pieces)
        read = words.make_chunk_reader(data)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        head = read(starts, lengths)
        tail = read(np.minimum(starts + 8, len(data)), np.clip(lengths - 8, 0, 7))
        tail |= lengths.view(np.uint64) << np.uint64(56)
        slots = words.mix64(words.mix64(head) + tail) % np.uint64(_CACHE_SLOTS)
        return (
            np.column_stack([head, tail]),
            slots.view(np.int64),
            lengths <= _CACHED_BYTES,
        )


class Codec:
    """Tokenizer wrapper that caches recently seen words and only tokenizes cache misses."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = _build_token_bytes_table(self._tokenizer)
        self._cache = _TokenCache(unused_id=len(self._spellings))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        max_added_bytes = max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )
        self._margin = max_added_bytes + _PRETOKENIZER_REACH

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text."""
        data, offsets = arrays.flatten_bytes(texts)
        is_split = _find_safe_split_points(data)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = arrays.to_binary_array(data, split_points).dictionary_encode()
        distinct_encodings = self._encode_pieces(pieces.dictionary)
        packed, piece_offsets = arrays.flatten_bytes(
            distinct_encodings.take(pieces.indices)
        )
        return (
            packed.view(np.int32),
            piece_offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode ids to texts, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, token_offsets = self._spell(ids)
        texts = arrays.to_binary_array(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def join_tree(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge the token ids of consecutive chunks into those of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.join(
            self.join_tree(leaves[:middle]), self.join_tree(leaves[middle:])
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the encoding of their concatenation.

        A window around the boundary is re-encoded, doubling in size until both ends match the
        original ids over a margin. Every adjacent token pair then comes from an encoding with
        enough context for the pre-tokenizer, and the BPE encoding is the only sequence in which all
        adjacent pairs are valid. A window end that reaches the end of its input need not match.
        """
        margin, radius = self._margin, 4 * self._margin
        while True:
            start = self._character_start(left, max(0, len(left) - radius), step=-1)
            stop = self._character_start(right, min(len(right), radius), step=1)
            old_ids = np.concatenate([left[start:], right[:stop]])
            data, _ = self._spell(old_ids)
            new_ids, _ = self.encode(
                arrays.to_binary_array(data, np.array([0, len(data)]))
            )
            left_match = start == 0 or np.array_equal(
                new_ids[: 2 * margin], old_ids[: 2 * margin]
            )
            right_match = stop == len(right) or np.array_equal(
                new_ids[-2 * margin :], old_ids[-2 * margin :]
            )
            if left_match and right_match:
                return np.concatenate([left[:start], new_ids, right[stop:]])
            radius *= 2

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        """Move ``index`` by ``step`` until its token starts on a UTF-8 character boundary."""
        while (
            0 < index < len(ids)
            and self._spellings[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return index

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unknown = len(self._spellings) - 1
        return arrays.flatten_bytes(
            self._spellings.take(np.minimum(ids.view(np.uint32), unknown))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, using the cache where possible."""
        is_hit, cached = self._cache.find(pieces)
        misses = pieces.filter(~is_hit)
        ids, offsets = self._tokenize(misses)
        self._cache.store(misses, ids, offsets)
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, arrays.to_binary_array(ids, offsets)]).take(
            indices
        )

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run the tokenizer, combining pieces into one call where no token can span them."""
        data, offsets = arrays.flatten_bytes(pieces)
        is_call_start = ~_find_safe_split_points(data)[offsets] | arrays.run_start_mask(
            offsets // _BYTES_PER_CALL
        )
        token_ids: list[int] = []
        for text in arrays.to_binary_array(data, offsets[is_call_start]).to_pylist():
            [encoded] = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            token_ids += encoded.ids
        ids = np.array(token_ids, np.int32)
        return ids, np.searchsorted(self._spell(ids)[1], offsets)


_codec_cache: WeakKeyDictionary[Broadcast, Codec] = WeakKeyDictionary()


def get_codec(tokenizer: Broadcast) -> Codec:
    """Return this worker's codec, cached across tasks until the worker drops the broadcast."""
    if tokenizer not in _codec_cache:
        _codec_cache[tokenizer] = Codec(tokenizer.value)
    return _codec_cache[tokenizer]


def encode_last_column(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, decoded: bool = False
) -> Iterator[pa.RecordBatch]:
    """Replace the last column (text) with token ``ids``, optionally adding a ``decoded`` column."""
    codec = get_codec(tokenizer)
    for batch in batches:
        for rows in arrays.iter_text_slices(batch.columns[-1]):
            ids = arrays.to_list_array(*codec.encode(batch.columns[-1][rows]))
            yield _append_token_ids(batch[rows], ids, tokenizer, decoded)


def decode_column(column: pa.Array, tokenizer: Broadcast) -> pa.Array:
    """Decode a column of token id lists to strings."""
    codec = get_codec(tokenizer)
    texts = []
    for rows in arrays.iter_slices(
        arrays.flatten_lists(column)[1], arrays.SLICE_BYTES // 4
    ):
        texts.append(
            pa.array(codec.decode(*arrays.flatten_lists(column[rows])), pa.string())
        )
    return pa.chunked_array(texts, pa.string()).combine_chunks()


def halve_texts(
    batches: Iterable[pa.RecordBatch], leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    """Recursively halve the last column (text) and explode it into ``(leaf, text)`` rows."""

    def split_text(text: str) -> list[str]:
        if len(text) <= leaf_chars:
            return [text]
        return split_text(text[: len(text) // 2]) + split_text(text[len(text) // 2 :])

    for batch in batches:
        for row, text in enumerate(batch.columns[-1]):
            leaves = split_text(text.as_py())
            other_cols = [
                column.take([row] * len(leaves)) for column in batch.columns[:-1]
            ]
            leaf_cols = [
                pa.array(range(len(leaves)), pa.int32()),
                pa.array(leaves, pa.string()),
            ]
            yield pa.record_batch(
                [*other_cols, *leaf_cols], [*batch.schema.names[:-1], "leaf", "text"]
            )


def join_last_column(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, decoded: bool = False
) -> Iterator[pa.RecordBatch]:
    """Like ``encode_last_column``, but merge the per-leaf token ids listed in the last column."""
    codec = get_codec(tokenizer)
    for batch in batches:
        for row, leaves in enumerate(batch.columns[-1]):
            merged_ids = codec.join_tree(
                [leaf.values.to_numpy() for leaf in leaves.values]
            )
            ids = arrays.to_list_array(merged_ids, np.array([0, len(merged_ids)]))
            yield _append_token_ids(batch.slice(row, 1), ids, tokenizer, decoded)


def _append_token_ids(
    batch: pa.RecordBatch, ids: pa.Array, tokenizer: Broadcast, decoded: bool
) -> pa.RecordBatch:
    batch = batch.set_column(batch.num_columns - 1, "ids", ids)
    return (
        batch.append_column("decoded", decode_column(ids, tokenizer))
        if decoded
        else batch
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark the positions between a visible character and a space or newline. No token spans one."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_split[1:-1] & (data[:-1] > 127)) + 1
    is_split[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    return is_split


def _build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    # Byte-level vocabularies map printable Latin-1 bytes to themselves, the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    to_latin1 = dict(enumerate(non_printable, start=0x100))
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    table = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        is_added = token_id in added_tokens
        table[token_id] = (
            token.encode() if is_added else token.translate(to_latin1).encode("latin1")
        )
    return pa.array(table, pa.large_binary())
