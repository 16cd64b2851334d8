"""The binary token file format. All numbers are little-endian 64-bit words.

header: magic, then counts of documents, ids, ids per block, code words and escape words
document index: keys, then offsets into the ids
block index: offsets into the code words, then offsets into the escape words
payload: code words, then escape words
footer: CRC-32 of all preceding bytes, then a trailing line feed
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from foliomill.llm.kernels import arrays, simple8b
from foliomill.llm.kernels.bpe import encode_last_column

MAGIC = b"FMTOK8B1"
HEADER_BYTES = 48
_IDS_PER_BATCH = 2**20


class TokenFile:
    """Random-access reader for the documents in a token file's ``content``."""

    def __init__(self, content: bytes | pa.Buffer, name: str = "a token file"):
        words = np.frombuffer(content, "<i8", len(content) // 8)
        if words[:1].tobytes() != MAGIC or zlib.crc32(words[:-1]) != words[-1]:
            raise ValueError(f"{name} is damaged")
        n_docs, n_ids, self._block_ids, n_codes, n_escapes = words[1:6].tolist()
        n_offsets = -(-n_ids // self._block_ids) + 1
        sizes = [n_docs, n_docs + 1, n_offsets, n_offsets, n_codes, n_escapes]
        self.keys, self.offsets, code_offsets, escape_offsets, codes, escapes, _ = (
            np.split(words[6:], np.cumsum(sizes))
        )
        self._codes = simple8b.PackedStream(codes.view("<u8"), code_offsets)
        self._escapes = simple8b.PackedStream(escapes.view("<u8"), escape_offsets)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
        first_block, offset = divmod(start, self._block_ids)
        ids = simple8b.decode(
            self._codes, self._escapes, first_block, -(-stop // self._block_ids)
        )
        return ids[offset : offset + stop - start]


def serialise_token_file(
    keys: np.ndarray,
    sizes: np.ndarray,
    ids: np.ndarray,
    block_ids: int,
    escape_bits: int,
) -> bytes:
    """Serialise documents with token counts ``sizes``, omitting the file's trailing line feed."""
    codes, escapes = simple8b.encode(ids, block_ids, escape_bits)
    header = np.array(
        [len(keys), len(ids), block_ids, len(codes.words), len(escapes.words)]
    )
    tables = [
        header,
        keys,
        arrays.sizes_to_offsets(sizes),
        codes.offsets,
        escapes.offsets,
    ]
    sections = [*tables, codes.words, escapes.words]
    body = MAGIC + b"".join(section.astype("<u8").tobytes() for section in sections)
    return body + zlib.crc32(body).to_bytes(8, "little")


def pack_files(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    file_ids: int,
    **layout: int,
) -> Iterator[pa.RecordBatch]:
    """Encode ordered ``(key, text)`` rows into files of about ``file_ids`` ids, one row each."""
    buffered, n_buffered_ids = [], 0

    def build_file_batch() -> pa.RecordBatch:
        content = serialise_token_file(*map(np.concatenate, zip(*buffered)), **layout)
        return pa.record_batch([pa.array([content], pa.binary())], ["content"])

    for batch in encode_last_column(batches, tokenizer):
        ids, offsets = arrays.flatten_lists(batch["ids"])
        ids = np.insert(ids.view(np.uint32), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        for rows in arrays.iter_slices(offsets, file_ids):
            bounds = offsets[rows.start : rows.stop + 1]
            if buffered and n_buffered_ids + bounds[-1] - bounds[0] > file_ids:
                yield build_file_batch()
                buffered, n_buffered_ids = [], 0
            keys = batch["key"][rows].to_numpy()
            buffered.append((keys, np.diff(bounds), ids[bounds[0] : bounds[-1]]))
            n_buffered_ids += bounds[-1] - bounds[0]
    if buffered:
        yield build_file_batch()


def count_ids(headers: pa.Array) -> pa.Array:
    """Read the token id count from each file header."""
    return pa.array(
        arrays.flatten_bytes(headers)[0]
        .view("<i8")
        .reshape(-1, HEADER_BYTES // 8)[:, 2]
    )


def unpack_files(
    batches: Iterable[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    """Decode ``(file, start, content)`` rows into ``(key, start, n_tokens, ids)`` per document."""
    for batch in batches:
        for name, start, content in zip(*batch.columns):
            file = TokenFile(content.as_py() or b"", name.as_py())
            for rows in arrays.iter_slices(file.offsets, _IDS_PER_BATCH):
                bounds = file.offsets[rows.start : rows.stop + 1]
                ids = file.ids(int(bounds[0]), int(bounds[-1]))
                offsets = bounds - bounds[0]
                column = (
                    arrays.to_binary_array(ids.astype("<u4"), offsets).cast(pa.binary())
                    if packed
                    else arrays.to_list_array(ids.view(np.int32), offsets)
                )
                columns = [
                    file.keys[rows],
                    start.as_py() + bounds[:-1],
                    np.diff(bounds),
                    column,
                ]
                yield pa.record_batch(columns, ["key", "start", "n_tokens", "ids"])
