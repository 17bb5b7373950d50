"""Token shard file format: fixed-width bit-packed token ids with a block offset index.

    blocks          whole documents, `bits` bits per id, LSB first, padded to a multiple of eight ids
    block_offsets   int64: byte offset of each block, followed by the end of the last block
    block_starts    int64: token offset of each block, followed by the total token count
    doc_starts      int64: token offset of each document, followed by the total token count
    doc_ids         int64, ascending
    footer          int64 each: bit width, block count, document count; then the magic bytes

All numbers are little-endian. Any token range can be read without scanning the rest of the file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from matchlake.llm import arrays
from matchlake.llm.tokenizing import TOKEN_ID_DTYPE

BLOCK_IDS = 1 << 18

_MAGIC = b"PACKIDS1"
_FOOTER = struct.Struct("<qqq8s")
_LONG = np.dtype("<i8")

# A group of eight ids is always byte-aligned, so the n-th id has the same bit offset in every group.
_LANES = 8


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    if int(token_ids.max(initial=0)) >> bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    lanes = np.pad(token_ids, (0, -len(token_ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(_LANES):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = lanes[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of `pack_bits`. The result includes any padding ids."""
    token_ids = np.empty((len(packed) // bits, _LANES), TOKEN_ID_DTYPE)
    padded = packed + bytes(bits + 8)
    for lane in range(_LANES):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(token_ids), "<u8", padded, first_byte, (bits,))
        token_ids[:, lane] = words >> shift & (1 << bits) - 1
    return token_ids.ravel()


def write_shard(
    file: pa.NativeFile,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    bits: int,
    block_ids: int = BLOCK_IDS,
) -> tuple[int, int]:
    """Write batches of (doc_ids, token_ids, bounds) and return the document and token counts."""
    block_bytes = []
    block_lengths = []
    doc_lengths = []
    doc_ids = []
    for batch_doc_ids, token_ids, bounds in batches:
        doc_ids.append(batch_doc_ids)
        doc_lengths.append(np.diff(bounds))
        for start, end in pairwise(bounds[arrays.run_bounds(bounds[:-1] // block_ids)]):
            block_bytes.append(file.write(pack_bits(token_ids[start:end], bits)))
            block_lengths.append(end - start)
    doc_ids = np.concatenate(doc_ids)
    doc_lengths = np.concatenate(doc_lengths)
    index = [*map(arrays.bounds_of, (block_bytes, block_lengths, doc_lengths)), doc_ids]
    file.write(np.concatenate(index).astype(_LONG).tobytes())
    file.write(_FOOTER.pack(bits, len(block_bytes), len(doc_ids), _MAGIC))
    return len(doc_ids), int(doc_lengths.sum())


class TokenShard:
    """Random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of token ids")
        self.bits, n_blocks, n_docs, _ = _FOOTER.unpack(footer)
        section_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs])
        index_size = int(section_ends[-1]) * _LONG.itemsize
        index = np.split(
            np.frombuffer(file.read_at(index_size, footer_offset - index_size), _LONG),
            section_ends[:-1],
        )
        self.block_offsets, self.block_starts, self.doc_starts, self.doc_ids = index

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets [start, end), relative to the start of this shard."""
        if not 0 <= start <= end <= self.block_starts[-1]:
            raise IndexError(f"no ids from {start} to {end}")
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        while start < end:
            block = np.searchsorted(self.block_starts, start, "right") - 1
            count = int(min(end, self.block_starts[block + 1]) - start)
            group, first_lane = divmod(int(start - self.block_starts[block]), _LANES)
            n_bytes = -(-(first_lane + count) // _LANES) * self.bits
            packed = self._file.read_at(
                n_bytes, int(self.block_offsets[block]) + group * self.bits
            )
            parts.append(
                unpack_bits(packed, self.bits)[first_lane : first_lane + count]
            )
            start += count
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.read(*self.doc_starts[doc_index : doc_index + 2])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (doc_ids, token_ids, bounds) per block, with document bounds as shard-relative token offsets."""
        for start, end in pairwise(np.searchsorted(self.doc_starts, self.block_starts)):
            bounds = self.doc_starts[start : end + 1]
            yield self.doc_ids[start:end], self.read(bounds[0], bounds[-1]), bounds
