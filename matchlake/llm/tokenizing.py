"""Encode text as token ids using a pretrained `tokenizers` file."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchlake.errors import MissingInput
from matchlake.llm import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 1 << 20

# These limits cap the chunk cache at 56 MB per Python worker.
_REMEMBERED_CHUNKS = 1 << 20
_REMEMBERED_BYTES = 1 << 25
_MAX_CACHED_CHUNK_LENGTH = 48
_SLOT_BITS = 22

# Limit the batch size: a tokenizer call uses many times more memory than its input.
_TOKENIZER_CALL_BYTES = 1 << 14

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_PARTS = ["", "Word", "é", "'s", "12", ".", "!?", " ", "\n", " "]


def to_token_id_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack token ids into a binary column as little-endian unsigned 32-bit integers."""
    return arrays.binary_array(ids.view(np.uint8), bounds * TOKEN_ID_DTYPE.itemsize)


@dataclass(frozen=True)
class TokenizerConfig:
    """Path to a tokenizer file on the driver, and the end-of-document token id."""

    path: str
    end_id: int

    @classmethod
    def named(cls, file: str, end_id: int) -> TokenizerConfig:
        """Create a config for `file`, resolved against the TOKENIZER_DIR environment variable."""
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInput(f"set TOKENIZER_DIR to the folder that holds {file}")
        return cls(str(Path(os.environ["TOKENIZER_DIR"]) / file), end_id)

    def broadcast(self, spark: SparkSession) -> Broadcast[CachingEncoder]:
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")
        return spark.sparkContext.broadcast(CachingEncoder(tokenizer_json, self.end_id))


class CachingEncoder:
    """Tokenizer wrapper that caches ids per chunk and matches the output for whole texts.

    Texts are split only where common pre-tokenizer patterns split regardless of context.
    Splitting is disabled if it changes the tokenizer's output on a set of probe texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id

    @cached_property
    def id_bits(self) -> int:
        """Minimum number of bits needed to represent any token id."""
        return max(1, self._end_id, *self._tokenizer.get_vocab().values()).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, with the end id after each text."""
        ids, bounds = self._encode(texts, self._cuts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    @cached_property
    def _remembered(self) -> _ChunkCache:
        return _ChunkCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cuts(self) -> np.ndarray:
        """Byte-pair lookup tables marking whether a chunk starts at the first or second byte."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        at_first, at_second = split_rules = np.zeros((2, 256, 256), bool)
        for space in b" \n":
            at_first[space, 0x21:] = True
            at_first[
                space,
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(token.content.encode()[0] for token in added_tokens),
                ],
            ] = False
        at_second[ord("\n")] = at_first[ord("\n")]
        at_second[
            np.ix_(list(string.ascii_letters.encode()), list(b'.,;:!?)"#$%&*'))
        ] = True
        for token in added_tokens:
            for first, second in pairwise(token.content.encode()):
                split_rules[:, first, second] = False

        probes = pa.array(map("".join, product(_PROBE_PARTS, repeat=3)))
        no_splits = np.zeros_like(split_rules)
        probes_match = all(
            map(
                np.array_equal,
                self._encode(probes, split_rules),
                self._encode(probes, no_splits),
            )
        )
        is_context_sensitive = any(
            token.rstrip or token.single_word for token in added_tokens
        )
        return split_rules if probes_match and not is_context_sensitive else no_splits

    def _encode(
        self, texts: pa.Array, split_rules: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = arrays.text_bytes(texts)
        split_flags = (split_rules[0] + np.uint8(2) * split_rules[1]).ravel()[
            data[:-1] * np.uint16(256) + data[1:]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        # Ignore byte pairs that span two texts.
        split_flags[is_boundary[1:-1]] = 0
        is_boundary[:-2] |= (split_flags & 1) > 0
        is_boundary[1:-1] |= split_flags > 1
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = arrays.binary_array(data, chunk_bounds).dictionary_encode()
        ids, id_bounds = arrays.text_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_bounds[np.searchsorted(chunk_bounds, bounds)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as bytes, tokenizing and caching any cache misses."""
        cached_ids = self._remembered.get(chunks)
        misses = chunks.filter(cached_ids.is_null())
        ids = pa.array(
            self._ask(misses.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()
        )
        self._remembered.add(misses, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _ask(self, chunks: list[bytes]) -> Iterator[bytes]:
        """Yield each chunk's token ids, tokenizing in size-limited batches of whole chunks."""
        batch_ids = (
            arrays.bounds_of(list(map(len, chunks)))[1:] // _TOKENIZER_CALL_BYTES
        )
        for batch_start, batch_end in pairwise(arrays.run_bounds(batch_ids)):
            words = [
                chunk.decode(errors="replace")
                for chunk in chunks[batch_start:batch_end]
            ]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            bounds = (
                np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
                * TOKEN_ID_DTYPE.itemsize
            )
            yield from (ids[start:end] for start, end in pairwise(bounds.tolist()))


class _ChunkCache:
    """Fixed-size cache of token ids for short chunks, cleared when full.

    Chunks and their ids are interleaved in one buffer. Lookups find a slot by hash, then
    compare the chunk's bytes to guard against collisions.
    """

    def __init__(self) -> None:
        self._data = np.zeros(_REMEMBERED_BYTES, np.uint8)
        self._bounds = np.zeros(2 * _REMEMBERED_CHUNKS + 1, np.int32)
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._clear()

    def __contains__(self, chunk: bytes) -> bool:
        return self.get(pa.array([chunk]))[0].is_valid

    def get(self, chunks: pa.Array) -> pa.Array:
        """Return the cached token ids for each chunk, or null on a cache miss."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), self._size, buffers)
        indices = self._places[self._slots(chunks)]
        is_miss = pc.not_equal(entries.take(indices), chunks).to_numpy(
            zero_copy_only=False
        )
        return entries.take(pa.array(indices + 1, mask=is_miss)).cast(pa.large_binary())

    def add(self, chunks: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= _MAX_CACHED_CHUNK_LENGTH
        )
        interleaved = np.stack([cacheable, cacheable + len(chunks)], axis=1).ravel()
        data, bounds = arrays.text_bytes(
            pa.concat_arrays([chunks, ids]).take(interleaved)
        )
        first_entry = self._size
        offset = int(self._bounds[self._size])
        if first_entry + len(bounds) > len(self._bounds) or offset + len(data) > len(
            self._data
        ):
            self._clear()
            return
        self._data[offset : offset + len(data)] = data
        self._bounds[first_entry : first_entry + len(bounds)] = offset + bounds
        self._size += len(interleaved)
        self._places[self._slots(chunks.take(cacheable))] = np.arange(
            first_entry, self._size, 2
        )

    def _clear(self) -> None:
        """Reset every slot to the sentinel entry: an empty chunk with no token ids."""
        self._places[:], self._size = 0, 2

    @staticmethod
    def _slots(chunks: pa.Array) -> np.ndarray:
        data, bounds = arrays.text_bytes(chunks)
        return arrays.range_hashes(data, bounds[:-1], bounds[1:]) >> (64 - _SLOT_BITS)
