"""Tokenize a batch of texts by encoding each distinct chunk, usually a word, only once.

Byte-level tokenizers split text with ``SPLIT_PATTERN`` and encode each match independently. Some match boundaries can
be detected from two adjacent bytes regardless of context. Splitting at these boundaries does not change the tokens.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm.batches import to_binary_array, flatten_binary_array

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Binary format of packed token IDs.
ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_REMEMBERED_BYTES = 32 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed split-pattern boundaries in UTF-8 ``data``, including the end position.

    A match always starts at a space not followed by whitespace, and at ASCII punctuation that follows an ASCII letter.
    """

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    raw_bytes = data.tobytes()
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~byte_mask(
        bytes(range(ord(" ") + 1)) + _MULTIBYTE_SPACE_LEAD_BYTES
    )[1:]
    is_boundary[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1]
        & byte_mask(string.punctuation.encode())[1:]
    )
    is_boundary[[0, -1]] = True
    return is_boundary


class ChunkEncoder:
    """Add a size-bounded cache to a function that encodes text chunks as packed token IDs."""

    def __init__(self, encode_chunks: Callable[[list[bytes]], list[bytes]]):
        self._encode_chunks = encode_chunks
        self._known = self._packed = pa.array([], pa.binary())

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token IDs for distinct ``chunks``, encoding any cache misses."""
        if self._known.nbytes + self._packed.nbytes > _REMEMBERED_BYTES:
            self._known = self._packed = pa.array([], pa.binary())
        # Build the hash table from the batch, which is much smaller than the cache.
        batch_indices = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        packed = pa.array(
            self._encode_chunks(misses.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        self._known, self._packed = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays([self._packed, packed])
        return self._packed.take(cache_indices).cast(pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset. Nulls are treated as empty."""
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        packed, packed_offsets = flatten_binary_array(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            packed.view(ID_TYPE),
            packed_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )
