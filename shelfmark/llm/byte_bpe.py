"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when re-encoded on its
own. So among the tokens that end a prefix, only one can follow the last token of the preceding prefix. The table of
these last tokens has one entry per byte, and existing entries never change when bytes are appended. Backtracking
through the table recovers the encoding.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from shelfmark.functions import ColumnOrName
from shelfmark.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    frugal,
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    flatten_binary_array,
    split_by_size,
)
from shelfmark.llm.chunks import (
    ID_TYPE,
    SPLIT_PATTERN,
    ChunkEncoder,
    find_safe_boundaries,
)
from shelfmark.llm.corpus import ensure_parallelism

Ranks = Mapping[bytes, int]

_BATCH_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 20
_PAIR_CACHE_SIZE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. The rank is both the token ID and its merge priority."""
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} has no token for some bytes.")
    return ranks


class PrefixEncoder:
    """Encode individual chunks within a task. Bytes are stored as Latin-1 strings for the Aho-Corasick automaton."""

    def __init__(self, ranks: Ranks):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._tokens = ahocorasick.Automaton()
        for token in self._ranks:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._longest = max(map(len, self._ranks))

    def _stay_apart(self, prev_token: str, token: str) -> bool:
        parts = list(prev_token + token)
        while merges := [
            (self._ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([prev_token, token] if prev_token else [token])

    def extend(self, last_tokens: list[str], piece: str) -> list[str]:
        """Extend the table for a prefix of ``piece`` in place to cover all of it. The initial table is ``[""]``."""
        for end, token in self._tokens.iter(
            piece, max(0, len(last_tokens) - self._longest)
        ):
            if end + 1 == len(last_tokens) and self._may_follow(
                last_tokens[-len(token)], token
            ):
                last_tokens.append(token)
        return last_tokens

    def ids_of(self, last_tokens: list[str]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(self._ranks[last_tokens[end]])
            end -= len(last_tokens[end])
        return ids[::-1]

    def encode(self, chunk: bytes) -> np.ndarray:
        ids = []
        for match in self._split(chunk.decode(errors="replace")):
            piece = match.encode().decode("latin-1")
            ids += (
                [self._ranks[piece]]
                if piece in self._ranks
                else self.ids_of(self.extend([""], piece))
            )
        return np.array(ids, ID_TYPE)


def encode_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize each row into (doc_id, ids), encoding each split-pattern match separately and without special tokens.

    Null or empty text produces an empty list. Texts are encoded in full in linear time, and ties between merges are
    broken leftmost first. Null and duplicate document IDs are preserved, and empty input returns no rows.
    """

    @frugal
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_encoder = PrefixEncoder(ranks)
        chunk_encoder = ChunkEncoder(
            lambda chunks: [prefix_encoder.encode(chunk).tobytes() for chunk in chunks]
        )
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = chunk_encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(ids.view("<i4"), offsets),
                }
            )

    docs = ensure_parallelism(docs.select(col("doc_id").cast("long"), "text"))
    return docs.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(ids: ColumnOrName, ranks: Ranks) -> Column:
    """Decode a list of token IDs to bytes. A null list returns empty bytes, and an out-of-range ID raises an error."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )

    def decode_batch(lists: pa.ListArray) -> pa.Array:
        values, offsets = flatten_list_array(lists)
        data, token_offsets = flatten_binary_array(tokens.take(values))
        return to_binary_array(data, token_offsets[offsets])

    @arrow_udf("binary")
    def decode_ids(lists: pa.Array) -> pa.Array:
        spans = split_by_size(
            lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        return pa.concat_arrays(
            [decode_batch(lists[start:stop]) for start, stop in spans]
        )

    return decode_ids(ids)


def pack_token_ids(ids: ColumnOrName) -> Column:
    """Pack token IDs as little-endian unsigned 32-bit integers, the format that training data loaders expect."""

    @arrow_udf("binary")
    def pack_ids(lists: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(lists)
        return to_binary_array(values.astype("<i4", copy=False), offsets)

    return pack_ids(ids)


def apply_edits(edits: DataFrame, ranks: Ranks) -> DataFrame:
    """Return (doc_id, ids) after replacing characters ``start`` to ``end`` of the decoded text with ``replacement``.

    Only the words around the edit are re-encoded, and the result matches encoding the full edited text. A null position
    means the end of the text, so setting both to null appends. A null ``ids`` or ``replacement`` is treated as empty.
    """

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_encoder = PrefixEncoder(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}

        def apply_edit(
            ids: list[int], start: int | None, end: int | None, replacement: str
        ) -> list[int]:
            tokens = [id_to_token[token_id] for token_id in ids]
            text = b"".join(tokens).decode()
            token_offsets = lengths_to_offsets([len(token) for token in tokens])
            prefix = text[:start].encode()
            suffix = b"" if end is None else text[end:].encode()
            edited = prefix + replacement.encode() + suffix
            boundaries = np.flatnonzero(
                find_safe_boundaries(np.frombuffer(edited, np.uint8))
            )
            span_start = boundaries[boundaries < len(prefix)].max(initial=0)
            span_end = boundaries[boundaries > len(edited) - len(suffix)].min(
                initial=len(edited)
            )
            token_start, token_end = np.searchsorted(
                token_offsets,
                [span_start, token_offsets[-1] - (len(edited) - span_end)],
            )
            return (
                ids[:token_start]
                + prefix_encoder.encode(edited[span_start:span_end]).tolist()
                + ids[token_end:]
            )

        for batch in batches:
            lists = [
                apply_edit(**row) for row in batch.drop_columns("doc_id").to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pa.array(lists, pa.list_(pa.int32())),
                }
            )

    ids = coalesce("ids", array()).alias("ids")
    rows = edits.select(
        col("doc_id").cast("long"), ids, "start", "end", "replacement"
    ).fillna({"replacement": ""})
    return rows.mapInArrow(edit_batches, "doc_id long, ids array<int>")
