"""Store a tokenised corpus as grammar-compressed shards, with random access by document or token range.

The corpus is a single stream of token ids: all documents in ascending ``doc_id`` order, each followed by an
end-of-document id. It is stored in a folder as two Parquet tables, so Spark handles atomic writes, retries and pruning:

``shards``
    One row per shard of whole documents. ``rules`` (symbol pairs), ``lengths`` (each rule's expanded token count)
    and ``sequence`` are little-endian unsigned 32-bit integers; see ``re_pair.Grammar``. ``doc_ids`` and
    ``doc_tokens`` hold each document's id and token count, and ``offset`` is the shard's start within its ``part``.
``parts``
    The start offset in the stream of each part (the range partition written by one task). This table is written last.
"""

import json
import math
import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from shelfmark.llm import re_pair
from shelfmark.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    split_by_size,
)
from shelfmark.llm.chunks import ID_TYPE, ChunkEncoder
from shelfmark.sources import files

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "terminals": pa.int64(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
# Rows are around 1 MB each, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_INPUT_BYTES_PER_PART = 128 << 20
_BATCH_BYTES = 4 << 20
_LIBRARY_CALL_BYTES = 1 << 10
# A space followed by Latin, Greek or Cyrillic letters: a single pre-tokenizer regex match in every Unicode version.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# A space that could separate two such words, with its adjacent bytes, in byte-level vocabulary encoding.
_CROSS_WORD_PATTERN = re.compile("[^ĉĊčĠ]Ġ([A-Za-zÃ-Ò]|$)")


def _read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or config.get("normalizer")
        or not all(token["special"] for token in config.get("added_tokens", ()))
    ):
        raise ValueError(f"{path} is no plain byte-level tokenizer.")
    model = config["model"]
    has_word_options = any(
        model.get(key)
        for key in ("ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        "merges" not in model
        or has_word_options
        or any(map(_CROSS_WORD_PATTERN.search, model["vocab"]))
    ):
        raise ValueError(f"{path} has tokens that aren't plain merges within a word.")
    return tokenizer_json


def _build_encoder(tokenizer_json: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Regex splitting costs as much as BPE merging. Plain words can skip it because no token spans two of them.
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    # Byte-level tokens use one character per byte.
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_plain_words(words: list[bytes]) -> list[int]:
        return word_tokenizer.encode_batch_fast(
            [b"".join(words).decode()], add_special_tokens=False
        )[0].ids

    def encode_other_chunks(chunks: list[bytes]) -> list[int]:
        texts = list(map(bytes.decode, chunks))
        return tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def encode_and_pack(
        chunks: list[bytes], encode: Callable[[list[bytes]], list[int]]
    ) -> Iterator[bytes]:
        sizes = np.fromiter(map(len, chunks), np.int64)
        ids = []
        for start, stop in split_by_size(sizes, _LIBRARY_CALL_BYTES):
            ids += encode(chunks[start:stop])
        ids = np.array(ids, ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(token_bytes[ids]), lengths_to_offsets(sizes)
        )
        return iter(to_binary_array(ids, offsets).to_numpy(zero_copy_only=False))

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        word_mask = pc.match_substring_regex(
            pa.array(chunks, pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        encoded_words = encode_and_pack(
            list(compress(chunks, word_mask)), encode_plain_words
        )
        encoded_others = encode_and_pack(
            list(compress(chunks, ~word_mask)), encode_other_chunks
        )
        return [
            next(encoded_words if is_word else encoded_others)
            for is_word in word_mask.tolist()
        ]

    return ChunkEncoder(encode_chunks)


def _iter_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, re_pair.Grammar]]:
    for batch in batches:
        for index in range(len(batch)):
            (shard,) = batch.slice(index, 1).to_pylist()
            rules, lengths, sequence = (
                np.frombuffer(shard[key], ID_TYPE)
                for key in ("rules", "lengths", "sequence")
            )
            yield shard, re_pair.Grammar(
                shard["terminals"], rules.reshape(-1, 2), lengths, sequence
            )


class TokenShards:
    """Reader and writer for the sharded token stream in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 19,
    ) -> None:
        """Tokenise and write all documents without truncation. Fails if the folder already contains a stream.

        Null or empty text produces only ``end_id``, and special token strings are encoded as ordinary text. A document
        longer than ``shard_tokens`` produces an oversized shard. Null ids sort last; rows with duplicate ids are all
        kept, ordered by text hash. Empty input produces an empty stream.
        """
        tokenizer_json = _read_tokenizer(tokenizer_path)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = _build_encoder(tokenizer_json)
            tokens_written = 0
            for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                for doc_start, doc_stop in split_by_size(
                    np.diff(offsets), shard_tokens
                ):
                    grammar = re_pair.compress(
                        ids[offsets[doc_start] : offsets[doc_stop]]
                    )
                    doc_ids = batch["doc_id"][doc_start:doc_stop]
                    shard = {
                        "part": batch["part"][0].as_py(),
                        "offset": tokens_written + offsets[doc_start],
                        "n_tokens": offsets[doc_stop] - offsets[doc_start],
                        "first_doc_id": pc.min(doc_ids).as_py(),
                        "last_doc_id": pc.max(doc_ids).as_py(),
                        "doc_ids": doc_ids.to_pylist(),
                        "doc_tokens": np.diff(offsets[doc_start : doc_stop + 1]),
                        "terminals": grammar.terminals,
                        "rules": grammar.rules.tobytes(),
                        "lengths": grammar.lengths.tobytes(),
                        "sequence": grammar.sequence.tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
                tokens_written += len(ids)

        min_partitions = math.ceil(
            (files.estimate_input_bytes(docs_df) or 0) / _INPUT_BYTES_PER_PART
        )
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        texts_df = docs_df.select(col("doc_id").cast("long"), "text")
        partitioned_df = texts_df.repartitionByRange(
            max(min_partitions, self.spark.sparkContext.defaultParallelism), *sort_keys
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
            "doc_id",
            make_valid_utf8("text").alias("text"),
            spark_partition_id().alias("part"),
        )
        shards_df = sorted_df.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
        shards_df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{self.folder}/shards"
        )

        # There is only one row per write task, so an unpartitioned window is safe.
        totals_df = (
            self._table("shards")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        totals_df.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.folder}/parts"
        )

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its ``start`` offset in the stream."""
        joined_df = self._table("shards").join(broadcast(self._table("parts")), "part")
        return joined_df.withColumn("start", col("part_start") + col("offset")).drop(
            "part_start"
        )

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for all documents, or those in the inclusive id range ``between``.

        ``ids`` uses the same binary packing as the shards and includes the end-of-document id.
        """

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                doc_start, doc_stop = 0, len(shard["doc_ids"])
                if between:
                    non_null_ids = np.array(
                        [doc_id for doc_id in shard["doc_ids"] if doc_id is not None]
                    )
                    doc_start = non_null_ids.searchsorted(between[0])
                    doc_stop = non_null_ids.searchsorted(between[1], side="right")
                offsets = lengths_to_offsets(shard["doc_tokens"])[
                    doc_start : max(doc_start, doc_stop) + 1
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            shard["doc_ids"][doc_start:doc_stop], pa.int64()
                        ),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            grammar.expand(offsets[0], offsets[-1]),
                            offsets - offsets[0],
                        ),
                    }
                )

        shards_df = self.shards()
        if between:
            shards_df = shards_df.where(
                (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
            )
        return shards_df.mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at positions ``[start, stop)``, as one (start, ids) row per overlapping shard."""

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _iter_grammars(batches):
                overlap_start = max(start, shard["start"])
                ids = grammar.expand(
                    overlap_start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch(
                    {"start": [overlap_start], "ids": [ids.tobytes()]}
                )

        overlaps_range = greatest("start", lit(start)) < least(
            col("start") + col("n_tokens"), lit(stop)
        )
        return (
            self.shards()
            .where(overlaps_range)
            .mapInArrow(decode_range, "start long, ids binary")
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.escape_glob(f"{self.folder}/{name}"))
