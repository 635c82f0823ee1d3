import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import byte_bpe, queries
from shelfmark.llm.chunks import SPLIT_PATTERN, ChunkEncoder, resolve_tokenizer_path
from tests.building import make_df
from tests.comparing import assert_rows_equal, read_table_rows
from tests.llm.building import documents

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　\x00'.,a7²é漢😀́",
    "  ",
    "'s",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(max_codepoint=0x52F), max_size=30
).map("".join)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.mark.parametrize(
    "vocabulary", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_chunked_prefix_encoding_matches_tiktoken(vocabulary):
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(vocabulary))
    prefix_encoder = byte_bpe.PrefixEncoder(ranks)
    tiktoken_encode = make_tiktoken_encoder(ranks)
    chunk_encoder = ChunkEncoder(
        lambda chunks: [prefix_encoder.encode(chunk).tobytes() for chunk in chunks]
    )

    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    def check(texts):
        ids, offsets = chunk_encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(tiktoken_encode, texts)
        )

    check()


def test_appending_bytes_preserves_existing_prefix_table_entries(ranks):
    prefix_encoder = byte_bpe.PrefixEncoder(ranks)
    tiktoken_encode = make_tiktoken_encoder(ranks)
    word = "internationalisation" * 20
    table = [""]
    for end in range(1, len(word), 3):
        previous_table = list(table)
        assert prefix_encoder.ids_of(
            prefix_encoder.extend(table, word[:end])
        ) == tiktoken_encode(word[:end])
        assert table[: len(previous_table)] == previous_table


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir, ranks):
    tiktoken_encode = make_tiktoken_encoder(ranks)
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = np.array(tiktoken_encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(1, ""), (2, "é "), (2, "é "), (None, "a" * 30_001 + " b" * 1_200_000)],
    ],
)
def test_edge_case_rows_round_trip(spark, ranks, rows):
    encoded_df = byte_bpe.encode_documents(documents(spark, rows), ranks)
    tiktoken_encode = make_tiktoken_encoder(ranks)
    expected = [
        (doc_id, tiktoken_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df.withColumn("decoded", byte_bpe.decode("ids", ranks)), expected
    )


def test_apply_edits_matches_full_reencoding(spark, ranks):
    rng = random.Random(13)
    tiktoken_encode = make_tiktoken_encoder(ranks)
    edits = [(-1, tiktoken_encode("it'"), None, None, "s"), (-2, None, 0, 0, None)]
    expected = [(-1, tiktoken_encode("it's")), (-2, [])]
    for doc_id in range(1000):
        text, replacement = (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
            for max_fragments in (40, 3)
        )
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        edits.append((doc_id, tiktoken_encode(text), start, end, replacement))
        expected.append(
            (doc_id, tiktoken_encode(text[:start] + replacement + text[end:]))
        )
    edits_df = make_df(
        spark,
        edits,
        "doc_id long, ids array<int>, start int, end int, replacement string",
    )
    assert_rows_equal(byte_bpe.apply_edits(edits_df, ranks), expected)


@pytest.mark.parametrize(
    ("memory", "calls"), [(1 << 20, 3), (0, 6)], ids=["remembering", "forgetting"]
)
def test_chunk_cache_does_not_change_token_ids(monkeypatch, memory, calls):
    monkeypatch.setattr("shelfmark.llm.chunks._REMEMBERED_BYTES", memory)
    cache_misses = []

    def encode_bytes_as_ids(chunks):
        cache_misses.extend(chunks)
        return [
            b"".join(byte.to_bytes(4, "little") for byte in chunk) for chunk in chunks
        ]

    encoder = ChunkEncoder(encode_bytes_as_ids)
    for text in [" a bb a", "", " ccc a", " bb ccc"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == list(text.encode())
    assert len(cache_misses) == calls
