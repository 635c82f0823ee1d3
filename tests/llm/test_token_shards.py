import json
import random
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfmark.llm import queries, re_pair
from shelfmark.llm.chunks import resolve_tokenizer_path
from shelfmark.llm.token_shards import TokenShards
from tests.comparing import assert_rows_equal, read_table_rows
from tests.llm.building import documents, make_random_text


def expected_token_stream(rows):
    """Yield the expected (doc_id, start, n_tokens, ids) for each row. The rows must already be sorted."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    start = 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@given(
    st.lists(st.integers(0, 3), max_size=300),
    st.integers(2, 4),
    st.integers(0, 300),
    st.integers(0, 50),
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_re_pair_round_trips_any_range_and_replaces_frequent_pairs(
    ids, min_count, start, length
):
    grammar = re_pair.compress(np.array(ids, "<u4"), min_count)
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, start + length).tolist() == ids[start : start + length]
    pair_counts = Counter(
        pair for pair in pairwise(grammar.sequence.tolist()) if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < min_count


@pytest.mark.parametrize(
    "ids", [[7] * 100_000, list(range(1000)) * 100], ids=["run", "passage"]
)
def test_repeated_sequences_compress_to_about_one_copy(ids):
    grammar = re_pair.compress(np.array(ids, "<u4"))
    assert len(grammar.sequence) < 50 and len(grammar.rules) < len(set(ids)) + 50


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    expected = [
        (*index_fields, zlib.crc32(ids))
        for *index_fields, ids in expected_token_stream(rows)
    ]
    assert_rows_equal(queries.stored_token_ids(spark, sample_dir), expected)


def test_shards_support_edge_case_rows_and_random_access(spark, tmp_path):
    rng = random.Random(14)
    rows = [
        (-3, None),
        (-2, ""),
        *[(-1, " a  b's\n\n <|endoftext|>😀 ")] * 2,
        (0, make_random_text(rng, 20_000)),
    ]
    rows += [
        *((2 * n, make_random_text(rng, 30, "abc")) for n in range(1, 90)),
        (None, "last"),
    ]
    expected = list(expected_token_stream(rows))
    shards = TokenShards(spark, str(tmp_path / "a [b]"))
    docs_df = documents(spark, rng.sample(rows, len(rows)))
    shards.write(
        docs_df,
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        end_id=2,
        shard_tokens=500,
    )

    assert_rows_equal(shards.documents(), expected)
    assert_rows_equal(
        shards.documents(between=(21, 60)),
        [row for row in expected if 21 <= (row[0] or 0) <= 60],
    )
    assert_rows_equal(shards.documents(between=(21, 21)), [])
    stream = b"".join(row[-1] for row in expected)
    start = len(stream) // 4 - 3001
    slices = sorted(shards.token_range(start, start + 2000).collect())
    assert (
        len(slices) > 2
        and b"".join(row.ids for row in slices)
        == stream[4 * start : 4 * (start + 2000)]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        shards.write(docs_df, resolve_tokenizer_path(queries.TOKENIZER_FILE), end_id=2)


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    shards = TokenShards(spark, str(tmp_path))
    shards.write(
        documents(spark, []), resolve_tokenizer_path(queries.TOKENIZER_FILE), end_id=2
    )
    assert_rows_equal(shards.documents(), [])


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        TokenShards(spark, str(tmp_path)).write(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
        )


def test_chunked_encoding_matches_full_text_encoding_on_mixed_content(spark, tmp_path):
    rng = random.Random(11)
    fragments = [
        " the",
        " Zq",
        "word",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "'s",
        "'",
        ".",
        "42",
        " é",
        "я",
        "語",
        "😀",
        "\0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 40))))
        for doc_id in range(2000)
    ]
    shards = TokenShards(spark, tmp_path)
    shards.write(
        documents(spark, rows), resolve_tokenizer_path(queries.TOKENIZER_FILE), 2
    )
    assert_rows_equal(shards.documents(), expected_token_stream(rows))


def test_rejects_vocabulary_with_multi_word_tokens(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(queries.TOKENIZER_FILE)).read_text("utf-8")
    )
    tokenizer_config["model"]["vocab"]["ofĠthe"] = len(
        tokenizer_config["model"]["vocab"]
    )
    (tmp_path / "phrases.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="within a word"):
        TokenShards(spark, tmp_path).write(
            documents(spark, []), str(tmp_path / "phrases.json"), 2
        )
