"""Test token counts and byte-level BPE against full-text encodings from the reference libraries."""

import base64
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    split_at_safe_boundaries,
)
from starloom.llm.queries import RANK_FILE, WORD_TOKENIZER_FILE, tokenizer_path
from starloom.llm.token_counts import count_tokens
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.helpers import (
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
)


def build_tiktoken_encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "max_broadcast_bytes"),
    [
        (WORD_TOKENIZER_FILE, 0),
        (WORD_TOKENIZER_FILE, 2000),
        ("byte_bpe_50k.json", 10**8),
    ],
)
def test_token_counts_match_full_text_encoding_length(spark, name, max_broadcast_bytes):
    rows = make_edge_case_documents()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    docs = add_conflicting_columns(
        create_df(spark, rows), "n_tokens", "term", "_row", "rare"
    )
    token_counts = count_tokens(docs, tokenizer_path(name), max_broadcast_bytes)
    expected = [
        (doc_id, "mine", len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert to_multiset(
        token_counts.select("doc_id", "_row", "n_tokens")
    ) == to_multiset(expected)


def test_rejects_tokenizer_that_merges_across_whitespace(spark, tmp_path):
    # Synthetic vocabulary in which a letter merges with the following space.
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "merging.json")
    )
    with pytest.raises(ValueError, match="white space"):
        count_tokens(create_df(spark, [(1, "a a")]), str(tmp_path / "merging.json"))


@pytest.mark.parametrize(
    ("name", "segment_chars"), [(RANK_FILE, 2**15), ("byte_bpe_multi_50k.tiktoken", 9)]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, segment_chars):
    rows = [*make_edge_case_documents(), (1, "é1" * 70_000), (2, " " * 140_000 + "x")]
    encoding = build_tiktoken_encoding(name)
    docs = add_conflicting_columns(create_df(spark, rows), "token_ids", "decoded")
    encoded = encode_texts(
        docs, tokenizer_path(name), with_decoded=True, segment_chars=segment_chars
    )
    actual = encoded.collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        rows
    ) and "Exchange" not in get_physical_plan(encoded)
    for row in actual:
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_whitespace_run_exceeding_tiktoken_regex_limit_round_trips(spark):
    docs = spark.range(1).selectExpr("repeat(' ', 3000000) || 'end' AS text")
    encoded = encode_texts(docs, tokenizer_path(RANK_FILE))
    assert (
        decode_ids(encoded, tokenizer_path(RANK_FILE))
        .selectExpr("decoded = binary(text)")
        .first()[0]
    )


def test_decoding_returns_raw_bytes_and_null_for_invalid_ids(spark):
    lead_byte_id = build_tiktoken_encoding().encode_single_token(b"\xf0")
    rows = [
        (0, [lead_byte_id]),
        (1, []),
        (2, None),
        (3, [10**6]),
        (4, [-1]),
        (5, [1, None]),
    ]
    decoded = decode_ids(
        create_df(spark, rows, "n long, token_ids array<int>"),
        tokenizer_path(RANK_FILE),
    )
    assert [row.decoded for row in decoded.orderBy("n").collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text("als't 1.\n\r \u0085東。é", max_size=30), st.integers(1, 4))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, segment_chars):
    segments = split_at_safe_boundaries(text, segment_chars)
    matches = [
        match for segment in segments for match in regex.findall(SPLIT_PATTERN, segment)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)
