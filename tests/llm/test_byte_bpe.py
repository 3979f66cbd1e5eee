"""Tests that the segment-tree BPE encoder matches tiktoken and round-trips through decoding."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm.byte_bpe import (
    BpeCodec,
    PreTokenizer,
    decode_documents,
    encode_documents,
    merge_piece,
    read_ranks,
)
from lakewright.llm.tokens import tokenizer_file
from tests.llm.brute_force import byte_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import assert_rows, make_df

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@cache
def codec() -> BpeCodec:
    return BpeCodec(read_ranks(tokenizer_file(RANKS_FILE)), PreTokenizer())


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6, max_size=40),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, piece):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    parts = [char.encode() for char in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_piece(piece.encode(), ranks) == [ranks[part] for part in parts]


@settings(deadline=None, max_examples=300)
@given(st.text(" \n\t\x1c\x85 'sSdlé1²中😀.́", max_size=30) | st.text())
def test_encoding_matches_tiktoken(text):
    assert codec().encode([text])[0].tolist() == byte_tokenizer().encode_ordinary(text)


def test_pre_tokenizer_matches_tiktoken_for_all_code_points():
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(chars), 256):
        text = "".join(f"a{char}'s" for char in chars[start : start + 256])
        [pieces] = codec().splitter.split([text])
        ids = [
            token_id
            for piece in pieces.to_pylist()
            for token_id in merge_piece(piece.encode(), codec().ranks)
        ]
        assert ids == byte_tokenizer().encode_ordinary(text)


def test_encodes_very_long_piece():
    text = generate_text(1, 30_000).replace(" ", "")
    assert codec().encode([text])[0].tolist() == byte_tokenizer().encode_ordinary(text)


@pytest.mark.parametrize(
    "documents",
    [[*EDGE_CASE_ROWS, (12, "a\u0558's \u0558b")], []],
    ids=["odd", "empty"],
)
def test_encode_decode_round_trip(spark, documents):
    encoded_df = encode_documents(
        make_corpus_df(spark, documents), tokenizer_file(RANKS_FILE), round_trip=True
    )
    texts = [(doc_id, text or "") for doc_id, text in documents]
    expected_ids = [byte_tokenizer().encode_ordinary(text) for _, text in texts]
    assert_rows(
        encoded_df,
        [
            (doc_id, len(ids), ids, text.encode())
            for (doc_id, text), ids in zip(texts, expected_ids)
        ],
    )
    assert_rows(
        decode_documents(encoded_df, tokenizer_file(RANKS_FILE)),
        [(doc_id, text.encode()) for doc_id, text in texts],
    )


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, None), (2, [64, None]), (3, [-1]), (4, [50_256]), (5, [64])]
    decoded_df = decode_documents(
        make_df(spark, "doc_id bigint, ids array<int>", rows).coalesce(1),
        tokenizer_file(RANKS_FILE),
    )
    assert_rows(decoded_df, [(1, b""), (2, None), (3, None), (4, None), (5, b"a")])
