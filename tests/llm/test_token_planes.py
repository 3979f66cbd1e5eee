"""Tests that token IDs round-trip through plane files in order, regardless of layout."""

from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm.encoders import TextEncoder, WordEncoder
from lakewright.llm.token_planes import (
    PlaneLayout,
    PlaneFileReader,
    read_token_planes,
    write_token_planes,
)
from lakewright.llm.tokens import CachedPieceEncoder, tokenizer_file
from tests.llm.brute_force import word_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import collect_rows

WORD_BPE_FILE = "word_bpe_49k.json"
DOCUMENTS = EDGE_CASE_ROWS + [
    (1000 - n, generate_text(100 + n, 40)) for n in range(200)
]
FRAGMENTS = [
    *"aZİéß中1.,!'<|> \n\xa0\u0301\x00😀",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "</w>",
]


@cache
def encoders() -> list:
    return [
        encoder_cls(tokenizer_file(WORD_BPE_FILE).read_text())
        for encoder_cls in (TextEncoder, WordEncoder)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_text_encoder(texts):
    by_text, by_word = (
        [array.tolist() for array in encoder.encode(pa.array(texts))]
        for encoder in encoders()
    )
    assert by_word == by_text


@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=40),
    st.sampled_from([1, 8]),
)
def test_each_plane_stores_one_bit_or_byte_of_every_id(ids, bits):
    layout = PlaneLayout(bits)
    planes = layout.to_planes(np.array(ids, np.uint32))
    digits = planes if bits == 8 else np.unpackbits(planes, 1, len(ids))
    assert digits.tolist() == [
        [token_id >> shift & (2**bits - 1) for token_id in ids]
        for shift in range(0, 32, bits)
    ]
    assert layout.from_planes(planes, len(ids)).tolist() == ids


@pytest.mark.parametrize(
    "name, by_word, layout",
    [
        (WORD_BPE_FILE, True, PlaneLayout(8, 1000)),
        ("byte_bpe_50k.json", False, PlaneLayout(1, 333)),
    ],
)
def test_written_ids_match_reference_tokenizer_in_document_order(
    spark, tmp_path, name, by_word, layout
):
    output_dir = str(tmp_path / "ids")
    options = {"by_word": by_word, "layout": layout, "shard_bytes": 8_000}
    write_token_planes(
        make_corpus_df(spark, DOCUMENTS),
        output_dir,
        tokenizer_file(name),
        70_000,
        **options,
    )
    doc_ids, starts, token_counts, token_buffers = zip(
        *collect_rows(read_token_planes(spark, output_dir).orderBy("start"))
    )

    encode = word_tokenizer(name).encode
    expected = [
        (doc_id, *encode(text or "", add_special_tokens=False).ids, 70_000)
        for doc_id, text in DOCUMENTS
    ]
    assert Counter(
        (doc_id, *np.frombuffer(buffer, "<u4"))
        for doc_id, buffer in zip(doc_ids, token_buffers)
    ) == Counter(expected)
    assert doc_ids[:3] == (None,) * 3 and list(doc_ids[3:]) == sorted(doc_ids[3:])
    assert list(starts) == [0, *accumulate(token_counts)][:-1]
    assert len(list((tmp_path / "ids").glob("*.planes"))) > 2


def test_write_fails_when_max_shards_is_exceeded(spark, tmp_path):
    options = {"shard_bytes": 100, "max_shards": 1}
    with pytest.raises(ValueError, match="raise max_shards"):
        write_token_planes(
            make_corpus_df(spark, DOCUMENTS),
            f"{tmp_path}/ids",
            tokenizer_file(WORD_BPE_FILE),
            2,
            **options,
        )


def test_files_are_independent_of_partitioning_and_support_range_reads(spark, tmp_path):
    documents_df = make_corpus_df(spark, DOCUMENTS)
    options = {"by_word": True, "layout": PlaneLayout(8, 100), "shard_bytes": 8_000}
    for name, input_df in ("a", documents_df), ("b", documents_df.repartition(5)):
        write_token_planes(
            input_df, str(tmp_path / name), tokenizer_file(WORD_BPE_FILE), 2, **options
        )
    files_a, files_b = (
        {path.name: path.read_bytes() for path in (tmp_path / name).glob("*.planes")}
        for name in "ab"
    )
    assert files_a == files_b

    content = files_a["tokens-00001.planes"]
    reader = PlaneFileReader(pa.BufferReader(content))
    assert (
        reader.read(250, 731).tolist()
        == reader.read(0, reader.n_tokens)[250:731].tolist()
    )
    with pytest.raises(ValueError, match="whole file"):
        PlaneFileReader(pa.BufferReader(content[:-1]))


def test_empty_input_round_trips_and_overwrite_or_incomplete_read_fails(
    spark, tmp_path
):
    output_dir = str(tmp_path / "ids")
    write_token_planes(
        make_corpus_df(spark, []), output_dir, tokenizer_file(WORD_BPE_FILE), 2
    )
    assert read_token_planes(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_planes(
            make_corpus_df(spark, []), output_dir, tokenizer_file(WORD_BPE_FILE), 2
        )
    with pytest.raises(FileNotFoundError):
        read_token_planes(spark, str(tmp_path))


@given(
    st.lists(st.lists(st.text("abc", max_size=3), max_size=8), max_size=6),
    st.sampled_from([0, 100, 10_000]),
)
def test_cached_encoder_output_is_independent_of_capacity(batches, capacity):
    def encode_code_points(pieces):
        return np.array(list("".join(pieces).encode()), np.uint32), np.array(
            [len(piece) for piece in pieces]
        )

    cached_encoder = CachedPieceEncoder(encode_code_points, capacity)
    for pieces in batches:
        ids, offsets = cached_encoder.encode(
            pa.array(pieces, pa.string()), np.array([0, len(pieces)])
        )
        assert bytes(ids.tolist()).decode() == "".join(pieces) and offsets.tolist() == [
            0,
            len(ids),
        ]
