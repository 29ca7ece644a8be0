"""Tests for tokenization against tiktoken and a naive byte-pair encoding (BPE) reference implementation."""

from __future__ import annotations

import os
import sys
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tieout.llm import byte_pairs
from tieout.llm.byte_pairs import STRIDE_BYTES, BytePairEncoder, PackedByteStrings
from tieout.llm.queries import RANKS_FILE, token_round_trip
from tieout.llm.splitting import RegexSplitter
from tieout.llm.tokenization import SPLIT_PATTERN, Tokenizer, read_ranks
from tieout.sources.tables import read_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def public_ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in data]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, min_size=4),
    st.lists(st.text("ab", min_size=6, max_size=60), min_size=1),
)
@pytest.mark.parametrize("stride", [1, STRIDE_BYTES])
def test_chunked_bpe_matches_reference_for_any_ranks(stride, tokens, texts):
    ranks = {
        **BYTE_RANKS,
        **{token.encode(): 256 + rank for rank, token in enumerate(tokens)},
    }
    encoder = BytePairEncoder(ranks, stride)
    pieces = PackedByteStrings.of(pa.array(texts))
    assert encoder.ids(pieces, encoder.marks(pieces)).to_pylist() == [
        reference_bpe_encode(t.encode(), ranks) for t in texts
    ]


def test_single_byte_at_chunk_boundary_can_change_every_token():
    data = bytes(range(40))
    encoder = BytePairEncoder(
        {**BYTE_RANKS, **{data[i : i + 2]: 256 + i for i in range(39)}}
    )
    chunks = PackedByteStrings.of(pa.array([data[:1], data[1:]]))
    token_starts = encoder.marks(chunks)
    joined_starts = encoder.joined(
        chunks.data, token_starts, *np.array([[0], [1], [40]])
    )
    assert (
        token_starts.tolist() == [1, 1] + [0, 1] * 19
        and joined_starts.tolist() == [1, 0] * 20
    )


@pytest.mark.parametrize("unit", ["a", "ha", "0", ".", " ", "ㅋ"])
def test_long_repetitive_text_uses_bounded_merge_windows(monkeypatch, unit):
    original_merge = byte_pairs._merged
    window_sizes = []
    text = unit * 100_003

    def merge_spy(ranks, window):
        window_sizes.append(len(window))
        return original_merge(ranks, window)

    monkeypatch.setattr(byte_pairs, "_merged", merge_spy)
    encoder = BytePairEncoder(public_ranks())
    pieces = PackedByteStrings.of(pa.array([text]))
    assert encoder.ids(pieces, encoder.marks(pieces)).to_pylist() == [
        build_tiktoken_encoding(public_ranks()).encode_ordinary(text)
    ]
    assert max(window_sizes) < 3 * STRIDE_BYTES and sum(window_sizes) < len(pieces.data)


@pytest.mark.concurrent
def test_unknown_and_null_ids_decode_to_null(spark):
    id_lists = [None, [], [104, 105], [104, None], [999], [104] * 9, [*[104] * 8, -1]]
    ids_df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>")
    decoded_df = Tokenizer(spark, BYTE_RANKS, segment=2).decode(ids_df)
    assert_same_rows(
        decoded_df.select("n", "decoded"),
        enumerate([None, b"", b"hi", None, None, b"h" * 9, None]),
    )


@pytest.mark.parametrize(
    ("kind", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")]
)
def test_character_classes_match_tiktoken_for_every_code_point(kind, member):
    all_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    pieces = RegexSplitter(rf"(?s){member}{kind}|.")(
        "".join(f"{member}{character}!" for character in all_chars)
    )
    matched_chars = "".join(piece[1:] for piece in pieces)
    assert set(matched_chars) == set(
        bytes(encoding.encode_ordinary("".join(all_chars))).decode()
    )


def test_tokenizer_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer(spark, {b"a": 0})
