"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import os
import random
import struct

import pytest
import tiktoken

from loadsluice.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from loadsluice.llm.queries import token_round_trip
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    digest,
    write_tables,
    create_df,
    build_edge_case_rows,
    add_conflicting_columns,
)

# No merge produces "cab", so that token is only reachable through a whole-word match.
MERGED_TOKENS = [b"aa", b"bb", b"aaaa", b"ba", b"aab", b"bba", b"aaa", b"cab"]
TINY_RANKS = {
    token: rank
    for rank, token in enumerate([bytes([b]) for b in range(256)] + MERGED_TOKENS)
}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files"
)
def test_token_ids_match_tiktoken_and_round_trip(spark, tmp_path):
    multiscript_text = "".join(chr(c) for c in range(1, 0x3100, 3))
    rows = [
        *build_edge_case_rows(),
        (1, multiscript_text),
        (2, "<|endoftext|>" + " " * 999 + "=-" * 700),
    ]
    encode = make_reference_encoder(read_ranks())
    expected = []
    for doc_id, text in rows:
        token_ids = encode(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append((doc_id, len(token_ids), digest(packed), digest(text or "")))
    data_dir = write_tables(tmp_path, documents=create_df(spark, rows))
    assert_rows_equal(token_round_trip(spark, data_dir), expected)


def test_ties_merge_leftmost_pair_in_short_and_long_words(spark, monkeypatch):
    for limit_name in "MAX_QUERY_TOKENS", "MAX_REMEMBERED_TOKENS", "ENCODE_CHUNK_BYTES":
        monkeypatch.setattr(f"loadsluice.llm.byte_bpe.{limit_name}", 500)
    rng = random.Random(1)
    lengths = [*range(1, 40), 255, 256, 257, 2000] * 3
    texts = ["".join(rng.choices("aab", k=n)) for n in lengths] + [
        "cab",
        "cabb",
        "a" * 257,
    ]
    encoded_df = encode_texts(create_df(spark, enumerate(texts)), TINY_RANKS)
    assert_rows_equal(
        encoded_df.select("doc_id", "token_ids"),
        enumerate(map(make_reference_encoder(TINY_RANKS), texts)),
    )
    assert (
        decode_tokens(encoded_df, TINY_RANKS)
        .where("NOT decoded <=> binary(text)")
        .isEmpty()
    )


def test_decode_handles_null_and_unknown_token_ids(spark):
    token_id_lists = [None, [], [256, 98], [97, None], [97, 9999]]
    tokens_df = create_df(
        spark, enumerate(token_id_lists), "no int, token_ids array<int>"
    )
    decoded_df = decode_tokens(tokens_df, TINY_RANKS).select("no", "decoded")
    assert_rows_equal(decoded_df, enumerate([b"", b"", b"aab", None, None]))


def test_handles_empty_input_and_conflicting_columns(spark):
    assert (
        decode_tokens(
            encode_texts(create_df(spark, []), TINY_RANKS), TINY_RANKS
        ).count()
        == 0
    )
    row = encode_texts(
        add_conflicting_columns(create_df(spark, [(1, "aa")]), "n_tokens"), TINY_RANKS
    ).first()
    assert (row.key, row["a.b"], row.n_tokens, row.token_ids) == (
        "mine",
        "mine",
        1,
        [256],
    )


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(create_df(spark, []), {b"a": 0})
