"""Byte-level BPE with pretrained ranks, run as DuckDB queries within each partition.

Each task splits its texts into words with the tokenizer's regex and encodes each distinct word
once. A word is represented as one row per token, initially one per byte. A recursive query joins
these rows to the merge table and merges each word's leftmost lowest-ranked pair until none remain.
Decoding joins token ids to their bytes and concatenates them in order. No shuffle is required.

The recursion is quadratic in word length, so the rare words longer than `MAX_QUERY_WORD_BYTES`,
such as long runs of dashes, use a heap-based implementation of the same merge rule.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from functools import cached_property, partial
from itertools import chain, count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from loadsluice.llm.batches import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    to_utf8_bytes,
    with_computed_columns,
)
from loadsluice.llm.text_arrays import decoded
from loadsluice.operators.flat_map import batched_by_size

# Pre-tokenization regex used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

MAX_QUERY_WORD_BYTES = 256
MAX_CACHED_WORDS = 400_000
MAX_REMEMBERED_TOKENS = 4_000_000
ENCODE_CHUNK_BYTES = 2 << 20
MAX_QUERY_TOKENS = 1 << 18

# Each row also stores the next token, which avoids a window function. A word is marked done and
# exits the recursion in the first iteration that finds no mergeable pair in it.
MERGE_PAIRS_SQL = f"""
WITH RECURSIVE state(word, pos, token, following, is_done) AS (
    SELECT word, pos, token, following, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word,
                   (min(choice) // {MAX_QUERY_WORD_BYTES})::INTEGER AS merged,
                   (min(choice) % {MAX_QUERY_WORD_BYTES})::INTEGER AS place
            FROM (
                SELECT word, rank::BIGINT * {MAX_QUERY_WORD_BYTES} + pos AS choice
                FROM state JOIN merges ON pair = (token::BIGINT << 32) + following
                WHERE NOT is_done
            )
            GROUP BY word
        )
        SELECT word,
               CASE WHEN pos > place THEN pos - 1 ELSE pos END,
               CASE WHEN pos = place + 1 THEN merged ELSE token END,
               CASE WHEN pos = place - 1 THEN merged ELSE following END,
               place IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT is_done AND pos IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE is_done ORDER BY word, pos
"""

# Aggregate bytes as hex strings, since a token may contain a partial UTF-8 character.
DECODE_TOKENS_SQL = """
SELECT doc, CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY pos)) END
FROM doc_tokens LEFT JOIN vocabulary USING (token)
GROUP BY doc
"""


def read_ranks(
    filename: str = MULTILINGUAL_RANKS, folder: str | None = None
) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    )
    pairs = map(bytes.split, filter(None, lines))
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each text, without truncation or special tokens.

    Null or empty text has no tokens. Rank ties go to the leftmost pair, and a word already in the
    vocabulary is encoded as a single token. Malformed UTF-8 is read as U+FFFD. Duplicate rows and
    empty input are supported. Existing columns with either output name are overwritten.
    """
    schema = "token_ids array<int>, n_tokens bigint"
    encoder = _Encoder(ranks, pattern)
    return with_computed_columns(
        docs, to_utf8_bytes(text_col), encoder, schema, ENCODE_CHUNK_BYTES
    )


def decode_tokens(
    df: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids to bytes, adding or overwriting the `decoded` column.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    ids = coalesce(col(ids_col).cast("array<int>"), array())
    return with_computed_columns(
        df, ids, _Decoder(ranks), "decoded binary", ENCODE_CHUNK_BYTES
    )


def round_trip(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode and decode in a single Python process to reduce memory use and copying.

    Follows the same rules as `encode_texts` and `decode_tokens`. Adds `packed_ids` (little-endian
    unsigned 32-bit integers), `n_tokens` and `decoded`.
    """
    encoder = _Encoder(ranks, pattern)
    decoder = _Decoder(ranks)

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids, n_tokens = encoder(texts)
        packed_ids = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        return packed_ids, n_tokens, *decoder(ids)

    schema = "packed_ids binary, n_tokens bigint, decoded binary"
    return with_computed_columns(
        docs, to_utf8_bytes(text_col), encode_and_decode, schema, ENCODE_CHUNK_BYTES
    )


def _create_in_memory_db(table_name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load `table` into an in-memory database, single-threaded to match the task's one core."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    connection.from_arrow(table).create(table_name)
    return connection


class _Encoder:
    """Encodes a task's chunks, keeping a bounded cache of word encodings across chunks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = ranks, pattern
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            (ranks[token[:split_pos]] << 32) + ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self.merges = pa.table(
            {
                "pair": pa.array(merges.keys(), pa.int64()),
                "rank": pa.array(merges.values(), pa.int32()),
            }
        )
        self.numbers, self.encodings = None, None

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        return _create_in_memory_db("merges", self.merges)

    def __call__(self, texts: pa.Array) -> Columns:
        if self.numbers is None or self._remembers_too_much():
            self.numbers = defaultdict(count().__next__)
            self.encodings = pa.array([], pa.list_(pa.int32()))
        split_words = partial(regex.compile(self.pattern).findall, concurrent=False)
        get_word_id = self.numbers.__getitem__
        word_ids = [
            np.fromiter(map(get_word_id, split_words(text)), np.int32)
            for text in decoded(texts)
        ]
        n_new = len(self.numbers) - len(self.encodings)
        new_words = [word.encode() for word in islice(reversed(self.numbers), n_new)][
            ::-1
        ]
        self.encodings = pa.concat_arrays(
            [self.encodings, self._encode_words(new_words)]
        )
        encoded = self.encodings.take(np.concatenate(word_ids))
        offsets = encoded.offsets.to_numpy()[
            lengths_to_offsets([len(ids) for ids in word_ids])
        ]
        return to_list_array(encoded.values, offsets), np.diff(offsets)

    def _remembers_too_much(self) -> bool:
        n_words = len(self.encodings)
        n_tokens = len(self.encodings.values)
        return n_words > MAX_CACHED_WORDS or n_tokens > MAX_REMEMBERED_TOKENS

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        python_encoded = {
            idx: (
                [self.ranks[word]]
                if word in self.ranks
                else self._contract_by_heap(word)
            )
            for idx, word in enumerate(words)
            if word in self.ranks or len(word) > MAX_QUERY_WORD_BYTES
        }
        sql_indices = [idx for idx in range(len(words)) if idx not in python_encoded]
        batches = batched_by_size(
            (words[idx] for idx in sql_indices), len, MAX_QUERY_TOKENS
        )
        sql_encoded = map(self._contract_by_query, batches)
        encoded = pa.concat_arrays(
            [*sql_encoded, pa.array(python_encoded.values(), self.encodings.type)]
        )
        return encoded.take(
            np.argsort(np.fromiter(chain(sql_indices, python_encoded), np.int64))
        )

    def _contract_by_query(self, words: list[bytes]) -> pa.Array:
        offsets = lengths_to_offsets([len(word) for word in words])
        word_ids = offsets_to_segment_ids(offsets)
        token_ids = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        is_last = np.diff(word_ids, append=-1) != 0
        word_bytes = pa.table(
            {
                "word": word_ids.astype(np.int32),
                "pos": (np.arange(len(word_ids)) - offsets[word_ids]).astype(np.int32),
                "token": token_ids,
                "following": pa.array(np.roll(token_ids, -1), mask=is_last),
            }
        )
        merged = (
            self.database.register("word_bytes", word_bytes)
            .sql(MERGE_PAIRS_SQL)
            .fetchnumpy()
        )
        return to_list_array(
            merged["token"],
            lengths_to_offsets(np.bincount(merged["word"], minlength=len(words))),
        )

    def _contract_by_heap(self, word: bytes) -> list[int]:
        size = len(word)
        # Indexed by a token's start offset: its end offset and the previous token's start offset.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self.ranks.get(word[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if start < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]


class _Decoder:
    """Decodes a task's chunks of token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        hex_tokens = [token.hex() for token in ranks]
        self.tokens = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "digits": hex_tokens}
        )

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        return _create_in_memory_db("vocabulary", self.tokens)

    def __call__(self, ids: pa.Array) -> Columns:
        doc_indices = offsets_to_segment_ids(
            lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        ).astype(np.int32)
        positions = np.arange(len(doc_indices), dtype=np.int32)
        doc_tokens = pa.table(
            {"doc": doc_indices, "pos": positions, "token": ids.flatten()}
        )
        parts_by_doc = [[] for _ in range(len(ids))]
        for start in range(0, len(doc_tokens), MAX_QUERY_TOKENS):
            self.database.register(
                "doc_tokens", doc_tokens.slice(start, MAX_QUERY_TOKENS)
            )
            for doc_idx, part in self.database.sql(DECODE_TOKENS_SQL).fetchall():
                parts_by_doc[doc_idx].append(part)
        return ([None if None in parts else b"".join(parts) for parts in parts_by_doc],)
