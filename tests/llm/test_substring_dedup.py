"""Tests for substring deduplication against a brute-force index of all n-grams."""

from __future__ import annotations

import math
import random

import pytest

from loadsluice.llm import substring_dedup
from loadsluice.llm.queries import repeated_passages
from loadsluice.llm.substring_dedup import deduplicate_substrings
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    digest,
    write_tables,
    create_df,
    build_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)


def deduplicate_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def iter_ngrams(doc_id, words):
        rank = math.inf if doc_id is None else doc_id
        for start in range(len(words) - window + 1):
            yield b" ".join(words[start : start + window]), (rank, start)

    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_positions = {}
    result = []
    for row in tokenized_rows:
        for ngram, position in iter_ngrams(*row):
            first_positions[ngram] = min(first_positions.get(ngram, position), position)
    for doc_id, words in tokenized_rows:
        duplicate_starts = (
            position[1]
            for ngram, position in iter_ngrams(doc_id, words)
            if first_positions[ngram] < position
        )
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), kept_text.decode()))
    return result


def test_query_matches_brute_force(spark, tmp_path):
    passage = generate_prose("passage", 60).split()
    rows = [
        (i, f"{generate_prose(i)}\n{' '.join(passage[:i])}  {generate_prose(-i)}")
        for i in (60, 19, 20, 21)
    ]
    rows += [
        (-5, "\t".join(passage * 3)),
        (90, " ".join(passage).upper()),
        *build_edge_case_rows(),
    ]
    expected = [
        (*id_and_counts, digest(kept_text))
        for *id_and_counts, kept_text in deduplicate_brute_force(rows, 20)
    ]
    data_dir = write_tables(tmp_path, documents=create_df(spark, rows))
    assert_rows_equal(repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("window", [1, 3, 8])
def test_matches_brute_force_with_small_chunks_and_skewed_buckets(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "PACK_CHUNK_BYTES", 500)
    rng = random.Random(window)
    words = ["a", "b", "c", "d", "a line that a third of all share"]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=rng.randrange(30))))
        for doc_id in range(150)
    ]
    rng.shuffle(rows)
    result_df = deduplicate_substrings(
        create_df(spark, rows), window=window, bucket_bytes=64
    )
    columns = "doc_id", "n_words", "n_removed", "kept_text"
    assert_rows_equal(result_df.select(*columns), deduplicate_brute_force(rows, window))


def test_merges_spans_and_replaces_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, [(1, "a b c x a b c y b c")]), "n_words", "removed_spans"
    )
    row = deduplicate_substrings(docs_df, window=2).first()
    assert (row.kept_text, row.n_words, row.key, row["a.b"]) == (
        "a b c x y",
        10,
        "mine",
        "mine",
    )
    assert list(map(tuple, row.removed_spans)) == [(4, 7), (8, 10)]


def test_handles_empty_input_and_null_text(spark):
    assert deduplicate_substrings(create_df(spark, [])).count() == 0
    assert deduplicate_substrings(create_df(spark, [(1, None)])).first().kept_text == ""
