"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from loadsluice.llm import bloom
from loadsluice.llm.decontamination import drop_contaminated, find_contamination
from loadsluice.llm.queries import benchmark_overlap
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    digest,
    write_tables,
    create_df,
    build_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_contamination_brute_force(docs: list[tuple], items: list[tuple]):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        joined_ids = ",".join(sorted(map(str, matched_ids)))
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest(
            joined_ids
        ), bool(hit_positions)


@pytest.mark.parametrize("filter_cells", [bloom.MAX_CELLS, 16])
def test_query_matches_brute_force_regardless_of_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, filter_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    item_words = generate_prose("item", 30).split()
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (10, " ".join(item_words[5:20])),
    ]
    items += [
        (2, "two, words"),
        (3, "X"),
        (4, "same " * 12),
        (5, None),
        (6, "?!"),
        (7, "àé"),
    ]
    items += [
        (8, "one two three four five six"),
        (None, generate_prose("nameless", 15)),
    ]
    docs = [
        (i, f"{generate_prose(i)} {' -- '.join(item_words[i:2 * i]).upper()}")
        for i in (9, 10, 15)
    ]
    docs += [
        (20, " ".join(item_words)),
        (21, " ".join(item_words[9::-1])),
        (22, "one two three four five"),
    ]
    docs += [(23, "six"), (24, "One-two-three-four-five-six!"), *build_edge_case_rows()]
    data_dir = write_tables(
        tmp_path,
        documents=create_df(spark, docs),
        benchmark=create_df(spark, items, ITEM_SCHEMA),
    )
    assert_rows_equal(
        benchmark_overlap(spark, data_dir), find_contamination_brute_force(docs, items)
    )


def test_reports_spans_and_drops_contaminated_rows_with_conflicting_columns(spark):
    items_df = create_df(spark, [("q", "b c d")], "item_id string, text string")
    rows = [
        (1, "a b c d e c d"),
        (1, "clean"),
        (1, "clean"),
        (None, "b c"),
        (None, None),
    ]
    docs_df = add_conflicting_columns(create_df(spark, rows), "n_hit", "shingle")
    row = find_contamination(docs_df, items_df, window=2).where("n_words = 7").first()
    assert (row.n_hit, row.item_ids, row.shingle) == (5, ["q"], "mine")
    assert list(map(tuple, row.hit_spans)) == [(1, 4), (5, 7)]
    clean_df = drop_contaminated(docs_df, items_df, window=2)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )


def test_handles_empty_inputs(spark):
    docs_df = create_df(spark, [(1, "a b")])
    items_df = create_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).count() == 0
    assert_rows_equal(
        find_contamination(docs_df, items_df.limit(0)), [(1, "a b", 2, 0, [], [])]
    )
