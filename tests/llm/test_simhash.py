"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loadsluice.llm.queries import simhash_groups
from loadsluice.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    write_tables,
    create_df,
    build_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.llm.graphs import find_connected_components, smallest_id


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_brute_force(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


def test_groups_match_brute_force(spark, tmp_path):
    near_duplicates = [
        f"{generate_prose(i % 3, 900)} {generate_prose(i, i % 7)}" for i in range(60)
    ]
    rows = [*enumerate(near_duplicates), (70, "TWO\twords"), *build_edge_case_rows()]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = cluster_brute_force(fingerprints, 2)
    assert max(map(len, groups.values())) > 3
    expected = [
        (
            doc_id,
            f"{doc_fp:016x}",
            smallest_id(
                row[0] for row, fp in zip(rows, fingerprints) if fp in groups[doc_fp]
            ),
        )
        for (doc_id, _), doc_fp in zip(rows, fingerprints)
    ]
    assert_rows_equal(
        simhash_groups(spark, write_tables(tmp_path, documents=create_df(spark, rows))),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 8), (1, 8), (2, 8), (2, 1000), (4, 30)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, max_bucket
):
    rng, fingerprints = random.Random(distance), set()

    def flip_random_bits(bits: int, n: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n))

    center = rng.getrandbits(64)
    for i in range(300):
        fp = flip_random_bits(center, 2 + distance) if i % 2 else rng.getrandbits(64)
        fingerprints |= {
            fp - 2**63,
            flip_random_bits(fp, rng.randint(1, distance + 1)) - 2**63,
        }
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = find_hamming_edges(fingerprints_df, distance, max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == cluster_brute_force(
        fingerprints, distance
    )


def test_keeps_exactly_one_row_per_group(spark):
    a = generate_prose(1)
    b = generate_prose(2)
    c = generate_prose(3)
    rows = [
        (5, a),
        (3, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (None, c),
        (9, None),
        (8, ""),
    ]
    docs_df = add_conflicting_columns(create_df(spark, rows), "fingerprint", "leader")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, a.upper()), (7, b), (None, c), (8, "")],
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    empty_df = add_conflicting_columns(
        create_df(spark, []), "fingerprint", "component_id"
    )
    assert (
        near_duplicate_groups(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )
