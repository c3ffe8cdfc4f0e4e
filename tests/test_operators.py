"""Tests for the generic operators, below and above the size thresholds that select their algorithm."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from loadsluice.operators import spread
from loadsluice.operators.chains import find_roots, follow_chains
from loadsluice.operators.components import connected_components
from loadsluice.operators.robust import median_and_mad, sigma_clip
from loadsluice.operators.similar_sets import find_similar_sets
from tests.brute_force.quality import sigma_clipped_stats, matching_sets
from tests.compare import assert_rows_equal, rows_of


@pytest.fixture(
    params=["3 * id", "if(id < 80000, id, id * 100000000000)"], ids=["dense", "sparse"]
)
def skewed(request, spark, monkeypatch):
    """Return a skewed DataFrame with two thirds of the rows in group 0 and gaps in row_no."""
    monkeypatch.setattr(spread, "MAX_WINDOW_ROWS", 1000)
    return spark.range(90_000).selectExpr(
        "if(id % 3 = 0, id % 50, 0) k", f"{request.param} row_no"
    )


def add_row_numbers(df):
    return spread.with_row_index(df, ["k"], spread.hot_groups(df, ["k"]))


def get_max_partition_share(df) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_index_matches_window_row_number(skewed):
    window_expr = "row_number() OVER (PARTITION BY k ORDER BY row_no) - 1"
    assert_rows_equal(
        add_row_numbers(skewed), rows_of(skewed.selectExpr("*", window_expr))
    )


def test_preceding_and_group_aggregates_match_window_functions(skewed):
    aggregates = {
        f"a_{fn}": (fn, "bigint(hash(row_no))") for fn in ("sum", "min", "max")
    }
    preceding_frame = "ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    results = {
        preceding_frame: spread.with_preceding_aggregates(
            skewed, ["k"], ["row_no"], **aggregates
        ),
        "": spread.with_group_aggregates(
            skewed, ["k"], spread.salt_by_hash("row_no"), **aggregates
        ),
    }
    for frame, result_df in results.items():
        window_exprs = (
            f"{fn}({expr}) OVER (PARTITION BY k {frame})"
            for fn, expr in aggregates.values()
        )
        assert_rows_equal(result_df, rows_of(skewed.selectExpr("*", *window_exprs)))


def test_hot_key_is_distributed_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(50).selectExpr("id AS k", "id AS name")
    joined_df = spread.spread_join(skewed, lookup_df, ["k"], spread.salt_by_position())
    assert get_max_partition_share(joined_df) < 1 / 3
    assert get_max_partition_share(spread.salted_join(skewed, lookup_df, ["k"])) < 1 / 3
    assert get_max_partition_share(add_row_numbers(skewed)) < 1 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = spark.range(9000).selectExpr(
        "nullif(if(id % 4 = 0, id % 50, id % 4), 3) AS k", "id"
    )
    right_df = spark.range(2, 60).selectExpr("nullif(id % 30, 1) AS k", "id AS name")
    assert_rows_equal(
        spread.salted_join(left_df, right_df, ["k"], how),
        rows_of(left_df.join(right_df, "k", how)),
    )


@pytest.mark.parametrize("short_rows", [3, 100])
def test_sequential_and_pointer_doubling_chain_traversals_agree(spark, short_rows):
    long_path = [0, *random.Random(3).sample(range(1, 10**12), 20)]
    chains = {
        "complete": [(long_path, None), ([0], None)],
        "broken": [(long_path[:9], -7), ([0, 5], 6)],
        "loop": [(long_path[:12], long_path[4]), ([0], 0)],
    }
    links = [(-1, node, 0, (0, [1])) for node in range(1, 9)]
    expected = []
    for k, (ending, (path, last_successor)) in enumerate(
        (e, c) for e in chains for c in chains[e]
    ):
        offset = 0
        for step, (node, successor) in enumerate(
            zip(path, [*path[1:], last_successor])
        ):
            items = [step] * (step % 3)
            links.append((k, node, 1, (successor, items)))
            expected.append((k, step, offset, successor, items, ending))
            offset += len(items)
        links += [(k, 0, 0, None), (k, 0, 2, (None, [99]))]
    schema = "k int, node bigint, priority int, link struct<next_node: bigint, items: array<int>>"
    visited_df = follow_chains(
        spark.createDataFrame(links, schema), ["k"], 0, short_rows
    )
    assert_rows_equal(
        visited_df.select("k", "step", "offset", "next_node", "items", "ending"),
        expected,
    )


def test_find_roots_handles_deep_chain_and_path_into_cycle(spark):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    cycle = [(node, node + 1) for node in range(1000, 1020)] + [(1020, 1013)]
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycle
    ]
    assert_rows_equal(
        find_roots(spark.createDataFrame(chain + cycle, "node int, parent int")),
        expected,
    )


def test_connected_components_handles_path_star_and_cycle_graphs(spark):
    nodes = random.Random(4).sample(range(10_000), 400)
    path = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), n) for n in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int")), expected
    )


@pytest.mark.parametrize("small_rows", [0, 100, 10_000])
def test_robust_statistics_are_exact_for_small_and_large_groups(
    spark, monkeypatch, small_rows
):
    monkeypatch.setattr(spread, "MAX_WINDOW_ROWS", small_rows)
    rng = random.Random(5)
    groups = {
        "one": [3.0],
        "equal": [0.1] * 120,
        "even": [-1.0, 0.0, 2.0, 10.0],
        "ties": [float(rng.randrange(4)) for _ in range(301)],
        "tails": [rng.gauss(0, 1) for _ in range(400)] + [5.0, 9.0, -40.0, 900.0],
    }
    rows = [(k, x) for k, values in groups.items() for x in values]
    df = spark.createDataFrame(rows, "k string, value double")
    assert_rows_equal(
        median_and_mad(df, ["k"], small_rows),
        [
            (k, len(v), median(v), median(abs(x - median(v)) for x in v))
            for k, v in groups.items()
        ],
    )
    assert_rows_equal(
        sigma_clip(df, ["k"], 3, small_rows),
        [(k, len(v), *sigma_clipped_stats(v)) for k, v in groups.items()],
    )


def test_find_similar_sets_returns_all_pairs_at_threshold(spark):
    rng, sets = random.Random(6), []
    for size in [*range(4, 32), *range(4, 32), 60, 200, 9000]:
        original = rng.sample(range(20 * size), size)
        sets += [set(original)] * 2
        for _ in range(6):
            n_dropped = rng.randint(0, size // 5)
            n_added = (size - n_dropped) // 4 - n_dropped + rng.choice([0, 0, 1])
            shared_members = rng.sample(original, size - n_dropped)
            sets.append({*shared_members, *rng.sample(range(10**5), n_added)})
    rows = [
        (set_id, hash((m, 0.5)), m // 4096)
        for set_id, members in enumerate(sets)
        for m in members
    ]
    df = spark.createDataFrame(rows, "set_id int, member bigint, block int")
    expected = list(matching_sets(dict(enumerate(sets))))
    assert sum(similarity == 0.8 for *_, similarity in expected) > 20
    assert_rows_equal(find_similar_sets(df), expected)
