"""Find every pair of sets with a Jaccard similarity of at least 0.8, without comparing all pairs.

Identical sets are deduplicated first. Members are then sorted by ascending frequency, and two sets
become a candidate pair only if they share a three-member signature. There are no false negatives:

- In a matching pair, at most a fifth of a set of size n is unshared, so its first three shared
  members are within a prefix of n/5 + 3. Small sets emit a signature for every triple in it.
- A matching pair has at most one unshared member for every four shared ones, so some three shared
  members are consecutive in both sets, starting within the first 3n/5 + 1. Large sets emit a
  signature for each consecutive triple starting in that range.

Triples stay selective even for low-cardinality members, such as whole minutes.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.functions.sql import literal
from loadsluice.operators.spread import (
    salt_by_hash,
    with_group_aggregates,
    with_preceding_aggregates,
    salted_join,
    spread_join,
)
from loadsluice.session import run_concurrently, materialize

MIN_SIZE = 5
LARGE_SIZE = 20
# The largest set that can match a small set, and so must also emit small-set signatures.
_MAX_SMALL_MATCH_SIZE = (LARGE_SIZE - 1) * 5 // 4
_CHUNK_SIZE = 1024


def find_similar_sets(members: DataFrame) -> DataFrame:
    """Return the matching pairs (`set_id` < `other_id`) with their exact Jaccard `similarity`.

    `members` has a `set_id` of any orderable type, a 64-bit hash `member`, and a `block` salt that
    splits very large sets. Duplicate members are allowed. Sets with fewer than `MIN_SIZE` distinct
    members are excluded.
    """
    members = materialize(
        members.groupBy("set_id", "member").agg(expr("min(block) AS block"))
    )
    sets, frequencies = run_concurrently(
        members.sparkSession,
        [
            lambda: _with_canonical_set_ids(members),
            lambda: materialize(members.groupBy("member").count().where("count > 1")),
        ],
    )
    canonical = sets.where("set_id = original")
    canonical_members = spread_join(
        members, canonical.select("set_id", "size"), ["set_id"], "block"
    )
    signatures = materialize(_compute_signatures(canonical_members, frequencies))
    other_signatures = signatures.selectExpr(
        "signature", "set_id AS other_id", "size AS other_size"
    )
    candidates = (
        salted_join(signatures, other_signatures, ["signature"])
        .where(
            "set_id < other_id AND 5 * size >= 4 * other_size AND 5 * other_size >= 4 * size"
        )
        .drop("signature")
        .distinct()
    )
    near_matches = (
        spread_join(members, candidates, ["set_id"], "block")
        .join(members.withColumnRenamed("set_id", "other_id"), ["other_id", "member"])
        .groupBy("set_id", "other_id", "size", "other_size")
        .count()
        .where("5 * count >= 4 * (size + other_size - count)")
        .selectExpr(
            "set_id", "other_id", "count / (size + other_size - count) AS similarity"
        )
    )
    exact_matches = canonical.where("n_copies > 1").selectExpr("set_id", "set_id", "1D")
    return _expand_matches_to_duplicates(
        materialize(near_matches.union(exact_matches)), sets
    )


def _with_canonical_set_ids(members: DataFrame) -> DataFrame:
    """Return each set's `size`, plus the smallest `set_id` and count of the sets identical to it."""
    sets = materialize(
        members.groupBy("set_id")
        .agg(
            expr("count(*) AS size"),
            expr("array(bit_xor(member), bit_xor(xxhash64(member))) AS fingerprint"),
        )
        .where(f"size >= {MIN_SIZE}")
    )
    aggregates = {"original": ("min", "set_id"), "n_copies": ("sum", "1")}
    return materialize(
        with_group_aggregates(
            sets, ["size", "fingerprint"], salt_by_hash("set_id"), **aggregates
        )
    )


def _compute_signatures(members: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return `set_id`, `size` and `signature` rows. Sets are collected in chunks to bound memory."""
    with_freq = salted_join(members, frequencies, ["member"], "left")
    with_freq = materialize(with_freq.fillna(1, ["count"]))
    ranked = with_preceding_aggregates(
        with_freq, ["set_id"], ["count", "member"], rank=("sum", "1")
    )
    # Chunks overlap by two members so that no consecutive triple is lost at a chunk boundary.
    chunks = f"array_distinct(array(rank DIV {_CHUNK_SIZE}, greatest(rank - 2, 0) DIV {_CHUNK_SIZE}))"
    triples = literal(combinations(range(_MAX_SMALL_MATCH_SIZE // 5 + 3), 3))
    prefix_sigs = f"""if(size > {_MAX_SMALL_MATCH_SIZE}, array(), transform(
        filter({triples}, t -> t[2] < size DIV 5 + 3), t -> xxhash64(m[t[0]], m[t[1]], m[t[2]])))"""
    trigram_sigs = f"""if(size < {LARGE_SIZE}, array(),
        transform(slice(m, 3, size(m)), (third, i) -> xxhash64(m[i], m[i + 1], third)))"""
    return (
        ranked.fillna(0, ["rank"])
        .where("rank < 3 * size DIV 5 + 3")
        .selectExpr("*", f"explode({chunks}) AS chunk")
        .groupBy("set_id", "size", "chunk")
        .agg(expr("sort_array(collect_list(struct(rank, member))).member AS m"))
        .selectExpr(
            "set_id",
            "size",
            f"explode(concat({prefix_sigs}, {trigram_sigs})) AS signature",
        )
    )


def _expand_matches_to_duplicates(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand matches between canonical sets to their duplicates, salting heavily duplicated sets."""
    left = matches.join(
        sets.selectExpr("original AS set_id", "set_id AS a", "n_copies"), "set_id"
    )
    right = sets.selectExpr("original AS other_id", "set_id AS b")
    return (
        spread_join(
            left,
            right,
            ["other_id"],
            f"pmod(xxhash64(a), 1 + n_copies DIV {_CHUNK_SIZE // 4})",
        )
        .where("set_id != other_id OR a < b")
        .selectExpr("least(a, b) AS set_id", "greatest(a, b) AS other_id", "similarity")
    )
