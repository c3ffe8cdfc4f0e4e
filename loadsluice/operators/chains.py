"""Traverse linked nodes: from a start node to the end of its chain, or from each node to its root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.operators.spread import broadcast_if_small, salted_join
from loadsluice.session import materialize, materialize_and_count

MAX_SHORT_CHAIN_ROWS = 512


def follow_chains(
    links: DataFrame,
    keys: Sequence[str],
    start: int,
    max_short_rows: int = MAX_SHORT_CHAIN_ROWS,
) -> DataFrame:
    """Traverse each group's chain from node `start` and return one row per visited node.

    `links` has the columns `keys`, `node` (bigint), `priority` and `link`, a struct of `next_node`
    and the array `items`. Rows with a null `link` are ignored. If a node has several links, the one
    with the lowest `priority` value is used.

    The result has `keys`, `step` (zero-based), `offset` (the number of items before the node),
    `next_node`, `items` and the chain's `ending`: 'complete' if the last node has no successor,
    'broken' if its successor doesn't exist, or 'loop' if its successor was already visited.

    Groups of at most `max_short_rows` rows are collected into an array and traversed there. Larger
    groups use distributed pointer doubling.
    """
    keys = list(keys)
    long_groups = (
        links.groupBy(*keys).count().where(f"count > {max_short_rows}").select(*keys)
    )
    if long_groups.isEmpty():
        return _traverse_in_array(links, keys, start)
    long_groups, n_long = materialize_and_count(long_groups)
    long_groups = broadcast_if_small(long_groups, n_long)
    short_chains = _traverse_in_array(
        links.join(long_groups, keys, "left_anti"), keys, start
    )
    long_chains = _traverse_by_pointer_doubling(
        links.join(long_groups, keys, "left_semi"), keys, start, n_long
    )
    return short_chains.unionByName(long_chains)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` pointers to find the `root` and `depth` of each `node`.

    Every parent must exist as a node. Both results are null if the path leads into a cycle. Uses
    pointer doubling, so the number of iterations is logarithmic in the maximum depth.
    """
    state, n_unresolved = materialize_and_count(
        nodes.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS done",
        ),
        "NOT done",
    )
    prev_n_unresolved = None
    # If an iteration resolves no nodes, all remaining nodes lead into cycles.
    while n_unresolved not in (0, prev_n_unresolved):
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, done) AS ahead"
        )
        updated = salted_join(state.where("NOT done"), ancestors, ["root"]).selectExpr(
            "node", "ahead.root", "depth + ahead.depth AS depth", "ahead.done"
        )
        prev_n_unresolved = n_unresolved
        state, n_unresolved = materialize_and_count(
            state.where("done").union(updated), "NOT done"
        )
    return state.selectExpr(
        "node", "if(done, root, NULL) root", "if(done, depth, NULL) depth"
    )


def _traverse_in_array(links: DataFrame, keys: list[str], start: int) -> DataFrame:
    members = (
        "sort_array(collect_list(if(link IS NULL, NULL, struct(node, priority, link))))"
    )
    groups = links.groupBy(*keys).agg(expr(f"{members} AS members"))
    # `path` holds the one-based positions in `members` of the nodes visited so far.
    next_node = (
        f"if(size(path) = 0, {start}, element_at(successors, element_at(path, -1)))"
    )
    next_position = f"int(array_position(nodes, {next_node}))"
    path = f"""aggregate(nodes, CAST(array() AS array<int>),
        (path, _) -> if({next_position} > 0, array_union(path, array({next_position})), path))"""
    status = _termination_status(next_node, f"array_contains(nodes, {next_node})")
    cumsum = (
        f"sum(size(link.items)) OVER (PARTITION BY {', '.join(keys)} ORDER BY step)"
    )
    return (
        groups.selectExpr(
            "*", "members.node AS nodes", "members.link.next_node AS successors"
        )
        .selectExpr("*", f"{path} AS path")
        .selectExpr(*keys, "members", "path", f"{status} AS ending")
        .selectExpr("*", "posexplode(path) AS (step, place)")
        .selectExpr("*", "element_at(members, place).link AS link")
        .selectExpr(
            *keys,
            "bigint(step) step",
            f"{cumsum} - size(link.items) AS offset",
            "link.*",
            "ending",
        )
    )


def _traverse_by_pointer_doubling(
    links: DataFrame, keys: list[str], start: int, n_groups: int
) -> DataFrame:
    """Traverse long chains with distributed joins, doubling the jump distance on each iteration.

    After iteration k, `reached` holds the first 2^k nodes and `jumps` points 2^k nodes ahead.
    """
    node_keys = [*keys, "node"]
    nodes = materialize(
        links.where("link IS NOT NULL")
        .groupBy(*node_keys)
        .agg(expr("min_by(link, priority) AS link"))
        .select(*node_keys, "link.*")
    )
    jumps = nodes.selectExpr(
        *node_keys,
        "next_node AS target",
        "1L AS n_steps",
        "bigint(size(items)) AS n_items",
    )
    reached = nodes.where(f"node = {start}").selectExpr(
        *node_keys, "0L AS step", "0L AS offset"
    )
    prev_n_reached = None
    while True:
        frontier = reached.join(jumps, node_keys).selectExpr(
            *keys,
            "target AS node",
            "step + n_steps AS step",
            "offset + n_items AS offset",
        )
        reached, n_reached = materialize_and_count(
            reached.unionByName(frontier.join(nodes, node_keys, "left_semi"))
            .groupBy(*node_keys)
            .agg(expr("min(step) AS step"), expr("min(offset) AS offset"))
        )
        if n_reached == prev_n_reached:
            break
        prev_n_reached = n_reached
        next_jumps = jumps.selectExpr(
            *keys, "node AS target", "struct(target, n_steps, n_items) ahead"
        )
        jumps = materialize(
            jumps.join(next_jumps, [*keys, "target"]).selectExpr(
                *node_keys,
                "ahead.target",
                "n_steps + ahead.n_steps AS n_steps",
                "n_items + ahead.n_items AS n_items",
            )
        )
    visited = reached.join(nodes, node_keys)
    statuses = materialize(
        visited.groupBy(*keys)
        .agg(expr("max_by(next_node, step) AS node"))
        .join(reached, node_keys, "left")
        .selectExpr(
            *keys, f"{_termination_status('node', 'step IS NOT NULL')} AS ending"
        )
    )
    return visited.join(broadcast_if_small(statuses, n_groups), keys).drop("node")


def _termination_status(next_node: str, exists: str) -> str:
    return f"CASE WHEN {next_node} IS NULL THEN 'complete' WHEN {exists} THEN 'loop' ELSE 'broken' END"
