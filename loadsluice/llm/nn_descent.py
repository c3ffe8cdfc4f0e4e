"""Find near-duplicate embeddings with a k-NN graph refined by NN-descent (Dong et al., WWW 2011).

Identical vectors are deduplicated into one node. Neighbour lists are seeded from the leaves of
random projection trees. Each iteration then runs a local join, comparing every node's neighbours
and reverse neighbours with each other to generate candidates. Edges whose cosine similarity is at
or above the threshold are called links. A list that is full of links is saturated and doubles in
capacity. Its node also takes part in the local join of its hub, the lowest-id node close enough to
share a linked neighbour, so a dense cluster is compared around one node rather than every member.

List capacity is capped, because a cluster of near duplicates would otherwise store all its pairs.
Around nodes that reach the cap, links are instead counted exactly, tile by tile, and each task
emits only counts and spanning star edges. Finally, an audit estimates recall by comparing a sample
of nodes against all nodes, and the search repeats with new trees while recall is below the target.
The sample grows until it contains enough nodes with links for a reliable estimate.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    nvl,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from loadsluice.functions.sql import is_in
from loadsluice.llm.batches import (
    Columns,
    as_matrix,
    map_chunks,
    map_groups,
    map_partitions,
    find_run_offsets,
)
from loadsluice.llm.forests import build_star_edges
from loadsluice.llm.text_arrays import mix64
from loadsluice.operators.components import connected_components
from loadsluice.operators.spread import salted_join
from loadsluice.session import materialize, materialize_and_count

_CANDIDATES_SCHEMA = "node bigint, other bigint, cosine double"
_EDGES_SCHEMA = "node bigint, other bigint, n bigint"
_CODE_BITS = 48
_AUDIT_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Each iteration uses the top `sampled` of each list's `neighbours`.

    The recall audit samples blocks of `audit_size` nodes until `min_audited` of them have links or
    no nodes remain. Each block is compared with all nodes, so the audit stops with a warning after
    `max_audit_blocks`. None removes that limit, so a table without links has all pairs compared.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 64
    sampled: int = 4
    trees: int = 12
    leaf_size: int = 128
    tile_size: int = 512
    audit_size: int = 2048
    target_recall: float = 0.995
    max_plantings: int = 4
    min_audited: int = 100
    max_audit_blocks: int | None = 512

    @property
    def reach(self) -> float:
        """The minimum cosine similarity of two vectors that can both be linked to a third."""
        return math.cos(min(2 * math.acos(self.threshold), math.pi))


def group_similar_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` and `kept`, and the overall `audited_recall`.

    Rows are compared only if they have the same non-null label and vector dimension. A vector that
    is null, empty, zero or has a null or non-finite element gets no links. Identical vectors,
    including duplicate rows, are linked to each other. `component_id` is the smallest id in the
    connected component, and is null only if all its ids are null. Other columns are ignored.
    `audited_recall` is null if the audit found no links and didn't cover every vector.
    """
    vector_type = vectors.schema[vector_col].dataType.simpleString()
    vector = col(vector_col).cast(
        vector_type if vector_type == "array<float>" else "array<double>"
    )
    label = col(label_col) if label_col else lit(0)
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda x: F.abs(x) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    content_hash = struct(
        xxhash64(label, vector).alias("a"), xxhash64(vector, label).alias("b")
    )
    rows = vectors.select(
        col(id_col).alias("id"),
        when(is_valid, content_hash).alias("content"),
        xxhash64(label, size(vector)).alias("space"),
        vector.alias("vector"),
    )
    nodes = materialize(
        rows.where("content IS NOT NULL")
        .groupBy("content", "space")
        .agg(
            *map(
                expr,
                ["first(vector) AS vector", "count(*) AS copies", "min(id) AS first"],
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )
    edges, recall = _run_nn_descent(
        nodes.select("node", "space", "vector", "copies"), descent
    )
    node_components = materialize(
        nodes.join(edges.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .join(_find_components(edges), "node", "left")
        .selectExpr(
            "content", "first", "nvl(n, 0) + copies - 1 n", "nvl(component, node) root"
        )
    )
    representatives = node_components.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    groups = salted_join(node_components, representatives, ["root"])
    return salted_join(
        rows.select("id", "content"), groups, ["content"], "left"
    ).select(
        col("id").alias(id_col),
        nvl("n", lit(0)).alias("n_links"),
        nvl("leader", "id").alias("component_id"),
        nvl("leader", "id").eqNullSafe(col("id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _run_nn_descent(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Run NN-descent within each `space`. Return the `_build_edges` result and estimated recall."""
    graph = nodes.selectExpr("node", "node AS other", "1D AS cosine").limit(0)
    for attempt in range(descent.max_plantings):
        graph = _update_graph(
            graph, _generate_seed_candidates(nodes, descent, attempt), descent
        )[0]
        n_changes = 1
        while n_changes:
            graph, n_changes = _update_graph(
                graph, _run_local_joins(nodes, graph, descent), descent
            )
        edges = _build_edges(nodes, graph, descent)
        recall = _estimate_recall(nodes, edges, descent, attempt)
        if recall is not None and recall >= descent.target_recall:
            break
    else:
        outcome = (
            "an unknown recall"
            if recall is None
            else f"an audited recall of {recall:.3f}"
        )
        warnings.warn(f"NN-descent stopped at {outcome}", stacklevel=3)
    return edges, recall


def _generate_seed_candidates(
    nodes: DataFrame, descent: NNDescentConfig, attempt: int
) -> DataFrame:
    """Generate candidates from tree leaves: runs of nodes sorted by random-hyperplane hash."""
    # The first few hyperplanes partition a space into multi-leaf branches, spread across tasks.
    depth_expr = (
        f"int(greatest(ceil(log2(count / {8 * descent.leaf_size})), 0)) AS depth"
    )
    depths = nodes.groupBy("space").count().selectExpr("space", depth_expr)
    vector_type = nodes.schema["vector"].dataType.simpleString()
    assignments = map_chunks(
        salted_join(nodes, depths, ["space"]),
        partial(_assign_tree_branches, trees=descent.trees, seed=attempt),
        f"branch bigint, code bigint, node bigint, vector {vector_type}",
    )
    # Hyperplanes don't separate a dense cluster, so split skewed branches by salting.
    max_branch_size = 32 * descent.leaf_size
    skewed_branches = (
        assignments.groupBy("branch").count().where(f"count > {max_branch_size}")
    )
    salt_counts = skewed_branches.selectExpr(
        "branch", f"ceil(count / {max_branch_size}) AS parts"
    )
    skewed_branches, n_skewed = materialize_and_count(salt_counts)
    if n_skewed:
        assignments = salted_join(
            assignments, skewed_branches, ["branch"], "left"
        ).withColumn(
            "branch",
            expr("xxhash64(branch, pmod(xxhash64(node, branch), nvl(parts, 1)))"),
        )
    sorted_nodes = assignments.repartition("branch").sortWithinPartitions(
        "branch", "code", "node"
    )
    return map_partitions(
        sorted_nodes,
        partial(_generate_leaf_candidates, descent=descent),
        _CANDIDATES_SCHEMA,
    )


def _run_local_joins(
    nodes: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Generate candidate pairs within each neighbourhood that has a member marked `is_fresh`."""
    memberships = graph.where(
        f"rank <= {descent.sampled} AND NOT is_dense OR is_hub"
    ).selectExpr(
        "stack(3, other, node, other, other, node, other) AS (pivot, node)",
        "if(is_hub, n_links, 0) AS n_links",
        "is_fresh",
    )
    agg_exprs = [expr("max(n_links) AS n_links"), expr("any(is_fresh) AS is_fresh")]
    members = materialize(memberships.groupBy("pivot", "node").agg(*agg_exprs))
    # Compare all pairs where neighbour lists are growing. Elsewhere, compare only within blocks.
    is_growing = (
        f"n_links >= {descent.neighbours} AND n_links < {descent.max_neighbours}"
    )
    pivots = (
        members.groupBy("pivot")
        .agg(expr("count(*) AS size"), *agg_exprs)
        .where("is_fresh AND size > 1")
        .selectExpr("pivot", "size", f"{is_growing} AS all_meet")
    )
    min_cosines = graph.where("rank = capacity").selectExpr("node", "cosine AS floor")
    active_members = materialize(
        salted_join(members.select("pivot", "node"), pivots, ["pivot"])
    )
    member_vectors = salted_join(
        active_members,
        nodes.join(min_cosines, "node", "left").fillna(-2, "floor"),
        ["node"],
    )
    generate_candidates = partial(_generate_tile_candidates, descent=descent)
    return map_groups(
        _build_tiles(member_vectors, descent),
        "tile",
        generate_candidates,
        _CANDIDATES_SCHEMA,
    )


def _build_tiles(members: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Hash the `size` members of each `pivot` into blocks, and pair all blocks if `all_meet`."""
    return (
        members.selectExpr("*", f"ceil(size / {descent.tile_size}) AS n_blocks")
        .selectExpr("*", "pmod(xxhash64(node, pivot), n_blocks) AS block")
        .selectExpr(
            "*",
            "explode(if(all_meet, sequence(0L, n_blocks - 1), array(block))) AS met",
        )
        .selectExpr(
            "xxhash64(space, pivot, least(block, met), greatest(block, met)) AS tile",
            "int(sign(block - met)) AS side",
            *members.drop("space", "pivot", "size", "all_meet").columns,
        )
    )


def _update_graph(
    graph: DataFrame, candidates: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, int]:
    """Merge `candidates` into the graph, keeping each node's hub and nearest neighbours.

    Saturated lists double in capacity. Return the graph and the number of new links and hubs.
    """
    existing_edges = graph.selectExpr("node", "other", "cosine", "false AS is_new")
    k = descent.neighbours
    max_k = descent.max_neighbours
    rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "other")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity_expr = f"{k} * pow(2, floor(log2(greatest(2 * n_links / {k}, 1)) + 1e-9))"
    return materialize_and_count(
        existing_edges.union(candidates.withColumn("is_new", lit(True)))
        .repartition("node")
        .groupBy("node", "other")
        .agg(expr("max(cosine) AS cosine"), expr("every(is_new) AS is_new"))
        .withColumn("is_link", col("cosine") >= descent.threshold)
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "n_links": count_if("is_link").over(node_window),
                "n_old_links": count_if(expr("is_link AND NOT is_new")).over(
                    node_window
                ),
                "hub": F.min(when(col("cosine") >= descent.reach, col("other"))).over(
                    node_window
                ),
            }
        )
        .withColumn("capacity", expr(f"int(least({capacity_expr}, {max_k}))"))
        .where("rank <= capacity OR other = hub")
        .selectExpr(
            "* EXCEPT (hub, n_old_links)",
            "other <=> hub AS is_hub",
            f"n_links >= {max_k} AS is_dense",
            f"is_new OR other <=> hub AND n_old_links < {k} AND n_links >= {k} AS is_fresh",
        ),
        "is_new AND is_link AND NOT is_dense OR is_hub AND is_fresh",
    )


def _build_edges(
    nodes: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Build edges from `node` to `other`, each contributing `n` to the link count of `node`."""
    directed_links = graph.where("is_link").select("node", "other")
    links = directed_links.union(directed_links.select("other", "node")).distinct()
    dense_nodes = graph.where("is_dense AND rank = 1").selectExpr(
        "node AS other", "true AS meets_dense"
    )
    if dense_nodes.isEmpty():
        weights = nodes.selectExpr("node AS other", "copies AS n")
        return materialize(salted_join(links, weights, ["other"]))

    flagged_edges = salted_join(
        graph.where("is_link OR is_hub"), dense_nodes, ["other"], "left"
    )
    dense_edges = materialize(
        flagged_edges.where("is_dense OR meets_dense").select("node", "other")
    )
    components = _find_components(dense_edges).toDF("node", "pivot")
    regions = components.union(components.select("pivot", "pivot").distinct())
    node_regions = materialize(nodes.join(regions, "node", "left"))
    sizes = regions.groupBy("pivot").agg(
        expr("count(*) AS size"), expr("true AS all_meet")
    )
    tiles = _build_tiles(
        salted_join(node_regions.where("pivot IS NOT NULL"), sizes, ["pivot"]), descent
    )
    tile_edges = map_groups(
        tiles, "tile", partial(_generate_tile_edges, descent=descent), _EDGES_SCHEMA
    )

    endpoints = node_regions.selectExpr(
        "node AS other", "copies AS n", "pivot AS other_pivot"
    )
    weighted_links = salted_join(
        salted_join(links, endpoints, ["other"]), regions, ["node"], "left"
    )
    remaining_edges = weighted_links.where("(pivot = other_pivot) IS NOT TRUE").select(
        tile_edges.columns
    )
    return materialize(tile_edges.union(remaining_edges))


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components. Materialize `edges` first so task retries emit the same stars."""

    def to_star_edges(rows: pa.RecordBatch) -> Iterator[Columns]:
        yield build_star_edges(rows["node"].to_numpy(), rows["other"].to_numpy())

    return connected_components(
        map_chunks(edges.select("node", "other"), to_star_edges, "a long, b long")
    )


def _estimate_recall(
    nodes: DataFrame, edges: DataFrame, descent: NNDescentConfig, seed: int
) -> float | None:
    """Return the mean per-node recall over the sampled nodes that have true links.

    If no sampled node has links, return 1 if all nodes were sampled, and None otherwise.
    """
    # Hashing one 64-bit value is collision-free, so the hash is safe for keyset pagination.
    remaining = hashed_nodes = nodes.withColumn("lot", xxhash64("node", lit(seed)))
    recalls = []
    n_blocks = 0
    n_remaining = nodes.count()
    while n_remaining and len(recalls) < descent.min_audited:
        if n_blocks == descent.max_audit_blocks:
            warnings.warn(
                f"the audit met only {len(recalls)} vectors with links", stacklevel=4
            )
            break
        probes = remaining.orderBy("lot").limit(descent.audit_size).toArrow()
        recalls += _compute_probe_recalls(nodes, edges, probes, descent)
        remaining = hashed_nodes.where(col("lot") > max(probes["lot"].to_pylist()))
        n_blocks = n_blocks + 1
        n_remaining = n_remaining - len(probes)
    if recalls:
        return sum(recalls) / len(recalls)
    return None if n_remaining else 1.0


def _compute_probe_recalls(
    nodes: DataFrame, edges: DataFrame, probes: pa.Table, descent: NNDescentConfig
) -> list[float]:
    """Compute recall against a brute-force search for each of the `probes` that has true links."""
    probes_by_space = {
        rows["space"][0].as_py(): (rows["node"].to_numpy(), as_matrix(rows["vector"]))
        for batch in probes.combine_chunks().to_batches()
        for rows in _group_by_value(batch, batch["space"].to_numpy())
    }

    def count_true_links(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in _group_by_value(batch, batch["space"].to_numpy()):
            if sample := probes_by_space.get(rows["space"][0].as_py()):
                is_link = (
                    _cosine_similarity(sample[1], as_matrix(rows["vector"]))
                    >= descent.threshold
                )
                is_link &= sample[0][:, None] != rows["node"].to_numpy()
                counts = is_link @ rows["copies"].to_numpy()
                yield sample[0][counts > 0], counts[counts > 0]

    probe_edges = edges.where(is_in("node", probes["node"].to_pylist()))
    found_counts = dict(probe_edges.groupBy("node").sum("n").collect())
    partial_counts = map_chunks(
        nodes, count_true_links, "node bigint, n bigint", _AUDIT_CHUNK_BYTES
    )
    true_counts = partial_counts.groupBy("node").sum("n")
    return [min(found_counts.get(node, 0) / n, 1) for node, n in true_counts.collect()]


def _assign_tree_branches(
    batch: pa.RecordBatch, trees: int, seed: int
) -> Iterator[Columns]:
    for rows in _group_by_value(batch, batch["vector"].value_lengths().to_numpy()):
        vectors = _rescale_vectors(as_matrix(rows["vector"]))
        spaces = rows["space"].to_numpy()
        for tree in range(trees):
            rng = np.random.default_rng([seed, tree])
            hyperplanes = rng.normal(size=(vectors.shape[1], _CODE_BITS))
            codes = (vectors @ hyperplanes > 0) @ (1 << np.arange(_CODE_BITS))
            prefixes = (codes >> _CODE_BITS - rows["depth"].to_numpy()) * trees + tree
            branches = spaces ^ mix64(prefixes.view(np.uint64)).view(np.int64)
            yield branches, codes, rows["node"], rows["vector"]


def _generate_leaf_candidates(
    batches: Iterator[pa.RecordBatch], descent: NNDescentConfig
) -> Iterator[Columns]:
    for rows in batches:
        candidates = []
        for start, end in pairwise(find_run_offsets(rows["branch"].to_numpy())):
            for leaf_start in range(start, end, descent.leaf_size):
                leaf = rows[leaf_start : min(leaf_start + descent.leaf_size, end)]
                ids = leaf["node"].to_numpy()
                vectors = as_matrix(leaf["vector"])
                candidates.append(
                    _select_candidates(
                        ids, _pairwise_cosine_similarity(vectors), descent
                    )
                )
        yield [np.concatenate(column) for column in zip(*candidates)]


def _compute_tile_cosines(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's row slice and cosine matrix, masking pairs that belong to other tiles."""
    values = rows["vector"].values.to_numpy()
    offsets = rows["vector"].offsets.to_numpy()
    sides = rows["side"].to_numpy()
    for start, end in pairwise(bounds):
        vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        cosines = _pairwise_cosine_similarity(vectors)
        cosines[sides[start:end, None] * sides[start:end] > 0] = -np.inf
        yield slice(start, end), cosines


def _generate_tile_candidates(
    rows: pa.RecordBatch, bounds: np.ndarray, descent: NNDescentConfig
) -> Iterator[Columns]:
    nodes = rows["node"].to_numpy()
    min_cosines = rows["floor"].to_numpy()
    candidates = [
        _select_candidates(nodes[tile], cosines, descent, min_cosines[tile])
        for tile, cosines in _compute_tile_cosines(rows, bounds)
    ]
    yield [np.concatenate(column) for column in zip(*candidates)]


def _generate_tile_edges(
    rows: pa.RecordBatch, bounds: np.ndarray, descent: NNDescentConfig
) -> Iterator[Columns]:
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    for tile, cosines in _compute_tile_cosines(rows, bounds):
        ids = nodes[tile]
        is_link = cosines >= descent.threshold
        yield ids, ids, is_link @ copies[tile]
        children, roots = build_star_edges(*np.nonzero(np.triu(is_link)))
        yield ids[children], ids[roots], np.zeros(len(children), np.int64)


def _select_candidates(
    ids: np.ndarray,
    cosines: np.ndarray,
    descent: NNDescentConfig,
    min_cosines: np.ndarray | None = None,
) -> Columns:
    """Select each node's hub and nearest neighbours as candidates.

    With `min_cosines`, also select links, and require non-hub candidates to exceed that minimum.
    """
    row_indices = np.arange(len(ids))

    def top_k_mask(k: int) -> np.ndarray:
        mask = np.zeros(cosines.shape, bool)
        k = min(k, len(ids) - 1)
        mask[row_indices[:, None], np.argpartition(-cosines, k, axis=1)[:, :k]] = True
        return mask

    is_selected = top_k_mask(descent.neighbours)
    if min_cosines is not None:
        is_selected |= (cosines >= descent.threshold) & top_k_mask(
            descent.max_neighbours
        )
        is_selected &= cosines > min_cosines[:, None]
    is_hub_candidate = cosines >= descent.reach
    hubs = np.where(is_hub_candidate, ids, np.iinfo(np.int64).max).argmin(axis=1)
    is_selected[row_indices, hubs] |= is_hub_candidate[row_indices, hubs]
    node, other = np.nonzero(is_selected)
    return ids[node], ids[other], cosines[node, other]


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (
        left @ right.T / np.sqrt(np.outer((left * left).sum(1), (right * right).sum(1)))
    )


def _pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    cosines = _cosine_similarity(vectors, vectors)
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale so squares can't overflow. Power-of-two scaling is lossless."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _group_by_value(
    rows: pa.RecordBatch, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(values, stable=True)
    return (
        rows.take(order[start:end])
        for start, end in pairwise(find_run_offsets(values[order]))
    )
