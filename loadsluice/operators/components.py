"""Connected components via alternating large-star/small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.operators.spread import BLOCK_ROWS, salted_join
from loadsluice.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting that node itself.

    `edges` has two node columns. Each iteration connects every node's neighbours to the smallest of
    them, until the graph is a star forest. A chain converges in a logarithmic number of iterations.
    Adjacency lists are aggregated rather than collected, and an iteration's joins are salted if it
    has a high-degree node.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while True:
        nodes = materialize(
            edges.selectExpr("explode(array(high, low)) AS node", "low")
            .groupBy("node")
            .agg(expr("min(low) AS smallest"), expr("count(*) AS degree"))
        )
        # In a star forest, a node with a smaller neighbour has degree 1.
        not_converged, is_skewed = nodes.selectExpr(
            "any(smallest < node AND degree > 1)", f"any(degree > {BLOCK_ROWS})"
        ).first()
        if not not_converged:
            return edges.toDF("node", "component")
        join = salted_join if is_skewed else type(edges).join
        min_by_low = nodes.selectExpr("node AS low", "smallest")
        large_star = materialize(
            join(edges, min_by_low, ["low"]).selectExpr("high", "smallest AS low")
        )
        min_by_high = large_star.groupBy("high").agg(expr("min(low) AS smallest"))
        edges = materialize(
            join(large_star, min_by_high, ["high"])
            .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
            .distinct()
        )
