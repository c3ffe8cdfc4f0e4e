"""Changes between submissions: record diffs, load lineage and header drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.operators.chains import find_roots
from loadsluice.operators.spread import (
    salt_by_hash,
    salt_by_position,
    with_group_aggregates,
    with_preceding_aggregates,
    salted_join,
    spread_join,
)
from loadsluice.sources import PART, DriftingFeeds, Workbooks, read_inputs, read_table
from loadsluice.sources.loads import (
    LOAD_COLUMNS,
    unpivot_load_pairs,
    find_resubmissions,
)


def resubmission_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the workbook records added, removed or changed since the previous load.

    Rows are matched by key and compared by raw cell text, so reordering them within a tab is not a
    change. Only tabs that are readable in both loads are compared.
    """
    inputs = read_inputs(spark, folder)
    workbooks = Workbooks(inputs)
    pairs = find_resubmissions(inputs["loads"].select(*LOAD_COLUMNS)).select(
        "load_id", "previous_load_id"
    )
    diff_key = ["later_load_id", "previous_load_id", "source_name", "tab_name"]
    tabs = (
        workbooks.readable(unpivot_load_pairs(pairs))
        .selectExpr(
            "*", f"count(*) OVER (PARTITION BY {', '.join(diff_key)}) AS n_sides"
        )
        .where("n_sides = 2")
    )
    change_kind_expr = """CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed'
        ELSE 'changed' END AS change_kind"""
    return (
        spread_join(workbooks.texts(), tabs, PART, salt_by_position())
        .groupBy(*diff_key, *(f"text_{position}" for position in workbooks.positions))
        .agg(
            expr("count_if(NOT is_later) AS earlier"),
            expr("count_if(is_later) AS later"),
        )
        .groupBy(*diff_key, "text_1")
        .agg(
            expr("sum(earlier) AS n_before"),
            expr("sum(later) AS n_after"),
            expr("any(earlier != later) AS differs"),
        )
        .where("differs")
        .selectExpr(
            "later_load_id AS load_id",
            "source_name",
            "tab_name",
            "text_1 AS record_key",
            "previous_load_id",
            change_kind_expr,
            "n_before",
            "n_after",
        )
    )


def resubmission_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every load along `replaces_load_id` back to the original submission.

    Root, depth and family size are null when the chain reaches a circular reference.
    """
    loads = read_table(spark, folder, "loads")
    parents = loads.selectExpr("load_id AS replaces_load_id", "load_id AS parent")
    # Loads without a parent join on their own ID to avoid skew from null join keys.
    edges = loads.selectExpr(
        "load_id",
        "replaces_load_id AS named",
        "nvl(replaces_load_id, load_id) AS replaces_load_id",
    )
    nodes = salted_join(edges, parents, ["replaces_load_id"], "left").selectExpr(
        "load_id AS node", "nvl2(named, parent, NULL) AS parent"
    )
    # A load in a circular chain has no root. Use its own ID, which cannot be another load's root.
    lineage = find_roots(nodes).selectExpr("*", "coalesce(root, node) AS family")
    replaced_loads = (
        loads.where("replaces_load_id != load_id")
        .selectExpr("replaces_load_id AS node", "true AS is_replaced")
        .distinct()
    )
    return (
        with_group_aggregates(
            lineage,
            ["family"],
            salt_by_hash("node"),
            family_size=("sum", "nvl2(root, 1, NULL)"),
        )
        .join(replaced_loads, "node", "left")
        .selectExpr(
            "node AS load_id",
            "root AS root_load_id",
            "int(depth) AS depth",
            "family_size",
            "is_replaced IS TRUE AS is_replaced",
        )
    )


def header_drift_history(spark: SparkSession, folder: str) -> DataFrame:
    """List each division's directory header changes and whether the spec tolerates them."""
    inputs = read_inputs(spark, folder)
    feeds = DriftingFeeds(inputs)
    headers = feeds.files.join(inputs["loads"], "load_id").select(
        *LOAD_COLUMNS, "source_name", "header"
    )
    order_by = ["cycle_no", "opened_at", "load_id"]
    return (
        with_preceding_aggregates(
            headers,
            ["division_id", "source_name"],
            order_by,
            old=("max", f"struct({', '.join(order_by)}, header)"),
        )
        .where("header != old.header")
        .selectExpr(
            "load_id",
            "division_id",
            "old.load_id AS previous_load_id",
            "header",
            "sort_array(array_except(header, old.header)) AS added",
            "sort_array(array_except(old.header, header)) AS removed",
            "array_intersect(header, old.header) != array_intersect(old.header, header) reordered",
            f"{feeds.is_tolerated} AS tolerated",
        )
    )
