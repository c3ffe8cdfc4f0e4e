"""Exact robust statistics per group: median, median absolute deviation (MAD) and sigma clipping.

These need multiple passes over a group's values. Small groups are collected into a single array and
processed there. Large groups are never collected and use additional distributed passes instead.
`values` has the group keys and a double column `value`, and should be materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.operators.flat_map import flat_map
from loadsluice.operators.spread import broadcast_if_small, with_preceding_aggregates
from loadsluice.session import materialize, materialize_and_count, union

SMALL_GROUP_ROWS = 200_000
# Prevents floating-point error from dropping a value that lies exactly on a clipping bound.
CLIP_EPSILON = 1e-9


def median_and_mad(
    values: DataFrame, keys: Sequence[str], max_small_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Compute each group's `n_values`, `median` and median absolute deviation (`spread`)."""
    keys = list(keys)

    def median_expr(sorted_col: str) -> str:
        return f"({sorted_col}[int((n_values - 1) DIV 2)] + {sorted_col}[int(n_values DIV 2)]) / 2"

    def compute_in_memory(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(
                expr("count(*) AS n_values"),
                expr("sort_array(collect_list(value)) ordered"),
            )
            .selectExpr("*", f"{median_expr('ordered')} AS median")
            .selectExpr(
                "*", "sort_array(transform(ordered, x -> abs(x - median))) AS distances"
            )
            .selectExpr(
                *keys, "n_values", "median", f"{median_expr('distances')} AS spread"
            )
        )

    def compute_distributed(df: DataFrame, n_groups: int) -> DataFrame:
        medians = _ranked_median(df, keys, "median")
        join_keys = [*keys, "n_values"]
        deviations = df.join(
            broadcast_if_small(medians, n_groups), join_keys
        ).selectExpr(*join_keys, "abs(value - median) AS value")
        return medians.join(_ranked_median(deviations, keys, "spread"), join_keys)

    return _apply_by_group_size(
        values, keys, max_small_rows, compute_in_memory, compute_distributed
    )


def sigma_clip(
    values: DataFrame,
    keys: Sequence[str],
    sigmas: float,
    max_small_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Drop values more than `sigmas` standard deviations from the mean, iterating to convergence.

    Returns each group's `n_values`, `n_kept`, and the `mean` and population standard `deviation` of
    the remaining values.
    """
    keys = list(keys)

    def clip_group(group: dict) -> Iterator[dict]:
        inliers = np.sort(group["members"])
        while (
            is_outlier := abs(inliers - inliers.mean())
            > sigmas * inliers.std() + CLIP_EPSILON
        ).any():
            inliers = inliers[~is_outlier]
        yield {key: group[key] for key in keys} | {
            "n_values": len(group["members"]),
            "n_kept": len(inliers),
            "mean": inliers.mean(),
            "deviation": inliers.std(),
        }

    def compute_in_memory(df: DataFrame) -> DataFrame:
        stats_schema = "n_values bigint, n_kept bigint, mean double, deviation double"
        schema = f"{df.select(*keys).schema.toDDL()}, {stats_schema}"
        groups = df.groupBy(*keys).agg(expr("collect_list(value) AS members"))
        return flat_map(groups, clip_group, schema)

    def compute_distributed(df: DataFrame, n_groups: int) -> DataFrame:
        df = materialize(df)
        threshold = f"({sigmas} * stddev_pop(value) + {CLIP_EPSILON})"
        bounds = (
            df.select(*keys, "n_values")
            .distinct()
            .selectExpr(
                *keys,
                "n_values + 1 AS n_before",
                "double('-inf') AS low",
                "double('inf') AS high",
            )
        )
        converged, n_unconverged = [], None
        while n_unconverged != 0:
            state, n_unconverged = materialize_and_count(
                df.join(broadcast_if_small(bounds, n_groups), keys)
                .where("value BETWEEN low AND high")
                .groupBy(*keys, "n_values", "n_before", "low", "high")
                .agg(
                    expr("count(*) AS n_kept"),
                    expr("avg(value) AS mean"),
                    expr("stddev_pop(value) AS deviation"),
                    expr(f"greatest(low, avg(value) - {threshold}) AS next_low"),
                    expr(f"least(high, avg(value) + {threshold}) AS next_high"),
                ),
                "n_kept < n_before",
            )
            converged.append(state.where("n_kept = n_before"))
            bounds = state.where("n_kept < n_before").selectExpr(
                *keys, "n_kept AS n_before", "next_low AS low", "next_high AS high"
            )
        return union(converged).select(*keys, "n_values", "n_kept", "mean", "deviation")

    return _apply_by_group_size(
        values, keys, max_small_rows, compute_in_memory, compute_distributed
    )


def _apply_by_group_size(
    values: DataFrame,
    keys: list[str],
    max_small_rows: int,
    small_fn: Callable,
    large_fn: Callable,
) -> DataFrame:
    """Apply `small_fn` to groups of at most `max_small_rows` rows and `large_fn` to the rest.

    `large_fn` receives the rows with their group size in `n_values`, and the number of large groups.
    """
    values = values.select(*keys, "value")
    sizes = values.groupBy(*keys).agg(expr("count(*) AS n_values"))
    large_groups, n_large = materialize_and_count(
        sizes.where(f"n_values > {max_small_rows}")
    )
    if not n_large:
        return small_fn(values)
    large_groups = broadcast_if_small(large_groups, n_large)
    small_results = small_fn(values.join(large_groups, keys, "left_anti"))
    return small_results.unionByName(large_fn(values.join(large_groups, keys), n_large))


def _ranked_median(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Compute each group's exact median from the cumulative counts of its distinct values."""
    value_counts = materialize(df.groupBy(*keys, "n_values", "value").count())
    return materialize(
        with_preceding_aggregates(
            value_counts, keys, ["value"], n_below=("sum", "count")
        )
        .fillna(0, ["n_below"])
        .where("n_below <= n_values DIV 2 AND n_below + count > (n_values - 1) DIV 2")
        .groupBy(*keys, "n_values")
        .agg(expr(f"(min(value) + max(value)) / 2 AS {output_col}"))
    )
