"""Anomaly detection for quantities that pass the static range checks.

All analyses use the latest load of each division and cycle, regardless of its verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.operators.robust import median_and_mad, sigma_clip
from loadsluice.operators.similar_sets import find_similar_sets
from loadsluice.operators.spread import salt_by_position, spread_join
from loadsluice.session import materialize
from loadsluice.sources import PART, Inputs, Workbooks, read_inputs
from loadsluice.sources.loads import get_latest_loads


def get_latest_quantities(inputs: Inputs) -> DataFrame:
    """Return the latest loads' records that have a `canonical` amount, with division and cycle."""
    records = Workbooks.with_units(inputs).records(
        get_latest_loads(inputs["loads"]), numbered=False
    )
    return records.where("canonical IS NOT NULL")


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each plant's monthly quantity distribution from all earlier months.

    `distance` is the total variation distance, from 0 to 1, between histograms with log2 bins.
    """
    inputs = read_inputs(spark, folder)
    workbooks = Workbooks.with_units(inputs)
    # floor(log2) can be off by one near a power of two. Values <= 0 get a separate null bin.
    approx_bin = "floor(log2(canonical))"
    bin_no = f"{approx_bin} - int(pow(2, {approx_bin}) > canonical) + int(pow(2, {approx_bin} + 1) <= canonical)"
    plant_keys = "source_name, tab_name"
    baseline_frame = (
        "ORDER BY cycle_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # Both histograms sum to 1, so the positive differences add up to half the L1 distance.
    positive_diff = "greatest(n / n_values - try_divide(n_earlier, n_baseline), 0D)"
    return (
        workbooks.rows.where("canonical IS NOT NULL")
        .groupBy(*PART, expr(f"{bin_no} AS bin_no"))
        .count()
        .join(workbooks.readable(get_latest_loads(inputs["loads"])), PART)
        .groupBy("source_name", "tab_name", "cycle_no", "bin_no")
        .agg(expr("sum(count) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {plant_keys} {baseline_frame}) AS n_baseline",
            f"sum(n) OVER (PARTITION BY {plant_keys}, bin_no {baseline_frame}) AS n_earlier",
            f"sum(n) OVER (PARTITION BY {plant_keys}, cycle_no) AS n_values",
        )
        .fillna(0, ["n_baseline", "n_earlier"])
        .groupBy("source_name", "tab_name", "cycle_no", "n_values", "n_baseline")
        .agg(
            expr(
                f"if(n_baseline = 0, NULL, least(sum({positive_diff}), 1D)) AS distance"
            )
        )
    )


def value_outliers(
    spark: SparkSession, folder: str, max_score: float = 10, min_values: int = 20
) -> DataFrame:
    """Flag outliers per division, source and plant using the median absolute deviation (MAD)."""
    group_keys = ["division_id", "source_name", "tab_name"]
    values = materialize(
        get_latest_quantities(read_inputs(spark, folder)).selectExpr(
            "division_id", *PART, "row_no", "record_key", "canonical AS value"
        )
    )
    group_stats = materialize(median_and_mad(values, group_keys))
    return (
        spread_join(
            values,
            group_stats.where(f"n_values >= {min_values}"),
            group_keys,
            salt_by_position(),
        )
        .selectExpr(
            *PART,
            "row_no",
            "record_key",
            "value AS canonical",
            "median AS typical",
            "spread",
            "try_divide(value - median, spread) AS score",
        )
        .where(f"abs(score) - {max_score} > 1e-9")
    )


def suggested_bounds(spark: SparkSession, folder: str, sigmas: float = 3) -> DataFrame:
    """Suggest range limits per division and source by sigma clipping on a log scale."""
    group_keys = ["division_id", "source_name"]
    quantities = get_latest_quantities(read_inputs(spark, folder)).where(
        "canonical > 0"
    )
    log_values = materialize(
        quantities.selectExpr(*group_keys, "ln(canonical) AS value")
    )
    return sigma_clip(log_values, group_keys, sigmas).selectExpr(
        *group_keys,
        "n_values",
        "n_kept",
        f"exp(mean - {sigmas} * deviation) AS suggested_min",
        f"exp(mean + {sigmas} * deviation) AS suggested_max",
    )


def copied_tabs(spark: SparkSession, folder: str) -> DataFrame:
    """Find tabs of different loads that share at least 80 percent of their distinct quantities."""
    members = get_latest_quantities(read_inputs(spark, folder)).selectExpr(
        "struct(source_name, load_id, tab_name) AS set_id",
        "xxhash64(source_name, amount, unit) AS member",
        f"{salt_by_position()} AS block",
    )
    return (
        find_similar_sets(members)
        .where("set_id.load_id != other_id.load_id")
        .selectExpr(
            "set_id.*",
            "other_id.load_id AS other_load_id",
            "other_id.tab_name AS other_tab_name",
            "similarity",
        )
    )
