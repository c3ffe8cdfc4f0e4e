"""Approximate profiling of workbook records using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.cycles import cycle_year
from loadsluice.functions.sql import literal
from loadsluice.session import new_scratch_path
from loadsluice.sources import Workbooks, read_inputs
from loadsluice.sources.loads import DIVISION_CYCLE_KEY
from loadsluice.store import Store, Table

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
KEY_SKETCHES = Table(
    "key_sketches",
    "source_name string, cycle_no int, n_rows bigint, sketch binary",
    replaced=True,
)

PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99, 0.999)
# A quantile's rank error is at most n_values / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A key must reach both this share of its source's rows and this row count to be a placeholder.
PLACEHOLDER_SHARE = 0.0015
PLACEHOLDER_ROWS = 8
# Tracking this many keys bounds each count's error to 0.03 percent of the total row count.
TRACKED_KEYS = 10_000


def approx_distinct_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write HLL sketches and estimate each source's distinct keys by cycle, year and overall."""
    inputs = read_inputs(spark, folder)
    sketch_expr = f"hll_sketch_agg(concat(division_id, ':', record_key), {SKETCH_BITS})"
    monthly_sketches = (
        Workbooks(inputs)
        .records(inputs["loads"].select("load_id", *DIVISION_CYCLE_KEY), numbered=False)
        .where("record_key IS NOT NULL")
        .groupBy("source_name", "cycle_no")
        .agg(expr("count(*) AS n_rows"), expr(f"{sketch_expr} AS sketch"))
    )
    periods_expr = (
        f"stack(3, 'cycle', cycle_no, 'year', {cycle_year('cycle_no')}, 'all', 0)"
    )
    return (
        Store(spark, output or new_scratch_path(spark, "sketches"))
        .save(KEY_SKETCHES, monthly_sketches)
        .selectExpr("*", f"{periods_expr} AS (grain, period_no)")
        .groupBy("source_name", "grain", "period_no")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_keys"),
        )
    )


def approx_value_quantiles(
    spark: SparkSession, folder: str, probabilities: Sequence[float] = PROBABILITIES
) -> DataFrame:
    """Estimate quantiles of canonical quantities per source and plant to assess range checks."""
    probs = literal([float(probability) for probability in probabilities])
    return (
        Workbooks.with_units(read_inputs(spark, folder))
        .records(numbered=False)
        .groupBy("source_name", "tab_name")
        .agg(
            expr("count(canonical) AS n_values"),
            expr("min(canonical) AS min_seen"),
            expr("max(canonical) AS max_seen"),
            expr(
                f"percentile_approx(canonical, {probs}, {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip({probs}, quantiles)) AS (probability, approx_value)",
        )
        .select(
            "source_name",
            "tab_name",
            "probability",
            "n_values",
            "min_seen",
            "max_seen",
            "approx_value",
        )
    )


def approx_placeholder_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely placeholder values by finding each source's most frequent keys."""
    # Upper bound on the keys that can reach PLACEHOLDER_SHARE, even with overestimated counts.
    top_k = int(2 / PLACEHOLDER_SHARE)
    return (
        Workbooks(read_inputs(spark, folder))
        .records(numbered=False)
        .where("record_key IS NOT NULL")
        .groupBy("source_name")
        .agg(
            expr("count(*) AS n_source_rows"),
            expr(f"approx_top_k(record_key, {top_k}, {TRACKED_KEYS}) AS frequent"),
        )
        .selectExpr("*", "inline(frequent) AS (record_key, approx_rows)")
        .where(
            f"approx_rows >= greatest({PLACEHOLDER_ROWS}, {PLACEHOLDER_SHARE} * n_source_rows)"
        )
        .select("source_name", "record_key", "n_source_rows", "approx_rows")
    )
