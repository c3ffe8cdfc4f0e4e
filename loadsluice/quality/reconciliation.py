"""Reconciliation diagnostics: tolerance sensitivity, coverage gaps and mismatch causes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by

from loadsluice.functions.sql import array, literal, struct
from loadsluice.operators.spread import salt_by_position, spread_join
from loadsluice.session import materialize, materialize_and_count, union
from loadsluice.sources import PART, PAYLOAD, Workbooks, read_inputs
from loadsluice.specs import SourceSpec, per_source
from loadsluice.validation.reconcile import (
    TOLERANCE_PCT,
    exceeds_tolerance,
    extract_totals,
    gap,
    reconcile,
    reconciled_sources,
)

SWEPT_TOLERANCES = (0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0)
_WAS_COMPARED = "outcome IN ('match', 'mismatch')"


def tolerance_sweep(
    spark: SparkSession, folder: str, tolerances: Sequence[float] = SWEPT_TOLERANCES
) -> DataFrame:
    """Count the plant totals and loads that would fail reconciliation at each tolerance."""
    inputs = read_inputs(spark, folder)
    gaps = expr(f"collect_list(if({_WAS_COMPARED}, {gap()}, NULL)) AS gaps")
    source_names = literal(
        [source.source_name for source in reconciled_sources(inputs.specs)]
    )
    all_sources = spark.range(1, numPartitions=1).selectExpr(
        f"explode({source_names}) AS source_name", "array() AS gaps"
    )
    return (
        union([reconcile(inputs).groupBy(*PAYLOAD).agg(gaps), all_sources])
        .selectExpr(
            "*", f"explode({literal([float(t) for t in tolerances])}) AS tolerance_pct"
        )
        .selectExpr(
            "*",
            f"size(filter(gaps, gap -> {exceeds_tolerance('gap', 'tolerance_pct')})) n_beyond",
        )
        .groupBy("source_name", "tolerance_pct")
        .agg(
            expr("sum(size(gaps)) AS n_compared"),
            expr("sum(n_beyond) AS n_mismatches"),
            expr("count_if(n_beyond > 0) AS n_loads"),
        )
    )


def reconciliation_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """List the plant totals that reconciliation skips or compares against a different month."""
    inputs = read_inputs(spark, folder)
    tabs = materialize(
        reconcile(inputs)
        .where("outcome != 'ineligible'")
        .join(inputs["loads"].select("load_id", "cycle_no"), "load_id")
        .select(*PART, "cycle_no", "sheet_total", "outcome")
    )
    last_records = (
        extract_totals(inputs)
        .groupBy(*PART, "is_expected")
        .agg(
            *(
                max_by(column, "row_no").alias(column)
                for column in ("month_no", "sor_total")
            )
        )
        .join(tabs, PAYLOAD, "left_semi")
    )
    blind_spot_expr = f"""CASE
        WHEN NOT is_expected THEN 'extract_only'
        WHEN outcome = 'no_total' THEN 'sheet_only'
        WHEN outcome = 'zero_total' AND sheet_total != 0 THEN 'zero_total'
        WHEN {_WAS_COMPARED} AND month_no IS DISTINCT FROM cycle_no THEN 'other_month'
        END AS blind_spot"""
    return (
        tabs.join(last_records, PART, "full")
        .selectExpr(
            *PAYLOAD, "tab_name AS plant", blind_spot_expr, "sheet_total", "sor_total"
        )
        .where("blind_spot IS NOT NULL")
    )


def unit_slip_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows where a single incorrect unit would explain a reconciliation mismatch."""
    inputs = read_inputs(spark, folder)
    mismatches, n_mismatches = materialize_and_count(
        reconcile(inputs)
        .where("outcome = 'mismatch'")
        .select(*PART, "sheet_total", "sor_total")
    )
    sources = reconciled_sources(inputs.specs)
    workbooks = Workbooks(
        inputs.narrowed_to(mismatches.select(*PAYLOAD), n_mismatches), sources
    )
    return (
        spread_join(workbooks.typed_rows, mismatches, PART, salt_by_position())
        .selectExpr("*", f"inline({per_source(sources, _unit_suggestions_expr)})")
        .selectExpr(
            "*",
            "sheet_total - canonical + amount * suggested_factor AS corrected_total",
        )
        .where(
            f"suggested_unit != unit AND NOT {exceeds_tolerance(gap('corrected_total'), TOLERANCE_PCT)}"
        )
        .select(
            *PART,
            "row_no",
            "suggested_unit",
            "record_key",
            "amount",
            "unit",
            "corrected_total",
            "sor_total",
        )
    )


def _unit_suggestions_expr(source: SourceSpec) -> str:
    return array(
        struct(suggested_unit=literal(unit), suggested_factor=literal(float(factor)))
        for unit, factor in source.units.items()
    )
