"""Reconcile workbook totals, in canonical units, against system-of-record totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import array, literal, is_in, percent, struct
from loadsluice.functions.text import finite_or_null
from loadsluice.sources import PART, Extracts, Inputs, read_inputs, readers_for
from loadsluice.specs import SourceSpec, Specs, per_source
from loadsluice.validation.tally import tally_parts

TOLERANCE_PCT = 1.0
# Smaller differences are floating-point summation error and are reported as 0.
EPSILON_PCT = 1e-6


def reconciled_sources(specs: Specs) -> list[SourceSpec]:
    """Return the workbook sources that are reconciled against a system of record."""
    return [source for source in specs if source.sor_source]


def gap(total: str = "sheet_total") -> str:
    """Return SQL for the absolute percent difference from `sor_total`; null if that is null or 0."""
    return percent(f"abs({total} - sor_total)", "abs(sor_total)")


def exceeds_tolerance(pct_diff: str, tolerance_pct: str | float) -> str:
    """Return a SQL predicate for exceeding the tolerance, ignoring error from summation order."""
    return f"({pct_diff} - double({tolerance_pct}) > 1e-9)"


def reported_gap_expr() -> str:
    return f"if({gap()} < {literal(EPSILON_PCT)}, 0D, {gap()})"


def extract_totals(inputs: Inputs, rows: DataFrame | None = None) -> DataFrame:
    """Map each extract record to its workbook tab's `PART`, with `row_no`, `month_no` and `sor_total`.

    `is_expected` indicates whether the workbook spec lists that tab. The extracts are read from
    `inputs` unless their parsed `rows` are given.
    """
    specs = inputs.specs
    workbooks = reconciled_sources(inputs.specs)
    rows = Extracts(inputs, _sor_sources(specs)).rows if rows is None else rows

    def build_sor_struct(workbook: SourceSpec) -> str:
        plant_pos, month_pos, total_pos = specs.sor_positions(workbook)
        return struct(
            extract=literal(workbook.sor_source),
            source_name=literal(workbook.source_name),
            tab_name=f"text_{plant_pos}",
            month_no=(
                finite_or_null(f"number_{month_pos}") if month_pos else "double(NULL)"
            ),
            sor_total=finite_or_null(f"number_{total_pos}"),
            is_expected=f"{is_in(f'text_{plant_pos}', workbook.expected_tabs)} IS TRUE",
        )

    per_workbook_expr = f"inline({array(map(build_sor_struct, workbooks))})"
    return (
        rows.selectExpr("load_id", "row_no", "source_name AS sender", per_workbook_expr)
        .where("sender = extract")
        .drop("sender", "extract")
    )


def sor_totals(inputs: Inputs, rows: DataFrame | None = None) -> DataFrame:
    """Return each expected tab's `sor_total`, taken from the extract's last record for the plant."""
    last_total = expr("max_by(sor_total, row_no) AS sor_total")
    return (
        extract_totals(inputs, rows).where("is_expected").groupBy(*PART).agg(last_total)
    )


def with_outcomes(parts: DataFrame, specs: Specs, tolerance_pct: float) -> DataFrame:
    """Add the reconciliation `outcome` to per-part summaries.

    Totals over invalid data are unreliable, so a tab is 'ineligible' unless both its workbook and
    the extract arrived and passed validation.
    """
    load_window = "OVER (PARTITION BY load_id)"
    passed_sources = f"""array_except(collect_set(source_name) {load_window},
        collect_set(if(size(causes) > 0, source_name, NULL)) {load_window})"""
    sor_source = per_source(
        specs, lambda s: s.sor_source and literal(s.sor_source), "string(NULL)"
    )
    outcome_expr = f"""CASE
        WHEN (array_contains(passed, source_name) AND array_contains(passed, {sor_source})) IS NOT TRUE
            THEN 'ineligible'
        WHEN sor_total IS NULL THEN 'no_total'
        WHEN sor_total = 0 THEN 'zero_total'
        WHEN {exceeds_tolerance(gap(), tolerance_pct)} THEN 'mismatch'
        ELSE 'match' END"""
    return parts.selectExpr("*", f"{passed_sources} AS passed").selectExpr(
        "* EXCEPT (passed)", f"{outcome_expr} AS outcome"
    )


def reconcile(inputs: Inputs, tolerance_pct: float = TOLERANCE_PCT) -> DataFrame:
    """Return both totals, their percent difference and the outcome per readable tab with a system of record."""
    workbooks = reconciled_sources(inputs.specs)
    readers = readers_for(inputs, workbooks + _sor_sources(inputs.specs))
    parts = tally_parts(readers, lambda: sor_totals(inputs))
    return (
        with_outcomes(parts, inputs.specs, tolerance_pct)
        .where(
            f"is_readable AND {is_in('source_name', [w.source_name for w in workbooks])}"
        )
        .selectExpr(
            *PART,
            "sheet_total",
            "sor_total",
            f"{reported_gap_expr()} AS pct_diff",
            "outcome",
        )
    )


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each plant's workbook total against the system of record, with a 1% tolerance."""
    return reconcile(read_inputs(spark, folder))


def _sor_sources(specs: Specs) -> list[SourceSpec]:
    sor_names = {source.sor_source for source in specs}
    return [source for source in specs if source.source_name in sor_names]
