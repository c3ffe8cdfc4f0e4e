"""Streaming jobs over payload rows: claim lines, workbook rows and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.functions.sql import array
from loadsluice.operators.pruning import build_key_predicates
from loadsluice.operators.spread import salt_by_hash, spread_join
from loadsluice.session import materialize, union
from loadsluice.sources import PART, FixedWidthDrops, Inputs, Workbooks
from loadsluice.sources.fixed_width import is_well_formed
from loadsluice.specs import SourceSpec, per_source
from loadsluice.store import Store, Table
from loadsluice.streaming.job import StreamJob, append_once, upsert_job
from loadsluice.validation.reconcile import (
    TOLERANCE_PCT,
    exceeds_tolerance,
    extract_totals,
    gap,
    reconciled_sources,
    reported_gap_expr,
)
from loadsluice.validation.rules import is_out_of_range

_TAB_KEY_SCHEMA = "load_id bigint, source_name string, tab_name string"
PLANT_TOTALS = Table(
    "plant_totals",
    f"{_TAB_KEY_SCHEMA}, n_rows bigint, n_unconverted bigint, total double",
    key=tuple(PART),
)
COMPARISONS = Table(
    "comparisons",
    f"{_TAB_KEY_SCHEMA}, sheet_total double, sor_total double, pct_diff double, alert boolean",
    key=tuple(PART),
)
DUPLICATE_ALERTS = Table(
    "duplicate_alerts",
    f"""{_TAB_KEY_SCHEMA}, record_key string, n_rows bigint, first_row_no bigint, last_row_no bigint,
    conflicting boolean""",
    key=(*PART, "record_key"),
)
STAGED_CLAIMS = Table(
    "staged_claims",
    """load_id bigint, line_no bigint, claim_ref string, vendor_code string, plant string,
    amount_cents bigint, status_code string, record_cycle int""",
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    "load_id bigint, line_no bigint, line_text string, reason string",
)


def claim_intake(inputs: Inputs, output: str) -> StreamJob:
    """Validate `claim_lines` line by line, staging valid lines as typed rows and quarantining the rest raw."""
    reader = FixedWidthDrops(inputs)
    store = Store(inputs.spark, output)
    validated = reader.typed_rows.selectExpr(
        "*", f"{per_source(reader.sources, _rejection_reason_expr)} AS reason"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_once(
            store,
            batch_id,
            {
                STAGED_CLAIMS: batch.where("reason IS NULL"),
                QUARANTINED_LINES: batch.where("reason IS NOT NULL"),
            },
        )

    def summarize_loads() -> DataFrame:
        return (
            union([store.read(STAGED_CLAIMS), store.read(QUARANTINED_LINES)])
            .groupBy("load_id")
            .agg(
                expr("count_if(reason IS NULL) AS n_staged"),
                expr("count_if(reason = 'misaligned') AS n_misaligned"),
                expr("count_if(reason = 'out_of_range') AS n_out_of_range"),
                expr("coalesce(sum(amount_cents), 0) AS staged_cents"),
            )
        )

    return StreamJob(store, validated, process_batch, summarize_loads)


def plant_totals(inputs: Inputs, output: str) -> StreamJob:
    """Maintain a running total per readable tab, in canonical units, from the `sheet_rows` stream."""
    workbooks = Workbooks.with_units(inputs)
    totals = workbooks.rows.groupBy(*PART).agg(
        expr("count(*) AS n_rows"),
        expr("count_if(canonical IS NULL) AS n_unconverted"),
        expr("coalesce(sum(canonical), 0D) AS total"),
    )
    readable_tabs = workbooks.readable()
    return upsert_job(
        output, PLANT_TOTALS, totals, lambda batch: batch.join(readable_tabs, PART)
    )


def early_reconciliation(
    inputs: Inputs, output: str, tolerance_pct: float = TOLERANCE_PCT
) -> StreamJob:
    """Reconcile totals incrementally as the `sheet_rows` and `csv_files` streams arrive, in any order.

    Both streams are unioned into one aggregate per tab, so unlike in a stream-stream join, state
    doesn't grow with the row count. An alert on a partial total is cleared when later rows bring
    the difference within tolerance.
    """
    workbooks = Workbooks(inputs, reconciled_sources(inputs.specs))
    combined = union(
        [
            workbooks.rows.selectExpr(*PART, "coalesce(canonical, 0D) AS canonical"),
            extract_totals(inputs).where("is_expected"),
        ]
    )
    totals = combined.groupBy(*PART).agg(
        expr("sum(canonical) AS sheet_total"),
        expr("max_by(sor_total, row_no) AS sor_total"),
    )
    readable_tabs = workbooks.readable()

    def compare_totals(batch: DataFrame) -> DataFrame:
        alert_expr = f"{exceeds_tolerance(gap(), tolerance_pct)} AS alert"
        return batch.join(readable_tabs, PART).selectExpr(
            "*", f"{reported_gap_expr()} AS pct_diff", alert_expr
        )

    return upsert_job(
        output, COMPARISONS, totals, compare_totals, shown="alert IS NOT NULL"
    )


def duplicate_alerts(inputs: Inputs, output: str) -> StreamJob:
    """Alert on duplicate keys within a tab of the `sheet_rows` stream, including across batches.

    State is five numbers per key, stored on disk. Duplicates conflict if the hashes of their
    non-key cells differ. Only duplicate keys are joined to the readable tabs.
    """
    workbooks = Workbooks(inputs)
    content_hash = (
        f"xxhash64(to_json({array(f'text_{pos}' for pos in workbooks.positions[1:])}))"
    )
    key_stats = (
        workbooks.texts()
        .selectExpr(
            *PART, "text_1 AS record_key", "row_no", f"{content_hash} AS content"
        )
        .groupBy(*PART, "record_key")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(row_no) AS first_row_no"),
            expr("max(row_no) AS last_row_no"),
            expr("min(content) != max(content) AS conflicting"),
        )
    )
    readable_tabs = workbooks.readable()

    def build_alerts(batch: DataFrame) -> DataFrame:
        alerts = materialize(batch.where("n_rows > 1"), inputs.spark)
        tabs = readable_tabs.where(*build_key_predicates(alerts, "load_id"))
        return spread_join(alerts, tabs, PART, salt_by_hash("record_key"))

    return upsert_job(
        output, DUPLICATE_ALERTS, key_stats, build_alerts, large_state=True
    )


def _rejection_reason_expr(source: SourceSpec) -> str:
    """Return a SQL expression for a line's rejection reason, which is null for valid lines."""
    range_violations = (
        is_out_of_range(spec, f"number_{pos}") for pos, spec in source.columns.items()
    )
    return f"""CASE WHEN NOT {is_well_formed(source)} THEN 'misaligned'
        WHEN {' OR '.join(range_violations)} THEN 'out_of_range' END"""
