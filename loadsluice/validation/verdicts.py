"""Fail-closed verdicts: publish a load in full if it has no findings, otherwise hold all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.functions.sql import literal
from loadsluice.functions.text import finite_or_null
from loadsluice.session import materialize
from loadsluice.sources import Inputs, readers_for
from loadsluice.sources.loads import LOAD_COLUMNS
from loadsluice.specs import CSV
from loadsluice.validation.checked import CheckedPayloads
from loadsluice.validation.explanations import shown
from loadsluice.validation.reconcile import (
    TOLERANCE_PCT,
    gap,
    reconciled_sources,
    sor_totals,
    with_outcomes,
)
from loadsluice.validation.tally import (
    cause_struct,
    count_findings,
    tally_checked,
    tally_parts,
)


def judge(inputs: Inputs, tolerance_pct: float = TOLERANCE_PCT) -> DataFrame:
    """Return one verdict per load: `LOAD_COLUMNS`, `published`, `n_sources`, `n_failing`, `failed`, `causes`.

    Each source is validated with the rules for its kind, then valid workbooks are reconciled
    against valid extracts. A missing source also counts as a finding. Rows are reduced to counts,
    so this suits jobs that only need the verdicts.
    """
    sor_builders = (
        [lambda: sor_totals(inputs)] if reconciled_sources(inputs.specs) else []
    )
    return _build_verdicts(
        inputs, tally_parts(readers_for(inputs), *sor_builders), tolerance_pct
    )


def compute_checked_verdicts(
    checked: CheckedPayloads, tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Compute and materialize the same verdicts as `judge` for already checked payloads."""
    inputs = checked.inputs
    sor_facts = (
        [sor_totals(inputs, checked.by_kind[CSV])]
        if reconciled_sources(inputs.specs)
        else []
    )
    return materialize(
        _build_verdicts(inputs, tally_checked(checked, *sor_facts), tolerance_pct)
    )


def _build_verdicts(
    inputs: Inputs, part_summaries: DataFrame, tolerance_pct: float
) -> DataFrame:
    parts = with_outcomes(part_summaries, inputs.specs, tolerance_pct)
    message_template = "the total %.3f is %.3f%% off the %.3f in the system of record, but %s%% is allowed"
    mismatch_cause = cause_struct(
        "'reconciliation_mismatch'",
        f"format_string('{message_template}', sheet_total, {gap()}, sor_total, '{shown(tolerance_pct)}')",
        bound=literal(float(tolerance_pct)),
        measured=finite_or_null(gap()),
    )
    load_findings = parts.groupBy("load_id").agg(
        expr("collect_set(source_name) AS arrived"),
        expr(
            f"flatten(collect_list(if(outcome = 'mismatch', array({mismatch_cause}), causes))) found"
        ),
    )
    missing_cause = cause_struct(
        "'missing_source'", "'no payload arrived'", source_name="name", tab_name="''"
    )
    missing_sources = (
        f"array_except({literal(inputs.specs.names)}, coalesce(arrived, array()))"
    )
    failed_checks = (
        "transform(causes, cause -> concat(cause.check_name, ':', cause.source_name))"
    )
    return (
        inputs["loads"]
        .join(load_findings, "load_id", "left")
        .selectExpr(
            *LOAD_COLUMNS,
            f"{len(inputs.specs)} - size({missing_sources}) AS n_sources",
            f"concat(coalesce(found, array()), transform({missing_sources}, name -> {missing_cause})) AS causes",
        )
        .selectExpr(
            *LOAD_COLUMNS,
            "size(causes) = 0 AS published",
            "n_sources",
            f"{count_findings('causes')} AS n_failing",
            f"sort_array(array_distinct({failed_checks})) AS failed",
            "causes",
        )
    )
