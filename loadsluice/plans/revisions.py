"""Revise the gate's verdicts: release quarantined loads or withdraw published ones.

A load's initial verdict and findings are preserved. The revision is recorded separately, in the
same run that updates the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.plans.gate import run_gate
from loadsluice.plans.lakehouse import RELEASES, WITHDRAWALS, Lakehouse
from loadsluice.plans.publish import control_totals
from loadsluice.session import (
    materialize,
    materialize_and_count,
    own_scratch,
    new_scratch_path,
)
from loadsluice.sources import Inputs, read_inputs
from loadsluice.sources.loads import LOAD_COLUMNS, DIVISION_CYCLE_KEY, get_latest_loads
from loadsluice.specs import EXCEL, Specs
from loadsluice.validation.checked import check_payloads
from loadsluice.validation.reconcile import TOLERANCE_PCT
from loadsluice.validation.verdicts import compute_checked_verdicts
from loadsluice.vendors.drops import DIRECTORY

RELAXED_TOLERANCE_PCT = 5.0


def release_quarantined_loads(
    inputs: Inputs, output: str, tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Revalidate the quarantined loads in `output` under the given rules, and return the verdicts.

    Loads that pass are released, and go live unless their division and cycle has a newer load.
    """
    lakehouse = Lakehouse(inputs.spark, output, inputs.specs)
    quarantined = (
        lakehouse.verdicts()
        .join(lakehouse.quarantine().select("load_id").distinct(), "load_id")
        .join(lakehouse.store.read(RELEASES), "load_id", "left_anti")
    )
    checked = check_payloads(
        inputs.of_loads(*materialize_and_count(quarantined.select(LOAD_COLUMNS)))
    )
    verdicts = compute_checked_verdicts(checked, tolerance_pct)
    released = verdicts.where("published")
    if not released.isEmpty():
        run = lakehouse.store.begin()
        lakehouse.replace_cycles(run, checked, lakehouse.going_live(released))
        lakehouse.commit(run, released, RELEASES)
    return verdicts


def withdraw_loads(
    inputs: Inputs,
    output: str,
    reasons: DataFrame,
    tolerance_pct: float = TOLERANCE_PCT,
) -> Lakehouse:
    """Withdraw the published loads listed in `reasons`, which has one `reason` per `load_id`.

    Withdrawing a live load rolls back to the latest remaining load, reread from `inputs`. If that
    load now fails validation (e.g. its payloads are gone), an error is raised and nothing changes.
    """
    lakehouse = Lakehouse(inputs.spark, output, inputs.specs)
    with own_scratch(inputs.spark):
        published = lakehouse.standing_loads()
        withdrawals, n_withdrawals = materialize_and_count(
            published.join(reasons, "load_id")
        )
        if not n_withdrawals:
            return lakehouse
        affected_cycles = (
            lakehouse.live_loads()
            .join(withdrawals, "load_id", "left_semi")
            .select(DIVISION_CYCLE_KEY)
        )
        fallback_loads = get_latest_loads(
            published.join(withdrawals, "load_id", "left_anti")
        )
        changes = materialize(
            affected_cycles.join(fallback_loads, DIVISION_CYCLE_KEY, "left")
        )
        restored = materialize_and_count(
            published.join(changes, "load_id", "left_semi")
        )
        checked = check_payloads(inputs.of_loads(*restored))
        if (
            failed_load := compute_checked_verdicts(checked, tolerance_pct)
            .where("NOT published")
            .first()
        ):
            raise RuntimeError(
                f"load {failed_load.load_id} can't be restored: {failed_load.failed}"
            )
        run = lakehouse.store.begin()
        lakehouse.replace_cycles(run, checked, changes)
        lakehouse.commit(run, withdrawals, WITHDRAWALS)
    return lakehouse


def relaxed_specs(specs: Specs) -> Specs:
    """Return specs with Plant nullable in all workbooks and supplier_no as a vendor_id alias."""
    for workbook in specs.of_kind(EXCEL):
        specs = specs.with_field(workbook.source_name, "Plant", is_nullable=True)
    directory_spec = specs[DIRECTORY]
    aliases = directory_spec.columns[directory_spec.position("vendor_id")].aliases
    return specs.with_field(DIRECTORY, "vendor_id", aliases=(*aliases, "supplier_no"))


def release_quarantine(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    specs: Specs | None = None,
    tolerance_pct: float = RELAXED_TOLERANCE_PCT,
) -> DataFrame:
    """Run the gate, reprocess the quarantined loads under new rules, and return their outcomes.

    The new `specs` default to `relaxed_specs`.
    """
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "lakehouse")
    run_gate(inputs, output)
    updated_inputs = inputs.with_specs(specs or relaxed_specs(inputs.specs))
    verdicts = release_quarantined_loads(updated_inputs, output, tolerance_pct)
    live_counts = (
        control_totals(Lakehouse(spark, output, updated_inputs.specs))
        .groupBy(*DIVISION_CYCLE_KEY, expr("load_id AS live_load_id"))
        .agg(expr("sum(n_rows) AS n_live_rows"))
    )
    outcome = (
        "if(published, if(load_id = live_load_id, 'live', 'superseded'), 'still_held')"
    )
    return verdicts.join(live_counts, DIVISION_CYCLE_KEY, "left").selectExpr(
        "load_id",
        *DIVISION_CYCLE_KEY,
        "n_failing",
        f"{outcome} AS outcome",
        "live_load_id",
        "coalesce(n_live_rows, 0) AS n_live_rows",
    )


def retract_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the gate, withdraw loads that failed review, and return their cycles' control totals."""
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "lakehouse")
    previous_loads = (
        run_gate(inputs, output)
        .live_loads()
        .withColumnRenamed("load_id", "old_load_id")
    )
    defective = inputs["load_reviews"].where("review_label != 'clean'")
    lakehouse = withdraw_loads(
        inputs, output, defective.selectExpr("load_id", "review_label AS reason")
    )
    affected_cycles = (
        lakehouse.store.read(WITHDRAWALS).select(DIVISION_CYCLE_KEY).distinct()
    )
    loads = affected_cycles.join(previous_loads, DIVISION_CYCLE_KEY, "left").join(
        lakehouse.live_loads(), DIVISION_CYCLE_KEY, "left"
    )
    return control_totals(lakehouse, loads).withColumnRenamed("load_id", "new_load_id")
