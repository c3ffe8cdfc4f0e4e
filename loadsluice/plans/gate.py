"""Data quality gate: validate each load's raw sources, then publish or quarantine the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsluice.plans.lakehouse import Lakehouse
from loadsluice.session import own_scratch, new_scratch_path
from loadsluice.sources import Inputs, read_inputs
from loadsluice.sources.loads import filter_pending_loads
from loadsluice.validation.checked import check_payloads
from loadsluice.validation.reconcile import TOLERANCE_PCT
from loadsluice.validation.verdicts import compute_checked_verdicts


def run_gate(
    inputs: Inputs, output: str, tolerance_pct: float = TOLERANCE_PCT, shards: int = 1
) -> Lakehouse:
    """Validate the loads that have no verdict in `output` yet, and commit the results there.

    A load is published in full if it has no findings, and quarantined in full otherwise. Its
    payloads are parsed once and reused for its verdict, findings and records.
    """
    lakehouse = Lakehouse(inputs.spark, output, inputs.specs, shards)
    with own_scratch(inputs.spark):
        if pending := filter_pending_loads(inputs, lakehouse.verdicts()):
            checked = check_payloads(pending)
            verdicts = compute_checked_verdicts(checked, tolerance_pct)
            lakehouse.commit(lakehouse.stage(checked, verdicts), verdicts)
    return lakehouse


def gate_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the quality gate on every load in `folder` and return the verdicts stored in `output`."""
    lakehouse = run_gate(
        read_inputs(spark, folder), output or new_scratch_path(spark, "gate")
    )
    return lakehouse.verdicts().drop("opened_at")
