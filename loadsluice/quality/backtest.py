"""Backtest spec changes against historical loads before deployment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadsluice.session import run_concurrently, materialize
from loadsluice.sources import Inputs, read_inputs
from loadsluice.specs import Specs
from loadsluice.validation.verdicts import judge


def pending_proposal(specs: Specs) -> Specs:
    """Return the proposed specs: a 24-hour downtime limit, plus extra units and tax id aliases."""
    units = {**specs["shipment_log"].units, "KG": 1.0, "lbs": 0.453592}
    directory_spec = specs["vendor_directory_feed"]
    aliases = (
        *directory_spec.columns[directory_spec.position("tax_id")].aliases,
        "fiscal_code",
        "vat_no",
    )
    return (
        specs.with_field("downtime_log", "Downtime: Duration", max_value=24.0)
        .with_source("shipment_log", units=units)
        .with_field("vendor_directory_feed", "tax_id", aliases=aliases)
    )


def find_verdict_changes(inputs: Inputs, proposed_specs: Specs) -> DataFrame:
    """Return the loads whose verdict differs between the current specs and `proposed_specs`."""

    def count_findings(specs: Specs, column_name: str) -> DataFrame:
        verdicts = judge(inputs.with_specs(specs))
        return materialize(
            verdicts.selectExpr("load_id", f"n_failing AS {column_name}")
        )

    before, after = run_concurrently(
        inputs.spark,
        [
            partial(count_findings, inputs.specs, "n_failing_before"),
            partial(count_findings, proposed_specs, "n_failing_after"),
        ],
    )
    return (
        before.join(after, "load_id")
        .where("(n_failing_before = 0) != (n_failing_after = 0)")
        .selectExpr(
            "load_id",
            "if(n_failing_after = 0, 'newly_published', 'newly_held') AS flip",
            "n_failing_before",
            "n_failing_after",
        )
    )


def spec_change_backtest(
    spark: SparkSession, folder: str, proposed_specs: Specs | None = None
) -> DataFrame:
    """List the verdicts that would change under `proposed_specs`. Nothing is published."""
    inputs = read_inputs(spark, folder)
    return find_verdict_changes(
        inputs, proposed_specs or pending_proposal(inputs.specs)
    )
