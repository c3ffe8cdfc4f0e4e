"""Incremental quality gate with a high watermark that only advances when a load is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.operators.marks import IS_ABOVE_WATERMARK, with_watermarks
from loadsluice.operators.pruning import build_key_predicates
from loadsluice.plans.lakehouse import Lakehouse
from loadsluice.session import materialize, own_scratch, new_scratch_path
from loadsluice.sources import Inputs, read_inputs
from loadsluice.sources.loads import filter_pending_loads
from loadsluice.store import Table
from loadsluice.validation.checked import check_payloads
from loadsluice.validation.verdicts import compute_checked_verdicts

DECISIONS = Table(
    "decisions",
    """load_id bigint, division_id bigint, cycle_no int, result string, n_failing bigint,
    watermark int""",
)
DIVISION_WATERMARKS = Table(
    "division_marks", "division_id bigint, watermark int", key=("division_id",)
)


def run_gated_increment(inputs: Inputs, output: str) -> Lakehouse:
    """Process new loads in `opened_at` order.

    A load whose cycle is at or below its division's watermark is a no-op. A quarantined load doesn't
    advance the watermark, so it never blocks a corrected resubmission.
    """
    lakehouse = Lakehouse(inputs.spark, output, inputs.specs)
    with own_scratch(inputs.spark):
        if pending := filter_pending_loads(inputs, lakehouse.store.read(DECISIONS)):
            _process_pending_loads(pending, lakehouse)
    return lakehouse


def gated_incremental_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the incremental job twice over all loads (the rerun is a no-op) and return its decisions."""
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "increment")
    run_gated_increment(inputs, output)
    return run_gated_increment(inputs, output).store.read(DECISIONS)


def _process_pending_loads(pending: Inputs, lakehouse: Lakehouse) -> None:
    checked = check_payloads(pending)
    verdicts = compute_checked_verdicts(checked)
    watermarked = with_watermarks(
        verdicts,
        lakehouse.store.read(DIVISION_WATERMARKS).where(
            *build_key_predicates(verdicts, "division_id")
        ),
        keys=["division_id"],
        order=("opened_at", "load_id"),
        moves_mark="published",
    )
    result_expr = f"if({IS_ABOVE_WATERMARK}, if(published, 'published', 'held'), 'no-op') AS result"
    decisions = materialize(watermarked.selectExpr("*", result_expr))
    eligible = decisions.where("result != 'no-op'")
    new_watermarks = (
        eligible.where("published")
        .groupBy("division_id")
        .agg(expr("max(cycle_no) watermark"))
    )
    n_failing = expr("if(result = 'no-op', NULL, n_failing)")

    run = lakehouse.stage(checked, eligible)
    run.write(DECISIONS, decisions.withColumn("n_failing", n_failing))
    run.write(DIVISION_WATERMARKS, new_watermarks)
    lakehouse.commit(run, eligible)
