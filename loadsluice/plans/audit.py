"""Audit tables of published and quarantined loads. A load's first decision is never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from loadsluice.session import materialize, own_scratch, new_scratch_path, union
from loadsluice.sources import Inputs, read_inputs
from loadsluice.sources.loads import first_arrivals, filter_pending_loads
from loadsluice.store import Store, Table
from loadsluice.validation.checked import check_payloads
from loadsluice.validation.findings import list_findings
from loadsluice.validation.verdicts import compute_checked_verdicts

_AUDIT_ENTRY_SCHEMA = "load_id bigint, cycle_no int, decided_at timestamp"
PUBLISHED_LOADS = Table("published_loads", f"{_AUDIT_ENTRY_SCHEMA}, n_sources int")
QUARANTINED_LOADS = Table("quarantined_loads", _AUDIT_ENTRY_SCHEMA)
# One row per message, since an invalid bulk load can have too many for a single array.
QUARANTINED_CHECKS = Table("quarantined_checks", "load_id bigint, message string")


def run_audit(inputs: Inputs, output: str) -> None:
    """Write an audit entry for each load that doesn't have one yet.

    `decided_at` is the latest first-arrival time of the load's sources, falling back to `opened_at`.
    """
    store = Store(inputs.spark, output)
    audited_loads = union([store.read(PUBLISHED_LOADS), store.read(QUARANTINED_LOADS)])
    with own_scratch(inputs.spark):
        if not (pending := filter_pending_loads(inputs, audited_loads)):
            return
        arrivals = first_arrivals(inputs).where(pending.load_filter)
        completion_times = arrivals.groupBy("load_id").agg(
            expr("max(first_landed_at) AS at")
        )
        checked = check_payloads(pending)
        verdicts = materialize(
            compute_checked_verdicts(checked)
            .join(completion_times, "load_id", "left")
            .selectExpr("*", "coalesce(at, opened_at) AS decided_at")
        )
        store.write(
            {
                QUARANTINED_CHECKS: list_findings(checked, verdicts),
                QUARANTINED_LOADS: verdicts.where("NOT published"),
                PUBLISHED_LOADS: verdicts.where("published"),
            }
        )


def read_audit(spark: SparkSession, output: str) -> DataFrame:
    """Return the entries of both audit tables, with the failure count of each quarantined load."""
    store = Store(spark, output)
    failure_counts = (
        store.read(QUARANTINED_CHECKS)
        .groupBy("load_id")
        .agg(expr("count(*) n_failing"))
    )
    entries = union(
        store.read(table).withColumn("audit_table", lit(table.name))
        for table in (PUBLISHED_LOADS, QUARANTINED_LOADS)
    )
    return entries.join(failure_counts, "load_id", "left").select(
        "load_id", "audit_table", "cycle_no", "n_sources", "n_failing", "decided_at"
    )


def load_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Audit all loads, rerun the audit to simulate redelivery, and return the stored entries."""
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "audit")
    run_audit(inputs, output)
    run_audit(inputs, output)
    return read_audit(spark, output)
