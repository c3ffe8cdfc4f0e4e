"""Publish loads that pass validation, and read back the published tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from loadsluice.functions.sql import literal, quoted
from loadsluice.plans.gate import run_gate
from loadsluice.plans.lakehouse import Lakehouse
from loadsluice.session import own_scratch, new_scratch_path, union
from loadsluice.sources import PAYLOAD, Inputs, read_inputs
from loadsluice.sources.loads import (
    FIRST_YEAR_END,
    DIVISION_CYCLE_KEY,
    filter_opened_before,
    filter_pending_loads,
)
from loadsluice.specs import EXCEL, SourceSpec, Specs
from loadsluice.validation.checked import check_payloads
from loadsluice.validation.verdicts import compute_checked_verdicts

# Numeric fields that identify a time period and are not measures.
PERIOD_FIELDS = ("month", "cycle")
# Default cutoffs for the two committed runs of the compaction drill.
DRILL_CUTOFFS = (datetime(2025, 1, 3, tzinfo=UTC), datetime(2025, 7, 3, tzinfo=UTC))


def stored_totals(specs: Specs, read_source: Callable[[str], DataFrame]) -> DataFrame:
    """Return `cycle_no`, `n_rows` and the control `total` of each payload from `read_source`."""
    amounts = union(
        read_source(name).selectExpr(
            "load_id",
            "cycle_no",
            f"{literal(name)} source_name",
            f"{_control_total_expr(specs[name])} amount",
        )
        for name in specs.names
    )
    return amounts.groupBy(*PAYLOAD, "cycle_no").agg(
        expr("count(*) AS n_rows"), expr("coalesce(sum(amount), 0D) AS total")
    )


def control_totals(lakehouse: Lakehouse, loads: DataFrame | None = None) -> DataFrame:
    """Return stored row counts and control totals per source for `loads` (default: live loads)."""
    view = lakehouse.as_of()
    loads = view.live_loads() if loads is None else loads
    return (
        loads.selectExpr("*", f"explode({literal(view.specs.names)}) AS source_name")
        .join(stored_totals(view.specs, view.read).drop("cycle_no"), PAYLOAD, "left")
        .fillna(0, ["n_rows", "total"])
        .select(
            *DIVISION_CYCLE_KEY,
            "source_name",
            *loads.drop(*DIVISION_CYCLE_KEY).columns,
            "n_rows",
            "total",
        )
    )


def publish_lakehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = FIRST_YEAR_END,
) -> DataFrame:
    """Publish the loads opened before `cutoff`, then the rest, and return the control totals.

    The second run overwrites the cycles that it republishes and leaves the others unchanged.
    """
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "lakehouse")
    run_gate(filter_opened_before(inputs, cutoff), output)
    return control_totals(run_gate(inputs, output))


def read_published_quarter(
    spark: SparkSession, folder: str, output: str | None = None, first_cycle: int = 9
) -> DataFrame:
    """Publish all loads, and read three cycles of shipments back from their partitions."""
    lakehouse = run_gate(
        read_inputs(spark, folder), output or new_scratch_path(spark, "lakehouse")
    )
    return lakehouse.read(
        "shipment_log", range(first_cycle, first_cycle + 3)
    ).selectExpr(
        "load_id",
        "tab_name",
        "row_no",
        *DIVISION_CYCLE_KEY,
        "`Order ID` AS order_id",
        "`Shipment: Quantity` AS amount",
        "`Shipment: Unit` AS unit",
        "canonical AS shipped_kg",
    )


def publish_restart(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = FIRST_YEAR_END,
) -> DataFrame:
    """Simulate crash recovery, and return the row and load counts visible after each run.

    Run 1 publishes the loads opened before `cutoff`. Run 2 stages the remaining loads' workbooks
    and stops before committing. Run 3 resumes from the stored state alone and completes.
    """
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "drill")
    lakehouse = run_gate(filter_opened_before(inputs, cutoff), output)
    views = [lakehouse.as_of()]
    _simulate_interrupted_run(inputs, lakehouse)
    views += [lakehouse.as_of(), run_gate(read_inputs(spark, folder), output).as_of()]
    zero_counts = spark.range(1, numPartitions=1).selectExpr(
        f"explode({literal(inputs.specs.names)}) AS source_name", "0L AS n_rows"
    )
    totals_by_run = union(
        union([zero_counts, stored_totals(inputs.specs, view.read)]).withColumn(
            "run_no", lit(run_no)
        )
        for run_no, view in enumerate(views, 1)
    )
    return totals_by_run.groupBy("run_no", "source_name").agg(
        expr("sum(n_rows) AS n_rows"), expr("count(load_id) AS n_loads")
    )


def compact_lakehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoffs: tuple[datetime, ...] = DRILL_CUTOFFS,
) -> DataFrame:
    """Run a compaction drill, and return totals before it, after it and after publishing resumes.

    `<output>/old` gets one run per cutoff and one interrupted run. It is compacted into
    `<output>/new`, which is read in full as plain Parquet and then receives the remaining loads.
    """
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "drill")
    original = Lakehouse(spark, f"{output}/old", inputs.specs)
    for cutoff in cutoffs:
        run_gate(filter_opened_before(inputs, cutoff), original.store.root)
    _simulate_interrupted_run(inputs, original)
    compacted = original.store.compact_into(f"{output}/new")

    def read_all_files(source_name: str) -> DataFrame:
        table = original.table(source_name)
        return spark.read.schema(table.schema).parquet(f"{compacted.root}/{table.name}")

    # File listing is eager, so the last run doesn't affect the earlier stages.
    stages = {
        "before": stored_totals(inputs.specs, original.read),
        "compacted": stored_totals(
            inputs.specs,
            read_all_files if compacted.snapshot().tables else original.read,
        ),
        "resumed": stored_totals(inputs.specs, run_gate(inputs, compacted.root).read),
    }
    return (
        union(
            totals.withColumn("stage", lit(stage)) for stage, totals in stages.items()
        )
        .groupBy("stage", "source_name", "cycle_no")
        .agg(
            expr("sum(n_rows) n_rows"),
            expr("count(*) n_loads"),
            expr("sum(total) total"),
        )
    )


def _simulate_interrupted_run(inputs: Inputs, lakehouse: Lakehouse) -> None:
    """Start a gate run and stage the workbook tables without committing."""
    with own_scratch(inputs.spark):
        if pending := filter_pending_loads(inputs, lakehouse.verdicts()):
            checked = check_payloads(pending)
            lakehouse.stage(
                checked, compute_checked_verdicts(checked), inputs.specs.of_kind(EXCEL)
            )


def _control_total_expr(source: SourceSpec) -> str:
    """Return the expression to sum: the source's canonical quantity, or else its first measure."""
    numeric_fields = (
        spec.field_name for spec in source.columns.values() if spec.is_numeric
    )
    measures = (
        quoted(name) for name in numeric_fields if name.lower() not in PERIOD_FIELDS
    )
    return "canonical" if source.unit_field else next(measures, "0D")
