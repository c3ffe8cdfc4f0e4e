"""Shared definitions of the nine measures used by the four plant reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsluice.functions.sql import array, literal, percent, struct, case_when
from loadsluice.session import new_scratch_path
from loadsluice.sources import PART, Inputs, Workbooks, read_inputs
from loadsluice.store import Store, Table

SHIPMENTS = "shipment_log"
RETURNS = "returns_register"
DOWNTIME = "downtime_log"
COMPLAINTS = "complaint_tracker"


@dataclass(frozen=True)
class Measure:
    """A per-plant report measure. `formula` is SQL over the `tab_metrics` of `source`."""

    report: str
    name: str
    source: str
    formula: str


_RETURN_RATE = f"coalesce({percent('n_rows', 'plant_orders')}, 0)"
MEASURES = (
    Measure("shipment_performance", "shipped_kg_total", SHIPMENTS, "total"),
    Measure("shipment_performance", "shipments_this_period", SHIPMENTS, "n_rows"),
    Measure("returns_and_quality", "returns_volume_l_total", RETURNS, "total"),
    Measure("returns_and_quality", "returns_this_period", RETURNS, "n_rows"),
    Measure("returns_and_quality", "shipments_this_period", SHIPMENTS, "n_orders"),
    Measure("returns_and_quality", "return_rate_pct", RETURNS, _RETURN_RATE),
    Measure("downtime_and_reliability", "downtime_hours_total", DOWNTIME, "total"),
    Measure(
        "downtime_and_reliability", "downtime_events_this_period", DOWNTIME, "n_rows"
    ),
    Measure("complaint_summary", "complaints_this_period", COMPLAINTS, "n_rows"),
)
MEASURE_KEY = ["report", "measure", "plant"]

REPORT_VALUES = Table(
    "report_values",
    "load_id bigint, report string, measure string, plant string, measure_value double",
    replaced=True,
)


def tab_totals(rows: DataFrame, tabs: DataFrame) -> DataFrame:
    """Add `n_rows` and the canonical `total` of `rows` to `tabs`; both are 0 for an empty tab."""
    totals = rows.groupBy(*PART).agg(
        F.expr("count(*) n_rows"), F.expr("sum(canonical) total")
    )
    return tabs.join(totals.hint("merge"), PART, "left").fillna(0, ["n_rows", "total"])


def tab_metrics(rows: DataFrame, tabs: DataFrame) -> DataFrame:
    """Return `tab_totals` plus shipment order ID counts: `n_orders` distinct, `n_keyed` non-null."""
    order_id = F.expr(f"if(source_name = '{SHIPMENTS}', record_key, NULL) AS order_id")
    metrics = (
        rows.groupBy(*PART, order_id)
        .agg(F.expr("count(*) AS n"), F.expr("sum(canonical) AS total"))
        .groupBy(*PART)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(total) AS total"),
            F.expr("count(order_id) AS n_orders"),
            F.expr("sum(if(order_id IS NULL, 0, n)) AS n_keyed"),
        )
        .hint("merge")
    )
    return tabs.join(metrics, PART, "left").fillna(
        0, ["n_rows", "total", "n_orders", "n_keyed"]
    )


def report_values(rows: DataFrame, tabs: DataFrame) -> DataFrame:
    """Return each tab's measures as `MEASURE_KEY` and `measure_value`, with its other columns."""
    by_source: dict[str, list[str]] = {}
    for m in MEASURES:
        value_expr = f"double({m.formula})"
        expr = struct(
            report=literal(m.report), measure=literal(m.name), measure_value=value_expr
        )
        by_source.setdefault(m.source, []).append(expr)
    values = case_when(
        "source_name", {source: array(exprs) for source, exprs in by_source.items()}
    )
    other_columns = [
        column for column in tabs.columns if column not in ("source_name", "tab_name")
    ]
    return (
        tab_metrics(rows, tabs)
        .selectExpr(
            "*", "sum(n_orders) OVER (PARTITION BY load_id, tab_name) AS plant_orders"
        )
        .selectExpr(*other_columns, "tab_name AS plant", f"inline({values})")
    )


def raw_report_values(inputs: Inputs, loads: DataFrame | None = None) -> DataFrame:
    """Compute `report_values` directly from readable tabs, optionally limited to `loads`."""
    workbooks = Workbooks(inputs)
    return report_values(workbooks.typed_rows, workbooks.readable(loads))


def find_shipment_discrepancies(inputs: Inputs) -> DataFrame:
    """Find plants where `shipments_this_period` differs between the two reports that show it."""
    shipments = Workbooks(inputs, [inputs.specs[SHIPMENTS]])
    explanation_expr = """format_string(
        'shipment_performance counts rows and returns_and_quality counts distinct order ids; '
        'they differ by %d (rows without an id: %d, rows that repeat one: %d)',
        n_rows - n_orders, n_rows - n_keyed, n_keyed - n_orders)"""
    return (
        tab_metrics(shipments.typed_rows, shipments.readable())
        .where("n_rows != n_orders")
        .selectExpr(
            "load_id",
            "tab_name AS plant",
            "n_rows AS performance_value",
            "n_orders AS quality_value",
            "n_rows - n_orders AS difference",
            "n_rows - n_keyed AS null_key_rows",
            "n_keyed - n_orders AS repeated_key_rows",
            f"{explanation_expr} AS explanation",
        )
    )


def render_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute and write the four plant reports' values for every load, before validation."""
    store = Store(spark, output or new_scratch_path(spark, "reports"))
    return store.save(REPORT_VALUES, raw_report_values(read_inputs(spark, folder)))


def report_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find shipment count differences between reports, split into null and duplicate key rows."""
    return find_shipment_discrepancies(read_inputs(spark, folder))
