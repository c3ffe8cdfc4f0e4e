"""Reports on published data: current values, restatements, point-in-time totals and rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadsluice.functions.cycles import cycle_year
from loadsluice.functions.sql import literal, percent, quoted
from loadsluice.operators.spread import salt_by_position, spread_join
from loadsluice.plans.gate import run_gate
from loadsluice.plans.lakehouse import Lakehouse
from loadsluice.reports.measures import (
    COMPLAINTS,
    DOWNTIME,
    MEASURE_KEY,
    RETURNS,
    SHIPMENTS,
    raw_report_values,
    report_values,
)
from loadsluice.session import materialize, new_scratch_path, union
from loadsluice.sources import PAYLOAD, Inputs, Workbooks, read_inputs
from loadsluice.sources.loads import (
    ARRIVAL_ORDER,
    LOAD_COLUMNS,
    DIVISION_CYCLE_KEY,
    unpivot_load_pairs,
    get_latest_loads,
    find_resubmissions,
)
from loadsluice.specs import EXCEL, per_source
from loadsluice.validation.verdicts import judge

HALF_YEAR_CLOSINGS = (
    datetime(2024, 7, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2026, 1, 1, tzinfo=UTC),
)


def published_loads(inputs: Inputs) -> DataFrame:
    """The loads that pass the gate. All their expected tabs are readable."""
    return (
        materialize(judge(inputs).select(*LOAD_COLUMNS, "published"))
        .where("published")
        .select(*LOAD_COLUMNS)
    )


def live_report_values(lakehouse: Lakehouse) -> DataFrame:
    """Compute the report values for each division and cycle from the lakehouse tables."""
    lakehouse, workbook_specs = lakehouse.as_of(), lakehouse.specs.of_kind(EXCEL)
    source_names = literal([source.source_name for source in workbook_specs])
    expected_tabs = per_source(
        workbook_specs, lambda source: literal(source.expected_tabs)
    )
    tabs_df = (
        lakehouse.live_loads()
        .selectExpr("*", f"explode({source_names}) AS source_name")
        .selectExpr("*", f"explode({expected_tabs}) AS tab_name")
    )
    records_df = union(
        lakehouse.read(source.source_name).selectExpr(
            "load_id",
            f"{literal(source.source_name)} AS source_name",
            "tab_name",
            f"{quoted(source.expected_columns[0])} AS record_key",
            "canonical" if source.unit_field else "double(NULL) AS canonical",
        )
        for source in workbook_specs
    )
    return report_values(records_df, tabs_df)


def published_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare report values from the published tables with those from the latest raw workbooks."""
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "lakehouse")
    lakehouse = run_gate(inputs, output)
    published_df = live_report_values(lakehouse).withColumnRenamed(
        "measure_value", "published_value"
    )
    raw_df = raw_report_values(inputs, get_latest_loads(inputs["loads"]))
    is_current = expr(f"max_by(published, {ARRIVAL_ORDER}) AS is_current")
    return (
        published_df.join(raw_df, [*DIVISION_CYCLE_KEY, *MEASURE_KEY], "full")
        .join(
            lakehouse.verdicts()
            .groupBy(*DIVISION_CYCLE_KEY)
            .agg(is_current)
            .hint("merge"),
            DIVISION_CYCLE_KEY,
        )
        .selectExpr(
            *DIVISION_CYCLE_KEY,
            *MEASURE_KEY,
            "published_value",
            "measure_value AS raw_value",
            "is_current",
        )
    )


def restated_measures(spark: SparkSession, folder: str) -> DataFrame:
    """List measures that changed beyond floating-point tolerance when a month was republished."""
    inputs = read_inputs(spark, folder)
    load_pair_columns = [
        "later_load_id",
        *DIVISION_CYCLE_KEY,
        "previous_load_id",
        "opened_at",
    ]
    return (
        raw_report_values(inputs)
        .join(
            unpivot_load_pairs(find_resubmissions(published_loads(inputs))), "load_id"
        )
        .groupBy(*load_pair_columns, *MEASURE_KEY)
        .agg(
            expr("max(if(is_later, NULL, measure_value)) AS old_value"),
            expr("max(if(is_later, measure_value, NULL)) AS new_value"),
        )
        .where(
            "abs(new_value - old_value) > 1e-9 * greatest(abs(old_value), abs(new_value))"
        )
        .selectExpr(
            "later_load_id AS load_id",
            *MEASURE_KEY,
            *DIVISION_CYCLE_KEY,
            "previous_load_id",
            "opened_at AS restated_at",
            "old_value",
            "new_value",
        )
    )


def published_as_of(
    spark: SparkSession,
    folder: str,
    timestamps: Sequence[datetime] = HALF_YEAR_CLOSINGS,
) -> DataFrame:
    """Reconstruct each cycle's published totals as of just before each of `timestamps`."""
    inputs = read_inputs(spark, folder)
    workbooks = Workbooks.with_units(inputs)
    totals_df = workbooks.rows.groupBy(*PAYLOAD).agg(
        expr("count(*) AS n_rows"), expr("sum(canonical) AS total")
    )
    return (
        published_loads(inputs)
        .selectExpr("*", f"explode({literal(timestamps)}) AS as_of")
        .where("opened_at < as_of")
        .groupBy("as_of", *DIVISION_CYCLE_KEY)
        .agg(expr(f"max({ARRIVAL_ORDER}).load_id AS load_id"))
        .selectExpr("*", f"explode({literal(workbooks.names)}) AS source_name")
        .join(totals_df, PAYLOAD, "left")
        .groupBy("as_of", "cycle_no", "source_name")
        .agg(
            expr("count(*) AS n_divisions"),
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            expr("coalesce(sum(total), 0D) AS total"),
        )
    )


def measure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up published measures by division, year and plant, with exact distinct order counts.

    At each grain, an order is counted only in the first year and plant it appears in. This makes
    the distinct counts additive, so all five grains come from one small pre-aggregated table.
    """
    inputs = read_inputs(spark, folder)
    live_loads_df = get_latest_loads(published_loads(inputs)).selectExpr(
        "load_id", "division_id", f"{cycle_year('cycle_no')} AS report_year"
    )
    sum_measures = {
        "shipped_kg": SHIPMENTS,
        "returns_l": RETURNS,
        "downtime_hours": DOWNTIME,
    }
    count_measures = {
        "shipment_rows": SHIPMENTS,
        "return_rows": RETURNS,
        "downtime_rows": DOWNTIME,
        "complaint_rows": COMPLAINTS,
    }
    division, year, plant = base_grain = ["division_id", "report_year", "tab_name"]
    order_id = expr(f"if(source_name = '{SHIPMENTS}', record_key, NULL) AS order_id")
    lag_year_expr = (
        f"lag({year}) OVER (PARTITION BY {division}, order_id ORDER BY {year}, {plant})"
    )
    preaggregated_df = (
        spread_join(
            Workbooks(inputs).typed_rows, live_loads_df, ["load_id"], salt_by_position()
        )
        .groupBy(*base_grain, "source_name", order_id)
        .agg(expr("count(*) AS n"), expr("coalesce(sum(canonical), 0D) AS total"))
        .selectExpr("*", f"{lag_year_expr} AS year_before")
        .groupBy(*base_grain, "source_name")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(total) AS total"),
            expr("count(order_id) AS new_in_plant"),
            expr(f"count(if(year_before <=> {year}, NULL, order_id)) AS new_in_year"),
            expr("count(if(year_before IS NULL, order_id, NULL)) AS new_at_all"),
        )
    )
    grain_expr = f"""if({year} IS NULL, 'all',
        concat_ws('_', nvl2({division}, 'division', NULL), 'year', nvl2({plant}, 'plant', NULL)))"""
    order_count_expr = (
        f"nvl2({plant}, new_in_plant, nvl2({year}, new_in_year, new_at_all))"
    )
    return (
        preaggregated_df.groupingSets(
            [base_grain, [division, year], [year, plant], [year], []], *base_grain
        )
        .agg(
            *(
                expr(f"sum(if(source_name = '{s}', total, 0D)) {c}")
                for c, s in sum_measures.items()
            ),
            *(
                expr(f"sum(if(source_name = '{s}', n, 0)) {c}")
                for c, s in count_measures.items()
            ),
            *(F.sum(c).alias(c) for c in ("new_in_plant", "new_in_year", "new_at_all")),
        )
        .selectExpr(
            f"{grain_expr} AS grain",
            division,
            year,
            f"{plant} AS plant",
            *sum_measures,
            *count_measures,
            f"{order_count_expr} AS distinct_orders",
            f"coalesce({percent('return_rows', order_count_expr)}, 0D) AS return_rate_pct",
        )
    )
