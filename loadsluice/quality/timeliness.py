"""Check deliveries against each source's late-arrival and refresh windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.cycles import HOUR_MICROS, cycle_end, hours_between, add_hours
from loadsluice.functions.sql import literal
from loadsluice.operators.spread import with_preceding_aggregates
from loadsluice.sources import Inputs, read_inputs
from loadsluice.sources.loads import (
    DIVISION_CYCLE_KEY,
    declared_deliveries,
    first_arrivals,
)
from loadsluice.specs import Specs, per_source


def due_at(specs: Specs) -> str:
    """Build SQL for the inclusive delivery deadline of `source_name` for `cycle_no`."""
    window_hours = per_source(
        specs, lambda source: literal(source.late_arrival_window_hours)
    )
    return add_hours(cycle_end("cycle_no"), window_hours)


def monthly_arrivals(inputs: Inputs) -> DataFrame:
    """Return the earliest arrival per division, cycle and source as `first_landed_at`."""
    return (
        first_arrivals(inputs)
        .join(inputs["loads"], "load_id")
        .groupBy(*DIVISION_CYCLE_KEY, "source_name")
        .agg(expr("min(first_landed_at) AS first_landed_at"))
    )


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List monthly payloads that are missing or first arrived after their late-arrival window."""
    inputs = read_inputs(spark, folder)
    return (
        _cross_join_sources(inputs, DIVISION_CYCLE_KEY)
        .join(monthly_arrivals(inputs), [*DIVISION_CYCLE_KEY, "source_name"], "left")
        .selectExpr("*", f"{due_at(inputs.specs)} AS due_at")
        .where("first_landed_at IS NULL OR first_landed_at > due_at")
        .selectExpr(
            *DIVISION_CYCLE_KEY,
            "source_name",
            "if(first_landed_at IS NULL, 'never', 'late') AS arrival",
            "due_at",
            "first_landed_at",
            f"{hours_between('due_at', 'first_landed_at')} AS hours_late",
        )
    )


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check each division's sources against their refresh windows, as of the latest delivery."""
    inputs = read_inputs(spark, folder)
    as_of_micros = (
        inputs["deliveries"].selectExpr("unix_micros(max(landed_at))").first()[0]
    )
    window_hours = per_source(
        inputs.specs, lambda source: literal(source.refresh_window_hours)
    )
    window_micros = f"{window_hours} * {HOUR_MICROS}"
    keys = ["division_id", "source_name"]
    ts_col = "landed_at"
    arrivals = (
        declared_deliveries(inputs)
        .join(inputs["loads"], "load_id")
        .select(*keys, ts_col)
    )
    gap_stats = (
        with_preceding_aggregates(
            arrivals.distinct(), keys, [ts_col], previous=("max", ts_col)
        )
        .selectExpr("*", "unix_micros(landed_at) - unix_micros(previous) AS silence")
        .groupBy(*keys)
        .agg(
            expr("max(landed_at) AS last_landed_at"),
            expr(
                f"bigint({literal(as_of_micros)}) - unix_micros(max(landed_at)) AS age"
            ),
            expr("max(silence) AS longest"),
            expr(f"sum(greatest(silence - {window_micros}, 0)) AS stale"),
        )
    )
    return (
        _cross_join_sources(inputs, ["division_id"])
        .join(gap_stats, keys, "left")
        .selectExpr(
            *keys,
            "last_landed_at",
            f"age / {HOUR_MICROS} AS age_hours",
            f"greatest(longest, age) / {HOUR_MICROS} AS longest_silence_hours",
            f"(stale + greatest(age - {window_micros}, 0)) / {HOUR_MICROS} AS stale_hours",
            f"coalesce(age > {window_micros}, true) AS is_stale",
        )
    )


def _cross_join_sources(inputs: Inputs, columns: list[str]) -> DataFrame:
    """Cross join the distinct values of the loads' `columns` with the declared sources."""
    source_name_expr = f"explode({literal(inputs.specs.names)}) AS source_name"
    return inputs["loads"].select(*columns).distinct().selectExpr("*", source_name_expr)
