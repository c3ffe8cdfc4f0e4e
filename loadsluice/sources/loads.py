"""Queries over loads and delivery notices: latest loads, resubmissions and pending loads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.functions.sql import literal, is_in
from loadsluice.operators.spread import with_preceding_aggregates
from loadsluice.session import materialize_and_count
from loadsluice.sources.tables import Inputs

LOAD_COLUMNS = ["load_id", "division_id", "cycle_no", "opened_at"]
# A division sends one load per cycle, followed by any number of corrections.
DIVISION_CYCLE_KEY = ["division_id", "cycle_no"]
ARRIVAL_ORDER = "struct(opened_at, load_id)"
# Default cutoff for the first run of jobs that replay history in two runs.
FIRST_YEAR_END = datetime(2025, 1, 1, tzinfo=UTC)


def get_latest_loads(loads: DataFrame) -> DataFrame:
    """Return the most recently opened `load_id` for each division and cycle."""
    return loads.groupBy(*DIVISION_CYCLE_KEY).agg(
        expr(f"max({ARRIVAL_ORDER}).load_id AS load_id")
    )


def find_resubmissions(loads: DataFrame) -> DataFrame:
    """Return loads that follow another in the same division and cycle, with `previous_load_id`."""
    order_by = ["opened_at", "load_id"]
    return (
        with_preceding_aggregates(
            loads, DIVISION_CYCLE_KEY, order_by, previous=("max", ARRIVAL_ORDER)
        )
        .where("previous IS NOT NULL")
        .selectExpr("* EXCEPT (previous)", "previous.load_id AS previous_load_id")
    )


def unpivot_load_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each (`previous_load_id`, `load_id`) pair into two rows, flagged by `is_later`.

    In the output, `load_id` identifies each side and `later_load_id` identifies the pair, so both
    sides of a comparison share a single scan and join of the payloads.
    """
    return pairs.withColumnRenamed("load_id", "later_load_id").selectExpr(
        "*",
        "stack(2, previous_load_id, false, later_load_id, true) AS (load_id, is_later)",
    )


def filter_opened_before(inputs: Inputs, cutoff: datetime) -> Inputs:
    """Return `inputs` with only the loads opened strictly before `cutoff`."""
    return inputs.with_tables(
        loads=inputs["loads"].where(f"opened_at < {literal(cutoff)}")
    )


def filter_pending_loads(inputs: Inputs, processed: DataFrame) -> Inputs | None:
    """Return `inputs` without the loads in `processed`, or None if no loads remain."""
    pending = inputs["loads"].join(
        processed.where(inputs.load_filter), "load_id", "left_anti"
    )
    loads, n_loads = materialize_and_count(pending)
    return inputs.of_loads(loads, n_loads) if n_loads else None


def declared_deliveries(inputs: Inputs) -> DataFrame:
    """Return delivery notices for declared sources only, including duplicates."""
    return inputs["deliveries"].where(is_in("source_name", inputs.specs.names))


def first_arrivals(inputs: Inputs) -> DataFrame:
    """Return the earliest landing time per load and declared source, as `first_landed_at`."""
    first_landed_at = expr("min(landed_at) AS first_landed_at")
    return (
        declared_deliveries(inputs)
        .groupBy("load_id", "source_name")
        .agg(first_landed_at)
    )
