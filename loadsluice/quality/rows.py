"""Quality checks and audit sampling for workbook rows, including rows that pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loadsluice.functions.sql import literal, struct
from loadsluice.functions.text import ascii_lower, ascii_upper, is_blank, trim
from loadsluice.operators.spread import (
    salt_by_position,
    join_groups,
    estimate_partitions,
    estimate_partitions_for_count,
)
from loadsluice.session import materialize_and_count
from loadsluice.sources import PART, PAYLOAD, Workbooks, read_inputs
from loadsluice.sources.loads import get_latest_loads
from loadsluice.specs import SourceSpec, per_source


def reused_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys duplicated across plants, months or spellings, which the per-tab check misses."""
    inputs = read_inputs(spark, folder)
    normalized_key = expr(f"{ascii_upper(trim('record_key'))} AS clean_key")
    # A key's locations are bounded by the cycles and expected tabs, so they fit in one array.
    locations = expr("collect_set(struct(cycle_no, tab_name)) AS places")
    return (
        Workbooks(inputs)
        .records(get_latest_loads(inputs["loads"]), numbered=False)
        .where(f"NOT {is_blank('record_key')}")
        .groupBy("division_id", "source_name", "record_key")
        .agg(expr("count(*) AS n_rows"), locations)
        .selectExpr("*", "posexplode(places) AS (no, place)")
        .groupBy("division_id", "source_name", normalized_key)
        .agg(
            expr("sum(if(no = 0, n_rows, 0)) AS n_rows"),
            expr("bigint(size(collect_set(place))) AS n_places"),
            expr("count_if(no = 0) AS n_spellings"),
            expr("min(place.cycle_no) AS first_cycle"),
            expr("max(place.cycle_no) AS last_cycle"),
        )
        .where("n_places > 1 OR n_spellings > 1")
    )


def misfiled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose Plant differs from the tab name or whose Month differs from the load's."""
    inputs = read_inputs(spark, folder)
    return (
        Workbooks(inputs)
        .records(inputs["loads"].select("load_id", "cycle_no"), numbered=False)
        .selectExpr(
            *PART,
            "row_no",
            "cycle_no",
            "record_key",
            "plant",
            "month_no",
            f"(plant != tab_name AND NOT {is_blank('plant')}) IS TRUE AS wrong_plant",
            "(month_no != cycle_no) IS TRUE AS wrong_month",
        )
        .where("wrong_plant OR wrong_month")
    )


def unknown_units(spark: SparkSession, folder: str) -> DataFrame:
    """List units not in the specs, with a suggested unit and the total omitted from reports."""
    workbooks = Workbooks.with_units(read_inputs(spark, folder))
    return (
        workbooks.typed_rows.where(f"factor IS NULL AND NOT {is_blank('unit')}")
        .groupBy(*PART, "unit")
        .agg(expr("count(*) AS n_rows"), expr("sum(amount) AS amount"))
        .join(workbooks.readable(), PART)
        .groupBy("source_name", "unit")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(DISTINCT load_id) AS n_loads"),
            expr("coalesce(sum(amount), 0D) AS amount"),
        )
        .selectExpr(
            "*", f"{per_source(workbooks.sources, _normalized_unit_expr)} AS meant"
        )
        .selectExpr(
            "* EXCEPT (amount, meant)",
            "meant.name AS suggested_unit",
            "amount * meant.factor AS lost_total",
        )
    )


def audit_sample(spark: SparkSession, folder: str, size: int = 3) -> DataFrame:
    """Deterministically sample `size` rows per latest load and source for spot checks.

    `ticket` is a hash of the row's location, and the rows with the lowest hashes are selected.
    `weight` is the number of rows that each sampled row represents.
    """
    inputs = read_inputs(spark, folder)
    records = Workbooks(inputs).records(
        get_latest_loads(inputs["loads"]), numbered=False
    )
    block_samples = _sample_per_block(
        records, size, estimate_partitions(inputs["sheet_rows"])
    )
    candidates, n_blocks = materialize_and_count(block_samples, "place = 1")
    # Most payloads have one block, whose sample is final. Resample the rest across their blocks.
    split_payloads = (
        candidates.where("place = 1")
        .repartition(estimate_partitions_for_count(spark, n_blocks), *PAYLOAD)
        .groupBy(*PAYLOAD)
        .agg(expr("count(*) > 1 AS is_split"), expr("sum(n_rows) AS n_payload_rows"))
        .where("is_split")
    )
    flagged = join_groups(candidates, split_payloads, PAYLOAD, "left")
    # Spark pushes down this rank filter, so only each task's top-ranked rows are shuffled.
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(PAYLOAD)} ORDER BY ticket)"
    resampled = (
        flagged.where("is_split")
        .withColumns({"place": expr(rank_expr), "n_rows": col("n_payload_rows")})
        .where(f"place <= {size}")
    )
    weight_expr = f"n_rows / least(n_rows, {size}) AS weight"
    sample = flagged.where("is_split IS NULL").unionByName(resampled)
    return sample.selectExpr(*PART, "row_no", "record_key", "ticket", weight_expr)


def _sample_per_block(records: DataFrame, size: int, n_partitions: int) -> DataFrame:
    """Return the `size` lowest-hash rows per payload block, with rank `place` and block `n_rows`.

    Ranking sorts a whole partition, so rows are partitioned by row number instead of input file.
    """
    hash_expr = f"sha2(concat_ws(':', {', '.join(PART)}, row_no), 256)"
    block_window = f"PARTITION BY {', '.join(PAYLOAD)}, block ORDER BY ticket"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        records.selectExpr(
            *PART, "row_no", "record_key", f"{salt_by_position()} AS block"
        )
        .repartition(n_partitions, *PAYLOAD, "block")
        .selectExpr("*", f"{hash_expr} AS ticket")
        .selectExpr(
            "* EXCEPT (block)",
            f"row_number() OVER ({block_window}) AS place",
            f"count(*) OVER ({block_window} {unbounded_frame}) AS n_rows",
        )
        .where(f"place <= {size}")
    )


def _normalized_unit_expr(source: SourceSpec) -> str:
    """Build SQL matching `unit` to a declared unit, ignoring case and surrounding whitespace."""
    cases = (
        f"WHEN {ascii_lower(literal(name))} "
        f"THEN {struct(name=literal(name), factor=literal(float(factor)))}"
        for name, factor in sorted(source.units.items())
    )
    return f"CASE {ascii_lower(trim('unit'))} {' '.join(cases)} END"
