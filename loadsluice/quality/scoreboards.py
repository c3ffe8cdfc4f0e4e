"""Evaluate the quality gate and the report comparison against manually labelled loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import percent
from loadsluice.reports.measures import find_shipment_discrepancies
from loadsluice.session import materialize, materialize_and_count, new_scratch_path
from loadsluice.sources import Inputs, read_inputs
from loadsluice.store import Store, Table
from loadsluice.validation.verdicts import judge

IS_CLEAN = "review_label = 'clean'"

DEFECT_OUTCOMES = Table(
    "defect_outcomes",
    "load_id bigint, defect_type string, caught boolean, published boolean, failed array<string>",
    replaced=True,
)
SCOREBOARD = Table(
    "defect_scoreboard",
    """defect_type string, n_loads bigint, n_caught bigint, n_held_otherwise bigint,
    n_published bigint, caught_pct double""",
    replaced=True,
)


def defect_scoreboard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the loads quarantined by the matching check for each labelled defect type."""
    inputs = _filter_by_label(read_inputs(spark, folder), f"NOT {IS_CLEAN}")
    outcomes = materialize(
        judge(inputs)
        .join(inputs["load_reviews"], "load_id")
        .selectExpr(
            "load_id",
            "review_label AS defect_type",
            "array_contains(causes.check_name, review_label) AS caught",
            "published",
            "failed",
        )
    )
    scoreboard = outcomes.groupBy("defect_type").agg(
        expr("count(*) AS n_loads"),
        expr("count_if(caught) AS n_caught"),
        expr("count_if(NOT caught AND NOT published) AS n_held_otherwise"),
        expr("count_if(published) AS n_published"),
        expr(f"{percent('count_if(caught)', 'count(*)')} AS caught_pct"),
    )
    store = Store(spark, output or new_scratch_path(spark, "scoreboard"))
    store.write({DEFECT_OUTCOMES: outcomes, SCOREBOARD: scoreboard})
    return store.read(SCOREBOARD)


def clean_loads_held(spark: SparkSession, folder: str) -> DataFrame:
    """Measure false positives per cycle: loads that were labelled clean but quarantined."""
    return (
        judge(_filter_by_label(read_inputs(spark, folder), IS_CLEAN))
        .selectExpr(
            "cycle_no", "posexplode_outer(array_distinct(causes.check_name)) (no, name)"
        )
        .groupBy("cycle_no")
        .agg(
            expr("count_if(coalesce(no, 0) = 0) AS n_clean"),
            expr("count_if(no = 0) AS n_held"),
            expr("sort_array(collect_set(name)) AS held_by"),
        )
        .selectExpr(
            "* EXCEPT (held_by)",
            f"{percent('n_held', 'n_clean')} AS held_pct",
            "held_by",
        )
    )


def disagreement_false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Measure, per cycle, how often two reports disagree on loads labelled clean."""
    inputs = _filter_by_label(read_inputs(spark, folder), IS_CLEAN)
    flagged = (
        find_shipment_discrepancies(inputs)
        .groupBy("load_id")
        .agg(expr("count(*) AS n_plants"), expr("sum(difference) AS difference"))
    )
    return (
        inputs["loads"]
        .join(flagged, "load_id", "left")
        .groupBy("cycle_no")
        .agg(
            expr("count(*) AS n_clean"),
            expr("count(n_plants) AS n_flagged"),
            expr("coalesce(sum(n_plants), 0) AS n_disagreements"),
            expr("coalesce(sum(difference), 0) AS total_difference"),
        )
    )


def _filter_by_label(inputs: Inputs, condition: str) -> Inputs:
    """Filter to loads whose review label meets `condition`, without adding the label column."""
    reviews = inputs["load_reviews"].where(condition)
    loads, n_loads = materialize_and_count(
        inputs["loads"].join(reviews, "load_id", "left_semi")
    )
    return inputs.of_loads(loads, n_loads)
