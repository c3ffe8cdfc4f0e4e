"""Infer the unit of a quantity from its magnitude and its plant's unit frequencies.

Applies Bayes' rule: the prior is how often the plant uses a unit, and the likelihood is how typical
the converted amount is for that plant. Quantities are assumed to be log-normal.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import array, literal
from loadsluice.operators.spread import salt_by_hash, salt_by_position, spread_join
from loadsluice.session import materialize
from loadsluice.sources import PART, Workbooks, read_inputs
from loadsluice.sources.loads import DIVISION_CYCLE_KEY
from loadsluice.specs import SourceSpec, per_source

PLANT_KEYS = ["division_id", "source_name", "tab_name"]
# Pseudo-count used to shrink per-plant estimates toward the source-level estimates.
PRIOR_ROWS = 4
MIN_VARIANCE = 0.01


def unit_prediction(
    spark: SparkSession, folder: str, first_cycle: int = 18
) -> DataFrame:
    """Predict the unit of rows that lack a valid one, and of all rows from `first_cycle` on."""
    inputs = read_inputs(spark, folder)
    workbooks = Workbooks.with_units(inputs)
    is_training = f"factor IS NOT NULL AND cycle_no < {first_cycle} AS is_training"
    records = materialize(
        workbooks.records(
            inputs["loads"].select("load_id", *DIVISION_CYCLE_KEY), numbered=False
        )
        .where("amount > 0")
        .selectExpr(
            "division_id", *PART, "row_no", "amount", "unit", "factor", is_training
        )
    )
    plant_stats = materialize(
        _fit_plants(records.where("is_training"), workbooks.sources)
    )
    pooled = _pool_source_stats(plant_stats, workbooks.sources)

    units = per_source(workbooks.sources, lambda source: literal(list(source.units)))
    scores = per_source(
        workbooks.sources, lambda s: _log_odds(s, pooled.get(s.source_name))
    )
    normalizer = (
        "aggregate(scores, 0D, (odds, score) -> odds + exp(score - array_max(scores)))"
    )
    block = salt_by_hash("load_id", salt_by_position())
    return (
        spread_join(
            records.where("NOT is_training"), plant_stats, PLANT_KEYS, block, how="left"
        )
        .fillna(
            0, [column for column in plant_stats.columns if column not in PLANT_KEYS]
        )
        .selectExpr("*", f"{scores} AS scores")
        .selectExpr(
            *PART,
            "row_no",
            "amount",
            "unit",
            f"element_at({units}, int(array_position(scores, array_max(scores)))) predicted_unit",
            f"1 / {normalizer} AS confidence",
        )
    )


def _unit_indices(sources: list[SourceSpec]) -> range:
    return range(1, 1 + max(len(source.units) for source in sources))


def _fit_plants(training_df: DataFrame, sources: list[SourceSpec]) -> DataFrame:
    """Compute each plant's row count, per-unit counts and log-quantity moments."""
    units = per_source(sources, lambda source: literal(list(source.units)))
    return (
        training_df.selectExpr(
            "*", "ln(amount) + ln(factor) x", f"array_position({units}, unit) no"
        )
        .groupBy(*PLANT_KEYS)
        .agg(
            expr("count(*) AS n"),
            expr("sum(x) AS total"),
            expr("count(*) * var_pop(x) AS squares"),
            *(
                expr(f"count_if(no = {idx}) AS n_{idx}")
                for idx in _unit_indices(sources)
            ),
        )
    )


def _pool_source_stats(
    plant_stats: DataFrame, sources: list[SourceSpec]
) -> dict[str, Row]:
    """Collect each source's mean log quantity, pooled within-plant variance and unit counts."""
    pooled = plant_stats.groupBy("source_name").agg(
        expr("sum(n) AS n"),
        expr("sum(total) / sum(n) AS mean"),
        expr("(sum(squares) + 1) / (sum(n - 1) + 1) AS variance"),
        *(expr(f"sum(n_{idx}) AS n_{idx}") for idx in _unit_indices(sources)),
    )
    return {row.source_name: row for row in pooled.collect()}


def _log_odds(source: SourceSpec, pooled: Row | None) -> str:
    """Build a SQL array of the unnormalized log posterior of each of the source's units."""
    if pooled is None:
        return array("0D" for _ in source.units)
    plant_mean = f"(total + {literal(PRIOR_ROWS * pooled.mean)}) / (n + {PRIOR_ROWS})"
    twice_var = literal(2 * max(pooled.variance, MIN_VARIANCE))
    scores = []
    for idx, factor in enumerate(source.units.values(), 1):
        unit_frequency = (pooled[f"n_{idx}"] + 1) / (pooled.n + len(source.units))
        log_prior = f"ln(n_{idx} + {literal(PRIOR_ROWS * unit_frequency)})"
        neg_log_lik = f"pow(ln(amount) + {literal(math.log(factor))} - {plant_mean}, 2) / {twice_var}"
        scores.append(f"{log_prior} - {neg_log_lik}")
    return array(scores)
