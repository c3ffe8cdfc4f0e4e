"""Recognise directory fields by their values, to propose aliases for unknown column names.

Every value votes. It is described at three levels of detail, and the finest description that was
common in training splits its vote among the fields in which it was common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from loadsluice.functions.shapes import masked, outline, shape
from loadsluice.functions.sql import array, literal, case_when
from loadsluice.functions.text import is_blank, trim
from loadsluice.session import materialize
from loadsluice.sources import DriftingFeeds, read_inputs
from loadsluice.sources.delimited import read_fields
from loadsluice.vendors.drops import DIRECTORY

PATTERN_LEVELS = ("masked", "shape", "outline")
# Minimum share of a field's values that a pattern must cover to count as frequent. This caps the
# model at 1 / MIN_SHARE rows per field and level, regardless of the training set size.
MIN_SHARE = 0.002
# A column stays unmatched unless one field receives at least this share of its votes.
MIN_VOTES = 0.4

_COLUMN_KEYS = ["load_id", "col_no", "header_name"]


def directory_column_matching(
    spark: SparkSession, input_dir: str, first_cycle: int = 18
) -> DataFrame:
    """Predict fields for unknown directory columns, and for all columns from `first_cycle` on."""
    inputs = read_inputs(spark, input_dir)
    source = inputs.specs[DIRECTORY]
    field_by_header = {
        name: literal(spec.field_name)
        for spec in source.fields
        for name in spec.headers
    }
    label_expr = f"if(cycle_no < {first_cycle}, {case_when('header_name', field_by_header)}, NULL) AS label"
    files_df = DriftingFeeds(inputs, [source]).files.join(inputs["loads"], "load_id")
    patterns_df = materialize(
        read_fields(files_df)
        .selectExpr("*", "posexplode(slice(fields, 1, size(header))) AS (no, field)")
        .where(f"NOT {is_blank('field')}")
        .selectExpr("*", "no + 1 AS col_no", "header[no] AS header_name")
        .groupBy(
            *_COLUMN_KEYS, expr(label_expr), expr(f"{masked(trim('field'))} AS masked")
        )
        .agg(expr("count(*) AS n"))
        .selectExpr("*", f"{shape('masked')} AS shape")
        .selectExpr("*", f"{outline('shape')} AS outline")
    )
    model = materialize(_fit_field_votes(patterns_df.where("label IS NOT NULL")))
    return _predict(patterns_df.where("label IS NULL"), model, source.expected_columns)


def _fit_field_votes(training_df: DataFrame) -> DataFrame:
    """Compute the per-field `votes` of each frequent pattern (`description`) at each `level`."""
    return (
        training_df.unpivot(
            ["label", "n"], list(PATTERN_LEVELS), "level", "description"
        )
        .groupBy("level", "description", "label")
        .agg(expr("sum(n) AS n"))
        .join(
            broadcast(training_df.groupBy("label").agg(expr("sum(n) AS n_of_field"))),
            "label",
        )
        .selectExpr("*", "n / n_of_field AS share")
        .where(f"share >= {MIN_SHARE}")
        .selectExpr(
            "*", "share / sum(share) OVER (PARTITION BY level, description) AS vote"
        )
        .groupBy("level", "description")
        .agg(expr("map_from_entries(collect_list(struct(label, vote))) AS votes"))
    )


def _predict(
    patterns_df: DataFrame, model: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    for level in PATTERN_LEVELS:
        lookup_df = model.where(f"level = '{level}'")
        lookup_df = lookup_df.selectExpr(
            f"description AS {level}", f"votes AS by_{level}"
        )
        patterns_df = patterns_df.join(broadcast(lookup_df), level, "left")
    votes = f"coalesce({', '.join(f'by_{level}' for level in PATTERN_LEVELS)})"
    vote_totals = (
        f"struct(sum(n * try_element_at({votes}, {literal(f)})) AS votes, {literal(f)} AS field)"
        for f in fields
    )
    return (
        patterns_df.groupBy(*_COLUMN_KEYS)
        .agg(
            expr("sum(n) AS n_values"), expr(f"array_max({array(vote_totals)}) AS best")
        )
        .selectExpr(
            *_COLUMN_KEYS,
            "n_values",
            f"if(best.votes >= {MIN_VOTES} * n_values, best.field, NULL) AS predicted_field",
        )
    )
