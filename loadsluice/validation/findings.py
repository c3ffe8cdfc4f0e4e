"""List individual validation findings, each with its location and a message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsluice.operators import spread
from loadsluice.operators.pruning import build_bloom_filter
from loadsluice.operators.spread import (
    salt_by_hash,
    salt_by_position,
    join_groups,
    with_row_index,
    estimate_partitions,
)
from loadsluice.session import materialize, materialize_and_count
from loadsluice.sources import (
    PART,
    DriftingFeeds,
    Extracts,
    FixedWidthDrops,
    PagedCatalogs,
    Reader,
    Workbooks,
    read_inputs,
)
from loadsluice.sources.reader import join_and_detect_skew
from loadsluice.validation.checked import CheckedPayloads, check_payloads
from loadsluice.validation.explanations import explain
from loadsluice.validation.rules import DUPLICATE_KEY_RULE, check_rows
from loadsluice.validation.verdicts import compute_checked_verdicts

FINDING_COLUMNS = [*PART, "row_idx", "field_name", "check_name"]
FINDINGS_SCHEMA = """load_id bigint, source_name string, tab_name string, row_idx bigint,
    field_name string, check_name string, message string"""
_CHECKED_ROW_COLUMNS = [*PART, "row_no", "key", "broken", "texts", "numbers"]


def flag_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Append the duplicate key rule to `broken` for checked rows whose key isn't unique in their part.

    Null keys compare equal. Keys are salted by row position to spread hot keys across tasks.
    """
    salted_key_exprs = ("array(key) AS same_key", f"{salt_by_position()} AS block")
    join_keys = [*PART, "same_key", "block"]
    n_partitions = estimate_partitions(rows)
    duplicates = (
        rows.selectExpr(*PART, *salted_key_exprs)
        .repartition(n_partitions, *join_keys)
        .groupBy(*join_keys)
        .count()
        .repartition(n_partitions, *join_keys[:-1])
        .selectExpr(
            *join_keys,
            f"sum(count) OVER (PARTITION BY {', '.join(join_keys[:-1])}) AS n",
        )
        .where("n > 1")
    )
    return (
        rows.selectExpr("*", *salted_key_exprs)
        .repartition(n_partitions, *join_keys)
        .join(
            duplicates.repartition(n_partitions, *join_keys).hint("merge"),
            join_keys,
            "left",
        )
        .selectExpr(
            "* EXCEPT (broken, same_key, block, n)",
            f"if(n IS NULL, broken, array_append(broken, '{DUPLICATE_KEY_RULE}')) AS broken",
        )
    )


def validate(reader: Reader) -> DataFrame:
    """Validate the reader's payloads and return all findings."""
    rows, hot_predicate = join_and_detect_skew(check_rows(reader), reader.readable())
    faults = reader.parts().selectExpr(*PART, "inline(faults)")
    return explain(
        _index_and_flag_duplicates(rows, hot_predicate), faults, reader.sources
    ).select(FINDING_COLUMNS)


def list_findings(checked: CheckedPayloads, verdicts: DataFrame) -> DataFrame:
    """Return the findings behind the materialized `verdicts` for `checked`, in the `explain` schema.

    The verdicts identify the parts with invalid rows, so only those are indexed and searched.
    """
    faults = verdicts.selectExpr("load_id", "inline(causes)").where(
        "detail IS NOT NULL"
    )
    row_causes = "filter(causes, cause -> cause.detail IS NULL)"
    parts_expr = (
        f"transform({row_causes}, cause -> struct(cause.source_name, cause.tab_name))"
    )
    invalid_parts, n_invalid_parts = materialize_and_count(
        verdicts.selectExpr("load_id", f"inline(array_distinct({parts_expr}))")
    )
    rows = checked.rows.select(_CHECKED_ROW_COLUMNS)
    if n_invalid_parts > spread.MAX_BROADCAST_ROWS:
        # The join will measure and shuffle its input, so prune nearly all valid parts first.
        rows = materialize(
            build_bloom_filter(invalid_parts, f"xxhash64({', '.join(PART)})")(rows)
        )
    rows = join_groups(
        rows, invalid_parts, PART, "left_semi", n_invalid_parts, salt_by_hash("row_no")
    )
    return explain(
        _index_and_flag_duplicates(rows, checked.is_hot), faults, checked.sources
    )


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Check workbooks for tabs, headers, nulls, types, unit-aware ranges, units and duplicate keys."""
    return validate(Workbooks(read_inputs(spark, folder)))


def validate_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Check system-of-record extracts for headers, nulls, types, ranges and duplicate keys."""
    return validate(Extracts(read_inputs(spark, folder))).drop("tab_name")


def validate_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Check catalog pulls for completeness, nulls, types, ranges and duplicate rate IDs."""
    return validate(PagedCatalogs(read_inputs(spark, folder))).drop("tab_name")


def validate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Check fixed-width drops for record length, misaligned fields, nulls, ranges and duplicate refs."""
    return validate(FixedWidthDrops(read_inputs(spark, folder))).drop("tab_name")


def validate_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Check directory drops for header drift beyond the declared aliases, then fields and keys."""
    return validate(DriftingFeeds(read_inputs(spark, folder))).drop("tab_name")


def explain_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report findings for senders, with the actual value and expected bound, units, pattern or columns."""
    checked = check_payloads(read_inputs(spark, folder))
    return list_findings(checked, compute_checked_verdicts(checked))


def failing_checks(spark: SparkSession, folder: str) -> DataFrame:
    """List the validation, reconciliation and missing-source findings for all loads."""
    return explain_findings(spark, folder).select(*FINDING_COLUMNS, "message")


def _index_and_flag_duplicates(rows: DataFrame, hot_predicate: str | None) -> DataFrame:
    """Add `row_idx` to checked rows and flag duplicate keys, in one shuffle except for hot parts."""
    rows = rows.select(_CHECKED_ROW_COLUMNS)
    is_duplicate = f"count(*) OVER (PARTITION BY {', '.join(PART)}, key) > 1"
    small_part_rows = with_row_index(
        rows.where(f"NOT {hot_predicate or False}"), PART, is_hot=None
    ).selectExpr(
        "* EXCEPT (broken)",
        f"if({is_duplicate}, array_append(broken, '{DUPLICATE_KEY_RULE}'), broken) AS broken",
    )
    if not hot_predicate:
        return small_part_rows
    return small_part_rows.unionByName(
        flag_duplicate_keys(
            with_row_index(rows.where(hot_predicate), PART, hot_predicate)
        )
    )
