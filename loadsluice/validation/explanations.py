"""Describe each finding with the actual value and what the spec expects."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from loadsluice.functions.sql import literal
from loadsluice.functions.text import finite_or_null
from loadsluice.session import union
from loadsluice.sources import PART, PAYLOAD
from loadsluice.specs import FIXED_WIDTH, FieldSpec, SourceSpec, per_source
from loadsluice.validation.rules import (
    DUPLICATE_KEY_RULE,
    rule_check_name,
    rule_field_position,
)

_RULE_SCHEMA = """field_name: string, demand: string, expected: array<string>, least: double, most: double,
    slice_start: int, slice_length: int"""


def explain(
    rows: DataFrame, faults: DataFrame, sources: Iterable[SourceSpec]
) -> DataFrame:
    """Return one finding per rule violation in the indexed `rows`, and one per row of `faults`.

    Each finding has its location and a `message`. Where applicable, it also has the `found_text`,
    the `measured` value, the `bound` it violated and the `expected` values.
    """
    expected_columns = per_source(
        sources, lambda source: literal(source.expected_columns)
    )
    expected_expr = f"if(check_name = 'merged_header_misaligned', {expected_columns}, NULL) AS expected"
    tab_expr = "nullif(tab_name, '')"
    location = f"concat('tab ', {tab_expr}), concat('row ', row_idx), field_name"
    return union(
        [faults.selectExpr("*", expected_expr), _explain_row_findings(rows, sources)]
    ).selectExpr(
        *PAYLOAD,
        f"{tab_expr} AS tab_name",
        "row_idx",
        "field_name",
        "check_name",
        "found_text",
        "bound",
        "measured",
        "expected",
        f"concat_ws(':', check_name, source_name, concat_ws(', ', {location}, detail)) AS message",
    )


def shown(number: float) -> str:
    """Format a bound for display, omitting the decimal point for whole numbers."""
    return str(int(number)) if float(number).is_integer() else repr(float(number))


def _explain_row_findings(rows: DataFrame, sources: Iterable[SourceSpec]) -> DataFrame:
    # Pass the rules as a single literal so that generated code doesn't grow with their number.
    rules_json = literal(
        json.dumps(
            {source.source_name: dict(_describe_rules(source)) for source in sources}
        )
    )
    rules_map = f"from_json({rules_json}, {literal(f'map<string, map<string, struct<{_RULE_SCHEMA}>>>')})"
    text_expr = f"get(texts, {rule_field_position('name')})"
    check_expr = rule_check_name("name")
    measured_expr = f"""CASE WHEN {check_expr} = 'out_of_range_value' THEN get(numbers, {rule_field_position('name')})
        WHEN rule.most IS NOT NULL THEN length({text_expr}) END"""
    detail_expr = f"""if(name = '{DUPLICATE_KEY_RULE}',
        coalesce(concat('the key "', key, '" is repeated'), 'other rows lack a key too'),
        concat(coalesce(concat('found "', found, '"'), 'found nothing'), ', but ', rule.demand))"""
    slice_expr = "substring(texts[0], rule.slice_start + 1, rule.slice_length)"
    return (
        rows.selectExpr(
            *PART, "row_idx", "key", "texts", "numbers", "explode(broken) AS name"
        )
        .selectExpr("*", f"explode(array({rules_map}[source_name][name])) AS rule")
        .selectExpr(
            "*",
            f"coalesce({slice_expr}, {text_expr}) AS found",
            f"{measured_expr} AS number",
        )
        .selectExpr(
            *PART,
            "row_idx",
            "rule.field_name",
            f"{check_expr} AS check_name",
            "nvl2(rule.field_name, found, NULL) AS found_text",
            "if(number < rule.least, rule.least, rule.most) AS bound",
            f"{finite_or_null('number')} AS measured",
            "rule.expected",
            f"{detail_expr} AS detail",
        )
    )


def _describe_rules(source: SourceSpec) -> Iterator[tuple[str, dict]]:
    """Yield the name and requirement metadata of each of the source's rules."""
    is_fixed_width = source.source_kind == FIXED_WIDTH
    if is_fixed_width:
        requirement = f"a line must have {source.record_length} characters"
        yield "fixed_width_field_misaligned:0", {
            "demand": requirement,
            "most": source.record_length,
        }
    for pos, spec in source.columns.items():
        field_metadata = {"field_name": spec.field_name}
        if is_fixed_width:
            field_metadata |= {
                "slice_start": spec.slice_start,
                "slice_length": spec.slice_length,
            }
        for check_name, rule_metadata in _describe_field_rules(source, spec, pos):
            yield f"{check_name}:{pos}", field_metadata | rule_metadata


def _describe_field_rules(
    source: SourceSpec, spec: FieldSpec, pos: int
) -> Iterator[tuple[str, dict]]:
    required_message = f"{'a number' if spec.is_numeric else 'a value'} is required"
    yield "null_in_required_field", {"demand": required_message}
    if spec.is_numeric:
        bounds = {"least": spec.min_value, "most": spec.max_value}
        limits = (
            f"at {side} {shown(bound)}"
            for side, bound in bounds.items()
            if bound is not None
        )
        unit_suffix = " in the canonical unit" if pos == source.amount_position else ""
        yield "type_mismatch", {"demand": required_message}
        yield "out_of_range_value", {
            "demand": f"it must be {' and '.join(limits)}{unit_suffix}",
            **bounds,
        }
    if pos == source.unit_position:
        requirement = f"it must be {' or '.join(sorted(source.units))}"
        yield "unexpected_unit_value", {
            "demand": requirement,
            "expected": sorted(source.units),
        }
    if spec.slice_pattern:
        requirement = f"it must match {spec.slice_pattern}"
        yield "fixed_width_field_misaligned", {
            "demand": requirement,
            "expected": [spec.slice_pattern],
        }
