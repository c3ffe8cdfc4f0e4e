"""Compile specs into row-level validation rules that are applied in a single scan.

A rule is named `<check>:<column position>`; position 0 refers to the whole row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from loadsluice.functions.sql import array, literal
from loadsluice.functions.text import finite_or_null, is_blank
from loadsluice.sources import PART, Reader
from loadsluice.sources.fixed_width import matches_slice_pattern, has_record_length
from loadsluice.specs import FIXED_WIDTH, FieldSpec, SourceSpec, per_source

DUPLICATE_KEY_RULE = "duplicate_natural_key:0"


def with_rule_violations(reader: Reader, rows: DataFrame) -> DataFrame:
    """Add `broken`, an array of violated rule names, to rows with the schema of `reader.rows`."""
    sources = reader.sources
    rules = {source.source_name: dict(_rules(source)) for source in sources}
    violation_exprs = []
    for name in dict.fromkeys(
        name for source_rules in rules.values() for name in source_rules
    ):
        is_violated = per_source(
            sources, lambda s, name=name: rules[s.source_name].get(name), "false"
        )
        violation_exprs.append(f"if({is_violated}, '{name}', '')")
    # Several rules share these columns, which keeps the generated code small enough to be fast.
    shared_exprs = []
    for pos in reader.positions:
        # Bounds are in the canonical unit: 60,000 mL is well within a limit of 50,000 L.
        factor = per_source(
            sources, lambda s, pos=pos: pos == s.amount_position and "factor"
        )
        shared_exprs.append(
            f"nanvl(number_{pos} * coalesce({factor}, 1D), NULL) AS bounded_{pos}"
        )
        shared_exprs.append(f"{is_blank(f'text_{pos}')} AS blank_{pos}")
    violated_rules = f"array_remove({array(violation_exprs)}, '') AS broken"
    return _add_codegen_boundary(
        _add_codegen_boundary(rows).selectExpr("*", *shared_exprs)
    ).selectExpr("*", violated_rules)


def check_rows(
    reader: Reader, all_texts: bool = False, with_fields: bool = False
) -> DataFrame:
    """Return the reader's rows with their natural `key` and their violated rules in `broken`.

    `texts` holds the raw values and `numbers` the range-checked values, indexed by rule position.
    To keep shuffles small, both are null for rows without violations; `all_texts` populates `texts`
    for every row. `with_fields` also retains the `text_<n>` and `number_<n>` columns.
    """
    raw_line = "line_text" if reader.kind == FIXED_WIDTH else "NULL"
    texts = array([raw_line, *(f"text_{pos}" for pos in reader.positions)])
    numbers = array(["NULL", *(f"bounded_{pos}" for pos in reader.positions)])
    field_columns = (
        f"{prefix}_{pos}" for pos in reader.positions for prefix in ("text", "number")
    )
    return with_rule_violations(reader, reader.rows).selectExpr(
        *PART,
        "row_no",
        f"{natural_key_expr(reader.sources)} AS key",
        "broken",
        f"if({literal(all_texts)} OR size(broken) > 0, {texts}, NULL) AS texts",
        f"if(size(broken) > 0, {numbers}, NULL) AS numbers",
        "canonical",
        *(field_columns if with_fields else ()),
    )


def natural_key_expr(sources: Iterable[SourceSpec]) -> str:
    """Return a SQL expression for the natural key of a row from any of `sources`."""
    return per_source(sources, _source_key_expr)


def rule_check_name(rule: str) -> str:
    """Return a SQL expression that extracts the check name from a rule name."""
    return f"substring_index({rule}, ':', 1)"


def rule_field_position(rule: str) -> str:
    return f"int(substring_index({rule}, ':', -1))"


def rule_field_name(rule: str, sources: Iterable[SourceSpec]) -> str:
    """Return a SQL expression for a rule's field name, which is null for whole-row rules."""
    field_names = per_source(
        sources, lambda source: literal([None, *source.expected_columns])
    )
    return f"get({field_names}, {rule_field_position(rule)})"


def is_out_of_range(spec: FieldSpec, value: str) -> str:
    """Return a SQL predicate for a `value` outside the field's inclusive bounds. Assumes it isn't NaN."""
    conditions = [
        f"{value} {operator} {literal(float(bound))}"
        for operator, bound in (("<", spec.min_value), (">", spec.max_value))
        if bound is not None
    ]
    return f"({' OR '.join(conditions)})" if conditions else "false"


def _add_codegen_boundary(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, forcing Spark to generate downstream code in a separate method.

    The JVM won't JIT-compile methods over 8000 bytes, which parsing and validation together exceed.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def _rules(source: SourceSpec) -> Iterator[tuple[str, str]]:
    """Yield the name and SQL violation predicate of each of the source's rules."""
    is_fixed_width = source.source_kind == FIXED_WIDTH
    if is_fixed_width:
        yield from _layout_rules(source)
    for pos, spec in source.columns.items():
        is_missing = f"blank_{pos}"
        number_column = f"number_{pos}"
        if spec.is_numeric and is_fixed_width:
            # An unparseable numeric slice means the line is misaligned, so treat the value as missing.
            is_missing = f"(bounded_{pos} IS NULL)"
        elif spec.is_numeric:
            yield f"type_mismatch:{pos}", f"({number_column} IS NULL AND NOT {is_missing})"
        if not spec.is_nullable:
            yield f"null_in_required_field:{pos}", is_missing
        if spec.is_numeric:
            yield f"out_of_range_value:{pos}", is_out_of_range(spec, f"bounded_{pos}")
        if pos == source.unit_position:
            yield f"unexpected_unit_value:{pos}", "(factor IS NULL)"


def _layout_rules(source: SourceSpec) -> Iterator[tuple[str, str]]:
    has_valid_length = has_record_length(source)
    yield "fixed_width_field_misaligned:0", f"(NOT {has_valid_length})"
    for pos, spec in source.columns.items():
        yield f"fixed_width_field_misaligned:{pos}", f"({has_valid_length} AND NOT {matches_slice_pattern(spec)})"


def _source_key_expr(source: SourceSpec) -> str:
    """Return SQL for the natural key as a nullable string. Numbers are normalized, so 3 equals 3.0."""
    key_exprs = []
    for pos in map(source.position, source.natural_key):
        normalized = (
            f"coalesce(string({finite_or_null(f'number_{pos}')} + 0D), text_{pos})"
        )
        key_exprs.append(
            normalized if source.columns[pos].is_numeric else f"text_{pos}"
        )
    if len(key_exprs) > 1:
        return f"to_json({array(key_exprs)})"
    return key_exprs[0] if key_exprs else "string(row_no)"
