"""Propose repaired records for quarantined payloads.

Candidates are generated for each type of defect, and proposed only if the repaired record passes
its source's row checks. Repairs are never applied: the owning team confirms them and resubmits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import array, literal, struct
from loadsluice.functions.text import ascii_upper, matches, number, trim
from loadsluice.operators.spread import salt_by_position, spread_join
from loadsluice.session import union
from loadsluice.sources import (
    PART,
    PAYLOAD,
    FixedWidthDrops,
    Reader,
    Workbooks,
    read_inputs,
)
from loadsluice.sources.fixed_width import is_well_formed, field_slice_expr
from loadsluice.specs import FieldSpec, SourceSpec, per_source
from loadsluice.validation.rules import with_rule_violations

_SPACE_OR_APOSTROPHE = r"[\p{IsWhite_Space}'’]"
# 12,5 and 1.234,5 and 1 234,5
_DECIMAL_COMMA = (
    rf"[+-]?(?:[0-9]+|[0-9]{{1,3}}(?:(?:\.|{_SPACE_OR_APOSTROPHE})[0-9]{{3}})+),[0-9]+"
)
# 1 200 and 1'200.5 and 1,200.5 and 1,200,000
_THOUSANDS_SEPARATED = (
    rf"[+-]?[0-9]{{1,3}}(?:(?:,|{_SPACE_OR_APOSTROPHE})[0-9]{{3}})+(?:\.[0-9]+)?"
)
# 1,200 is parsed with a decimal comma, but the comma could also be a thousands separator.
_AMBIGUOUS_COMMA = r"[+-]?[1-9][0-9]{0,2},[0-9]{3}"


def propose_payload_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose repairs for misaligned tabs, locale-formatted numbers and bad fixed-width lines.

    Returns one row per repaired record with its location, the `repair` type, the original values
    (`found`) and the `proposed` fields. `piece_no` indexes the records of a concatenated line.
    `is_certain` is false if the input is ambiguous or missing characters were inferred.
    """
    inputs = read_inputs(spark, input_dir)
    workbooks = Workbooks(inputs)
    drops = FixedWidthDrops(inputs)
    return union(
        [
            _select_best_valid_repair(
                workbooks,
                union([_realign_columns(workbooks), _repair_number_formats(workbooks)]),
            ),
            _select_best_valid_repair(drops, _repair_lines(drops)),
        ]
    )


def _select_best_valid_repair(reader: Reader, candidates_df: DataFrame) -> DataFrame:
    proposed = array(f"text_{no}" for no in reader.positions)
    proposal = struct(
        repair="repair", is_certain="is_certain", found="found", proposed=proposed
    )
    return (
        with_rule_violations(reader, reader.with_numbers(candidates_df))
        .groupBy(*PART, "row_no", "piece_no")
        .agg(
            expr(f"min_by({proposal}, if(size(broken) = 0, preference, NULL)) AS best")
        )
        .where("best IS NOT NULL")
        .selectExpr(
            *PAYLOAD, "nullif(tab_name, '') AS tab_name", "row_no", "piece_no", "best.*"
        )
    )


def _realign_columns(workbooks: Workbooks) -> DataFrame:
    """Map the columns of misaligned tabs by normalized header label, falling back to position."""

    def normalize_label(label: str) -> str:
        unqualified_label = f"lower(substring_index({label}, ':', -1))"
        return f"regexp_replace({unqualified_label}, {literal(r'[^\p{L}\p{N}]')}, '')"

    expected = per_source(
        workbooks.sources, lambda source: literal(source.expected_columns)
    )
    label_pos = f"array_position(transform(header, label -> {normalize_label('label')}), {normalize_label('name')})"
    by_label = f"transform({expected}, (name, i) -> int(coalesce(nullif({label_pos}, 0), i + 1)))"
    by_position = f"sequence(1, size({expected}))"
    mappings_df = (
        workbooks.tabs.where("is_expected AND NOT is_readable")
        .selectExpr(*PART, f"{by_position} AS in_place", f"{by_label} AS by_label")
        .selectExpr("*", "array_distinct(array(by_label, in_place)) AS choices")
        .selectExpr("*", "posexplode(choices) AS (preference, places)")
        .selectExpr(
            "*", "if(places = in_place, 'restore_header', 'reorder_columns') AS repair"
        )
    )
    text_exprs = (
        f"get(cells, get(places, {no - 1}) - 1) AS text_{no}"
        for no in workbooks.positions
    )
    return spread_join(
        workbooks.raw("sheet_rows"), mappings_df, PART, salt_by_position()
    ).selectExpr(
        *PART,
        "row_no",
        "0 AS piece_no",
        "preference",
        "repair",
        "by_label = in_place AS is_certain",
        "cells AS found",
        *text_exprs,
    )


def _repair_number_formats(workbooks: Workbooks) -> DataFrame:
    """Rewrite the numbers that were typed with decimal commas or thousands separators."""

    def any_numeric_field_matches(pattern: str) -> str:
        def field_matches(spec: FieldSpec, no: int) -> str | None:
            return matches(trim(f"text_{no}"), pattern) if spec.is_numeric else None

        return " OR ".join(
            workbooks.per_field(no, field_matches, "false")
            for no in workbooks.positions
        )

    rows_df = workbooks.texts().where(
        any_numeric_field_matches(f"{_DECIMAL_COMMA}|{_THOUSANDS_SEPARATED}")
    )
    return spread_join(
        rows_df, workbooks.readable(), PART, salt_by_position()
    ).selectExpr(
        *PART,
        "row_no",
        "0 AS piece_no",
        "0 AS preference",
        "'local_number' AS repair",
        f"({any_numeric_field_matches(_AMBIGUOUS_COMMA)}) IS NOT TRUE AS is_certain",
        f"{array(f'text_{no}' for no in workbooks.positions)} AS found",
        *(
            f"{workbooks.per_field(no, _normalize_number)} AS text_{no}"
            for no in workbooks.positions
        ),
    )


def _normalize_number(spec: FieldSpec, no: int) -> str:
    text = f"text_{no}"
    if not spec.is_numeric:
        return text
    return f"""CASE WHEN {number(text)} IS NOT NULL THEN {text}
        WHEN {matches(trim(text), _DECIMAL_COMMA)}
            THEN replace(regexp_replace({text}, '[^0-9,+-]', ''), ',', '.')
        WHEN {matches(trim(text), _THOUSANDS_SEPARATED)} THEN regexp_replace({text}, '[^0-9.+-]', '')
        ELSE {text} END"""


def _repair_lines(drops: FixedWidthDrops) -> DataFrame:
    """Split concatenated lines and generate repairs for padding, case, shifts and truncation."""
    lines_df = drops.texts().selectExpr(
        *PART,
        "row_no",
        "line_text",
        f"{per_source(drops.sources, is_well_formed)} AS is_sound",
    )
    last_field = per_source(
        drops.sources, lambda source: field_slice_expr(_last_field(source))
    )
    # If a file's well-formed lines all share a last field (e.g. the cycle), assume that its
    # truncated lines ended with the same value.
    suffixes_df = (
        lines_df.where("is_sound")
        .groupBy(*PART)
        .agg(
            expr(
                f"if(min({last_field}) = max({last_field}), min({last_field}), NULL) ending"
            )
        )
    )
    width = per_source(drops.sources, lambda source: literal(source.record_length))
    trimmed = trim("line_text")
    is_concatenated = (
        f"(length({trimmed}) > {width} AND length({trimmed}) % {width} = 0)"
    )
    records = f"regexp_extract_all({trimmed}, concat('(?s).{{', {width}, '}}'), 0)"
    split_expr = f"posexplode(if({is_concatenated}, {records}, array(line_text))) AS (piece_no, piece)"
    candidates_expr = f"posexplode({per_source(drops.sources, _build_line_repair_candidates)}) AS (preference, mend)"
    return (
        spread_join(
            lines_df.where("NOT is_sound"),
            suffixes_df,
            PART,
            salt_by_position(),
            how="left",
        )
        .selectExpr(
            *PART, "row_no", "ending", f"{is_concatenated} AS is_glued", split_expr
        )
        .selectExpr(
            *PART, "row_no", "piece_no", "array(piece) AS found", candidates_expr
        )
        .selectExpr("* EXCEPT (mend)", "mend.*")
        .where("line_text IS NOT NULL")
        .selectExpr("*", *drops.sliced_texts)
    )


def _build_line_repair_candidates(source: SourceSpec) -> str:
    """Build a SQL array of candidate repairs for the `piece` column, most conservative first."""
    width = source.record_length
    last_field = _last_field(source)
    normalized_fields = (
        (
            f"lpad({trim(field_slice_expr(spec, 'piece'))}, {spec.slice_length}, '0')"
            if spec.is_numeric
            else ascii_upper(field_slice_expr(spec, "piece"))
        )
        for spec in sorted(source.columns.values(), key=lambda spec: spec.slice_start)
    )
    can_normalize = " AND ".join(
        [f"length(piece) = {width}"]
        + [
            f"{trim(field_slice_expr(s, 'piece'))} != ''"
            for s in source.columns.values()
            if s.is_numeric
        ]
    )
    without_spaces = f"regexp_replace(piece, {literal(r'\p{IsWhite_Space}')}, '')"
    matches_suffix = (
        f"startswith(ending, substring({without_spaces}, {last_field.slice_start + 1}))"
    )
    restored = f"if({matches_suffix}, concat(left({without_spaces}, {last_field.slice_start}), ending), NULL)"
    candidates = (
        ("if(is_glued, 'split_glued_line', 'trim_padding')", trim("piece"), True),
        (
            "'tidy_fields'",
            f"if({can_normalize}, concat({', '.join(normalized_fields)}), NULL)",
            True,
        ),
        ("'close_up_shift'", without_spaces, True),
        (
            f"if({without_spaces} = piece, 'restore_ending', 'close_up_shift')",
            restored,
            False,
        ),
    )
    return array(
        struct(repair=repair, line_text=line, is_certain=literal(is_certain))
        for repair, line, is_certain in candidates
    )


def _last_field(source: SourceSpec) -> FieldSpec:
    return max(source.columns.values(), key=lambda spec: spec.slice_start)
