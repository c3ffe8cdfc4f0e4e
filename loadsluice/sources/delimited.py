"""CSV readers with per-file headers, for fixed-schema extracts and vendor feeds with schema drift.

Spark's CSV source applies one header to all files in a read and can't number records, so files
are parsed here with built-in expressions. A large file may span several rows of `csv_files`.
Each row holds the header and a chunk of records starting at record number `first_row_no`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from loadsluice.functions.sql import array, literal, is_in
from loadsluice.sources.reader import NO_FAULTS, NO_TAB, PART, PAYLOAD, Reader, fault
from loadsluice.sources.workbooks import header_faults
from loadsluice.specs import CSV, DRIFTING_CSV, FieldSpec, SourceSpec, per_source

# Strings treated as null in system-of-record extracts.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED = r'"(?:[^"]++|"")*+"'
# A record ends at the first unquoted line break. Quoting can only begin at the start of a field.
_RECORD = literal(rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++')
_FIELD = literal(rf",({_QUOTED}(?![^,])|[^,]*+)")
_WHOLLY_QUOTED = literal(rf"\A{_QUOTED}\z")


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per file or chunk with `PART`, `first_row_no`, `text` and parsed `header`."""
    first_row_no = (
        "first_row_no" if "first_row_no" in files_df.columns else "0L AS first_row_no"
    )
    text_expr = f"""if(startswith(file_text, '{_BYTE_ORDER_MARK}'),
        substring(file_text, 2), coalesce(file_text, ''))"""
    header_expr = f"if(record = '', array(), {_split_fields_expr('record')})"
    # Use explode() to block predicate pushdown, so later filters don't recompute the header.
    return (
        files_df.selectExpr(*PAYLOAD, NO_TAB, first_row_no, f"{text_expr} AS text")
        .selectExpr("*", f"regexp_extract(text, {_RECORD}, 0) AS record")
        .selectExpr("* EXCEPT (record)", f"explode(array({header_expr})) AS header")
    )


def read_fields(files_df: DataFrame) -> DataFrame:
    """Explode `read_headers` output into data records with `fields` and a 0-based `row_no`."""
    return (
        files_df.selectExpr(
            "*", f"posexplode(regexp_extract_all(text, {_RECORD}, 0)) (no, record)"
        )
        .where("no > 0")
        .selectExpr(
            "* EXCEPT (text, no, record, first_row_no)",
            "first_row_no + no - 1 AS row_no",
            f"{_split_fields_expr('record')} AS fields",
        )
    )


def column_position_expr(spec: FieldSpec) -> str:
    """Build SQL for the 1-based position of the field's first match in `header`, null if absent."""
    positions = array(
        f"array_position(header, {literal(name)})" for name in spec.headers
    )
    return f"int(array_min(array_remove({positions}, 0L)))"


class _CsvFiles(Reader):
    @cached_property
    def pieces(self) -> DataFrame:
        return read_headers(self.raw("csv_files"))

    @property
    def files(self) -> DataFrame:
        """One row per file, with its `header`."""
        return self.pieces.where("first_row_no = 0")

    def contents(self) -> DataFrame:
        headers_df = self.files.selectExpr(
            *PART, "bigint(NULL) row_idx", "to_json(header) content"
        )
        records_df = read_fields(self.pieces).selectExpr(
            *PART, "row_no", "to_json(fields)"
        )
        return headers_df.union(records_df)


class Extracts(_CsvFiles):
    """Reader for system-of-record extracts. Requires an exact header; `NULL_TOKENS` become null."""

    kind = CSV

    def parts(self) -> DataFrame:
        return self.files.selectExpr(*PART, f"{header_faults(self.sources)} AS faults")

    def texts(self) -> DataFrame:
        expected_header = per_source(
            self.sources, lambda source: literal(source.expected_columns)
        )
        fields = {pos: f"get(fields, {pos - 1})" for pos in self.positions}
        text_exprs = (
            f"if({is_in(f, NULL_TOKENS)}, NULL, {f}) AS text_{pos}"
            for pos, f in fields.items()
        )
        return read_fields(self.pieces.where(f"header = {expected_header}")).selectExpr(
            *PART, "row_no", *text_exprs
        )

    def column_names(self, source: SourceSpec) -> list[str]:
        if (
            source.expected_columns[:-1] == ("plant", "month")
            and source.columns[3].is_numeric
        ):
            return ["plant", "month_no", "total"]
        return super().column_names(source)


class DriftingFeeds(_CsvFiles):
    """Reader for feeds with reordered or renamed columns. Resolves fields by name or alias."""

    kind = DRIFTING_CSV

    def parts(self) -> DataFrame:
        faults_expr = per_source(self.sources, _schema_drift_faults, NO_FAULTS)
        return self.files.selectExpr(*PART, f"{faults_expr} AS faults")

    def texts(self) -> DataFrame:
        position_exprs = (
            f"{self.per_field(pos, lambda spec, _: column_position_expr(spec))} AS column_{pos}"
            for pos in self.positions
        )
        text_exprs = (
            f"nullif(get(fields, column_{pos} - 1), '') AS text_{pos}"
            for pos in self.positions
        )
        mapped_df = self.pieces.where(self.is_tolerated).selectExpr(
            "* EXCEPT (header)", *position_exprs
        )
        return read_fields(mapped_df).selectExpr(*PART, "row_no", *text_exprs)

    @property
    def is_tolerated(self) -> str:
        """SQL predicate checking that `header` has a column for every required field."""
        return per_source(
            self.sources,
            lambda source: " AND ".join(
                _is_present(spec) for spec in _required_fields(source)
            ),
            "true",
        )


def _split_fields_expr(record: str) -> str:
    unquoted_expr = f"""if(field RLIKE {_WHOLLY_QUOTED},
        replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({record}, '"'),
        transform(regexp_extract_all(concat(',', {record}), {_FIELD}), field -> {unquoted_expr}),
        split({record}, ','))"""


def _required_fields(source: SourceSpec) -> list[FieldSpec]:
    return [spec for spec in source.columns.values() if spec.is_required]


def _is_present(spec: FieldSpec) -> str:
    return f"arrays_overlap(header, {literal(spec.headers)})"


def _schema_drift_faults(source: SourceSpec) -> str | None:
    detail = "concat('no column for it in the header ', to_json(header))"
    fault_exprs = [
        f"if({_is_present(spec)}, NULL, {fault('csv_header_drift', detail, spec.field_name)})"
        for spec in _required_fields(source)
    ]
    return f"array_compact({array(fault_exprs)})" if fault_exprs else None
