"""Fixed-width file parsing. Field offsets and lengths are measured in characters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsluice.functions.text import matches, trim
from loadsluice.session import union
from loadsluice.sources.reader import NO_FAULTS, NO_TAB, PART, PAYLOAD, Reader
from loadsluice.specs import FIXED_WIDTH, FieldSpec, SourceSpec


class FixedWidthDrops(Reader):
    """Reader for `claim_lines`. Rows keep their `line_text`; malformed lines are still parsed."""

    kind = FIXED_WIDTH
    has_gaps = True

    def parts(self) -> DataFrame:
        payloads_df = self.raw("claim_lines").select(*PAYLOAD).distinct()
        return payloads_df.selectExpr(*PAYLOAD, NO_TAB, f"{NO_FAULTS} AS faults")

    def texts(self) -> DataFrame:
        lines_df = self.raw("claim_lines").where("line_text != ''")
        return lines_df.selectExpr(
            *PAYLOAD,
            NO_TAB,
            "line_no AS row_no",
            "line_no",
            "line_text",
            *self.sliced_texts,
        )

    @property
    def sliced_texts(self) -> list[str]:
        """SQL expressions that extract the `text_<n>` columns from `line_text`."""
        return [
            f"{self.per_field(pos, lambda spec, _: trim(field_slice_expr(spec)))} AS text_{pos}"
            for pos in self.positions
        ]

    def contents(self) -> DataFrame:
        lines_df = self.place(self.texts(), None).selectExpr(
            *PART, "row_idx", "line_text AS content"
        )
        return union([lines_df, self.parts().select(*PART)])


def field_slice_expr(spec: FieldSpec, line: str = "line_text") -> str:
    """Build SQL for the field's untrimmed substring, truncated or empty if the line is short."""
    return f"substring({line}, {spec.slice_start + 1}, {spec.slice_length})"


def has_record_length(source: SourceSpec, line: str = "line_text") -> str:
    return f"(length({line}) = {source.record_length})"


def matches_slice_pattern(spec: FieldSpec, line: str = "line_text") -> str:
    return (
        matches(field_slice_expr(spec, line), spec.slice_pattern)
        if spec.slice_pattern
        else "true"
    )


def is_well_formed(source: SourceSpec, line: str = "line_text") -> str:
    """Build a SQL predicate that checks the declared record length and every field's pattern."""
    pattern_checks = (
        matches_slice_pattern(spec, line) for spec in source.columns.values()
    )
    return f"({' AND '.join([has_record_length(source, line), *pattern_checks])})"
