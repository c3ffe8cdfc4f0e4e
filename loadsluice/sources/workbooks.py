"""Read manually maintained workbooks: one tab per plant, with a two-row header of merged cells."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.functions.sql import array, literal, is_in
from loadsluice.operators.spread import estimate_partitions
from loadsluice.session import union
from loadsluice.sources.reader import NO_FAULTS, PART, PAYLOAD, Reader, fault
from loadsluice.sources.tables import Inputs
from loadsluice.specs import EXCEL, SourceSpec, per_source

# Standard column names for querying across workbooks that use the plants' common template:
# a key, Plant and Month, followed by either a quantity and its unit or two labels.
QUANTITY_TEMPLATE = ["record_key", "plant", "month_no", "amount", "unit"]
LABEL_TEMPLATE = ["record_key", "plant", "month_no", "category", "severity"]


class Workbooks(Reader):
    """Reader for `sheet_tabs` and `sheet_rows`.

    `rows` and `typed_rows` include rows from unreadable tabs, so that a query can filter or
    aggregate them first and join the much smaller result to `readable()`.
    """

    kind = EXCEL
    has_gaps = True

    @classmethod
    def with_units(cls, inputs: Inputs) -> Workbooks:
        """Create a reader for only the workbook sources that have a unit field."""
        return cls(
            inputs,
            [source for source in inputs.specs.of_kind(EXCEL) if source.unit_field],
        )

    @cached_property
    def tabs(self) -> DataFrame:
        """Every tab with its rebuilt `header`, and the flags `is_expected` and `is_readable`."""
        is_expected = (
            f"({is_in('source_name', self.names)} AND {self._is_expected_tab})"
        )
        known_headers = [source.expected_columns for source in self.sources]
        return rebuild_headers(self.inputs["sheet_tabs"], known_headers).selectExpr(
            *PART,
            "header",
            f"{is_expected} IS TRUE AS is_expected",
            f"({is_expected} AND header = {self._expected_header}) IS TRUE AS is_readable",
        )

    def readable(self, loads: DataFrame | None = None) -> DataFrame:
        # Use a sort-merge join: headers compress so well that Spark would otherwise underestimate
        # the table size and broadcast millions of tabs.
        tabs = self.tabs.where("is_readable").select(*PART).hint("merge")
        if loads is None:
            return tabs
        partitioning = estimate_partitions(self.inputs["sheet_tabs"]), "load_id"
        return tabs.repartition(*partitioning).join(
            loads.repartition(*partitioning), "load_id"
        )

    def parts(self) -> DataFrame:
        present_tabs = self.tabs.where("is_expected")
        names = sorted(
            {name for source in self.sources for name in source.expected_tabs}
        )
        missing_names = array(
            f"if(any(tab_name = {name}), NULL, {name})" for name in map(literal, names)
        )
        missing_tabs = (
            self.raw("sheet_tabs")
            .groupBy(*PAYLOAD)
            .agg(expr(f"explode({missing_names}) AS tab_name"))
            .where(self._is_expected_tab)
        )
        missing_tab_fault = fault("missing_required_tab", "'the tab is absent'")
        return present_tabs.selectExpr(
            *PART, f"{header_faults(self.sources)} AS faults"
        ).union(missing_tabs.selectExpr(*PART, f"array({missing_tab_fault})"))

    def texts(self) -> DataFrame:
        has_value = per_source(
            self.sources,
            lambda s: f"coalesce({', '.join(f'text_{no}' for no in s.columns)}) IS NOT NULL",
        )
        text_exprs = (f"get(cells, {no - 1}) AS text_{no}" for no in self.positions)
        return (
            self.raw("sheet_rows")
            .selectExpr(*PART, "row_no", *text_exprs)
            .where(f"{self._is_expected_tab} AND {has_value}")
        )

    def contents(self) -> DataFrame:
        tabs = self.tabs.where(is_in("source_name", self.names))
        # Every string in the JSON array ends in a quote, so only trailing nulls are trimmed.
        content = "trim(TRAILING ',null]' FROM to_json(cells))"
        rows = (
            self.raw("sheet_rows")
            .where("array_max(cells) IS NOT NULL")
            .selectExpr(*PART, "row_no", f"{content} AS content")
        )
        indexed_rows = self.place(rows, self.raw("sheet_tabs").select(*PART))
        return union(
            [
                tabs.selectExpr(*PART, "to_json(header) AS content"),
                indexed_rows.select(*PART, "row_idx", "content"),
            ]
        )

    def column_names(self, source: SourceSpec) -> list[str]:
        if len(source.columns) != 5 or source.expected_columns[1:3] != (
            "Plant",
            "Month",
        ):
            return super().column_names(source)
        if source.unit_position == 5:
            return QUANTITY_TEMPLATE
        has_labels = not (source.columns[4].is_numeric or source.columns[5].is_numeric)
        return LABEL_TEMPLATE if has_labels else super().column_names(source)

    @property
    def _is_expected_tab(self) -> str:
        return per_source(
            self.sources, lambda source: is_in("tab_name", source.expected_tabs)
        )

    @property
    def _expected_header(self) -> str:
        return per_source(self.sources, lambda source: literal(source.expected_columns))


def header_faults(sources: list[SourceSpec]) -> str:
    """Build SQL that reports a fault unless `header` matches the expected columns in order."""
    expected = per_source(sources, lambda source: literal(source.expected_columns))
    detail = f"concat('the header is ', to_json(header), ' instead of ', to_json({expected}))"
    misaligned_fault = fault("merged_header_misaligned", detail)
    return f"if(header = {expected}, {NO_FAULTS}, array({misaligned_fault}))"


def rebuild_headers(
    tabs: DataFrame, known_headers: Iterable[Sequence[str]] = ()
) -> DataFrame:
    """Flatten the two header rows and their merged ranges into a `header` array of column names.

    Top-row labels are forward-filled to the right. A vertically merged column uses the top label,
    a column under a horizontal merge uses "top label: sub-label", and any other column uses its
    sub-label if present. Tabs matching the template for one of `known_headers` skip this work.
    """
    is_vertical = (
        "m.min_col = i + 1 AND m.max_col = i + 1 AND m.min_row = 1 AND m.max_row > 1"
    )
    is_horizontal = """m.max_col > i AND m.min_col <= i + 1 AND m.min_col < m.max_col
        AND m.min_row = 1 AND m.max_row IS NOT NULL"""
    top_label = """coalesce(
        get(header_top, i), try_element_at(array_compact(slice(header_top, 1, i + 1)), -1))"""
    header = f"""transform(arrays_zip(header_top, header_sub), (labels, i) -> CASE
        WHEN exists(merges, m -> {is_vertical}) THEN {top_label}
        WHEN exists(merges, m -> {is_horizontal})
            THEN concat(coalesce({top_label}, 'None'), ': ', coalesce(labels.header_sub, 'None'))
        ELSE coalesce(labels.header_sub, {top_label}) END)"""
    matched_header = "CAST(NULL AS array<string>)"
    for columns in known_headers:
        matched_header = f"if({_matches_header_template(columns)}, {literal(columns)}, {matched_header})"
    # Lambdas disable codegen for a projection, so match known headers in a separate projection.
    raw_columns = ["header_top", "header_sub", "merges"]
    prepared = tabs.selectExpr(
        *PART, *raw_columns, f"{matched_header} AS shown"
    ).selectExpr(
        *PART,
        "shown",
        *(f"if(shown IS NULL, {name}, NULL) AS {name}" for name in raw_columns),
    )
    # explode() blocks predicate pushdown, which would otherwise recompute the header expression.
    return prepared.selectExpr(
        *PART, f"explode(array(coalesce(shown, {header}))) AS header"
    )


def _matches_header_template(columns: Sequence[str]) -> str:
    """Build a predicate for header rows and merges exactly matching the template for `columns`."""
    top, sub, merges = [], [], []
    for (group, sep), names in groupby(columns, lambda name: name.partition(": ")[:2]):
        labels = [name.partition(": ")[2] if sep else None for name in names]
        if bool(sep) != (len(labels) > 1):
            return "false"
        merges.append(
            f"struct(1, {len(top) + 1}, {1 if sep else 2}, {len(top) + len(labels)})"
        )
        top += [group] + [None] * (len(labels) - 1)
        sub += labels
    labels_match = f"header_top = {literal(top)} AND header_sub = {literal(sub)}"
    return f"{labels_match} AND merges = {array(merges)}"
