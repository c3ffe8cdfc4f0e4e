"""Common reader interface that exposes every source kind to checks, reports and publishing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame

from loadsluice.functions.sql import literal, is_in, quoted, struct, case_when
from loadsluice.functions.text import finite_or_null, number
from loadsluice.operators.spread import (
    salt_by_hash,
    hot_groups,
    join_groups,
    with_row_index,
    estimate_partitions,
)
from loadsluice.session import run_concurrently
from loadsluice.sources.tables import Inputs
from loadsluice.specs import FieldSpec, SourceSpec, per_source

PAYLOAD = ["load_id", "source_name"]
# A part is a unit with one header and one set of keys: a workbook tab, or any other entire payload.
PART = [*PAYLOAD, "tab_name"]
# Placeholder tab_name for parts that aren't tabs. It is non-null so that it works as a join key.
NO_TAB = "'' AS tab_name"
NO_FAULTS = "CAST(array() AS array<struct<field_name: string, check_name: string, detail: string>>)"


def fault(check_name: str, detail: str, field_name: str | None = None) -> str:
    """Build the SQL struct for a part-level finding. `detail` is a SQL expression."""
    return struct(
        field_name=f"string({literal(field_name)})",
        check_name=literal(check_name),
        detail=detail,
    )


def join_and_detect_skew(
    rows: DataFrame, groups: DataFrame | None
) -> tuple[DataFrame, str | None]:
    """Return `rows` joined to `groups` (loads or parts), and a predicate for skewed parts."""
    steps = [partial(_join_to_groups, rows, groups), partial(hot_groups, rows, PART)]
    return tuple(run_concurrently(rows.sparkSession, steps))


class Reader(ABC):
    """Base class for reading the payloads of one source kind across all loads."""

    kind: ClassVar[str]
    # Whether `row_no` has gaps, in which case rows must be renumbered to derive `row_idx`.
    has_gaps: ClassVar[bool] = False

    def __init__(self, inputs: Inputs, sources: list[SourceSpec] | None = None):
        self.inputs = inputs
        self.sources = inputs.specs.of_kind(self.kind) if sources is None else sources
        self.names = [source.source_name for source in self.sources]
        self.positions = range(
            1, 1 + max(len(s.expected_columns) for s in self.sources)
        )

    @abstractmethod
    def parts(self) -> DataFrame:
        """Return one row per expected part of each delivered payload: `PART` and `faults`.

        A part with faults is unreadable, so all of its rows are excluded.
        """

    @abstractmethod
    def texts(self) -> DataFrame:
        """Return one row per record: `PART`, `row_no` and raw fields `text_1`, `text_2`, etc."""

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return the data used to compare payloads: `PART`, `row_idx` and the `content` string.

        Every payload has at least one row. `row_idx` is null for rows that are not data records.
        """

    @cached_property
    def rows(self) -> DataFrame:
        return self.with_numbers(self.texts())

    def with_numbers(self, texts: DataFrame) -> DataFrame:
        """Add `number_<n>` for numeric fields, the unit's `factor` and the `canonical` amount."""
        number_exprs = (
            self.per_field(
                no, lambda f, no: f.is_numeric and number(f"text_{no}"), "double(NULL)"
            )
            + f" AS number_{no}"
            for no in self.positions
        )
        factor = per_source(self.sources, _unit_factor, "double(NULL)")
        amount = per_source(
            self.sources,
            lambda s: s.unit_field and finite_or_null(f"number_{s.amount_position}"),
        )
        parsed = texts.selectExpr("*", *number_exprs, f"{factor} AS factor")
        return parsed.selectExpr("*", f"factor * {amount} AS canonical")

    @cached_property
    def typed_rows(self) -> DataFrame:
        return self.with_values(self.rows)

    def with_values(self, rows: DataFrame) -> DataFrame:
        """Add a typed column per field, named by `column_names`, to rows like `self.rows`."""
        value_exprs = (
            f"{expr} AS {quoted(name)}" for name, (_, expr) in self._layout.items()
        )
        return rows.selectExpr("*", *value_exprs)

    @property
    def value_schema(self) -> str:
        """The DDL schema of the columns added by `with_values`."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, (dtype, _) in self._layout.items()
        )

    def column_names(self, source: SourceSpec) -> list[str]:
        """Return output column names, renaming `cycle` to distinguish it from the load's cycle."""
        return [
            "record_cycle" if name == "cycle" else name
            for name in source.expected_columns
        ]

    def readable(self, loads: DataFrame | None = None) -> DataFrame | None:
        """Return the groups that rows must join to in order to be kept, or None to keep all."""
        return loads

    def records(
        self, loads: DataFrame | None = None, numbered: bool = True
    ) -> DataFrame:
        """Return the `typed_rows` of readable parts, with `row_idx` if `numbered`.

        If `loads` is given, inner join it on `load_id` to filter the records and add its columns.
        """
        return self.place(self.typed_rows, self.readable(loads), numbered)

    def place(
        self, rows: DataFrame, groups: DataFrame | None, numbered: bool = True
    ) -> DataFrame:
        """Join this reader's rows to `groups` (loads or parts) and add `row_idx`."""
        if not self.has_gaps:
            return _join_to_groups(rows, groups).selectExpr("*", "row_no AS row_idx")
        if not numbered:
            return _join_to_groups(rows, groups)
        joined, is_skewed = join_and_detect_skew(rows, groups)
        return with_row_index(joined, PART, is_skewed, estimate_partitions(rows))

    def raw(self, table: str) -> DataFrame:
        """Return the rows of a raw table that belong to this reader's sources."""
        source_filter = is_in("source_name", self.names)
        return self.inputs[table].where(f"load_id IS NOT NULL AND {source_filter}")

    def per_field(
        self,
        no: int,
        build_expr: Callable[[FieldSpec, int], str | None],
        default: str = "NULL",
    ) -> str:
        """Build SQL that evaluates `build_expr(field, no)` for column `no` of each row's source."""
        return per_source(
            self.sources,
            lambda s: no in s.columns and build_expr(s.columns[no], no),
            default,
        )

    @cached_property
    def _layout(self) -> dict[str, tuple[str, str]]:
        """The type and SQL expression of each value column. It is null for sources that lack it."""
        exprs: dict[str, dict[str, str]] = {}
        types: dict[str, str] = {}
        for source in self.sources:
            for (no, spec), name in zip(
                source.columns.items(), self.column_names(source)
            ):
                dtype = "double" if spec.is_numeric else "string"
                if types.setdefault(name, dtype) != dtype:
                    name = f"{name}_{dtype}"
                    types[name] = dtype
                expr = (
                    finite_or_null(f"number_{no}") if spec.is_numeric else f"text_{no}"
                )
                exprs.setdefault(name, {})[source.source_name] = expr
        return {
            name: (
                dtype,
                per_source(self.sources, lambda s: exprs[name].get(s.source_name)),
            )
            for name, dtype in types.items()
        }


def _join_to_groups(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return rows
    join_keys = [key for key in PART if key in groups.columns]
    # Salt by row number: a large part tends to be stored contiguously, so its input partitions
    # alone wouldn't split it.
    return join_groups(rows, groups, join_keys, block=salt_by_hash("row_no"))


def _unit_factor(source: SourceSpec) -> str | None:
    factors = {unit: literal(float(factor)) for unit, factor in source.units.items()}
    return source.unit_field and case_when(f"text_{source.unit_position}", factors)
