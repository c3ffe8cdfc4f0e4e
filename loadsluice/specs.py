"""Source specs: the schema, validation rules and reconciliation target of each source.

Specs are configuration. They are read once per job and compiled into the job's expressions, so
adding a source of a supported kind requires only a new spec, with no code changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

from loadsluice.functions.sql import case_when

EXCEL = "excel"
CSV = "csv"
REST_API = "rest_api"
FIXED_WIDTH = "fixed_width"
DRIFTING_CSV = "drifting_csv"
KINDS = (EXCEL, CSV, REST_API, FIXED_WIDTH, DRIFTING_CSV)
DTYPES = ("str", "int", "float")


class SpecError(ValueError):
    """The specs are inconsistent and can't be used to validate loads.

    `problems` lists the distinct error codes found.
    """

    def __init__(self, message: str, problems: Iterable[str] = ("inconsistent",)):
        super().__init__(message)
        self.problems = sorted(set(problems))


@dataclass(frozen=True)
class FieldSpec:
    """Validation rules for a field. Bounds are inclusive; slices use 0-based character offsets."""

    field_name: str
    dtype: str = "str"
    is_nullable: bool = False
    is_required: bool = True
    min_value: float | None = None
    max_value: float | None = None
    slice_start: int | None = None
    slice_length: int | None = None
    slice_pattern: str | None = None
    aliases: tuple[str, ...] = ()

    @property
    def is_numeric(self) -> bool:
        return self.dtype != "str"

    @property
    def headers(self) -> tuple[str, ...]:
        """The accepted column names: the field name and its aliases."""
        return (self.field_name, *self.aliases)


@dataclass(frozen=True)
class SourceSpec:
    """Validation rules for a source. `units` maps allowed units to canonical conversion factors.

    A workbook is reconciled against `sor_column` of the system-of-record extract `sor_source`.
    `sor_column` is optional if the extract has only one numeric non-key column.
    """

    source_name: str
    source_kind: str
    fields: tuple[FieldSpec, ...]
    expected_columns: tuple[str, ...]
    natural_key: tuple[str, ...]
    owner_team: str = ""
    watermark_column: str = ""
    refresh_window_hours: float = 24
    late_arrival_window_hours: float = 24
    expected_tabs: tuple[str, ...] = ()
    unit_field: str | None = None
    units: Mapping[str, float] = field(default_factory=dict)
    record_length: int | None = None
    sor_source: str | None = None
    sor_column: str | None = None

    @property
    def columns(self) -> dict[int, FieldSpec]:
        """The field spec of each expected column, keyed by 1-based position."""
        by_name = {spec.field_name: spec for spec in self.fields}
        return {
            col_no: by_name[name]
            for col_no, name in enumerate(self.expected_columns, 1)
        }

    def position(self, field_name: str) -> int:
        return self.expected_columns.index(field_name) + 1

    @property
    def unit_position(self) -> int | None:
        return self.position(self.unit_field) if self.unit_field else None

    @property
    def amount_position(self) -> int | None:
        """The position of the amount column, which immediately precedes its unit column."""
        return self.unit_position - 1 if self.unit_field else None

    def positions(self, *, in_key: bool, numeric: bool) -> list[int]:
        """Return column positions, filtered by natural key membership and numeric type."""
        return [
            col_no
            for col_no, spec in self.columns.items()
            if (spec.field_name in self.natural_key, spec.is_numeric)
            == (in_key, numeric)
        ]

    def check(self) -> None:
        """Raise SpecError if the spec is inconsistent. Cross-source references aren't checked."""
        problems = list(self._structural_problems())
        problems = problems or [
            ("inconsistent", message) for message in self._contradictions()
        ]
        if problems:
            codes, messages = zip(*problems)
            raise SpecError(f"{self.source_name}: {'; '.join(messages)}", codes)

    def _structural_problems(self) -> Iterator[tuple[str, str]]:
        if self.source_kind not in KINDS:
            yield "unknown_kind", f"unknown kind {self.source_kind!r}"
        if undeclared := set(self.expected_columns) - {
            spec.field_name for spec in self.fields
        }:
            yield "column_without_field", f"columns without fields {sorted(undeclared)}"
        if self.source_kind == FIXED_WIDTH and not self._slices_tile_the_record():
            yield "untiled_record", "the slices must span the record length without gap or overlap"

    def _slices_tile_the_record(self) -> bool:
        slices = [(spec.slice_start, spec.slice_length) for spec in self.fields]
        if any(
            start is None or length is None or length < 1 for start, length in slices
        ):
            return False
        starts = sorted(start for start, _ in slices)
        ends = list(map(sum, sorted(slices)))
        return [*starts, self.record_length] == [0, *ends]

    def _contradictions(self) -> Iterator[str]:
        if unknown_types := {spec.dtype for spec in self.fields} - set(DTYPES):
            yield f"unknown types {sorted(unknown_types)}"
        if not self.expected_columns:
            yield "a source needs columns"
        for hours in self.refresh_window_hours, self.late_arrival_window_hours:
            if not (isinstance(hours, int | float) and 0 <= hours < 1e6):
                yield f"{hours!r} is no window in hours"
        if missing_columns := {*self.natural_key, self.unit_field} - {
            *self.expected_columns,
            None,
        }:
            yield f"key or unit fields that are no columns {sorted(missing_columns)}"
        elif self.unit_field:
            amount_spec = self.columns.get(self.amount_position)
            if not (amount_spec and amount_spec.is_numeric and self.units):
                yield "a unit field needs units, and a numeric column before it"
        if self.source_kind == EXCEL and not self.expected_tabs:
            yield "a workbook needs expected tabs"
        if self.sor_source and (self.source_kind != EXCEL or not self.unit_field):
            yield "only a workbook with units can be reconciled"
        if self.sor_column and not self.sor_source:
            yield "a column to reconcile with needs its source"


class Specs:
    """Registry of source specs, sorted by name. Raises SpecError if they are inconsistent."""

    def __init__(self, sources: Iterable[SourceSpec]):
        sorted_sources = sorted(sources, key=lambda source: source.source_name)
        self._sources = {source.source_name: source for source in sorted_sources}
        if not sorted_sources or len(sorted_sources) != len(self._sources):
            raise SpecError("declare at least one source, and each source once")
        for source in sorted_sources:
            source.check()
        for source in sorted_sources:
            if source.sor_source:
                self.sor_positions(source)

    @classmethod
    def from_rows(
        cls, sources: list[dict], fields: list[dict], units: list[dict]
    ) -> Specs:
        """Build specs from rows of the source_specs, field_specs and unit_factors tables."""
        fields_by_source: dict[str, list] = {row["source_name"]: [] for row in sources}
        units_by_source: dict[str, dict] = {name: {} for name in fields_by_source}
        undeclared_sources = {row["source_name"] for row in fields + units} - set(
            fields_by_source
        )
        if undeclared_sources:
            raise SpecError(
                f"fields or units of undeclared sources: {sorted(undeclared_sources)}"
            )
        for row in sorted(fields, key=lambda row: row["field_no"]):
            field_kwargs = _lists_to_tuples(row)
            del field_kwargs["field_no"]
            fields_by_source[field_kwargs.pop("source_name")].append(
                FieldSpec(**field_kwargs)
            )
        for row in units:
            units_by_source[row["source_name"]][row["unit_name"]] = row["factor"]
        return cls(
            SourceSpec(
                **_lists_to_tuples(row),
                fields=tuple(fields_by_source[row["source_name"]]),
                units=units_by_source[row["source_name"]],
            )
            for row in sources
        )

    def __iter__(self) -> Iterator[SourceSpec]:
        return iter(self._sources.values())

    def __len__(self) -> int:
        return len(self._sources)

    def __getitem__(self, source_name: str) -> SourceSpec:
        return self._sources[source_name]

    @property
    def names(self) -> list[str]:
        return list(self._sources)

    @property
    def kinds(self) -> list[str]:
        return [kind for kind in KINDS if self.of_kind(kind)]

    def of_kind(self, kind: str) -> list[SourceSpec]:
        return [source for source in self if source.source_kind == kind]

    def with_source(self, source_name: str, **overrides) -> Specs:
        """Return a copy with `overrides` applied to one source spec."""
        updated_source = replace(self[source_name], **overrides)
        return Specs({**self._sources, source_name: updated_source}.values())

    def with_field(self, source_name: str, field_name: str, **overrides) -> Specs:
        """Return a copy with `overrides` applied to one field spec."""
        fields = {spec.field_name: spec for spec in self[source_name].fields}
        fields[field_name] = replace(fields[field_name], **overrides)
        return self.with_source(source_name, fields=tuple(fields.values()))

    def sor_positions(self, workbook: SourceSpec) -> tuple[int, int | None, int]:
        """Return the plant, month and total column positions in the system-of-record extract.

        The plant is the extract's string key column; the month, if any, is its first numeric one.
        """
        name = workbook.source_name
        extract = self._sources.get(workbook.sor_source)
        if not extract or extract.source_kind != CSV:
            raise SpecError(f"{name}: {workbook.sor_source!r} is no declared extract")
        plant_cols = extract.positions(in_key=True, numeric=False)
        total_cols = [
            col_no
            for col_no in extract.positions(in_key=False, numeric=True)
            if workbook.sor_column in (None, extract.columns[col_no].field_name)
        ]
        if len(plant_cols) != 1:
            raise SpecError(
                f"{name}: the key of its extract needs exactly one text, the plant"
            )
        if len(total_cols) != 1:
            raise SpecError(
                f"{name}: sor_column must name a number outside its extract's key"
            )
        return (
            plant_cols[0],
            min(extract.positions(in_key=True, numeric=True), default=None),
            total_cols[0],
        )


def per_source(
    sources: Iterable[SourceSpec],
    build_expr: Callable[[SourceSpec], str | None],
    default: str = "NULL",
) -> str:
    """Build a SQL expression that evaluates `build_expr(source)` for each row's source.

    Rows must belong to one of `sources`. Falls back to `default` where `build_expr` returns None.
    """
    branches = {source.source_name: build_expr(source) or default for source in sources}
    exprs = set(branches.values())
    return (
        exprs.pop() if len(exprs) == 1 else case_when("source_name", branches, default)
    )


def _lists_to_tuples(row: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in row.items()
    }
