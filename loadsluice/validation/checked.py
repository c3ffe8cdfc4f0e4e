"""Parse and validate payloads once, for reuse by the verdict, findings and publishing jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from loadsluice.functions.sql import is_in
from loadsluice.operators import spread
from loadsluice.session import (
    run_concurrently,
    materialize,
    materialize_and_count,
    union,
)
from loadsluice.sources import PART, Inputs, Reader, readers_for
from loadsluice.specs import CSV, SourceSpec
from loadsluice.validation.rules import check_rows, natural_key_expr


@dataclass(frozen=True)
class CheckedPayloads:
    """Materialized `check_rows` output with field columns, keyed by source kind, and its `parts`."""

    inputs: Inputs
    sources: list[SourceSpec]
    by_kind: dict[str, DataFrame]
    parts: DataFrame
    # Row count of the largest table, which is an upper bound on the size of any part.
    n_rows: int

    @cached_property
    def rows(self) -> DataFrame:
        return union(self.by_kind.values())

    def rows_of(self, source: SourceSpec) -> DataFrame:
        return self.by_kind[source.source_kind].where(
            col("source_name") == source.source_name
        )

    @property
    def is_hot(self) -> str | None:
        """SQL predicate matching rows of parts too large for one task, or None if there are none."""
        return _part_filter_expr(self._hot_parts)

    def is_hot_in(self, source: SourceSpec) -> str | None:
        """Return the `is_hot` predicate restricted to one source."""
        return _part_filter_expr(
            [p for p in self._hot_parts if p.source_name == source.source_name]
        )

    @cached_property
    def _hot_parts(self) -> list[Row]:
        if self.n_rows <= spread.MAX_WINDOW_ROWS:
            return []
        # Find hot loads first: only they can contain a hot part, and counting them reads one column.
        hot_loads = [
            load.load_id for load in spread.collect_hot_keys(self.rows, ["load_id"])
        ]
        return (
            spread.collect_hot_keys(self.rows.where(is_in("load_id", hot_loads)), PART)
            if hot_loads
            else []
        )


def check_payloads(
    inputs: Inputs,
    sources: list[SourceSpec] | None = None,
    unreadable: DataFrame | None = None,
) -> CheckedPayloads:
    """Validate the payloads of `sources` (default: all) and write them to scratch tables by kind.

    `unreadable` adds parts, with their faults, for files that arrived but couldn't be parsed. The
    result may include payloads from loads outside `inputs`; those get no verdict.
    """
    readers = readers_for(inputs.sieved(), sources)
    row_dfs, part_dfs, counts = zip(
        *run_concurrently(
            inputs.spark, [partial(_materialize_checked, r) for r in readers]
        )
    )
    return CheckedPayloads(
        inputs,
        [source for reader in readers for source in reader.sources],
        {reader.kind: df for reader, df in zip(readers, row_dfs)},
        union(part_dfs if unreadable is None else [*part_dfs, unreadable]),
        max(counts),
    )


def _materialize_checked(reader: Reader) -> tuple[DataFrame, DataFrame, int]:
    """Materialize the reader's checked rows and parts, and return both with the row count.

    Each value is written once: a field as either number or text, and the key only if it isn't
    already a field column. Extracts keep both forms, since reconciliation reads their columns by
    role rather than by type.
    """
    rows = check_rows(reader, with_fields=True).where("row_no IS NOT NULL")
    derived_columns = {}
    for pos in () if reader.kind == CSV else reader.positions:
        numeric_flags = [
            s.columns[pos].is_numeric for s in reader.sources if pos in s.columns
        ]
        if all(numeric_flags):
            rows = rows.drop(f"text_{pos}")
        elif not any(numeric_flags):
            derived_columns[f"number_{pos}"] = expr("double(NULL)")
    if (key_expr := natural_key_expr(reader.sources)) in rows.columns:
        derived_columns["key"] = col(key_expr)
    (materialized, n_rows), parts = run_concurrently(
        reader.inputs.spark,
        [
            partial(materialize_and_count, rows.drop(*derived_columns)),
            partial(materialize, reader.parts()),
        ],
    )
    return materialized.withColumns(derived_columns), parts, n_rows


def _part_filter_expr(parts: list[Row]) -> str | None:
    """Build a SQL predicate for `parts`, with a `load_id` filter so scans skip other loads' pages."""
    load_filter = is_in("load_id", sorted({part.load_id for part in parts}))
    part_filter = is_in(
        f"xxhash64({', '.join(PART)})", [part["_hot"] for part in parts]
    )
    return f"({load_filter} AND {part_filter})" if parts else None
