"""Validate and merge each vendor drop independently of the other sources in its load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.operators.pruning import build_key_predicates
from loadsluice.session import materialize, own_scratch, union
from loadsluice.sources import Inputs, Reader, readers_for
from loadsluice.sources.loads import (
    LOAD_COLUMNS,
    get_latest_loads,
    filter_pending_loads,
)
from loadsluice.store import Store, Table
from loadsluice.validation.tally import tally_parts

DIRECTORY = "vendor_directory_feed"
CLAIMS = "vendor_claims_extract"
RATES = "vendor_rate_catalog"

# The drop for the later cycle takes precedence, regardless of arrival order.
RANK = "struct(cycle_no, opened_at, load_id)"
RANK_TYPE = "struct<cycle_no: int, opened_at: timestamp, load_id: bigint>"


def get_reader(inputs: Inputs, source_name: str) -> Reader:
    (reader,) = readers_for(inputs, [inputs.specs[source_name]])
    return reader


def validate_drops(reader: Reader) -> DataFrame:
    """Materialize `LOAD_COLUMNS` and `accepted` for each known load containing the reader's source."""
    results = tally_parts([reader]).selectExpr(
        "load_id", "size(causes) = 0 AS accepted"
    )
    return materialize(
        results.join(reader.inputs["loads"], "load_id").select(
            *LOAD_COLUMNS, "accepted"
        )
    )


def get_snapshots(reader: Reader) -> DataFrame:
    """Return the latest accepted drop per division and cycle, linked to the previous and next ones."""
    window = "OVER (PARTITION BY division_id ORDER BY cycle_no)"
    return get_latest_loads(validate_drops(reader).where("accepted")).selectExpr(
        "*",
        f"lag(load_id) {window} AS previous_load_id",
        f"lag(cycle_no) {window} AS previous_cycle",
        f"lead(cycle_no) {window} AS next_cycle",
    )


@dataclass(frozen=True)
class MergedFeed:
    """Rules for merging one source's drops into a table with one row per key.

    `entry` projects a source record onto the table schema, and `combined` aggregates those rows by
    key. The aggregates depend only on rank, so drop order and batching don't affect the result.
    """

    source_name: str
    table: Table
    entry: tuple[str, ...]
    combined: tuple[str, ...]

    @property
    def drop_log(self) -> Table:
        """The log table of processed drops, both merged and rejected."""
        load_schema = (
            "load_id bigint, division_id bigint, cycle_no int, opened_at timestamp"
        )
        return Table(f"{self.table.name}_drops", f"{load_schema}, accepted boolean")

    def compute(self, inputs: Inputs) -> DataFrame:
        """Compute the merged table from all accepted drops without writing it to the store."""
        reader = get_reader(inputs, self.source_name)
        return self._combine(self._entries(reader, validate_drops(reader)))

    def upsert(self, inputs: Inputs, output: str) -> Store:
        """Upsert drops not yet in the drop log, updating only the keys they contain."""
        store = Store(inputs.spark, output)
        with own_scratch(inputs.spark):
            if pending := filter_pending_loads(inputs, store.read(self.drop_log)):
                reader = get_reader(pending, self.source_name)
                drops = validate_drops(reader)
                updates = materialize(self._combine(self._entries(reader, drops)))
                existing = store.read(self.table).where(
                    *build_key_predicates(drops, "division_id")
                )
                matched = existing.join(updates, list(self.table.key), "left_semi")
                merged = self._combine(union([matched, updates]))
                store.write({self.table: merged, self.drop_log: drops})
        return store

    def _entries(self, reader: Reader, drops: DataFrame) -> DataFrame:
        return reader.records(drops.where("accepted"), numbered=False).selectExpr(
            *self.entry
        )

    def _combine(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(*self.table.key).agg(*map(expr, self.combined))
