"""Published tables and the partition overwrites that replace one load with another.

    <folder>/records/<source>/run=<id>/cycle_no=<n>/shard=<n>/   one typed table per source
    <folder>/quarantine/                                         all findings of quarantined loads
    <folder>/verdicts/                                           each load's initial verdict
    <folder>/releases/, <folder>/withdrawals/                    revised verdicts

The live load of a division and cycle is the latest one that was published or released, and not
withdrawn. Updates are copy-on-write: a run writes a new version of the cycle's partition in every
source, with live rows only, and its commit replaces the old folder references with the new ones.
A source's committed folders can therefore be read as plain Parquet, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from loadsluice.functions.sql import quoted
from loadsluice.functions.text import finite_or_null
from loadsluice.operators.pruning import build_key_predicates
from loadsluice.operators.spread import (
    ROWS_PER_TASK,
    salt_by_hash,
    join_groups,
    with_row_index,
    estimate_partitions_for_count,
)
from loadsluice.session import run_concurrently, materialize_and_count, union
from loadsluice.sources import PART, READERS
from loadsluice.sources.loads import LOAD_COLUMNS, DIVISION_CYCLE_KEY, get_latest_loads
from loadsluice.specs import EXCEL, SourceSpec, Specs
from loadsluice.store import ROWS_PER_RANGE, Run, Snapshot, Store, Table, partition_of
from loadsluice.validation.checked import CheckedPayloads
from loadsluice.validation.findings import FINDINGS_SCHEMA, list_findings

_LOAD_SCHEMA = "load_id bigint, division_id bigint, cycle_no int, opened_at timestamp"
VERDICTS = Table(
    "verdicts",
    f"{_LOAD_SCHEMA}, published boolean, n_sources int, n_failing bigint, failed array<string>",
)
QUARANTINE = Table("quarantine", FINDINGS_SCHEMA)
RELEASES = Table("releases", _LOAD_SCHEMA)
WITHDRAWALS = Table("withdrawals", f"{_LOAD_SCHEMA}, reason string")


class Lakehouse:
    """The gate's tables, stored under one root folder.

    A run rewrites only the `shards` of a cycle that contain its divisions, so use many shards for
    a large lakehouse with small incremental runs. The shard count is fixed by the first run.
    """

    def __init__(self, spark: SparkSession, folder: str, specs: Specs, shards: int = 1):
        self.store = Store(spark, folder)
        self.specs = specs
        self._shards = shards
        self._pinned: Snapshot | None = None

    def as_of(self, n_runs: int | None = None) -> Lakehouse:
        """Return a snapshot view as of now or after `n_runs`, for consistent multi-table reads."""
        view = Lakehouse(self.store.spark, self.store.root, self.specs)
        view._pinned = (
            self._snapshot() if n_runs is None else self.store.snapshot(n_runs)
        )
        return view

    def verdicts(self) -> DataFrame:
        return self._snapshot().read(VERDICTS)

    def quarantine(self) -> DataFrame:
        return self._snapshot().read(QUARANTINE)

    def standing_loads(self) -> DataFrame:
        """Return published or released loads that were not withdrawn, including superseded ones."""
        snapshot = self._snapshot()
        published = snapshot.read(VERDICTS).where("published").select(LOAD_COLUMNS)
        loads = published.union(snapshot.read(RELEASES))
        return loads.join(snapshot.read(WITHDRAWALS), "load_id", "left_anti")

    def live_loads(self) -> DataFrame:
        """Return the `load_id` visible to readers for each division and cycle."""
        return get_latest_loads(self.standing_loads())

    def table(self, source_name: str) -> Table:
        """Return a source's table definition: lineage columns plus the fields in its spec."""
        columns = _published_columns(self.specs[source_name])
        return Table(
            f"records/{quote(source_name, safe='')}",
            ", ".join(
                f"{quoted(name)} {dtype}" for name, (dtype, _) in columns.items()
            ),
            partition_by=("cycle_no", "shard"),
            position="row_idx",
        )

    def folders(self, source_name: str) -> list[str]:
        """Return the folders that contain exactly the live records of a source."""
        return self._snapshot().folders(self.table(source_name))

    def read(self, source_name: str, cycles: Iterable[int] | None = None) -> DataFrame:
        """Read a source's live records, pruning partitions to `cycles` if given."""
        prefixes = (
            ("",) if cycles is None else tuple(f"cycle_no={cycle}/" for cycle in cycles)
        )
        table = self.table(source_name)
        rows = self._snapshot().read(
            table, lambda folder: partition_of(folder).startswith(prefixes)
        )
        return rows.drop("shard")

    def stage(
        self,
        checked: CheckedPayloads,
        verdicts: DataFrame,
        sources: Iterable[SourceSpec] | None = None,
    ) -> Run:
        """Write findings of quarantined loads and records of newly live loads, without committing.

        `verdicts` must be materialized. A run that writes only some `sources` can't be committed.
        """
        run = self.store.begin()
        passed_loads = verdicts.where("published")
        run_concurrently(
            self.store.spark,
            [
                lambda: run.write(QUARANTINE, list_findings(checked, verdicts)),
                lambda: self.replace_cycles(
                    run, checked, self.going_live(passed_loads), sources
                ),
            ],
        )
        return run

    def commit(self, run: Run, verdicts: DataFrame, table: Table = VERDICTS) -> None:
        """Write the verdicts after their staged data, and commit both atomically."""
        if unwritten := [
            name for name in self.specs.names if not run.has_written(self.table(name))
        ]:
            raise RuntimeError(f"the run has not written {unwritten}")
        run.write(table, verdicts)
        run.commit()

    def going_live(self, passed_loads: DataFrame) -> DataFrame:
        """Return the `passed_loads` that are now the latest for their division and cycle."""
        if not self.store.n_runs():
            return get_latest_loads(passed_loads)
        (division_filter,) = build_key_predicates(passed_loads, "division_id")
        candidates = (
            self.standing_loads()
            .where(division_filter)
            .union(passed_loads.select(LOAD_COLUMNS))
        )
        return get_latest_loads(candidates).join(passed_loads, "load_id", "left_semi")

    def replace_cycles(
        self,
        run: Run,
        checked: CheckedPayloads,
        changes: DataFrame,
        sources: Iterable[SourceSpec] | None = None,
    ) -> None:
        """Overwrite each division and cycle in `changes` from its `load_id`; null clears it."""
        spark = self.store.spark
        n_shards = run.notes.setdefault("shards", self._shards)
        shard_expr = f"int(pmod(xxhash64(division_id), {n_shards})) AS shard"
        changes, n_changes = materialize_and_count(
            changes.selectExpr("load_id", *DIVISION_CYCLE_KEY, shard_expr)
        )
        partition_counts = changes.groupBy("cycle_no", "shard").count().collect()
        affected_partitions = {
            f"cycle_no={cycle}/shard={shard}" for cycle, shard, _ in partition_counts
        }
        max_partition_fraction = max(
            (n_loads / n_changes for *_, n_loads in partition_counts), default=0
        )

        def overwrite_partitions(source: SourceSpec) -> None:
            table = self.table(source.source_name)
            salt = salt_by_hash("row_no")
            live_rows = join_groups(
                checked.rows_of(source),
                changes,
                ["load_id"],
                n_groups=n_changes,
                block=salt,
            )
            new_rows = _select_published_records(source, live_rows, checked)
            existing_rows = run.read(
                table, lambda folder: partition_of(folder) in affected_partitions
            )
            unchanged_rows = join_groups(
                existing_rows,
                changes.select(DIVISION_CYCLE_KEY),
                DIVISION_CYCLE_KEY,
                "left_anti",
                n_changes,
                salt,
            )
            rows = new_rows.unionByName(unchanged_rows)
            has_gaps = READERS[source.source_kind].has_gaps
            if has_gaps:
                rows = _repartition_and_index(
                    source,
                    rows,
                    checked.n_rows + existing_rows.count(),
                    max_partition_fraction,
                )
            run.replace_partitions(table, rows, affected_partitions, is_dealt=has_gaps)

        run_concurrently(
            spark,
            [partial(overwrite_partitions, source) for source in sources or self.specs],
        )

    def _snapshot(self) -> Snapshot:
        return self._pinned or self.store.snapshot()


def _published_columns(source: SourceSpec) -> dict[str, tuple[str, str]]:
    """Map each column to its type and SQL expression. Colliding field names get a prefix."""
    types = {
        "load_id": "bigint",
        "division_id": "bigint",
        "cycle_no": "int",
        "shard": "int",
    }
    types |= {"tab_name": "string"} if source.source_kind == EXCEL else {}
    types |= {"row_no": "bigint", "row_idx": "bigint"}
    types |= {"canonical": "double"} if source.unit_field else {}
    columns = {name: (dtype, name) for name, dtype in types.items()}
    for position, spec in source.columns.items():
        name = spec.field_name
        while name.lower() in {"run", *map(str.lower, columns)}:
            name = f"record_{name}"
        as_number = ("double", finite_or_null(f"number_{position}"))
        as_text = ("string", f"text_{position}")
        columns[name] = as_number if spec.is_numeric else as_text
    return columns


def _select_published_records(
    source: SourceSpec, rows: DataFrame, checked: CheckedPayloads
) -> DataFrame:
    """Select the published columns. `row_idx` stays null where one task can assign it on write."""
    if not READERS[source.source_kind].has_gaps:
        rows = rows.selectExpr("*", "row_no AS row_idx")
    elif is_hot_key := checked.is_hot_in(source):
        rows = union(
            [
                rows.where(f"NOT {is_hot_key}"),
                with_row_index(rows.where(is_hot_key), PART, "true"),
            ]
        )
    else:
        rows = rows.selectExpr("*", "bigint(NULL) AS row_idx")
    columns = _published_columns(source).items()
    return rows.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, (_, expr) in columns)
    )


def _repartition_and_index(
    source: SourceSpec, records: DataFrame, n_rows: int, max_partition_fraction: float
) -> DataFrame:
    """Repartition up to `n_rows` records into files and fill `row_idx`, in one shuffle and sort.

    Every partition gets the file count needed for `max_partition_fraction` of the rows. Oversized
    parts are already indexed, and are split into one file per row range.
    """
    n_files = 1 + int(n_rows * max_partition_fraction) // ROWS_PER_TASK
    load_bucket = f"pmod(xxhash64(load_id), {n_files})"
    range_index = f"(coalesce(row_idx, 0) DIV {ROWS_PER_RANGE})"
    # No published field is named `run`, so that column can temporarily hold the file number.
    file_keys = ["cycle_no", "shard", "run"]
    window_keys = [
        *file_keys,
        "load_id",
        *(["tab_name"] if source.source_kind == EXCEL else []),
    ]
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(window_keys)} ORDER BY row_no)"
    )
    return (
        records.selectExpr("*", f"{load_bucket} + {n_files} * {range_index} AS run")
        .repartition(
            estimate_partitions_for_count(records.sparkSession, n_rows), *file_keys
        )
        .selectExpr(
            "* EXCEPT (run, row_idx)", f"coalesce(row_idx, {row_number} - 1) AS row_idx"
        )
    )
