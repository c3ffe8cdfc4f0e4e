"""A Parquet table store with atomic multi-table commits.

A run writes to a `run=<id>` folder under each table it modifies, then commits by adding a manifest
to `_commits` that lists the live folders of all tables. Readers scan only those folders, so a job
can fail at any point and be restarted safely. Files are never overwritten or deleted. A store
supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from loadsluice.functions.sql import quoted
from loadsluice.session import run_concurrently, hadoop_path

# Number of consecutive rows written together, chosen to produce reasonably sized files.
ROWS_PER_RANGE = 250_000
# Tiered compaction: this many folders at one level are merged into one folder at the next. This
# keeps the folder count low as runs accumulate, and each row is rewritten only once per level.
MERGE_FOLDERS = 16


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Writes append by default. With a `key`, they upsert on that key. With `replaced`, they overwrite
    the whole table. `position` names a row number column used to split a very large load across
    the tasks writing a partition.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    replaced: bool = False
    position: str | None = None


class Snapshot:
    """A view of the store's tables as of one commit, isolated from later runs."""

    def __init__(self, store: Store, n_runs: int):
        self.store, self.n_runs = store, n_runs
        manifest = (
            json.loads(_read_text(store.spark, store.commit_file(n_runs)))
            if n_runs
            else {}
        )
        self.label: str | None = manifest.get("label")
        # Store-level metadata maintained by jobs.
        self.notes: dict = manifest.get("notes", {})
        self._definitions: dict[str, dict] = manifest.get("tables", {})
        # Live folders per table, oldest first, mapped to their compaction levels.
        self._folders: dict[str, dict[str, int]] = manifest.get("folders", {})

    @property
    def tables(self) -> list[Table]:
        return [
            Table(
                **{
                    k: tuple(v) if isinstance(v, list) else v
                    for k, v in definition.items()
                }
            )
            for definition in self._definitions.values()
        ]

    def folders(self, table: Table) -> list[str]:
        """Return the paths of the table's live folders, for use with any Parquet reader."""
        return [
            f"{self._base(table)}/{name}" for name in self._folders.get(table.name, ())
        ]

    def read(
        self, table: Table, path_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read `table`, optionally filtering folders by relative path. The result may be empty."""
        fields = StructType.fromDDL(table.schema).fields
        spark = self.store.spark
        base_path = self._base(table)
        folders = [
            f"{base_path}/{name}"
            for name in filter(path_filter, self._folders.get(table.name, ()))
        ]
        if not folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in fields
            )
            return spark.range(1).select(*null_cols).limit(0)
        reader = spark.read.schema(f"{table.schema}, run string").option(
            "basePath", base_path
        )
        df = reader.parquet(*folders)
        if table.key and len(folders) > 1:
            value_cols = ", ".join(
                quoted(f.name) for f in fields if f.name not in table.key
            )
            latest_expr = expr(f"max_by(struct({value_cols}), run) AS latest")
            df = df.groupBy(*table.key).agg(latest_expr).select(*table.key, "latest.*")
        return df.selectExpr(*(quoted(field.name) for field in fields))

    def _base(self, table: Table) -> str:
        return f"{self.store.root}/{table.name}"


class Run(Snapshot):
    """A transaction that reads its own writes and publishes them atomically on `commit`."""

    def __init__(self, store: Store, label: str):
        super().__init__(store, store.n_runs())
        self.label = label
        self.run_id = f"{self.n_runs + 1:08d}-{uuid4().hex[:8]}"
        self._written: set[str] = set()

    def has_written(self, table: Table) -> bool:
        return table.name in self._written

    def write(self, table: Table, df: DataFrame) -> None:
        """Append, upsert or overwrite, depending on the table definition."""
        existing = {} if table.replaced else self._folders.get(table.name, {})
        self._folders[table.name] = folders = existing | {
            self._write_folder(table, df): 0
        }
        level = 0
        while (
            len(to_merge := [f for f, lvl in folders.items() if lvl == level])
            >= MERGE_FOLDERS
        ):
            level += 1
            merged = self._write_folder(
                table, self.read(table, to_merge.__contains__), level
            )
            folders = {f: lvl for f, lvl in folders.items() if f not in to_merge} | {
                merged: level
            }
            self._folders[table.name] = folders

    def replace_partitions(
        self, table: Table, df: DataFrame, gone: Collection[str], is_dealt: bool = False
    ) -> None:
        """Replace the partitions listed in `gone` (in `partition_of` format) with `df`.

        Set `is_dealt` to skip rebalancing when each output file's rows are already in one task.
        """
        run_dir = self._write_folder(table, df, is_dealt=is_dealt)
        pattern = "/".join(
            [self._base(table), run_dir, *(f"{name}=*" for name in table.partition_by)]
        )
        fs, path = hadoop_path(self.store.spark, pattern)
        added = (
            run_dir + str(status.getPath()).rpartition(run_dir)[2]
            for status in fs.globStatus(path)
        )
        retained = (
            f for f in self._folders.get(table.name, ()) if partition_of(f) not in gone
        )
        self._folders[table.name] = dict.fromkeys([*retained, *added], 0)

    def commit(self) -> None:
        spark = self.store.spark
        tables = self._definitions
        manifest = {"label": self.label, "notes": self.notes, "tables": tables}
        fs, temp_path = hadoop_path(
            spark, f"{self.store.root}/_commits/draft-{self.run_id}"
        )
        stream = fs.create(temp_path, False)
        stream.write(
            json.dumps(manifest | {"folders": self._folders}, indent=1).encode()
        )
        stream.close()
        _, commit_path = hadoop_path(spark, self.store.commit_file(self.n_runs + 1))
        if fs.exists(commit_path) or not fs.rename(temp_path, commit_path):
            raise RuntimeError(
                f"another run changed {self.store.root} meanwhile; start again"
            )

    def _write_folder(
        self, table: Table, df: DataFrame, level: int = 0, is_dealt: bool = False
    ) -> str:
        run_dir = f"run={self.run_id}" + f"-merged{level}" * bool(level)
        df = df.to(StructType.fromDDL(table.schema))
        if table.partition_by and not is_dealt:
            # Rebalance to coalesce small partitions into fewer files and split large ones.
            ranged_df = df.selectExpr(
                "*", f"{table.position or 0} DIV {ROWS_PER_RANGE} _stretch"
            )
            df = ranged_df.hint("rebalance", *table.partition_by, "_stretch").drop(
                "_stretch"
            )
        df.write.partitionBy(*table.partition_by).parquet(
            f"{self._base(table)}/{run_dir}"
        )
        self._definitions[table.name] = asdict(table)
        self._written.add(table.name)
        return run_dir


class Store:
    """A collection of versioned tables under one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def n_runs(self) -> int:
        """Count committed runs by binary search on commit numbers, avoiding a directory listing."""

        def commit_exists(version: int) -> bool:
            fs, path = hadoop_path(self.spark, self.commit_file(version))
            return fs.exists(path)

        low, high = 0, 1
        while commit_exists(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if commit_exists(mid) else (low, mid)
        return low

    def commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def snapshot(self, n_runs: int | None = None) -> Snapshot:
        """Return the latest snapshot, or the snapshot as of commit number `n_runs`."""
        return Snapshot(self, self.n_runs() if n_runs is None else n_runs)

    def begin(self, label: str = "run") -> Run:
        return Run(self, label)

    def read(self, table: Table) -> DataFrame:
        """Read `table` from the latest snapshot. The result is empty if no rows are committed."""
        return self.snapshot().read(table)

    def write(self, tables: Mapping[Table, DataFrame], label: str = "run") -> None:
        """Write multiple tables concurrently and commit them as one run."""
        run = self.begin(label)
        run_concurrently(
            self.spark, [partial(run.write, *item) for item in tables.items()]
        )
        run.commit()

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Write one table in its own run and return the updated table."""
        self.write({table: df})
        return self.read(table)

    def compact_into(self, folder: str) -> Store:
        """Copy the latest snapshot to a new store that contains only live data files.

        The copy is committed only if its checksums match the source, and jobs can resume from it.
        The old folder is not deleted; its owner must clean it up.
        """
        source = self.snapshot()
        target = Store(self.spark, folder)
        fs, path = hadoop_path(self.spark, target.root)
        if fs.exists(path) and len(fs.listStatus(path)):
            raise ValueError(f"{folder} is in use")
        run = target.begin(source.label)
        run.notes = source.notes

        def copy_table(table: Table) -> None:
            if all(map(partition_of, source._folders[table.name])):
                run.replace_partitions(table, source.read(table), gone=())
            else:
                run.write(table, source.read(table))
            if _checksum(run.read(table)) != _checksum(source.read(table)):
                raise RuntimeError(
                    f"the copy of {table.name} in {folder} differs from its source"
                )

        run_concurrently(
            self.spark, [partial(copy_table, table) for table in source.tables]
        )
        run.commit()
        return target


def partition_of(folder: str) -> str:
    """Extract the partition path, such as `cycle_no=3/shard=0`, from a table-relative folder."""
    return folder.partition("/")[2]


def _checksum(df: DataFrame) -> tuple:
    """Compute a checksum that ignores row order but detects duplicates and null placement."""
    row_hash = "CAST(xxhash64(to_json(struct(*)), *) AS decimal(20))"
    return df.selectExpr("count(*)", f"sum({row_hash})").first()


def _read_text(spark: SparkSession, location: str) -> str:
    fs, path = hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
