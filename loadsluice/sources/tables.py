"""Read the raw input tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit

from loadsluice.operators.pruning import build_key_predicates, build_bloom_filter
from loadsluice.operators.spread import salt_by_hash, join_groups
from loadsluice.session import hadoop_path, union
from loadsluice.sources.spec_files import parse_spec_file
from loadsluice.specs import FIXED_WIDTH, REST_API, SpecError, Specs

MERGED_RANGES_TYPE = (
    "array<struct<min_row: int, min_col: int, max_row: int, max_col: int>>"
)

SCHEMAS = {
    "loads": """load_id bigint, division_id bigint, cycle_no int, opened_at timestamp,
        replaces_load_id bigint""",
    "deliveries": """delivery_id bigint, load_id bigint, source_name string, landed_at timestamp,
        channel string""",
    "sheet_tabs": f"""load_id bigint, source_name string, tab_name string,
        header_top array<string>, header_sub array<string>, merges {MERGED_RANGES_TYPE}""",
    "sheet_rows": """load_id bigint, source_name string, tab_name string, row_no bigint,
        cells array<string>""",
    "csv_files": "load_id bigint, source_name string, file_text string",
    "rate_pages": """request_id bigint, load_id bigint, source_name string, page_cursor bigint,
        http_status int, retry_after_s double, fetched_at timestamp, body_text string""",
    "claim_lines": "load_id bigint, source_name string, line_no bigint, line_text string",
    "workbook_files": """file_id bigint, source_name string, file_name string,
        uploaded_at timestamp, file_bytes binary""",
    "load_reviews": "load_id bigint, reviewed_at timestamp, review_label string",
    "source_specs": """source_name string, source_kind string, owner_team string,
        watermark_column string, refresh_window_hours int, late_arrival_window_hours int,
        expected_tabs array<string>, expected_columns array<string>, natural_key array<string>,
        unit_field string, record_length int, sor_source string""",
    "field_specs": """source_name string, field_no int, field_name string, dtype string,
        is_nullable boolean, is_required boolean, min_value double, max_value double,
        slice_start int, slice_length int, slice_pattern string, aliases array<string>""",
    "unit_factors": "source_name string, unit_name string, factor double",
}
SPEC_TABLES = ("source_specs", "field_specs", "unit_factors")
PAYLOAD_TABLES = ("sheet_tabs", "sheet_rows", "csv_files", "rate_pages", "claim_lines")
# Row number column for each table in which a single payload can span entire files.
ROW_NUMBER_COLUMNS = {"sheet_rows": "row_no", "claim_lines": "line_no"}
# These tables may omit source_name when there is exactly one source of their kind.
IMPLIED_KINDS = {"rate_pages": REST_API, "claim_lines": FIXED_WIDTH}

MAX_SPEC_ROWS = 100_000
# Above this many payload keys, a semi join costs more than a Bloom filter in each of a job's scans.
BLOOM_FILTER_THRESHOLD_ROWS = 100_000


@dataclass(frozen=True)
class Inputs:
    """The specs and raw tables used by a job.

    `inputs["loads"]` returns the DataFrame supplied for that table, falling back to the table in
    `folder`. Each table's files are listed once, so all passes of a job see the same data.
    """

    spark: SparkSession
    specs: Specs
    folder: str | None = None
    # Predicate on load_id that matches all selected loads and lets scans skip files.
    load_filter: str = "true"
    _given: dict[str, DataFrame] = field(default_factory=dict)
    _listed: dict[str, DataFrame] = field(default_factory=dict)
    _wanted: tuple[DataFrame, int] | None = None
    _sieve: Callable[[DataFrame], DataFrame] | None = None

    def __getitem__(self, table: str) -> DataFrame:
        df = self._given[table] if table in self._given else self._read(table)
        if self._wanted is None or table not in PAYLOAD_TABLES:
            return df
        if self._sieve:
            return self._sieve(df.where(self.load_filter))
        payload_keys, n_rows = self._wanted
        salt = (
            salt_by_hash(ROW_NUMBER_COLUMNS[table])
            if table in ROW_NUMBER_COLUMNS
            else "0"
        )
        rows = df.where(self.load_filter)
        return join_groups(
            rows, payload_keys, payload_keys.columns, "left_semi", n_rows, salt
        )

    def with_tables(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the named tables overridden by batch or streaming DataFrames."""
        overrides = {
            table: self._with_source_name(table, df) for table, df in tables.items()
        }
        return replace(self, _given={**self._given, **overrides})

    def with_specs(self, specs: Specs) -> Inputs:
        return replace(self, specs=specs)

    def refreshed(self) -> Inputs:
        """Return a copy with cached file listings cleared, so that new files are picked up."""
        return replace(self, _listed={})

    def narrowed_to(self, payload_keys: DataFrame, n_rows: int | None = None) -> Inputs:
        """Return a copy that filters payloads to `payload_keys` before any parsing.

        `payload_keys` must be materialized, with `load_id` and optionally `source_name`. It is
        counted unless `n_rows` is given.
        """
        (load_filter,) = build_key_predicates(payload_keys, "load_id")
        keys_and_count = payload_keys, (
            payload_keys.count() if n_rows is None else n_rows
        )
        return replace(
            self, load_filter=load_filter, _wanted=keys_and_count, _sieve=None
        )

    def sieved(self) -> Inputs:
        """Use a Bloom filter for large key sets, to filter payloads without a shuffle.

        False positives let extra payloads through in full, so this suits jobs that later join
        their results to the selected payload keys.
        """
        if self._wanted is None or self._wanted[1] <= BLOOM_FILTER_THRESHOLD_ROWS:
            return self
        return replace(self, _sieve=build_bloom_filter(self._wanted[0], "load_id"))

    def of_loads(self, loads: DataFrame, n_loads: int | None = None) -> Inputs:
        """Return a copy restricted to the materialized `loads` and their payloads."""
        return self.with_tables(loads=loads).narrowed_to(
            loads.select("load_id"), n_loads
        )

    def _read(self, table: str) -> DataFrame:
        if self.folder is None:
            raise KeyError(f"no input folder, and no DataFrame given for {table}")
        if table not in self._listed:
            df = read_table(self.spark, self.folder, table)
            self._listed.setdefault(table, self._with_source_name(table, df))
        return self._listed[table]

    def _with_source_name(self, table: str, df: DataFrame) -> DataFrame:
        sources = self.specs.of_kind(IMPLIED_KINDS.get(table))
        if len(sources) != 1:
            return df
        existing = ["source_name"] if "source_name" in df.columns else []
        return df.withColumn(
            "source_name", coalesce(*existing, lit(sources[0].source_name))
        )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<folder>/<table>.parquet`."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def read_spec_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the contents of each `.yaml` file in `folder`, keyed by file name."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.yaml")
    return dict(_collect_config_rows(files.select("_metadata.file_name", "value")))


def read_specs(spark: SparkSession, folder: str) -> Specs:
    """Read specs from `<folder>/specs/*.yaml`, falling back to the three spec tables."""
    fs, spec_dir = hadoop_path(spark, f"{folder}/specs")
    if fs.exists(spec_dir):
        files = read_spec_files(spark, f"{folder}/specs")
        return Specs(parse_spec_file(name, text) for name, text in files.items())
    tables = (
        read_table(spark, folder, t).selectExpr(f"struct(*) AS {t}")
        for t in SPEC_TABLES
    )
    rows = _collect_config_rows(union(tables))
    return Specs.from_rows(
        *([row[t].asDict() for row in rows if row[t]] for t in SPEC_TABLES)
    )


def read_inputs(spark: SparkSession, folder: str, specs: Specs | None = None) -> Inputs:
    """Return the inputs in `folder`, using `specs` if given and the folder's specs otherwise."""
    return Inputs(spark, specs or read_specs(spark, folder), folder)


def _collect_config_rows(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_SPEC_ROWS + 1)
    if len(rows) > MAX_SPEC_ROWS:
        raise SpecError(f"the specs hold more than {MAX_SPEC_ROWS} rows")
    return rows
