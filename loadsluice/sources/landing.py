"""Read loads from raw files in a landing folder.

A load is a `load_id=<id>` directory at any depth. It contains `manifest.json` with the load's
metadata and one file per source, named after the source with the extension for its kind. A catalog
is either a request log (`.jsonl`) or a single array of records (`.json`).

Files are listed and read directly on the executors, because Spark's file sources skip empty files,
which still count as deliveries, and hold the full file listing on the driver. No file is ever
loaded into memory in full.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from loadsluice.functions.sql import literal, is_in, case_when
from loadsluice.operators.flat_map import flat_map
from loadsluice.operators.spread import join_groups
from loadsluice.session import (
    run_concurrently,
    hadoop_path,
    materialize_and_count,
    default_task_count,
    union,
)
from loadsluice.sources.file_pieces import MANIFEST, list_entry, open_file, read_pieces
from loadsluice.sources.reader import NO_TAB, PAYLOAD, fault
from loadsluice.sources.tables import SCHEMAS, Inputs
from loadsluice.sources.xlsx import select_data_rows, open_workbooks, select_tabs
from loadsluice.specs import CSV, DRIFTING_CSV, EXCEL, FIXED_WIDTH, REST_API, Specs

EXTENSIONS = {
    EXCEL: "xlsx",
    CSV: "csv",
    REST_API: "jsonl",
    FIXED_WIDTH: "txt",
    DRIFTING_CSV: "csv",
}
# Approximate chunk size for reading files. Chunks of line-delimited files and tabs of large
# workbooks are read in parallel. CSV and JSON can only be split by reading them sequentially.
PIECE_BYTES = 8 * 2**20
MAX_WORKBOOK_TASKS = 64


@dataclass(frozen=True)
class LandedData:
    """Data read from landed files. `unreadable` has the `PART` and `faults` of corrupt files."""

    inputs: Inputs
    unreadable: DataFrame


def file_names(specs: Specs) -> dict[str, str]:
    """Map each source, and the manifest, to its file name within a load's folder."""
    names = {
        s.source_name: f"{s.source_name}.{EXTENSIONS[s.source_kind]}" for s in specs
    }
    return {**names, MANIFEST: f"{MANIFEST}.json"}


def unreadable_parts(failures: DataFrame) -> DataFrame:
    """Return one `unreadable_file` fault for each payload that has an `error` in `failures`."""
    return (
        failures.where("error IS NOT NULL")
        .groupBy(*PAYLOAD)
        .agg(expr("min(error) AS error"))
        .selectExpr(
            *PAYLOAD, NO_TAB, f"array({fault('unreadable_file', 'error')}) AS faults"
        )
    )


def arrow_location(
    spark: SparkSession, location: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Spark `location` to a PyArrow file system and path for use on executors."""
    fs, path = hadoop_path(spark, location)
    uri = fs.makeQualified(path).toUri().toASCIIString()
    return arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class LandingFolder:
    """A landing folder whose files are parsed according to their source kind in `specs`."""

    def __init__(self, spark: SparkSession, folder: str, specs: Specs):
        self.spark = spark
        self.specs = specs
        self._fs, self._root = arrow_location(spark, folder)

    def files(self) -> DataFrame:
        """List manifests and declared source files: `PAYLOAD`, `path`, `n_bytes`, `n_copies`."""
        schema = "path string, n_bytes bigint"
        root = self.spark.range(1, numPartitions=1).select(
            lit(self._root).alias("path")
        )
        entries = flat_map(root, partial(list_entry, self._fs, False), schema)
        entries = entries.repartition(default_task_count(self.spark), "path")
        source_by_file = {
            name: literal(source) for source, name in file_names(self.specs).items()
        }
        catalog_names = (source.source_name for source in self.specs.of_kind(REST_API))
        source_by_file |= {
            f"{source}.json": literal(source) for source in catalog_names
        }
        source_expr = case_when("substring_index(path, '/', -1)", source_by_file)
        load_id = (
            "try_cast(regexp_extract(path, '/load_id=(-?[0-9]+)/[^/]+$') AS bigint)"
        )
        return (
            flat_map(entries, partial(list_entry, self._fs, True), schema)
            .selectExpr(
                f"{load_id} AS load_id",
                f"{source_expr} AS source_name",
                "path",
                "n_bytes",
            )
            .dropna()
            .groupBy(*PAYLOAD)
            .agg(
                expr("min(path) AS path"),
                expr("sum(n_bytes) AS n_bytes"),
                expr("count(*) AS n_copies"),
            )
        )

    def read(self, files: DataFrame) -> LandedData:
        """Read each file once into the raw table schemas, given materialized rows of `files()`."""
        duplicate_error = (
            "if(n_copies > 1, 'the file landed more than once', NULL) AS error"
        )
        files = files.selectExpr("*", duplicate_error)
        unique_files = files.where("error IS NULL")
        is_workbook = self._is_of_kind(EXCEL)
        steps = [
            partial(self._read_texts, unique_files.where(f"NOT {is_workbook}"), files)
        ]
        if self.specs.of_kind(EXCEL):
            steps.append(partial(self._read_workbooks, unique_files.where(is_workbook)))
        inputs, failures = Inputs(self.spark, self.specs), [files]
        for tables, step_failures in run_concurrently(self.spark, steps):
            inputs = inputs.with_tables(**tables)
            failures += step_failures
        errors = union(df.select(*PAYLOAD, "error") for df in failures)
        return LandedData(inputs, unreadable_parts(errors))

    def _read_workbooks(self, workbooks: DataFrame) -> tuple[dict, list[DataFrame]]:
        splits = self._shared_out(workbooks, most=str(MAX_WORKBOOK_TASKS))
        parsed = open_workbooks(splits, PAYLOAD, partial(open_file, self._fs))
        tabs = select_tabs(parsed).join(
            parsed.where("error IS NOT NULL"), PAYLOAD, "left_anti"
        )
        return {"sheet_tabs": tabs, "sheet_rows": select_data_rows(parsed)}, [parsed]

    def _read_texts(
        self, text_files: DataFrame, files: DataFrame
    ) -> tuple[dict, list[DataFrame]]:
        splits = self._shared_out(
            text_files, most="if(format IN ('txt', 'jsonl'), n_bytes + 1, 1)"
        )
        schema = """load_id bigint, source_name string, format string, start bigint,
            file_text string, error string"""
        raw_chunks = flat_map(
            splits, partial(read_pieces, self._fs, PIECE_BYTES), schema
        )
        chunks, n_errors = materialize_and_count(raw_chunks, "error IS NOT NULL")
        failed = chunks.where("error IS NOT NULL").select(PAYLOAD)
        texts = (
            join_groups(chunks, failed, PAYLOAD, "left_anti", n_errors)
            if n_errors
            else chunks
        )
        # A chunk has no more lines than bytes, so numbering from its offset preserves line order.
        lines = (
            texts.where("format IN ('txt', 'jsonl')")
            .selectExpr(
                *PAYLOAD,
                "start",
                r"posexplode(split(file_text, '\r?\n')) (no, line_text)",
            )
            .selectExpr(*PAYLOAD, "start + no + 1 AS line_no", "line_text")
        )
        dump_pages = texts.where(
            f"{self._is_of_kind(REST_API)} AND format = 'json'"
        ).selectExpr(
            *PAYLOAD,
            "start AS request_id",
            "start AS page_cursor",
            "200 AS http_status",
            "file_text AS body_text",
        )
        requests = (
            lines.where(f"{self._is_of_kind(REST_API)} AND line_text != ''")
            .selectExpr(
                *PAYLOAD,
                f"from_json(line_text, {literal(SCHEMAS['rate_pages'])}) request",
            )
            .selectExpr(*PAYLOAD, "request.* EXCEPT (load_id, source_name)")
        )
        manifests = (
            texts.where(f"source_name = '{MANIFEST}'")
            .selectExpr(
                "load_id",
                f"from_json(file_text, {literal(SCHEMAS['loads'])}) AS manifest",
            )
            .selectExpr("load_id", "manifest.* EXCEPT (load_id)")
        )
        loads = files.select("load_id").distinct().join(manifests, "load_id", "left")
        request_keys = ["request_id", "page_cursor", "http_status", "fetched_at"]
        tables = {
            "loads": loads,
            "csv_files": texts.withColumnRenamed("start", "first_row_no"),
            "claim_lines": lines,
            "rate_pages": union(
                [requests.where("page_cursor IS NOT NULL"), dump_pages]
            ),
        }
        return tables, [
            chunks,
            _find_incomplete_rows(
                requests, request_keys, "a line is no logged request"
            ),
            _find_incomplete_rows(
                loads.withColumn("source_name", lit(MANIFEST)),
                ["division_id", "cycle_no", "opened_at"],
                "the manifest is absent or incomplete",
            ),
        ]

    def _shared_out(self, files: DataFrame, most: str) -> DataFrame:
        """Return one row per input split: one split per chunk, capped at `most` per file."""
        return (
            files.selectExpr(
                *PAYLOAD, "path", "n_bytes", "substring_index(path, '.', -1) format"
            )
            .selectExpr(
                "*", f"least(n_bytes DIV {PIECE_BYTES} + 1, {most}) AS n_shares"
            )
            .selectExpr("*", "explode(sequence(0, n_shares - 1)) AS share")
            .repartition(default_task_count(self.spark), "path", "share")
        )

    def _is_of_kind(self, *kinds: str) -> str:
        return is_in(
            "source_name", [s.source_name for s in self.specs if s.source_kind in kinds]
        )


def _find_incomplete_rows(df: DataFrame, columns: list[str], error: str) -> DataFrame:
    return df.where(" OR ".join(f"{c} IS NULL" for c in columns)).withColumn(
        "error", lit(error)
    )
