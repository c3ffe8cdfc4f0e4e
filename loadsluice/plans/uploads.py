"""Parse and validate draft workbooks that teams upload outside of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.session import materialize, own_scratch, new_scratch_path
from loadsluice.sources import PART, PAYLOAD, Inputs, Workbooks, read_inputs
from loadsluice.sources.landing import unreadable_parts
from loadsluice.sources.xlsx import select_data_rows, open_workbooks, select_tabs
from loadsluice.store import Store, Table
from loadsluice.validation.checked import CheckedPayloads, check_payloads
from loadsluice.validation.findings import FINDINGS_SCHEMA, list_findings
from loadsluice.validation.tally import cause_struct, count_findings, tally_checked

FILE_VERDICTS = Table(
    "file_verdicts",
    """file_id bigint, source_name string, accepted boolean, n_records bigint, n_failing bigint,
    failed array<string>, canonical_total double, n_date_cells bigint""",
)
FILE_QUARANTINE = Table(
    "file_quarantine", FINDINGS_SCHEMA.replace("load_id", "file_id")
)


def file_records_table(inputs: Inputs) -> Table:
    """Return the table definition for the records of accepted files."""
    lineage_schema = "file_id bigint, source_name string, tab_name string, row_no bigint, row_idx bigint"
    schema = f"{lineage_schema}, {Workbooks(inputs).value_schema}, canonical double"
    return Table("file_records", schema, partition_by=("source_name",))


def run_upload_gate(inputs: Inputs, output: str) -> Store:
    """Validate the `workbook_files` without a verdict, and store their records or findings."""
    store = Store(inputs.spark, output)
    # Treat each file as its own load so that the workbook checks can be reused.
    new_files = (
        inputs["workbook_files"]
        .join(store.read(FILE_VERDICTS), "file_id", "left_anti")
        .selectExpr("file_id AS load_id", "source_name", "file_bytes AS content")
    )
    with own_scratch(inputs.spark):
        parsed = open_workbooks(new_files.hint("rebalance"), PAYLOAD)
        draft_inputs = inputs.with_tables(
            sheet_tabs=_pad_headers_to_full_width(parsed),
            sheet_rows=select_data_rows(parsed),
        )
        reader = Workbooks(draft_inputs)
        checked = check_payloads(draft_inputs, reader.sources, unreadable_parts(parsed))
        date_cell_counts = parsed.groupBy(*PAYLOAD).agg(
            expr("coalesce(sum(n_dates), 0) AS n_date_cells")
        )
        verdicts = materialize(_validate_files(date_cell_counts, checked))
        accepted = verdicts.where("accepted").select("load_id")
        outputs = {
            FILE_QUARANTINE: list_findings(checked, verdicts),
            file_records_table(inputs): reader.place(
                reader.with_values(checked.rows), accepted
            ),
            FILE_VERDICTS: verdicts,
        }
        store.write(
            {
                table: df.withColumnRenamed("load_id", "file_id")
                for table, df in outputs.items()
            }
        )
    return store


def xlsx_file_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each uploaded workbook against its source's rules. Corrupt files are rejected."""
    output = output or new_scratch_path(spark, "uploads")
    verdicts = run_upload_gate(read_inputs(spark, folder), output).read(FILE_VERDICTS)
    return verdicts.drop("n_date_cells")


def _pad_headers_to_full_width(parsed: DataFrame) -> DataFrame:
    """Null-pad each tab's headers to its last non-empty column, to detect cells with no header."""
    headers = (
        f"slice(concat({header_col}, array_repeat(string(NULL), n_columns)), 1, n_columns) AS {header_col}"
        for header_col in ("header_top", "header_sub")
    )
    return select_tabs(parsed).selectExpr(*PART, *headers, "merges")


def _validate_files(files: DataFrame, checked: CheckedPayloads) -> DataFrame:
    file_summaries = (
        tally_checked(checked)
        .groupBy("load_id")
        .agg(
            expr("flatten(collect_list(causes)) AS causes"),
            expr("sum(n_records) AS n_records"),
            expr("sum(sheet_total) AS canonical_total"),
        )
    )
    no_tabs_cause = cause_struct(
        "'unreadable_file'", "'no tab of a declared workbook'", tab_name="''"
    )
    return (
        files.join(file_summaries, "load_id", "left")
        .fillna(0, ["n_records", "canonical_total"])
        .withColumn("causes", expr(f"coalesce(causes, array({no_tabs_cause}))"))
        .selectExpr(
            "*",
            "size(causes) = 0 AS accepted",
            f"{count_findings('causes')} AS n_failing",
            "sort_array(array_distinct(causes.check_name)) AS failed",
        )
    )
