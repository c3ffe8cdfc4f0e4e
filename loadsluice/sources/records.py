"""Parse each source's payloads into typed records, before validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsluice.sources.delimited import DriftingFeeds, Extracts
from loadsluice.sources.fixed_width import FixedWidthDrops, is_well_formed
from loadsluice.sources.paged_json import PagedCatalogs
from loadsluice.sources.reader import PART, PAYLOAD
from loadsluice.sources.tables import read_inputs
from loadsluice.sources.workbooks import Workbooks
from loadsluice.specs import per_source


def sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each tab's column names from its merged header and flag whether it is readable."""
    return Workbooks(read_inputs(spark, folder)).tabs


def sheet_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten readable workbook tabs into typed records, including amounts in canonical units."""
    return (
        Workbooks(read_inputs(spark, folder))
        .records()
        .select(
            *PART,
            "row_no",
            "row_idx",
            "record_key",
            "plant",
            "month_no",
            "amount",
            "unit",
            "canonical",
            "category",
            "severity",
        )
    )


def extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the system-of-record extracts into typed plant totals."""
    records = Extracts(read_inputs(spark, folder)).records()
    return records.select(*PAYLOAD, "row_idx", "plant", "month_no", "total")


def rate_catalog_pull(spark: SparkSession, folder: str) -> DataFrame:
    """Follow each catalog pull's cursors and classify the pull as complete, broken or looping."""
    return PagedCatalogs(read_inputs(spark, folder)).pulls().drop("source_name")


def rate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the pages of complete catalog pulls into typed rate records, in cursor order."""
    return (
        PagedCatalogs(read_inputs(spark, folder))
        .records()
        .select(
            "load_id",
            "row_idx",
            "rate_id",
            "vendor_code",
            "labor_category",
            "hourly_rate_usd",
            "record_cycle",
            "updated_at",
        )
    )


def claim_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse fixed-width claim lines into typed records and flag which lines are well formed."""
    reader = FixedWidthDrops(read_inputs(spark, folder))
    return reader.records().selectExpr(
        "load_id",
        "row_idx",
        "line_no",
        "claim_ref",
        "vendor_code",
        "plant",
        "amount_cents",
        "status_code",
        "record_cycle",
        f"{per_source(reader.sources, is_well_formed)} AS well_formed",
    )


def directory_records(spark: SparkSession, folder: str) -> DataFrame:
    """Map vendor directory files to a common schema by column name or alias, never by position."""
    return (
        DriftingFeeds(read_inputs(spark, folder))
        .records()
        .select(
            "load_id",
            "row_idx",
            "vendor_id",
            "vendor_name",
            "tax_id",
            "status",
            "record_cycle",
            "region",
        )
    )
