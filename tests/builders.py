"""Build input tables row by row. All names, IDs and amounts are synthetic test data."""

from __future__ import annotations

import copy
import io
import json
import random
import zipfile
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadsluice.sources.tables import SCHEMAS
from tests.brute_force.data import (
    CLAIMS,
    COMPLAINTS,
    DIRECTORY,
    DOWNTIME,
    RATES,
    RETURNS,
    SHIPMENTS,
    cycle_end,
    padded,
    value,
)

WMS = "wms_shipment_extract"
ERP = "erp_order_extract"
PLANTS = ["IT", "NL", "SG"]
# Per workbook: key column, group header, its two subheaders, and the maximum allowed amount.
WORKBOOKS = {
    SHIPMENTS: ("Order ID", "Shipment", "Quantity", "Unit", 100_000),
    RETURNS: ("Return ID", "Return", "Volume", "Unit", 50_000),
    DOWNTIME: ("Event ID", "Downtime", "Duration", "Unit", 744),
    COMPLAINTS: ("Complaint ID", "Complaint", "Category", "Severity", None),
}
UNITS = {
    SHIPMENTS: {"kg": 1, "lb": 0.453592},
    RETURNS: {"L": 1, "mL": 0.001},
    DOWNTIME: {"hours": 1, "minutes": 1 / 60},
}
EXTRACTS = {
    SHIPMENTS: (WMS, "shipped_kg_total"),
    RETURNS: (ERP, "return_volume_l_total"),
}
SOURCES = [*WORKBOOKS, WMS, ERP, RATES, CLAIMS, DIRECTORY]
VALID_HEADER_MERGES = [(1, 1, 2, 1), (1, 2, 2, 2), (1, 3, 2, 3), (1, 4, 1, 5)]
DIRECTORY_HEADER = "vendor_id,vendor_name,tax_id,status,cycle,region"


@dataclass
class Tab:
    """A worksheet whose data rows are numbered from 3 in steps of `spacing`."""

    top: list
    sub: list
    rows: list
    merges: list = field(default_factory=VALID_HEADER_MERGES.copy)
    spacing: int = 1


def build_valid_tab(source: str, rows: list) -> Tab:
    key, group, first_sub, second_sub, _ = WORKBOOKS[source]
    return Tab(
        [key, "Plant", "Month", group, None],
        [None, None, None, first_sub, second_sub],
        rows,
    )


def claim(
    ref: int, vendor: int = 1, cents: int = 500, status: str = "AP", cycle: int = 0
) -> str:
    return f"CLM-{ref:06d}V{vendor:05d}IT{cents:010d}{status}{cycle:04d}"


def rate(rate_no: int, **overrides) -> dict:
    base = {
        "rate_id": f"R-{rate_no}",
        "vendor_code": "V00001",
        "labor_category": "Welding",
    }
    return (
        base
        | {"hourly_rate_usd": 72.5, "cycle": 0, "updated_at": "2024-01-01"}
        | overrides
    )


def page(records: list, next_cursor: int | None = None) -> str:
    return json.dumps({"records": records, "next_cursor": next_cursor})


class Load:
    """A valid load whose payloads a test can modify before the tables are written.

    An extract that isn't in `files` is computed from its workbook. `responses` holds (cursor,
    status, body) tuples, and `notices` holds (source, hours after `opened_at`) tuples.
    """

    def __init__(
        self, load_id: int, division_id: int, cycle_no: int, hours_late: float
    ):
        self.load_id = load_id
        self.division_id = division_id
        self.cycle_no = cycle_no
        self.opened_at = cycle_end(cycle_no) + timedelta(hours=hours_late)
        self.replaces_load_id = None
        self.is_listed = True
        self.absent = set()
        self.notices = [(source, i) for i, source in enumerate(SOURCES)]
        self.tabs = {
            (s, plant): self._tab(s, plant) for s in WORKBOOKS for plant in PLANTS
        }
        self.responses = [
            (0, 200, page([rate(1), rate(2)], 10)),
            (10, 200, page([rate(3)])),
        ]
        self.lines = [
            claim(10 * cycle_no + i, i % 7 + 1, 100 * i + cycle_no, status, cycle_no)
            for i, status in enumerate(["AP", "RJ", *["PD"] * 7])
        ]
        vendors = (
            f"V{i:05d},{name} Works,TX-{division_id}-{i},{status},{cycle_no},North"
            for i, name, status in ((1, "Alder", "ACTIVE"), (2, "Birch", "SUSPENDED"))
        )
        self.files = {DIRECTORY: "\n".join([DIRECTORY_HEADER, *vendors])}

    def copy_payloads(self, other: Load) -> None:
        for name in "tabs", "responses", "lines", "files":
            setattr(self, name, copy.deepcopy(getattr(other, name)))

    def extract_text(self, workbook: str) -> str:
        lines = [f"plant,month,{EXTRACTS[workbook][1]}"]
        for (source, plant), tab in self.tabs.items():
            if source == workbook and plant in PLANTS:
                rows = (padded(row, 5) for row in tab.rows)
                total = sum(
                    (value(row[3]) or 0) * UNITS[source].get(row[4], 0) for row in rows
                )
                lines.append(f"{plant},{self.cycle_no},{total}")
        return "\n".join(lines)

    def _tab(self, source: str, plant: str) -> Tab:
        rng = random.Random(f"{self.load_id} {source} {plant}")
        rows = []
        for i in range(6):
            values = [
                rng.choice(["Seal leak", "Short fill"]),
                rng.choice(["Low", "High"]),
            ]
            if source in UNITS:
                unit, factor = rng.choice(list(UNITS[source].items()))
                values = [f"{rng.uniform(8, 20) / factor:.3f}", unit]
            rows.append(
                [f"K-{plant}-{self.cycle_no}-{i}", plant, str(self.cycle_no), *values]
            )
        return build_valid_tab(source, rows)


class Tables:
    """Input tables using the standard specs. Use `rows` to add rows to any table directly."""

    def __init__(self):
        self.loads: list[Load] = []
        self.rows = {table: [] for table in SCHEMAS} | build_spec_rows()

    def add_load(
        self, division_id: int = 1, cycle_no: int = 0, hours_late: float = 1
    ) -> Load:
        # Assign descending IDs so that nothing can rely on ID order matching load order.
        self.loads.append(
            Load(9000 - len(self.loads), division_id, cycle_no, hours_late)
        )
        return self.loads[-1]

    def label(self, load: Load, label: str | None) -> None:
        row = {
            "load_id": load.load_id,
            "reviewed_at": load.opened_at,
            "review_label": label,
        }
        self.rows["load_reviews"].append(row)

    def upload(self, source: str, content: bytes | None) -> int:
        files = self.rows["workbook_files"]
        file = {
            "source_name": source,
            "uploaded_at": cycle_end(0),
            "file_bytes": content,
        }
        files.append(file | {"file_id": len(files) + 1})
        return len(files)

    def write(self, output_dir: Path) -> str:
        """Write each table to Parquet in random row order. Requires an active Spark session."""
        rows = copy.deepcopy(self.rows)
        for load in self.loads:
            for table, row in _iter_load_rows(load):
                if row.get("source_name") not in load.absent:
                    rows[table].append(row | {"load_id": load.load_id})
        output_dir.mkdir(parents=True, exist_ok=True)
        for table, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            if table in ("rate_pages", "claim_lines"):
                schema = schema.remove(schema.get_field_index("source_name"))
            random.Random(table).shuffle(rows[table])
            pq.write_table(
                pa.Table.from_pylist(rows[table], schema),
                output_dir / f"{table}.parquet",
            )
        return str(output_dir)


def _iter_load_rows(load: Load):
    if load.is_listed:
        yield "loads", vars(load)
    for i, (source, hours) in enumerate(load.notices):
        delivery = {
            "source_name": source,
            "landed_at": load.opened_at + timedelta(hours=hours),
        }
        delivery |= {
            "delivery_id": 100 * load.load_id + i,
            "channel": ["mail", None][i % 2],
        }
        yield from [("deliveries", delivery)] * (1 if i else 2)
    for (source, name), tab in load.tabs.items():
        tab_key = {"source_name": source, "tab_name": name}
        bounds = ("min_row", "min_col", "max_row", "max_col")
        merges = [merge and dict(zip(bounds, merge)) for merge in tab.merges]
        yield "sheet_tabs", tab_key | {
            "header_top": tab.top,
            "header_sub": tab.sub,
            "merges": merges,
        }
        for i, cells in enumerate(tab.rows):
            yield "sheet_rows", tab_key | {
                "row_no": 3 + i * tab.spacing,
                "cells": cells,
            }
    extracts = {
        extract: load.extract_text(source) for source, (extract, _) in EXTRACTS.items()
    }
    for source, text in (extracts | load.files).items():
        yield "csv_files", {"source_name": source, "file_text": text}
    for i, (cursor, status, body) in enumerate(load.responses):
        request = {
            "source_name": RATES,
            "request_id": 10_000 * load.load_id + i,
            "page_cursor": cursor,
            "http_status": status,
            "retry_after_s": 0.5 + i if status == 429 else None,
            "fetched_at": load.opened_at + timedelta(seconds=i),
            "body_text": body,
        }
        yield from [("rate_pages", request)] * (1 if i else 2)
    for i, line in enumerate(load.lines):
        yield "claim_lines", {
            "source_name": CLAIMS,
            "line_no": 1 + 5000 * i,
            "line_text": line,
        }


def build_spec_rows() -> dict[str, list[dict]]:
    """Build the rows of the three spec tables for the nine standard sources."""
    tables = {"source_specs": [], "field_specs": [], "unit_factors": []}

    def str_field(name: str, **overrides) -> dict:
        defaults = {
            "dtype": "str",
            "is_nullable": False,
            "is_required": True,
            "aliases": [],
        }
        return defaults | {"field_name": name, **overrides}

    def numeric_field(name: str, max_value: float | None, dtype: str = "float") -> dict:
        return str_field(name, dtype=dtype, min_value=0, max_value=max_value)

    def month_field(name: str) -> dict:
        return numeric_field(name, 239, "int")

    def add_source(
        name: str, kind: str, windows: tuple, fields: list, n_keys: int = 1, **options
    ):
        source = {"source_name": name}
        columns = [spec["field_name"] for spec in fields]
        tables["source_specs"].append(
            source
            | {
                "source_kind": kind,
                "owner_team": f"Team {kind}/{name[0]}",
                "refresh_window_hours": windows[0],
                "late_arrival_window_hours": windows[1],
                "expected_tabs": PLANTS if kind == "excel" else [],
                "expected_columns": columns,
                "natural_key": columns[:n_keys],
                "watermark_column": "cycle",
                **options,
            }
        )
        tables["field_specs"] += [
            source | f | {"field_no": i} for i, f in enumerate(fields, 1)
        ]
        for unit, factor in UNITS.get(name, {}).items():
            tables["unit_factors"].append(
                source | {"unit_name": unit, "factor": factor}
            )

    for name, (key, group, first_sub, second_sub, max_value) in WORKBOOKS.items():
        value_field = (
            numeric_field(f"{group}: {first_sub}", max_value)
            if max_value
            else str_field(f"{group}: {first_sub}")
        )
        fields = [
            str_field(key),
            str_field("Plant"),
            month_field("Month"),
            value_field,
            str_field(f"{group}: {second_sub}"),
        ]
        unit_field = max_value and f"{group}: {second_sub}"
        sor_source = EXTRACTS.get(name, [None])[0]
        add_source(
            name,
            "excel",
            (720, 168),
            fields,
            unit_field=unit_field,
            sor_source=sor_source,
        )
    for name, total_col in EXTRACTS.values():
        add_source(
            name,
            "csv",
            (24, 24),
            [str_field("plant"), month_field("month"), numeric_field(total_col, None)],
            2,
        )
    add_source(
        RATES,
        "rest_api",
        (24, 12),
        [
            str_field("rate_id"),
            str_field("vendor_code"),
            str_field("labor_category"),
            numeric_field("hourly_rate_usd", 500),
            month_field("cycle"),
            str_field("updated_at"),
        ],
    )
    slices = [
        (str_field("claim_ref"), 0, 10, "CLM-[0-9]{6}"),
        (str_field("vendor_code"), 10, 6, "V[0-9]{5}"),
        (str_field("plant"), 16, 2, "[A-Z]{2}"),
        (numeric_field("amount_cents", 99_999_999, "int"), 18, 10, "[0-9]{10}"),
        (str_field("status_code"), 28, 2, "[A-Z]{2}"),
        (month_field("cycle"), 30, 4, "[0-9]{4}"),
    ]
    slice_keys = "slice_start", "slice_length", "slice_pattern"
    claim_fields = [
        spec | dict(zip(slice_keys, slice_values)) for spec, *slice_values in slices
    ]
    add_source(CLAIMS, "fixed_width", (24, 48), claim_fields, record_length=34)
    add_source(
        DIRECTORY,
        "drifting_csv",
        (168, 72),
        [
            str_field("vendor_id"),
            str_field("vendor_name"),
            str_field("tax_id", aliases=["tin"]),
            str_field("status"),
            month_field("cycle"),
            str_field("region", is_nullable=True, is_required=False),
        ],
    )
    return tables


def xlsx(
    sheets: dict[str, str], shared_strings: list[str] = (), styles: str = ""
) -> bytes:
    """Build an XLSX file from XML fragments for its sheets, shared strings and styles.

    Worksheet files are numbered in reverse sheet order.
    """
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(targets: dict[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (target, rel_type) in enumerate(targets.items())
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return (
            f'<Relationships xmlns="{package_ns}">{"".join(elements)}</Relationships>'
        )

    sheet_paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    tabs = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": build_rels_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="{rels_ns}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            dict.fromkeys(sheet_paths, "worksheet")
            | {"/xl/sharedStrings.xml": "sharedStrings", "styles.xml": "styles"}
        ),
        "xl/styles.xml": f"<styleSheet {xmlns}>{styles}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {xmlns}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
    }
    for path, xml in zip(sheet_paths, sheets.values()):
        parts[f"xl/{path}"] = f"<worksheet {xmlns}>{xml}</worksheet>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_sheet_xml(tab: Tab) -> str:
    """Serialize the tab to worksheet XML using inline strings."""
    rows = []
    for row_no, cells in enumerate([tab.top, tab.sub, *tab.rows], 1):
        non_null = (
            (letter, cell)
            for letter, cell in zip("ABCDEFGH", cells)
            if cell is not None
        )
        xml = (
            f'<c r="{c}{row_no}" t="inlineStr"><is><t>{escape(t)}</t></is></c>'
            for c, t in non_null
        )
        rows.append(f'<row r="{row_no}">{"".join(xml)}</row>')
    merges = (
        f'<mergeCell ref="{chr(64 + left)}{top}:{chr(64 + right)}{bottom}"/>'
        for top, left, bottom, right in tab.merges
    )
    return f"<sheetData>{''.join(rows)}</sheetData><mergeCells>{''.join(merges)}</mergeCells>"
