"""Brute-force reference parsers that convert raw source payloads into records."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from collections import namedtuple
from functools import cache
from operator import attrgetter
from xml.dom import minidom

from tests.brute_force.data import (
    CLAIMS,
    DIRECTORY,
    RATES,
    group_by,
    listed,
    padded,
    tab_of,
    value,
)

# Strings treated as null in CSV extracts.
NULL_TOKENS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}

Raw = namedtuple(
    "Raw", "load_id source_name tab_name row_no row_idx texts line", defaults=[None]
)
Header = namedtuple(
    "Header", "load_id source_name tab_name header is_expected is_readable"
)
Record = namedtuple(
    "Record",
    "load_id source_name tab_name row_no row_idx record_key plant month_no amount unit canonical "
    "category severity",
)
Pull = namedtuple("Pull", "status stop_cursor n_pages records requests")


def column_names(tab) -> list:
    width = max(len(tab.header_top), len(tab.header_sub))
    merges = [
        m for m in tab.merges if m and None not in m.values() and m["min_row"] == 1
    ]
    names, parent_label = [], None
    labels = zip(padded(tab.header_top, width), padded(tab.header_sub, width))
    for col, (top_label, sub_label) in enumerate(labels, 1):
        parent_label = parent_label if top_label is None else top_label
        if any(
            m["min_col"] == col == m["max_col"] and m["max_row"] > 1 for m in merges
        ):
            names.append(parent_label)
        elif any(m["min_col"] <= col <= m["max_col"] != m["min_col"] for m in merges):
            names.append(f"{parent_label}: {sub_label}")
        else:
            names.append(parent_label if sub_label is None else sub_label)
    return names


@listed
def sheet_headers(data):
    for tab in data.sheet_tabs:
        spec = data.spec.get(tab.source_name)
        header = column_names(tab)
        expected = bool(spec) and tab.tab_name in spec.expected_tabs
        yield Header(
            *tab_of(tab), header, expected, expected and header == spec.expected_columns
        )


@listed
def sheet_texts(data):
    rows = group_by(sorted(data.sheet_rows, key=attrgetter("row_no")), key=tab_of)
    for tab in sheet_headers(data):
        non_empty = [
            row
            for row in rows.get(tab_of(tab), [])
            if padded(row.cells, 5) != [None] * 5
        ]
        for row_idx, row in enumerate(non_empty if tab.is_readable else []):
            yield Raw(*tab_of(tab), row.row_no, row_idx, padded(row.cells, 5))


@listed
def sheet_records(data):
    for raw in sheet_texts(data):
        key, plant, month, amount_or_category, unit_or_severity = raw.texts
        source_fields = (None, None, None, amount_or_category, unit_or_severity)
        if data.spec[raw.source_name].unit_field:
            amount = value(amount_or_category)
            factor = data.units[raw.source_name].get(unit_or_severity)
            canonical = None if amount is None or factor is None else amount * factor
            source_fields = (amount, unit_or_severity, canonical, None, None)
        yield Record(*raw[:5], key, plant, value(month), *source_fields)


def read_csv(text) -> tuple[list, list]:
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, records


@listed
def extract_texts(data):
    for file in data.csv_files:
        spec, (header, records) = data.spec.get(file.source_name), read_csv(
            file.file_text
        )
        if spec and spec.source_kind == "csv" and header == spec.expected_columns:
            for idx, record in enumerate(records):
                raw_values = [
                    None if text in NULL_TOKENS else text for text in padded(record, 3)
                ]
                yield Raw(file.load_id, file.source_name, None, idx, idx, raw_values)


@listed
def extract_records(data):
    for raw in extract_texts(data):
        plant, month, amount = raw.texts
        yield raw.load_id, raw.source_name, raw.row_idx, plant, value(month), value(
            amount
        )


def find_column_index(field, header) -> int | None:
    names = [field.field_name, *field.aliases]
    return next((idx for idx, name in enumerate(header) if name in names), None)


def missing_required_fields(data, header) -> list[str]:
    required = [field for field in data.fields[DIRECTORY] if field.is_required]
    return [
        field.field_name
        for field in required
        if find_column_index(field, header) is None
    ]


@listed
def directory_texts(data):
    for file in data.csv_files:
        header, records = read_csv(file.file_text)
        if file.source_name == DIRECTORY and not missing_required_fields(data, header):
            columns = [
                find_column_index(field, header) for field in data.fields[DIRECTORY]
            ]
            for idx, record in enumerate(records):
                raw_values = [
                    dict(enumerate(record)).get(column) or None for column in columns
                ]
                yield Raw(file.load_id, DIRECTORY, None, idx, idx, raw_values)


def directory_records(data):
    for raw in directory_texts(data):
        yield raw.load_id, raw.row_idx, *raw.texts[:4], value(raw.texts[4]), raw.texts[
            5
        ]


def slice_field(field, line: str) -> str:
    return line[field.slice_start : field.slice_start + field.slice_length]


def is_well_formed(data, line: str) -> bool:
    matches = (
        re.fullmatch(f.slice_pattern, slice_field(f, line)) for f in data.fields[CLAIMS]
    )
    return len(line) == data.spec[CLAIMS].record_length and all(matches)


@listed
def claim_texts(data):
    lines = sorted(
        (line for line in data.claim_lines if line.line_text), key=attrgetter("line_no")
    )
    for load_id, load_lines in group_by(lines, "load_id").items():
        for idx, line in enumerate(load_lines):
            raw_values = [
                slice_field(f, line.line_text).strip() for f in data.fields[CLAIMS]
            ]
            yield Raw(
                load_id, CLAIMS, None, line.line_no, idx, raw_values, line.line_text
            )


def claim_records(data):
    for raw in claim_texts(data):
        ref, vendor, plant, cents, status, cycle = raw.texts
        fields = ref, vendor, plant, value(cents), status, value(cycle)
        yield raw.load_id, raw.row_idx, raw.row_no, *fields, is_well_formed(
            data, raw.line
        )


def parse_valid_page(request) -> dict | None:
    try:
        page = json.loads(request.body_text or "", parse_float=str, parse_constant=int)
    except ValueError:
        return None
    is_page = isinstance(page, dict) and isinstance(page.get("records"), list)
    is_valid = is_page and type(page.get("next_cursor")) in (int, type(None))
    return page if is_valid and request.http_status == 200 else None


@cache
def pulls(data) -> dict[int, Pull]:
    result = {}
    deduplicated = {request.request_id: request for request in data.rate_pages}.values()
    sorted_requests = sorted(deduplicated, key=attrgetter("fetched_at", "request_id"))
    for load_id, requests in group_by(sorted_requests, "load_id").items():
        pages = {
            r.page_cursor: page
            for r in reversed(requests)
            if (page := parse_valid_page(r))
        }
        cursor, seen, records = 0, set(), []
        while cursor in pages and cursor not in seen:
            seen.add(cursor)
            records += pages[cursor]["records"]
            cursor = pages[cursor].get("next_cursor")
        status = (
            "complete" if cursor is None else "loop" if cursor in seen else "broken"
        )
        result[load_id] = Pull(status, cursor, len(seen), records, requests)
    return result


def rate_catalog_pull(data):
    for load_id, pull in pulls(data).items():
        n_throttled = sum(request.http_status == 429 for request in pull.requests)
        yield load_id, *pull[:3], len(pull.records), len(pull.requests), n_throttled


@listed
def rate_texts(data):
    for load_id, pull in pulls(data).items():
        for idx, record in enumerate(pull.records if pull.status == "complete" else []):
            record = record if isinstance(record, dict) else {}
            values = [record.get(field.field_name) for field in data.fields[RATES]]
            raw_values = [
                v if v is None or isinstance(v, str) else json.dumps(v) for v in values
            ]
            yield Raw(load_id, RATES, None, idx, idx, raw_values)


@listed
def rate_records(data):
    for raw in rate_texts(data):
        *identifiers, rate, cycle, updated_at = raw.texts
        yield raw.load_id, raw.row_idx, *identifiers, value(rate), value(
            cycle
        ), updated_at


def read_raw_records(data) -> list[Raw]:
    readers = (sheet_texts, extract_texts, rate_texts, claim_texts, directory_texts)
    return [raw for reader in readers for raw in reader(data)]


@cache
def contents(data) -> dict[tuple, tuple[int, str]]:
    """Return the row count and serialized content of each payload from a declared source."""
    payloads = {}
    rows = group_by(sorted(data.sheet_rows, key=attrgetter("row_no")), key=tab_of)
    for payload_key, tabs in group_by(
        sheet_headers(data), "load_id", "source_name"
    ).items():
        content = []
        for tab in sorted(tabs, key=tab_of):
            cells = (enumerate(row.cells or []) for row in rows.get(tab_of(tab), []))
            non_null = (
                [(idx, cell) for idx, cell in row if cell is not None] for row in cells
            )
            content.append((tab.tab_name, tab.header, [row for row in non_null if row]))
        payloads[payload_key] = sum(len(tab[2]) for tab in content), content
    for file in data.csv_files:
        content = read_csv(file.file_text)
        payloads[file.load_id, file.source_name] = len(content[1]), content
    lines = group_by(claim_texts(data), "load_id")
    for load_id in {line.load_id for line in data.claim_lines}:
        content = [raw.line for raw in lines.get(load_id, [])]
        payloads[load_id, CLAIMS] = len(content), content
    rates = group_by(rate_records(data), key=lambda record: record[0])
    for load_id in pulls(data):
        content = [record[1:] for record in rates.get(load_id, [])]
        payloads[load_id, RATES] = len(content), content
    return {
        key: (n, repr(content))
        for key, (n, content) in payloads.items()
        if key[1] in data.spec
    }


def payload_signatures(data):
    first_load_ids = {}
    for (load_id, source), (n_rows, content) in sorted(contents(data).items()):
        yield load_id, source, n_rows, first_load_ids.setdefault(
            (source, content), load_id
        )


def read_xlsx(content) -> dict | None:
    """Return each tab's cells as {(row, column): (type, text)}, along with its merged ranges."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
        relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
            "Relationship"
        )
    except (zipfile.BadZipFile, KeyError):
        return None
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    strings_xml = parts.get("xl/sharedStrings.xml")
    shared_strings = (
        [_element_text(item, "t") for item in strings_xml.getElementsByTagName("si")]
        if strings_xml
        else []
    )
    tabs = {}
    for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet"):
        xml, cells = (
            parts["xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/")],
            {},
        )
        for cell in xml.getElementsByTagName("c"):
            type_code = cell.getAttribute("t")
            if cell.getElementsByTagName("v") or cell.getElementsByTagName("is"):
                text = _element_text(cell, "t" if type_code == "inlineStr" else "v")
                cell_type = {"": "number", "b": "boolean", "e": "error"}.get(
                    type_code, "text"
                )
                text = shared_strings[int(text)] if type_code == "s" else text
                cells[_parse_cell_address(cell.getAttribute("r"))] = cell_type, text
        ranges = (
            m.getAttribute("ref").split(":")
            for m in xml.getElementsByTagName("mergeCell")
        )
        tabs[sheet.getAttribute("name")] = cells, [
            (*_parse_cell_address(start), *_parse_cell_address(end))
            for start, end in ranges
        ]
    return tabs


def xlsx_cells(data):
    for file in data.workbook_files:
        for tab_name, (cells, merges) in (read_xlsx(file.file_bytes) or {}).items():
            merge_spans = {(r, c): (r2 - r + 1, c2 - c + 1) for r, c, r2, c2 in merges}
            for position, cell in cells.items():
                yield file.file_id, tab_name, *position, *cell, *merge_spans.get(
                    position, (1, 1)
                )


def _element_text(element, tag: str) -> str:
    return "".join(
        n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
    )


def _parse_cell_address(address: str) -> tuple[int, int]:
    letters, digits = re.fullmatch("([A-Z]+)([0-9]+)", address).groups()
    return int(digits), sum(
        (ord(c) - 64) * 26**idx for idx, c in enumerate(reversed(letters))
    )
