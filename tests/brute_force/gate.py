"""Reference implementations of the validation, quality gate, publishing and ingestion queries."""

from __future__ import annotations

import copy
import math
import re
from collections import Counter, namedtuple
from datetime import UTC, datetime
from functools import cache
from operator import attrgetter
from types import SimpleNamespace

from tests.brute_force import parsing
from tests.brute_force.data import (
    CLAIMS,
    DIRECTORY,
    DOWNTIME,
    RATES,
    SHIPMENTS,
    arrival,
    group_by,
    is_blank,
    listed,
    get_latest_loads,
    number,
    tab_of,
    total,
    value,
)

Finding = namedtuple(
    "Finding", "load_id source_name tab_name row_idx field_name check_name"
)
Comparison = namedtuple(
    "Comparison", "load_id source_name tab_name sheet_total sor_total pct_diff outcome"
)
Ingest = namedtuple(
    "Ingest",
    "delivery_id load_id division_id source_name cycle_no result rows_new watermark",
)


def row_findings(data, raw_records):
    """Yield field validation and duplicate key findings for any source type."""
    for tab_key, rows in group_by(raw_records, key=tab_of).items():
        spec, fields = data.spec[tab_key[1]], data.fields[tab_key[1]]
        keys = [
            tuple(
                (
                    value(text)
                    if field.dtype != "str" and value(text) is not None
                    else text
                )
                for field, text in zip(fields, row.texts)
                if field.field_name in spec.natural_key
            )
            for row in rows
        ]
        key_counts = Counter(keys)
        for row, key in zip(rows, keys):
            if key_counts[key] > 1:
                yield Finding(*tab_key, row.row_idx, None, "duplicate_natural_key")
            for field, text in zip(fields, row.texts):
                for check in _field_checks(data, spec, field, text, row.texts):
                    yield Finding(*tab_key, row.row_idx, field.field_name, check)


def _field_checks(data, spec, field, text, row_texts):
    units = data.units[spec.source_name]
    parsed = number(text)
    if field.field_name == spec.unit_field and text not in units:
        yield "unexpected_unit_value"
    if is_blank(text):
        if not field.is_nullable:
            yield "null_in_required_field"
    elif field.dtype == "str":
        return
    elif spec.source_kind == "fixed_width" and (parsed is None or math.isnan(parsed)):
        yield "null_in_required_field"
    elif parsed is None:
        yield "type_mismatch"
    else:
        if spec.unit_field and field.field_no == 4:
            parsed *= units.get(row_texts[4], 1)
        lower_bound = -math.inf if field.min_value is None else field.min_value
        upper_bound = math.inf if field.max_value is None else field.max_value
        if parsed < lower_bound or parsed > upper_bound:
            yield "out_of_range_value"


@listed
def validate_workbooks(data):
    for workbook_key, tabs in group_by(
        parsing.sheet_headers(data), "load_id", "source_name"
    ).items():
        readable = {tab.tab_name: tab.is_readable for tab in tabs}
        for name in (
            data.spec[workbook_key[1]].expected_tabs
            if workbook_key[1] in data.spec
            else []
        ):
            if not readable.get(name):
                check = (
                    "merged_header_misaligned"
                    if name in readable
                    else "missing_required_tab"
                )
                yield Finding(*workbook_key, name, None, None, check)
    yield from row_findings(data, parsing.sheet_texts(data))


@listed
def flat_findings(data):
    """Return the validation findings for all non-workbook sources."""
    for file in data.csv_files:
        spec = data.spec.get(file.source_name)
        header = parsing.read_csv(file.file_text)[0]
        location = file.load_id, file.source_name, None, None
        if spec and spec.source_kind == "csv" and header != spec.expected_columns:
            yield Finding(*location, None, "merged_header_misaligned")
        for name in (
            parsing.missing_required_fields(data, header)
            if file.source_name == DIRECTORY
            else []
        ):
            yield Finding(*location, name, "csv_header_drift")
    for load_id, pull in parsing.pulls(data).items():
        if pull.status != "complete":
            yield Finding(load_id, RATES, None, None, None, "incomplete_pull")
    for raw in parsing.claim_texts(data):
        misaligned_fields = [
            field.field_name
            for field in data.fields[CLAIMS]
            if not re.fullmatch(
                field.slice_pattern, parsing.slice_field(field, raw.line)
            )
        ]
        for name in (
            misaligned_fields
            if len(raw.line) == data.spec[CLAIMS].record_length
            else [None]
        ):
            yield Finding(
                *tab_of(raw), raw.row_idx, name, "fixed_width_field_misaligned"
            )
    yield from row_findings(
        data, [raw for raw in parsing.read_raw_records(data) if raw.tab_name is None]
    )


def _findings_for_kind(data, kind: str):
    findings = (
        f for f in flat_findings(data) if data.spec[f.source_name].source_kind == kind
    )
    return [(*finding[:2], *finding[3:]) for finding in findings]


def validate_extracts(data):
    return _findings_for_kind(data, "csv")


def validate_rates(data):
    return _findings_for_kind(data, "rest_api")


def validate_claims(data):
    return _findings_for_kind(data, "fixed_width")


def validate_directory(data):
    return _findings_for_kind(data, "drifting_csv")


@cache
def records_by_tab(data) -> dict:
    """Group records by readable tab, including empty tabs."""
    records = group_by(parsing.sheet_records(data), key=tab_of)
    readable_tabs = (
        tab_of(tab) for tab in parsing.sheet_headers(data) if tab.is_readable
    )
    return {tab: records.get(tab, []) for tab in readable_tabs}


@cache
def last_extract_records(data) -> dict:
    """Return the month and total of the last record for each load, extract and plant."""
    return {
        (*record[:2], record[3]): record[4:] for record in parsing.extract_records(data)
    }


def gap(sheet_total: float, sor_total: float) -> float:
    return 100 * abs(sheet_total - sor_total) / abs(sor_total)


@listed
def reconcile_totals(data):
    invalid_payloads = {
        finding[:2] for finding in validate_workbooks(data) + flat_findings(data)
    }
    valid_payloads = set(parsing.contents(data)) - invalid_payloads
    for (load_id, source, plant), records in records_by_tab(data).items():
        if sor_source := data.spec[source].sor_source:
            sheet_total = total(record.canonical for record in records)
            _, sor_total = last_extract_records(data).get(
                (load_id, sor_source, plant), (None, None)
            )
            pct_diff = gap(sheet_total, sor_total) if sor_total else None
            if not {(load_id, source), (load_id, sor_source)} <= valid_payloads:
                outcome = "ineligible"
            elif pct_diff is None:
                outcome = "no_total" if sor_total is None else "zero_total"
            else:
                outcome = "mismatch" if pct_diff > data.tolerance_pct else "match"
            reported_pct_diff = (
                0.0 if pct_diff is not None and pct_diff < 1e-6 else pct_diff
            )
            yield Comparison(
                load_id,
                source,
                plant,
                sheet_total,
                sor_total,
                reported_pct_diff,
                outcome,
            )


@listed
def failing_checks(data):
    mismatches = [
        Finding(*tab_of(tab), None, None, "reconciliation_mismatch")
        for tab in reconcile_totals(data)
        if tab.outcome == "mismatch"
    ]
    for finding in validate_workbooks(data) + flat_findings(data) + mismatches:
        if finding.load_id in data.load:
            yield finding
    for load_id in data.load:
        for source in data.spec:
            if (load_id, source) not in parsing.contents(data):
                yield Finding(load_id, source, None, None, None, "missing_source")


def explain_findings(data):
    raw_records = {
        (*tab_of(raw), raw.row_idx): raw for raw in parsing.read_raw_records(data)
    }
    pct_diffs = {tab_of(tab): tab.pct_diff for tab in reconcile_totals(data)}
    for finding in failing_checks(data):
        spec, units = data.spec[finding.source_name], data.units[finding.source_name]
        fields = {field.field_name: field for field in data.fields[spec.source_name]}
        raw, field = raw_records.get(finding[:4]), fields.get(finding.field_name)
        raw_value = bound = measured = expected = None
        if raw and field:
            raw_value = (
                parsing.slice_field(field, raw.line)
                if raw.line
                else raw.texts[field.field_no - 1]
            )
        match finding.check_name:
            case "out_of_range_value":
                needs_conversion = spec.unit_field and field.field_no == 4
                amount = number(raw_value) * (
                    units.get(raw.texts[4], 1) if needs_conversion else 1
                )
                bound = field.min_value if amount < field.min_value else field.max_value
                measured = amount if math.isfinite(amount) else None
            case "fixed_width_field_misaligned" if field:
                expected = [field.slice_pattern]
            case "fixed_width_field_misaligned":
                bound = float(spec.record_length)
                measured = float(len(raw.line))
            case "reconciliation_mismatch":
                bound, measured = 1.0, pct_diffs[tab_of(finding)]
            case "unexpected_unit_value":
                expected = sorted(units)
            case "merged_header_misaligned":
                expected = spec.expected_columns
        yield *finding, raw_value, bound, measured, expected


@cache
def findings_by_load(data) -> dict[int, list[Finding]]:
    return {load_id: [] for load_id in data.load} | group_by(
        failing_checks(data), "load_id"
    )


def published(data) -> list:
    return [load for load in data.loads if not findings_by_load(data)[load.load_id]]


@listed
def gate_loads(data):
    for load in data.loads:
        findings = findings_by_load(data)[load.load_id]
        n_sources = len(data.spec) - sum(
            f.check_name == "missing_source" for f in findings
        )
        failed_checks = sorted({f"{f.check_name}:{f.source_name}" for f in findings})
        division_cycle = load.division_id, load.cycle_no
        yield load.load_id, *division_cycle, not findings, n_sources, len(
            findings
        ), failed_checks


def gate_landed_files(data):
    for *load, is_published, n_sources, n_failing, failed_checks in gate_loads(data):
        yield *load, n_sources, is_published, n_failing, failed_checks


def landing_folder_scan(data):
    n_records = Counter(raw[:2] for raw in parsing.read_raw_records(data))
    n_failing = Counter(finding[:2] for finding in flat_findings(data))
    n_bytes = Counter()
    for file in data.csv_files:
        if file.source_name == DIRECTORY:
            n_bytes[file.load_id, DIRECTORY] = len((file.file_text or "").encode())
    for line in data.claim_lines:
        n_bytes[line.load_id, CLAIMS] += len((line.line_text or "").encode()) + 1
    return [
        (*drop_key, size, n_records[drop_key], n_failing[drop_key])
        for drop_key, size in n_bytes.items()
    ]


def xlsx_file_gate(data, read_workbook=parsing.read_xlsx):
    xlsx_data = copy.copy(data)
    xlsx_data.sheet_tabs, xlsx_data.sheet_rows = [], []
    bounds = ("min_row", "min_col", "max_row", "max_col")
    workbooks = {
        file.file_id: read_workbook(file.file_bytes) for file in data.workbook_files
    }
    for file in data.workbook_files:
        for name, (cells, merges) in (workbooks[file.file_id] or {}).items():
            tab = {
                "load_id": file.file_id,
                "source_name": file.source_name,
                "tab_name": name,
            }
            columns = range(1, 1 + max((col for _, col in cells), default=0))
            grid = {
                row_no: [cells.get((row_no, col), (None, None))[1] for col in columns]
                for row_no in {1, 2, *(row for row, _ in cells)}
            }
            header = {"header_top": grid.pop(1), "header_sub": grid.pop(2)}
            merged_ranges = [dict(zip(bounds, merge)) for merge in merges]
            xlsx_data.sheet_tabs.append(
                SimpleNamespace(**tab, **header, merges=merged_ranges)
            )
            xlsx_data.sheet_rows += [
                SimpleNamespace(**tab, row_no=row_no, cells=grid[row_no])
                for row_no in grid
            ]
    records = group_by(parsing.sheet_records(xlsx_data), "load_id")
    findings = group_by(validate_workbooks(xlsx_data), "load_id")
    for file in data.workbook_files:
        failed_checks = [
            finding.check_name for finding in findings.get(file.file_id, [])
        ]
        failed_checks = (
            ["unreadable_file"] if workbooks[file.file_id] is None else failed_checks
        )
        amounts = [record.canonical for record in records.get(file.file_id, [])]
        summary = len(amounts), len(failed_checks), sorted(set(failed_checks))
        yield file.file_id, file.source_name, not failed_checks, *summary, total(
            amounts
        )


def spec_change_backtest(data):
    modified_data = copy.copy(data)
    modified_data.fields, modified_data.units = copy.deepcopy((data.fields, data.units))
    modified_data.fields[DOWNTIME][3].max_value = 24
    modified_data.fields[DIRECTORY][2].aliases += ["fiscal_code", "vat_no"]
    modified_data.units[SHIPMENTS] |= {"KG": 1, "lbs": 0.453592}
    for load_id in data.load:
        before, after = (
            len(findings_by_load(dataset)[load_id]) for dataset in (data, modified_data)
        )
        if bool(before) != bool(after):
            yield load_id, "newly_held" if after else "newly_published", before, after


def publish_lakehouse(data, before: datetime | None = None):
    amounts = [
        (r.load_id, r.source_name, r.canonical) for r in parsing.sheet_records(data)
    ]
    amounts += [(*record[:2], record[5]) for record in parsing.extract_records(data)]
    amounts += [(record[0], RATES, record[5]) for record in parsing.rate_records(data)]
    amounts += [
        (record[0], CLAIMS, record[6]) for record in parsing.claim_records(data)
    ]
    amounts += [(raw.load_id, DIRECTORY, None) for raw in parsing.directory_texts(data)]
    amounts_by_payload = group_by(amounts, key=lambda amount: amount[:2])
    loads = [load for load in published(data) if not before or load.opened_at < before]
    for load in get_latest_loads(loads).values():
        for source in data.spec:
            rows = amounts_by_payload.get((load.load_id, source), [])
            control_total = total(row[2] for row in rows)
            yield load.division_id, load.cycle_no, source, load.load_id, len(
                rows
            ), control_total


def publish_restart(data):
    first_run = list(publish_lakehouse(data, datetime(2025, 1, 1, tzinfo=UTC)))
    for run_no, summary in enumerate(
        [first_run, first_run, list(publish_lakehouse(data))], 1
    ):
        for source in data.spec:
            row_counts = [row[4] for row in summary if row[2] == source and row[4]]
            yield run_no, source, sum(row_counts), len(row_counts)


def read_published_quarter(data):
    latest_loads = get_latest_loads(published(data))
    for r in parsing.sheet_records(data):
        load = latest_loads.get(r.load_id)
        if load and r.source_name == SHIPMENTS and 9 <= load.cycle_no <= 11:
            location = r.load_id, r.tab_name, r.row_no, load.division_id, load.cycle_no
            yield *location, r.record_key, r.amount, r.unit, r.canonical


@cache
def first_arrivals(data) -> dict[int, dict[str, datetime]]:
    arrivals = {}
    for delivery in sorted(data.deliveries, key=attrgetter("landed_at")):
        if delivery.source_name in data.spec:
            arrivals.setdefault(delivery.load_id, {}).setdefault(
                delivery.source_name, delivery.landed_at
            )
    return arrivals


def load_audit(data):
    for load_id, _, cycle_no, is_published, n_sources, n_failing, _ in gate_loads(data):
        arrival_times = first_arrivals(data).get(load_id, {}).values()
        decided_at = max(arrival_times, default=data.load[load_id].opened_at)
        if is_published:
            yield load_id, "published_loads", cycle_no, n_sources, None, decided_at
        else:
            yield load_id, "quarantined_loads", cycle_no, None, n_failing, decided_at


def gated_incremental_load(data):
    watermarks = {}
    for load in sorted(data.loads, key=arrival):
        n_failing = len(findings_by_load(data)[load.load_id])
        outcome = "held" if n_failing else "published", n_failing
        if load.cycle_no <= watermarks.get(load.division_id, -math.inf):
            outcome = "no-op", None
        elif not n_failing:
            watermarks[load.division_id] = load.cycle_no
        yield load.load_id, load.division_id, load.cycle_no, *outcome, watermarks.get(
            load.division_id
        )


@cache
def notices(data) -> dict:
    """Return deduplicated deliveries of known loads and declared sources by id, in arrival order."""
    sorted_deliveries = sorted(
        data.deliveries, key=attrgetter("landed_at", "delivery_id")
    )
    known_deliveries = (
        d
        for d in sorted_deliveries
        if d.load_id in data.load and d.source_name in data.spec
    )
    return {delivery.delivery_id: delivery for delivery in known_deliveries}


@listed
def incremental_ingest(data):
    watermarks = {}
    for delivery in notices(data).values():
        load = data.load[delivery.load_id]
        feed_key = (load.division_id, delivery.source_name)
        outcome = ("no-op", 0)
        if load.cycle_no > watermarks.get(feed_key, -math.inf):
            watermarks[feed_key] = load.cycle_no
            n_rows, _ = parsing.contents(data).get(
                (load.load_id, delivery.source_name), (0, None)
            )
            outcome = "ingested", n_rows
        yield Ingest(
            delivery.delivery_id,
            load.load_id,
            *feed_key,
            load.cycle_no,
            *outcome,
            watermarks[feed_key],
        )


def watermark_upsert(data):
    for feed_key, (*_, latest) in group_by(
        incremental_ingest(data), "division_id", "source_name"
    ).items():
        landed_at = notices(data)[latest.delivery_id].landed_at
        yield *feed_key, latest.watermark, latest.result, latest.rows_new, latest.load_id, landed_at


def dropped_corrections(data):
    contents = parsing.contents(data)
    get_cycle_key = attrgetter("division_id", "source_name", "cycle_no")
    ingested_loads = {
        get_cycle_key(i): i.load_id
        for i in incremental_ingest(data)
        if i.result == "ingested"
    }
    for payload_key, decisions in group_by(
        incremental_ingest(data), "load_id", "source_name"
    ).items():
        first = decisions[0]
        ingested_load_id = ingested_loads.get(get_cycle_key(first))
        is_candidate = payload_key in contents and all(
            d.result == "no-op" for d in decisions
        )
        if is_candidate and contents[payload_key] != contents.get(
            (ingested_load_id, first.source_name)
        ):
            reason = "late_cycle" if ingested_load_id is None else "changed_content"
            metadata = (
                contents[payload_key][0],
                notices(data)[first.delivery_id].landed_at,
            )
            yield *payload_key, first.division_id, first.cycle_no, reason, ingested_load_id, *metadata
