"""Small synthetic tables that cover the defects and edge cases the jobs must handle."""

from __future__ import annotations

from tests.brute_force.data import (
    CLAIMS,
    COMPLAINTS,
    DIRECTORY,
    DOWNTIME,
    RATES,
    SHIPMENTS,
)
from tests.builders import (
    DIRECTORY_HEADER,
    PLANTS,
    SOURCES,
    Load,
    Tables,
    claim,
    page,
    rate,
    build_sheet_xml,
    xlsx,
)
from tests.cases import CASES


def build_edge_case_tables() -> tuple[Tables, dict[str, int]]:
    """Return the edge-case tables and a mapping from each name in `CASES` to its load id."""
    tables, load_ids = Tables(), {}
    for i, (name, case) in enumerate(CASES.items()):
        load = tables.add_load(division_id=100 + i)
        case.change(load)
        load_ids[name] = load.load_id
        true_label = case.checks[0] if case.checks else "clean"
        tables.label(load, [true_label, true_label, "clean", "Clean", None][i % 5])
    _add_two_year_history(tables)
    _add_corrections(tables)
    _add_vendor_changes(tables)
    _add_orphans_and_boundary_notices(tables)
    _add_uploads(tables)
    return tables, load_ids


def _inject_defects(load: Load) -> None:
    load.tabs[COMPLAINTS, "NL"].rows[0][3] = None


def _add_two_year_history(tables: Tables) -> None:
    """Add a history with missing, quarantined and very late months, an outlier and copied tabs."""
    loads = {
        cycle: tables.add_load(1, cycle, hours_late=9000 if cycle == 4 else 1)
        for cycle in range(24)
        if cycle not in (6, 7, 22)
    }
    for cycle in 0, 8, 19, 23:
        _inject_defects(loads[cycle])
    for cycle, load in loads.items():
        tables.label(
            load, "null_in_required_field" if cycle in (0, 8, 19, 23) else "clean"
        )
    loads[2].tabs[DOWNTIME, "SG"].rows[0][3:] = ["700", "hours"]
    loads[3].tabs[DOWNTIME, "SG"].rows[0][3:] = ["7.999999999999999", "hours"]
    loads[9].tabs[SHIPMENTS, "SG"].rows[0][3] = "nan"
    original = loads[10].tabs[SHIPMENTS, "IT"].rows
    for cycle, plant, n_rows in (
        (10, "NL", 6),
        (11, "IT", 6),
        (12, "SG", 5),
        (13, "IT", 4),
    ):
        rows = loads[cycle].tabs[SHIPMENTS, plant].rows
        rows[:] = [
            [*row[:3], *copied[3:]] for row, copied in zip(rows, original[:n_rows])
        ]


def _add_corrections(tables: Tables) -> None:
    """Add resubmissions of one month that span the year end, two with the same timestamp."""
    previous = None
    for i, hours_late in enumerate([1, 30, 30, 30.5, 2000, 2100, 2200, 6000, 7000]):
        load = tables.add_load(2, 10, hours_late)
        if previous:
            load.copy_payloads(previous)
            load.replaces_load_id = previous.load_id
        load.tabs[COMPLAINTS, "NL"].rows[0][3] = (
            None if i in (0, 4, 5, 8) else "Seal leak"
        )
        if i % 3 == 0:
            rows = load.tabs[SHIPMENTS, "IT"].rows
            rows[:] = [*reversed(rows[1:]), [f"N-{i}", "IT", "10", "5", "kg"]]
            rows[0][3] += "0"
        previous = load
    first, second, third, fourth, fifth = (
        tables.add_load(3, 1, hours) for hours in range(1, 6)
    )
    first.replaces_load_id, second.replaces_load_id = second.load_id, first.load_id
    third.replaces_load_id, fourth.replaces_load_id = first.load_id, fourth.load_id
    fifth.replaces_load_id = -1
    fifth.lines, fifth.tabs[SHIPMENTS, "IT"].rows = [""], []


def _add_vendor_changes(tables: Tables) -> None:
    """Add updated, removed and re-added vendors, a late file and a chain of shared tax ids."""
    months = [
        (
            0,
            1,
            "V00001,Alder,T1,ACTIVE,0,North\nV00002,Birch,T2,ACTIVE,0,",
            "AP",
            [1, 2],
        ),
        (1, 12_000, "V00001,Alder,T1,ACTIVE,1,South", "AP", [2, 3]),
        (2, 1, "V00001,Alder,T1,SUSPENDED,2,\nV00002,Birch,T2,ACTIVE,2,", "PD", [2]),
        (3, 1, "V00001,Broken,,ACTIVE,3,", "??", [9, 9]),
        (13, 1, "V00002,Birch,T3,PENDING,13,", None, []),
    ]
    for cycle, hours_late, vendors, status, rate_ids in months:
        load = tables.add_load(4, cycle, hours_late)
        load.files[DIRECTORY] = f"{DIRECTORY_HEADER}\n{vendors}"
        load.lines = (
            [claim(1, status=status), claim(2)] if status else [claim(3, 2, 0, "PD")]
        )
        load.responses = [
            (0, 200, page([rate(i, hourly_rate_usd=50 + cycle) for i in rate_ids]))
        ]
    for division, tax_ids in enumerate(
        [("T3", "T9"), ("T9", "T5"), ("T5", "T0"), ("T0",)], 5
    ):
        for cycle, tax_id in enumerate(tax_ids):
            vendor = f"V00007,Birch,{tax_id},ACTIVE,{cycle},"
            tables.add_load(division, cycle).files[
                DIRECTORY
            ] = f"{DIRECTORY_HEADER}\n{vendor}"
    tables.add_load(8, 1).files[
        DIRECTORY
    ] = "vendor_name,vendor_id,tin,tin,status,cycle"
    drifted_csv = (
        "no,vendor_name,fiscal_code,remarks\nV00009,Cedar Works,TX-9-9,call them first"
    )
    tables.add_load(8, 2).files[DIRECTORY] = drifted_csv


def _add_orphans_and_boundary_notices(tables: Tables) -> None:
    """Add orphaned records and delivery notices on the boundaries of their time windows."""
    unlisted_load = tables.add_load(9, 0)
    unlisted_load.is_listed = False
    _inject_defects(unlisted_load)
    tables.label(unlisted_load, "clean")
    tables.add_load(10, 0).absent = set(SOURCES)
    load = tables.add_load(11, 0, hours_late=0)
    load.tabs["budget", "IT"] = load.tabs[SHIPMENTS, "IT"]
    load.files["budget"] = "a,b\n1,2"
    load.notices = [(source, 168) for source in SOURCES[1:]]
    load.notices += [(SOURCES[0], 0), (SOURCES[0], 400), (None, -5), ("budget", 30_000)]
    load = tables.add_load(11, 1, hours_late=0)
    load.notices = [(source, 168.001 if source == RATES else 0) for source in SOURCES]
    load.lines = []
    tables.add_load(11, 2).notices = [(CLAIMS, 0)]
    orphan = {
        "source_name": SHIPMENTS,
        "tab_name": "IT",
        "row_no": 3,
        "cells": ["A", "IT", "x"],
    }
    tables.rows["sheet_rows"].append(orphan | {"load_id": tables.loads[-4].load_id})


def _add_uploads(tables: Tables) -> None:
    for name in (
        "untouched",
        "swapped labels",
        "pasted row",
        "empty tab",
        "unknown unit",
    ):
        load = Load(0, 0, 0, 0)
        CASES[name].change(load)
        sheets = {
            plant: build_sheet_xml(load.tabs[SHIPMENTS, plant]) for plant in PLANTS
        }
        tables.upload(SHIPMENTS, xlsx(sheets))
    load.tabs[SHIPMENTS, "IT"].rows[0].append("a note beside the table")
    tables.upload(
        SHIPMENTS, xlsx({"IT": build_sheet_xml(load.tabs[SHIPMENTS, "IT"]), "NL": ""})
    )
    tables.upload(DOWNTIME, xlsx(sheets))
    for corrupt_content in None, b"", b"plant,month", xlsx(sheets)[:-40]:
        tables.upload(SHIPMENTS, corrupt_content)
