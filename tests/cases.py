"""Validation cases, each applying one change to a valid load and listing the expected failures.

A check is listed once per expected failure. If a case lists no checks, its load must be published.
All defects are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from tests.brute_force.data import (
    CLAIMS,
    COMPLAINTS,
    DIRECTORY,
    DOWNTIME,
    RATES,
    RETURNS,
    SHIPMENTS,
)
from tests.builders import (
    DIRECTORY_HEADER,
    VALID_HEADER_MERGES,
    WMS,
    Load,
    Tab,
    claim,
    page,
    rate,
    build_valid_tab,
)

NULL = "null_in_required_field"
TYPE = "type_mismatch"
RANGE = "out_of_range_value"
UNIT = "unexpected_unit_value"
KEY = "duplicate_natural_key"
HEADER = "merged_header_misaligned"
SHIFT = "fixed_width_field_misaligned"
PULL = "incomplete_pull"
DRIFT = "csv_header_drift"
MISMATCH = "reconciliation_mismatch"


@dataclass(frozen=True)
class Case:
    source: str
    change: Callable[[Load], object]
    checks: tuple[str, ...]


def tab(source: str, *checks: str, **overrides) -> Case:
    return Case(
        source, lambda load: vars(load.tabs[source, "IT"]).update(overrides), checks
    )


def row(source: str, cells: list, *checks: str) -> Case:
    return tab(source, *checks, rows=[cells])


def make_shipment_case(amount: str | None, unit: str | None, *checks: str) -> Case:
    return row(SHIPMENTS, ["A", "IT", "0", amount, unit], *checks)


def file(source: str, text: str | None, *checks: str) -> Case:
    return Case(source, lambda load: load.files.update({source: text}), checks)


def extract(records: str, *checks: str) -> Case:
    return file(WMS, f"plant,month,shipped_kg_total\n{records}", *checks)


def make_reconciliation_case(amounts: list[str], records: str, *checks: str) -> Case:
    def apply_change(load: Load) -> None:
        load.tabs[SHIPMENTS, "IT"].rows = [
            [f"A{a}", "IT", "0", a, "kg"] for a in amounts
        ]
        extract(records).change(load)

    return Case(SHIPMENTS, apply_change, checks)


def make_api_response_case(responses: list, *checks: str) -> Case:
    return Case(RATES, lambda load: setattr(load, "responses", responses), checks)


def body(text: str | None, *checks: str) -> Case:
    return make_api_response_case([(0, 200, text)], *checks)


def lines(claim_lines: list, *checks: str) -> Case:
    return Case(CLAIMS, lambda load: setattr(load, "lines", claim_lines), checks)


def make_extra_tab_case(name: str, extra_tab: Tab) -> Case:
    return Case(
        SHIPMENTS, lambda load: load.tabs.update({(SHIPMENTS, name): extra_tab}), ()
    )


_VALID_ROW = ["A", "IT", "0", "10", "kg"]
_FLAT_HEADER = ["Order ID", "Plant", "Month", "Shipment: Quantity", "Shipment: Unit"]
_SWAPPED_SUBHEADER = [None, None, None, "Unit", "Quantity"]
_CLAIM_LINE = claim(1)

CASES = {
    "untouched": tab(SHIPMENTS),
    "absent workbook": Case(
        RETURNS, lambda x: x.absent.add(RETURNS), ("missing_source",)
    ),
    "absent extract": Case(WMS, lambda x: x.absent.add(WMS), ("missing_source",)),
    "absent tab": Case(
        RETURNS, lambda x: x.tabs.pop((RETURNS, "SG")), ("missing_required_tab",)
    ),
    "extra tab": make_extra_tab_case(
        "it", build_valid_tab(SHIPMENTS, [[None, "x", "y", "-1", "z"]] * 2)
    ),
    "tab without header": make_extra_tab_case("Notes", Tab([], [], [["hello"]], [])),
    "empty tab": tab(SHIPMENTS, rows=[]),
    "swapped labels": tab(
        SHIPMENTS, HEADER, sub=_SWAPPED_SUBHEADER, rows=[_VALID_ROW] * 2
    ),
    "lost merges": tab(SHIPMENTS, HEADER, merges=[]),
    "lost group label": tab(
        SHIPMENTS, HEADER, top=[], sub=[None, None, None, "Quantity"]
    ),
    "sixth column": tab(
        SHIPMENTS, HEADER, sub=[None, None, None, "Quantity", "Unit", None]
    ),
    "flat header": tab(SHIPMENTS, top=[], sub=_FLAT_HEADER, merges=[]),
    "idle merges": tab(
        SHIPMENTS, merges=[None, (1, 4, None, 4), (9, 1, 9, 3), *VALID_HEADER_MERGES]
    ),
    "empty rows": tab(SHIPMENTS, rows=[None, [], [None] * 5 + ["note"], _VALID_ROW]),
    "short row": row(SHIPMENTS, ["A", "IT"], NULL, NULL, NULL, UNIT),
    "row of one space": row(COMPLAINTS, [" "], *[NULL] * 5),
    "no-break space": make_shipment_case("\xa0", "kg", NULL),
    "padded number": make_shipment_case(" 12.5\n", "kg"),
    "underscore": make_shipment_case("1_000", "kg"),
    "nan": make_shipment_case("-NaN", "kg"),
    "upper bound": make_shipment_case("1e5", "kg"),
    "negative zero": make_shipment_case("-0.0", "kg"),
    "negative": row(DOWNTIME, ["A", "IT", "0", "-5", "hours"], RANGE),
    "infinite": make_shipment_case("inf", "kg", RANGE),
    "null word in a cell": make_shipment_case("N/A", "kg", TYPE),
    "decimal comma": make_shipment_case("12,5", "kg", TYPE),
    "type suffix": make_shipment_case("1.0d", "kg", TYPE),
    "unknown unit": make_shipment_case("5", "KG", UNIT),
    "unknown unit, raw bound": make_shipment_case("200000", "lbs", UNIT, RANGE),
    "null unit": make_shipment_case("5", None, NULL, UNIT),
    "within bound once converted": row(RETURNS, ["A", "IT", "0", "60000", "mL"]),
    "beyond bound once converted": row(
        DOWNTIME, ["A", "IT", "0", "45000", "minutes"], RANGE
    ),
    "long downtime": row(DOWNTIME, ["A", "IT", "0", "30", "hours"]),
    "fractional month, wrong plant": row(
        COMPLAINTS, ["A", "it", "3.7", " SEAL Leak", "ÉLEVÉ"]
    ),
    "pasted row": tab(SHIPMENTS, KEY, KEY, rows=[_VALID_ROW, _VALID_ROW]),
    "key repeated far apart": tab(
        SHIPMENTS,
        *[KEY] * 3,
        rows=[_VALID_ROW, ["B", *_VALID_ROW[1:]], _VALID_ROW, [*_VALID_ROW[:4], "lb"]],
        spacing=10**11,
    ),
    "null keys": tab(
        SHIPMENTS, NULL, NULL, KEY, KEY, rows=[[None, *_VALID_ROW[1:]]] * 2
    ),
    "null and empty key": tab(
        SHIPMENTS, NULL, NULL, rows=[[None, *_VALID_ROW[1:]], ["", *_VALID_ROW[1:]]]
    ),
    "placeholder keys": tab(
        SHIPMENTS, *[KEY] * 12, rows=[["TBD", *_VALID_ROW[1:]]] * 12
    ),
    "respelt key": tab(SHIPMENTS, rows=[_VALID_ROW, ["a ", *_VALID_ROW[1:]]]),
    "key of another tab": row(SHIPMENTS, ["K-NL-0-0", *_VALID_ROW[1:]]),
    "key with markup": row(SHIPMENTS, ['<a&b>_x0041_\r\x01"', *_VALID_ROW[1:]]),
    "gap of one percent": make_reconciliation_case(["101"], "IT,0,100"),
    "gap just beyond": make_reconciliation_case(["101.0001"], "IT,0,100", MISMATCH),
    "unit slip": make_reconciliation_case(["100", "50"], "IT,0,95.36", MISMATCH),
    "gap in a flawed workbook": make_reconciliation_case(
        ["-1", "500"], "IT,0,100", RANGE
    ),
    "zero total": make_reconciliation_case(["5"], "IT,0,0"),
    "last total counts": make_reconciliation_case(["5"], "IT,0,99\nIT,1,5\nPT,0,7"),
    "header alone": extract(""),
    "null word in an extract": extract('IT,0,"N/A"', NULL),
    "padded null word": extract("IT,0, N/A", TYPE),
    "short record": extract("IT", NULL, NULL),
    "record of one empty field": extract('""', NULL, NULL, NULL),
    "same month twice": extract(
        "PT,3,1\nPT,3.0,1\nNA,-0,1\n,0,1", *[KEY] * 4, NULL, NULL
    ),
    "quoted extract": file(
        WMS, '\ufeff\r\n"plant",month,shipped_kg_total\r\n\r\n"P,\n""T",0,1,x'
    ),
    "reordered extract": file(WMS, "month,plant,shipped_kg_total\n0,IT,x", HEADER),
    "null extract": file(WMS, None, HEADER),
    "empty catalog": body('{"records": []}'),
    "rate as text": body(
        page([rate(1, hourly_rate_usd=" 500 ", terms={"a": [1]}), rate(2)])
    ),
    "ids of other types": body(page([rate(1, rate_id=12), rate(2, rate_id=True)])),
    "rate on request": body(page([rate(1, hourly_rate_usd="N/A")]), TYPE),
    "rate too high": body(page([rate(1, hourly_rate_usd=500.01)]), RANGE),
    "key in capitals": body(page([rate(1, cycle=None, CYCLE=0)]), NULL),
    "record that is a text": body(page([rate(1), '{"rate_id": "R-1"}']), *[NULL] * 6),
    "records that are no objects": body(page([None, [1]]), *[NULL] * 12, KEY, KEY),
    "cut body": body(page([rate(1)])[:-1], PULL),
    "text after the body": body(page([]) + "}", PULL),
    "null body": body(None, PULL),
    "a member after the body": body(page([]) + ', "x": 1', PULL),
    "a second body": body(page([]) + page([]), PULL),
    "a body that closes twice": body('{"records":[]}, "whole": true} junk', PULL),
    "ids that differ by a zero": body(
        page([rate(1), rate(2)]).replace('"R-1"', "1.10").replace('"R-2"', "1.1")
    ),
    "key given twice": body(
        page([rate(1), 7]).replace('{"r', '{"cycle": "x", "r'), *[NULL] * 6
    ),
    "body in a list": body(f"[{page([])}]", PULL),
    "single quotes": body("{'records': []}", PULL),
    "cursor as text": make_api_response_case(
        [(0, 200, page([], "10")), (10, 200, page([]))], PULL
    ),
    "lost page": make_api_response_case(
        [(0, 200, page([rate(1)], 10)), (20, 200, page([]))], PULL
    ),
    "looping cursors": make_api_response_case(
        [(0, 200, page([rate(1)], 7)), (7, 200, page([], 0))], PULL
    ),
    "id on two pages": make_api_response_case(
        [(0, 200, page([rate(1)], -4)), (-4, 200, page([rate(1)]))], KEY, KEY
    ),
    "retries and stray pages": make_api_response_case(
        [
            (0, 429, None),
            (0, 429, ""),
            (0, 500, page([5])),
            (0, 200, "<p>busy</p>"),
            (0, 200, page([rate(1)])),
            (0, 200, page([5])),
            (30, 200, page([5])),
            (40, 429, None),
        ]
    ),
    "empty drop": lines([""]),
    "empty lines": lines([None, _CLAIM_LINE, "", claim(2)]),
    "cut line": lines([claim(2), _CLAIM_LINE[:30]], SHIFT, NULL),
    "padded line": lines([_CLAIM_LINE + " "], SHIFT),
    "glued lines": lines([_CLAIM_LINE + claim(2)], SHIFT),
    "shifted line": lines(
        [claim(2), f"{_CLAIM_LINE[:17]} {_CLAIM_LINE[17:33]}"], *[SHIFT] * 4, NULL, NULL
    ),
    "line of a tab": lines(["\t"], SHIFT, *[NULL] * 6),
    "wide character": lines([_CLAIM_LINE.replace("IT", "𝐈T")], SHIFT),
    "nan in a slice": lines([_CLAIM_LINE[:30] + " nan"], SHIFT, NULL),
    "claim too high": lines([claim(1, cents=10**9)], RANGE),
    "repeated ref": lines([_CLAIM_LINE, claim(2), claim(1, status="PD")], KEY, KEY),
    "alias and new order": file(
        DIRECTORY, "cycle,tin,x,status,vendor_name,vendor_id\n0,T,,A,NA,V"
    ),
    "leftmost column wins": file(
        DIRECTORY, f"tin,{DIRECTORY_HEADER}\n,V,N,T,A,0", NULL
    ),
    "undeclared alias": file(
        DIRECTORY, "vendor_id,vendor_name,vat_no,status,cycle", DRIFT
    ),
    "padded name": file(DIRECTORY, f" {DIRECTORY_HEADER}\n,,,,", DRIFT),
    "empty directory": file(DIRECTORY, "", *[DRIFT] * 5),
    "directory fields": file(
        DIRECTORY,
        f"{DIRECTORY_HEADER}\nV,N, ,A,N/A\nV,N,,A,240",
        KEY,
        KEY,
        NULL,
        NULL,
        TYPE,
        RANGE,
    ),
}
