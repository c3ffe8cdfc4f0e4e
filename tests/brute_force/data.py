"""Helpers for loading Parquet tables as Python objects and parsing raw text."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache, wraps
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)

SHIPMENTS = "shipment_log"
RETURNS = "returns_register"
DOWNTIME = "downtime_log"
COMPLAINTS = "complaint_tracker"
RATES = "vendor_rate_catalog"
CLAIMS = "vendor_claims_extract"
DIRECTORY = "vendor_directory_feed"


class Data:
    """Input dataset that exposes each table as a lazily loaded attribute holding a list of rows."""

    tolerance_pct = 1

    def __init__(self, folder: str):
        self.folder = folder
        self.load = {load.load_id: load for load in self.loads}
        self.spec = {spec.source_name: spec for spec in self.source_specs}
        self.fields = group_by(
            sorted(self.field_specs, key=attrgetter("field_no")), "source_name"
        )
        self.units = defaultdict(dict)
        for unit in self.unit_factors:
            self.units[unit.source_name][unit.unit_name] = unit.factor

    def __getattr__(self, table: str) -> list:
        if table.startswith("_"):
            raise AttributeError(table)
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        setattr(self, table, [SimpleNamespace(**row) for row in rows])
        return getattr(self, table)


def listed(generator):
    """Wrap a generator function so that it returns a cached list."""
    return cache(wraps(generator)(lambda *args: list(generator(*args))))


def group_by(rows, *columns, key=None) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if key else attrgetter(*columns)(row)].append(row)
    return dict(groups)


def tab_of(row) -> tuple:
    return row.load_id, row.source_name, row.tab_name


def arrival(load) -> tuple:
    return load.opened_at, load.load_id


def loads_by_division_cycle(loads) -> dict:
    """Group loads by division and cycle, oldest first."""
    return group_by(sorted(loads, key=arrival), "division_id", "cycle_no")


def get_latest_loads(loads) -> dict:
    return {
        attempts[-1].load_id: attempts[-1]
        for attempts in loads_by_division_cycle(loads).values()
    }


def is_blank(text) -> bool:
    return text is None or not text.strip(SPACES)


def number(text) -> float | None:
    text = (text or "").strip(SPACES)
    try:
        return float(text) if text.isascii() and text.isprintable() else None
    except ValueError:
        return None


def value(text) -> float | None:
    parsed = number(text)
    return parsed if parsed is not None and math.isfinite(parsed) else None


def total(values) -> float:
    return math.fsum(v for v in values if v is not None)


def padded(cells, width: int) -> list:
    return (list(cells or []) + [None] * width)[:width]


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def ascii_upper(text: str) -> str:
    return text.encode().upper().decode()


def year_of(cycle_no: int) -> int:
    return 2024 + cycle_no // 12


def cycle_end(cycle_no: int) -> datetime:
    return datetime(year_of(cycle_no + 1), (cycle_no + 1) % 12 + 1, 1, tzinfo=UTC)
