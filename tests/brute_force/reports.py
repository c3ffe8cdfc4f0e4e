"""Brute-force reference for measures and the reports built from them."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cache
from itertools import pairwise
from statistics import fmean

from tests.brute_force import gate, parsing
from tests.brute_force.data import (
    COMPLAINTS,
    DOWNTIME,
    RETURNS,
    SHIPMENTS,
    SPACES,
    ascii_lower,
    group_by,
    is_blank,
    listed,
    get_latest_loads,
    number,
    loads_by_division_cycle,
    total,
    value,
    year_of,
)


def n_orders(records) -> int:
    return len({record.record_key for record in records} - {None})


@listed
def render_reports(data):
    tabs = gate.records_by_tab(data)
    for (load_id, source, plant), records in tabs.items():
        amount = total(record.canonical for record in records)
        n = len(records)
        orders = n_orders(tabs.get((load_id, SHIPMENTS, plant), []))
        measures = {
            SHIPMENTS: [
                ("shipment_performance", "shipped_kg_total", amount),
                ("shipment_performance", "shipments_this_period", n),
                ("returns_and_quality", "shipments_this_period", orders),
            ],
            RETURNS: [
                ("returns_and_quality", "returns_volume_l_total", amount),
                ("returns_and_quality", "returns_this_period", n),
                (
                    "returns_and_quality",
                    "return_rate_pct",
                    100 * n / orders if orders else 0,
                ),
            ],
            DOWNTIME: [
                ("downtime_and_reliability", "downtime_hours_total", amount),
                ("downtime_and_reliability", "downtime_events_this_period", n),
            ],
            COMPLAINTS: [("complaint_summary", "complaints_this_period", n)],
        }
        for report, measure, measure_value in measures[source]:
            yield load_id, report, measure, plant, float(measure_value)


@cache
def figures_by_load(data) -> dict:
    measures = defaultdict(dict)
    for load_id, report, measure, plant, measure_value in render_reports(data):
        measures[load_id][report, measure, plant] = measure_value
    return measures


@listed
def report_disagreements(data):
    for (load_id, source, plant), records in gate.records_by_tab(data).items():
        n, orders = len(records), n_orders(records)
        if source == SHIPMENTS and n != orders:
            n_null_keys = sum(record.record_key is None for record in records)
            yield load_id, plant, n, orders, n - orders, n_null_keys, n - orders - n_null_keys


def source_register(data):
    rows = group_by(parsing.read_raw_records(data), "source_name")
    for field in data.field_specs:
        spec = data.spec[field.source_name]
        raw_values = [
            raw.texts[field.field_no - 1] for raw in rows.get(field.source_name, [])
        ]
        non_blank = [text for text in raw_values if not is_blank(text)]
        profile = None, None, None
        if field.dtype != "str":
            values = [v for v in map(value, non_blank) if v is not None]
            n_non_numeric = sum(number(text) is None for text in non_blank)
            profile = (
                n_non_numeric,
                min(values, default=None),
                max(values, default=None),
            )
        yield (
            field.source_name,
            field.field_name,
            spec.source_kind,
            spec.owner_team,
            spec.natural_key,
            spec.watermark_column,
            spec.refresh_window_hours,
            spec.late_arrival_window_hours,
            field.dtype,
            field.is_nullable,
            field.min_value,
            field.max_value,
            len(raw_values),
            len(raw_values) - len(non_blank),
            *profile,
        )


def published_reports(data):
    measures = figures_by_load(data)
    published = loads_by_division_cycle(gate.published(data))
    for division_cycle, (*_, latest) in loads_by_division_cycle(data.loads).items():
        live_id = (
            published[division_cycle][-1].load_id
            if division_cycle in published
            else None
        )
        live = measures[live_id]
        raw = measures[latest.load_id]
        for key in live | raw:
            yield *division_cycle, *key, live.get(key), raw.get(
                key
            ), live_id == latest.load_id


def restated_measures(data):
    measures = figures_by_load(data)
    for division_cycle, loads in loads_by_division_cycle(gate.published(data)).items():
        for previous, current in pairwise(loads):
            for key, new in measures[current.load_id].items():
                old = measures[previous.load_id][key]
                if abs(new - old) > 1e-9 * max(abs(old), abs(new)):
                    yield current.load_id, *key, *division_cycle, previous.load_id, current.opened_at, old, new


def published_as_of(data):
    records = group_by(parsing.sheet_records(data), "load_id", "source_name")
    for year, month in (2024, 7), (2025, 1), (2025, 7), (2026, 1):
        as_of = datetime(year, month, 1, tzinfo=UTC)
        snapshot = get_latest_loads(
            load for load in gate.published(data) if load.opened_at < as_of
        )
        for cycle_no, loads in group_by(snapshot.values(), "cycle_no").items():
            for source in SHIPMENTS, RETURNS, DOWNTIME:
                rows = [
                    r for load in loads for r in records.get((load.load_id, source), [])
                ]
                amount = total(row.canonical for row in rows)
                yield as_of, cycle_no, source, len(loads), len(rows), amount


def records_for_loads(data, loads: dict) -> list[tuple]:
    """Return a (load, record) pair for each sheet record in the given loads."""
    return [
        (loads[r.load_id], r) for r in parsing.sheet_records(data) if r.load_id in loads
    ]


def measure_rollup(data):
    groups = defaultdict(lambda: defaultdict(list))
    for load, record in records_for_loads(data, get_latest_loads(gate.published(data))):
        division, year, plant = (
            load.division_id,
            year_of(load.cycle_no),
            record.tab_name,
        )
        for key in (
            ("division_year_plant", division, year, plant),
            ("division_year", division, year, None),
            ("year_plant", None, year, plant),
            ("year", None, year, None),
            ("all", None, None, None),
        ):
            groups[key][record.source_name].append((division, record))
    for key, rows in groups.items():
        sources = SHIPMENTS, RETURNS, DOWNTIME, COMPLAINTS
        sums = [
            total(record.canonical for _, record in rows[source])
            for source in sources[:3]
        ]
        orders = len(
            {(division, record.record_key) for division, record in rows[SHIPMENTS]}
        )
        return_rate_pct = 100 * len(rows[RETURNS]) / orders if orders else 0.0
        yield *key, *sums, *(
            len(rows[source]) for source in sources
        ), orders, return_rate_pct


def measure_trends(data):
    series = {
        (load.division_id, load.cycle_no, key): measure_value
        for load in get_latest_loads(data.loads).values()
        for key, measure_value in figures_by_load(data)[load.load_id].items()
    }
    for (division, cycle_no, key), measure_value in series.items():
        lagged = [series.get((division, cycle_no - lag, key)) for lag in range(13)]
        moving_avg = fmean(v for v in lagged[:3] if v is not None)
        yield division, cycle_no, *key, measure_value, lagged[1], lagged[12], moving_avg


def complaint_mix(data):
    def normalize(text):
        return None if is_blank(text) else ascii_lower(text.strip(SPACES))

    severities = defaultdict(Counter)
    plant_totals = Counter()
    for load, r in records_for_loads(data, get_latest_loads(data.loads)):
        if r.source_name == COMPLAINTS:
            severities[load.cycle_no, r.tab_name, normalize(r.category)][
                normalize(r.severity)
            ] += 1
            plant_totals[load.cycle_no, r.tab_name] += 1
    for key, counts in severities.items():
        n = counts.total()
        level_counts = [counts[level] for level in ("low", "medium", "high")]
        yield *key, n, *level_counts, n - sum(level_counts), 100 * n / plant_totals[
            key[:2]
        ]
