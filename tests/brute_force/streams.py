"""Expected output of the streaming jobs after all input has been processed."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

from tests.brute_force import gate, parsing
from tests.brute_force.data import (
    CLAIMS,
    cycle_end,
    group_by,
    get_latest_loads,
    tab_of,
    total,
)


def stream_ingest(data):
    for feed, rows in group_by(
        gate.incremental_ingest(data), "division_id", "source_name"
    ).items():
        result_counts = Counter(row.result for row in rows)
        watermark = max(row.cycle_no for row in rows)
        n_rows = sum(row.rows_new for row in rows)
        yield *feed, watermark, result_counts["ingested"], result_counts[
            "no-op"
        ], n_rows


def stream_gate(data):
    arrivals = gate.first_arrivals(data)
    findings = gate.findings_by_load(data)
    complete_loads = [
        load
        for load in data.loads
        if len(arrivals.get(load.load_id, {})) == len(data.spec)
    ]
    live_loads = get_latest_loads(
        load for load in complete_loads if not findings[load.load_id]
    )
    for load in complete_loads:
        n = len(findings[load.load_id])
        yield load.load_id, load.division_id, load.cycle_no, not n, n, load.load_id in live_loads


def stream_load_completeness(data):
    for load_id, arrivals in gate.first_arrivals(data).items():
        first_arrival = min(arrivals.values())
        on_time = {
            source
            for source, ts in arrivals.items()
            if ts - first_arrival <= timedelta(hours=168)
        }
        missing = sorted(set(data.spec) - on_time)
        complete_at = (
            max(arrivals.values()) if len(arrivals) == len(data.spec) else None
        )
        state = "incomplete" if not complete_at else "overdue" if missing else "on_time"
        yield load_id, first_arrival, len(arrivals), complete_at, missing, state


def stream_daily_arrivals(data):
    late_flags = defaultdict(list)
    for delivery in gate.notices(data).values():
        window = timedelta(
            hours=data.spec[delivery.source_name].late_arrival_window_hours
        )
        due = cycle_end(data.load[delivery.load_id].cycle_no) + window
        day = delivery.landed_at.replace(hour=0, minute=0, second=0, microsecond=0)
        late_flags[delivery.source_name, day].append(delivery.landed_at > due)
    return [(*key, len(flags), sum(flags)) for key, flags in late_flags.items()]


def stream_claim_intake(data):
    int_fields = [field for field in data.fields[CLAIMS] if field.dtype == "int"]
    for load_id, rows in group_by(parsing.claim_texts(data), "load_id").items():
        well_formed = [
            row.texts for row in rows if parsing.is_well_formed(data, row.line)
        ]
        staged_amounts = [
            int(raw_values[3])
            for raw_values in well_formed
            if all(
                f.min_value <= int(raw_values[f.field_no - 1]) <= f.max_value
                for f in int_fields
            )
        ]
        rejected_counts = len(rows) - len(well_formed), len(well_formed) - len(
            staged_amounts
        )
        yield load_id, len(staged_amounts), *rejected_counts, sum(staged_amounts)


def stream_plant_totals(data):
    for tab, records in gate.records_by_tab(data).items():
        amounts = [record.canonical for record in records]
        if amounts and data.spec[tab[1]].unit_field:
            yield *tab, len(amounts), amounts.count(None), total(amounts)


def stream_reconciliation(data):
    for tab in gate.reconcile_totals(data):
        if tab.sor_total and gate.records_by_tab(data)[tab_of(tab)]:
            yield *tab[:6], tab.pct_diff > 1


def stream_duplicate_alerts(data):
    rows_by_key = group_by(
        parsing.sheet_texts(data), key=lambda raw: (*tab_of(raw), raw.texts[0])
    )
    for key, rows in rows_by_key.items():
        if len(rows) > 1:
            has_conflict = len({tuple(row.texts) for row in rows}) > 1
            yield *key, len(rows), rows[0].row_no, rows[-1].row_no, has_conflict
