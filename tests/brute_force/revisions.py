"""Brute-force reference for compaction, quarantine release and load retraction."""

from __future__ import annotations

import copy
from collections import Counter
from datetime import UTC, datetime

from tests.brute_force import gate
from tests.brute_force.data import DIRECTORY, group_by, loads_by_division_cycle, total


def compact_lakehouse(data):
    snapshot = list(gate.publish_lakehouse(data, datetime(2025, 7, 3, tzinfo=UTC)))
    stages = {
        "before": snapshot,
        "compacted": snapshot,
        "resumed": gate.publish_lakehouse(data),
    }
    for stage, tables in stages.items():
        non_empty = group_by(
            (row for row in tables if row[4]), key=lambda row: (row[2], row[1])
        )
        for key, rows in non_empty.items():
            yield stage, *key, sum(row[4] for row in rows), len(rows), total(
                r[5] for r in rows
            )


def release_quarantine(data):
    relaxed_data = copy.copy(data)
    relaxed_data.fields, relaxed_data.tolerance_pct = copy.deepcopy(data.fields), 5
    relaxed_data.fields[DIRECTORY][0].aliases += ["supplier_no"]
    for fields in relaxed_data.fields.values():
        for field in fields:
            field.is_nullable |= field.field_name == "Plant"
    tables = list(gate.publish_lakehouse(relaxed_data))
    row_counts = Counter()
    live_ids = {row[:2]: row[3] for row in tables}
    for row in tables:
        row_counts[row[:2]] += row[4]
    for load in data.loads:
        if gate.findings_by_load(data)[load.load_id]:
            key = load.division_id, load.cycle_no
            n_failing = len(gate.findings_by_load(relaxed_data)[load.load_id])
            release_status = (
                "live" if live_ids.get(key) == load.load_id else "superseded"
            )
            outcome = "still_held" if n_failing else release_status
            yield load.load_id, *key, n_failing, outcome, live_ids.get(key), row_counts[
                key
            ]


def retract_loads(data):
    defective_ids = {
        r.load_id for r in data.load_reviews if r.review_label not in (None, "clean")
    }
    filtered_data = copy.copy(data)
    filtered_data.loads = [
        load for load in data.loads if load.load_id not in defective_ids
    ]
    republished = {row[:3]: row[3:] for row in gate.publish_lakehouse(filtered_data)}
    for key, loads in loads_by_division_cycle(gate.published(data)).items():
        if any(load.load_id in defective_ids for load in loads):
            for source in data.spec:
                yield *key, source, loads[-1].load_id, *republished.get(
                    (*key, source), (None, 0, 0.0)
                )
