"""Brute-force reference for quality scorecards, timeliness and anomalies the gate misses."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from statistics import fmean, median, pstdev

from tests.brute_force import gate, parsing, reports
from tests.brute_force.data import (
    DIRECTORY,
    SPACES,
    arrival,
    ascii_lower,
    ascii_upper,
    cycle_end,
    group_by,
    is_blank,
    get_latest_loads,
    loads_by_division_cycle,
    tab_of,
    total,
)

HOUR = timedelta(hours=1)


def _loads_by_label(data) -> dict[str, list]:
    reviews = [
        r
        for r in data.load_reviews
        if r.load_id in data.load and r.review_label is not None
    ]
    by_label = group_by(reviews, "review_label")
    return {
        label: [data.load[r.load_id] for r in rows] for label, rows in by_label.items()
    }


def _failed_checks(data, load) -> set[str]:
    return {finding.check_name for finding in gate.findings_by_load(data)[load.load_id]}


def defect_scoreboard(data):
    for label, loads in _loads_by_label(data).items():
        if label != "clean":
            failures, n = [_failed_checks(data, load) for load in loads], len(loads)
            n_detected = sum(label in f for f in failures)
            n_passed = sum(not f for f in failures)
            yield label, n, n_detected, n - n_detected - n_passed, n_passed, 100 * n_detected / n


def clean_loads_held(data):
    for cycle_no, loads in group_by(
        _loads_by_label(data).get("clean", []), "cycle_no"
    ).items():
        failures = [checks for load in loads if (checks := _failed_checks(data, load))]
        check_names = sorted(set().union(*failures))
        yield cycle_no, len(loads), len(failures), 100 * len(failures) / len(
            loads
        ), check_names


def disagreement_false_positives(data):
    for cycle_no, loads in group_by(
        _loads_by_label(data).get("clean", []), "cycle_no"
    ).items():
        load_ids = {load.load_id for load in loads}
        rows = [row for row in reports.report_disagreements(data) if row[0] in load_ids]
        yield cycle_no, len(load_ids), len({r[0] for r in rows}), len(rows), sum(
            r[4] for r in rows
        )


def quarantine_causes(data):
    causes = group_by(
        gate.failing_checks(data), "source_name", "check_name", "field_name"
    )
    per_load = {
        cause: Counter(f.load_id for f in findings)
        for cause, findings in causes.items()
    }
    for cause, counts in per_load.items():
        divisions = {data.load[load_id].division_id for load_id in counts}
        n_sole_cause = sum(
            n == len(gate.findings_by_load(data)[load_id])
            for load_id, n in counts.items()
        )
        rank = 1 + sum(
            len(other_counts) > len(counts) for other_counts in per_load.values()
        )
        yield *cause, counts.total(), len(counts), len(divisions), n_sole_cause, rank


def quarantine_resolution(data):
    for division_cycle, loads in loads_by_division_cycle(data.loads).items():
        passed_indices = [
            idx for idx, load in enumerate(loads) if not _failed_checks(data, load)
        ]
        for idx, load in enumerate(loads):
            if idx not in passed_indices:
                fixes = (
                    (
                        loads[i].load_id,
                        (loads[i].opened_at - load.opened_at) / HOUR,
                        i - idx - 1,
                    )
                    for i in passed_indices
                    if i > idx
                )
                fallback_id = next(
                    (loads[i].load_id for i in reversed(passed_indices) if i < idx),
                    None,
                )
                yield load.load_id, *division_cycle, *next(
                    fixes, (None, None, None)
                ), fallback_id


def source_scorecard(data):
    n_findings = Counter(finding[:2] for finding in gate.failing_checks(data))
    for cycle_no, loads in group_by(data.loads, "cycle_no").items():
        first_loads = [
            attempts[0] for attempts in loads_by_division_cycle(loads).values()
        ]
        for source, spec in data.spec.items():
            counts = [n_findings[load.load_id, source] for load in loads]
            first_pass_pct = 100 * fmean(
                not n_findings[load.load_id, source] for load in first_loads
            )
            totals = len(loads), sum(map(bool, counts)), sum(counts)
            yield source, cycle_no, spec.owner_team, *totals, first_pass_pct


def publication_gaps(data):
    published = loads_by_division_cycle(gate.published(data))
    for division, loads in group_by(data.loads, "division_id").items():
        submitted = {load.cycle_no for load in loads}
        expected = [
            (division, cycle_no)
            for cycle_no in range(min(submitted), max(submitted) + 1)
        ]
        for is_published, run in groupby(expected, published.__contains__):
            cycles = {cycle_no for _, cycle_no in run}
            if not is_published:
                yield division, min(cycles), max(cycles), len(cycles & submitted), len(
                    cycles - submitted
                )


def rejected_rows_export(data):
    findings_by_row = group_by(
        gate.validate_workbooks(data), key=lambda finding: finding[:4]
    )
    for raw in parsing.sheet_texts(data):
        if findings := findings_by_row.get((*tab_of(raw), raw.row_idx)):
            reasons = sorted(
                ":".join(filter(None, [f.check_name, f.field_name])) for f in findings
            )
            yield *raw[:4], data.spec[raw.source_name].owner_team, raw.texts, reasons


def tolerance_sweep(data):
    compared = [
        tab for tab in gate.reconcile_totals(data) if tab.outcome.endswith("match")
    ]
    for source in (name for name, spec in data.spec.items() if spec.sor_source):
        tabs = [tab for tab in compared if tab.source_name == source]
        for tolerance in 0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0:
            failing = [
                t
                for t in tabs
                if gate.gap(t.sheet_total, t.sor_total) > tolerance + 1e-9
            ]
            yield source, tolerance, len(tabs), len(failing), len(
                {tab.load_id for tab in failing}
            )


def reconciliation_blind_spots(data):
    latest_records = gate.last_extract_records(data)
    extract_keys = group_by(latest_records, key=lambda key: key[:2])
    eligible = [
        tab for tab in gate.reconcile_totals(data) if tab.outcome != "ineligible"
    ]
    known_load_tabs = [tab for tab in eligible if tab.load_id in data.load]
    for (load_id, source), tabs in group_by(
        known_load_tabs, "load_id", "source_name"
    ).items():
        spec = data.spec[source]
        for key in extract_keys.get((load_id, spec.sor_source), []):
            if key[2] not in spec.expected_tabs:
                yield load_id, source, key[2], "extract_only", None, latest_records[
                    key
                ][1]
        for tab in tabs:
            month_no, _ = latest_records.get(
                (load_id, spec.sor_source, tab.tab_name), (None, None)
            )
            conditions = {
                "sheet_only": tab.outcome == "no_total",
                "zero_total": tab.outcome == "zero_total" and tab.sheet_total != 0,
                "other_month": "match" in tab.outcome
                and month_no != data.load[load_id].cycle_no,
            }
            for reason in filter(conditions.get, conditions):
                yield *tab_of(tab), reason, tab.sheet_total, tab.sor_total


def unit_slip_candidates(data):
    for tab in gate.reconcile_totals(data):
        for r in (
            gate.records_by_tab(data)[tab_of(tab)] if tab.outcome == "mismatch" else []
        ):
            for unit, factor in data.units[tab.source_name].items():
                if r.canonical is not None and unit != r.unit:
                    totals = (
                        tab.sheet_total + r.amount * factor - r.canonical,
                        tab.sor_total,
                    )
                    if gate.gap(*totals) <= 1:
                        yield *r[:4], unit, r.record_key, r.amount, r.unit, *totals


def late_deliveries(data):
    for (division, cycle_no), loads in loads_by_division_cycle(data.loads).items():
        arrivals = [gate.first_arrivals(data).get(load.load_id, {}) for load in loads]
        for source, spec in data.spec.items():
            due = cycle_end(cycle_no) + spec.late_arrival_window_hours * HOUR
            first_arrival = min(
                (times[source] for times in arrivals if source in times), default=None
            )
            if first_arrival is None:
                yield division, cycle_no, source, "never", due, None, None
            elif first_arrival > due:
                yield division, cycle_no, source, "late", due, first_arrival, (
                    first_arrival - due
                ) / HOUR


def source_freshness(data):
    as_of = max((delivery.landed_at for delivery in data.deliveries), default=None)
    arrivals = defaultdict(set)
    for delivery in gate.notices(data).values():
        arrivals[data.load[delivery.load_id].division_id, delivery.source_name].add(
            delivery.landed_at
        )
    for division in {load.division_id for load in data.loads}:
        for source, spec in data.spec.items():
            if not (times := sorted(arrivals[division, source])):
                yield division, source, None, None, None, None, True
                continue
            gap_hours = [
                (end - start) / HOUR for start, end in pairwise([*times, as_of])
            ]
            stale_hours = [
                max(gap - spec.refresh_window_hours, 0.0) for gap in gap_hours
            ]
            metrics = gap_hours[-1], max(gap_hours), total(stale_hours)
            yield division, source, times[-1], *metrics, stale_hours[-1] > 0


def resubmission_diff(data):
    rows = group_by(parsing.sheet_texts(data), key=tab_of)
    readable = gate.records_by_tab(data)

    def count_rows_by_key(tab) -> dict:
        groups = defaultdict(Counter)
        for raw in rows.get(tab, []):
            groups[raw.texts[0]][tuple(raw.texts[1:])] += 1
        return groups

    pairs = (
        pair
        for loads in loads_by_division_cycle(data.loads).values()
        for pair in pairwise(loads)
    )
    previous_ids = {current.load_id: previous.load_id for previous, current in pairs}
    for tab in readable:
        if (previous_tab := (previous_ids.get(tab[0]), *tab[1:])) in readable:
            old = count_rows_by_key(previous_tab)
            new = count_rows_by_key(tab)
            for key in {*old, *new}:
                if old[key] != new[key]:
                    change_type = (
                        "added"
                        if not old[key]
                        else "changed" if new[key] else "removed"
                    )
                    yield *tab, key, previous_tab[0], change_type, old[
                        key
                    ].total(), new[key].total()


def resubmission_lineage(data):
    parent = {
        x.load_id: x.replaces_load_id
        for x in data.loads
        if x.replaces_load_id in data.load
    }
    replaced = {target for load_id, target in parent.items() if target != load_id}
    lineage = {}
    for load_id in data.load:
        node, visited = load_id, set()
        while node in parent and node not in visited:
            visited.add(node)
            node = parent[node]
        lineage[load_id] = (None, None) if node in parent else (node, len(visited))
    tree_sizes = Counter(root for root, _ in lineage.values() if root is not None)
    for load_id, (root, depth) in lineage.items():
        yield load_id, root, depth, tree_sizes.get(root), load_id in replaced


def header_drift_history(data):
    headers = {
        file.load_id: parsing.read_csv(file.file_text)[0]
        for file in data.csv_files
        if file.source_name == DIRECTORY
    }
    loads = [load for load in data.loads if load.load_id in headers]
    loads.sort(key=lambda load: (load.cycle_no, *arrival(load)))
    for division, division_loads in group_by(loads, "division_id").items():
        for previous_id, current_id in pairwise(
            load.load_id for load in division_loads
        ):
            old = headers[previous_id]
            new = headers[current_id]
            if old != new:
                common = set(old) & set(new)
                changes = sorted(set(new) - common), sorted(set(old) - common)
                is_reordered = sorted(common, key=old.index) != sorted(
                    common, key=new.index
                )
                is_compatible = not parsing.missing_required_fields(data, new)
                yield current_id, division, previous_id, new, *changes, is_reordered, is_compatible


def reused_keys(data):
    groups = defaultdict(list)
    for load, r in reports.records_for_loads(data, get_latest_loads(data.loads)):
        if not is_blank(r.record_key):
            key = (
                load.division_id,
                r.source_name,
                ascii_upper(r.record_key.strip(SPACES)),
            )
            groups[key].append((load.cycle_no, r.tab_name, r.record_key))
    for key, rows in groups.items():
        cycle_tabs = {row[:2] for row in rows}
        key_variants = {row[2] for row in rows}
        if len(cycle_tabs) > 1 or len(key_variants) > 1:
            yield *key, len(rows), len(cycle_tabs), len(key_variants), min(rows)[
                0
            ], max(rows)[0]


def misfiled_rows(data):
    for load, r in reports.records_for_loads(data, data.load):
        wrong_plant = not is_blank(r.plant) and r.plant != r.tab_name
        wrong_month = r.month_no not in (None, load.cycle_no)
        if wrong_plant or wrong_month:
            yield *r[
                :4
            ], load.cycle_no, r.record_key, r.plant, r.month_no, wrong_plant, wrong_month


def unknown_units(data):
    for (source, unit), rows in group_by(
        parsing.sheet_records(data), "source_name", "unit"
    ).items():
        factors = data.units[source]
        if not is_blank(unit) and unit not in factors:
            suggested_unit = {ascii_lower(name): name for name in factors}.get(
                ascii_lower(unit.strip(SPACES))
            )
            excluded_amount = (
                suggested_unit
                and total(row.amount for row in rows) * factors[suggested_unit]
            )
            yield source, unit, len(rows), len(
                {row.load_id for row in rows}
            ), suggested_unit, excluded_amount


def audit_sample(data):
    def hash_record(record) -> str:
        return hashlib.sha256(":".join(map(str, record[:4])).encode()).hexdigest()

    records = [
        record
        for _, record in reports.records_for_loads(data, get_latest_loads(data.loads))
    ]
    for rows in group_by(records, "load_id", "source_name").values():
        sample = sorted(rows, key=hash_record)[:3]
        for record in sample:
            yield *record[:4], record.record_key, hash_record(record), len(rows) / len(
                sample
            )


def _group_quantities(data, key_fn) -> dict:
    groups = defaultdict(list)
    for load, record in reports.records_for_loads(data, get_latest_loads(data.loads)):
        if record.canonical is not None:
            groups[key_fn(load, record)].append(record)
    return groups


def value_drift(data):
    baselines = defaultdict(Counter)
    groups = _group_quantities(
        data, lambda load, r: (r.source_name, r.tab_name, load.cycle_no)
    )
    for key, rows in sorted(groups.items()):
        bins = Counter(
            math.frexp(r.canonical)[1] if r.canonical > 0 else None for r in rows
        )
        baseline, distance = baselines[key[:2]], None
        if baseline:
            deltas = (
                bins[b] / len(rows) - baseline[b] / baseline.total()
                for b in bins | baseline
            )
            distance = sum(map(abs, deltas)) / 2
        yield *key, len(rows), baseline.total(), distance
        baseline.update(bins)


def value_outliers(data):
    groups = _group_quantities(
        data, lambda load, r: (load.division_id, r.source_name, r.tab_name)
    )
    for rows in groups.values():
        median_value = median(r.canonical for r in rows)
        mad = median(abs(r.canonical - median_value) for r in rows)
        for r in rows if len(rows) >= 20 and mad else []:
            if abs(score := (r.canonical - median_value) / mad) > 10 + 1e-9:
                yield *r[:4], r.record_key, r.canonical, median_value, mad, score


def sigma_clipped_stats(values: list[float]) -> tuple[int, float, float]:
    """Return the count, mean and standard deviation after iterative three-sigma clipping."""
    mean, stddev = fmean(values), pstdev(values)
    inliers = [x for x in values if abs(x - mean) <= 3 * stddev + 1e-9]
    return (
        (len(inliers), mean, stddev)
        if len(inliers) == len(values)
        else sigma_clipped_stats(inliers)
    )


def suggested_bounds(data):
    for key, rows in _group_quantities(
        data, lambda load, r: (load.division_id, r.source_name)
    ).items():
        if log_values := [math.log(row.canonical) for row in rows if row.canonical > 0]:
            n_inliers, mean, stddev = sigma_clipped_stats(log_values)
            bounds = math.exp(mean - 3 * stddev), math.exp(mean + 3 * stddev)
            yield *key, len(log_values), n_inliers, *bounds


def matching_sets(sets: dict):
    """Yield set pairs with Jaccard similarity >= 0.8, skipping sets with fewer than five items."""
    inverted_index = defaultdict(list)
    for name in sorted(sets):
        for member in sets[name] if len(sets[name]) >= 5 else []:
            inverted_index[member].append(name)
    for a, b in {
        pair for names in inverted_index.values() for pair in combinations(names, 2)
    }:
        overlap = len(sets[a] & sets[b])
        if (similarity := overlap / (len(sets[a]) + len(sets[b]) - overlap)) >= 0.8:
            yield a, b, similarity


def copied_tabs(data):
    tabs = _group_quantities(
        data, lambda load, r: (r.source_name, r.load_id, r.tab_name)
    )
    sets = {tab: {(r.amount, r.unit) for r in rows} for tab, rows in tabs.items()}
    for a, b, similarity in matching_sets(sets):
        if a[0] == b[0] and a[1] != b[1]:
            yield *a, *b[1:], similarity
