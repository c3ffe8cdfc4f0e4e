"""Error-bound and holdout accuracy checks for the approximate and ML queries.

Each check takes the query's result rows and the input data, runs its assertions, and returns the
evaluated metric. Model accuracy thresholds only apply when the holdout set is large enough.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, median

from tests.brute_force import gate, parsing, reports
from tests.brute_force.data import (
    DIRECTORY,
    SHIPMENTS,
    group_by,
    is_blank,
    get_latest_loads,
    padded,
    total,
    year_of,
)


def approx_distinct_keys(rows, data) -> float:
    keys = defaultdict(list)
    for load, r in reports.records_for_loads(data, data.load):
        periods = ("cycle", load.cycle_no), ("year", year_of(load.cycle_no)), ("all", 0)
        for period in periods if r.record_key is not None else ():
            keys[r.source_name, *period].append((load.division_id, r.record_key))
    assert sorted(row[:4] for row in rows) == sorted(
        (*k, len(v)) for k, v in keys.items()
    )
    counts = [(row[4], len(set(keys[row[:3]]))) for row in rows]
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in counts
    )
    return max((abs(estimate / exact - 1) for estimate, exact in counts), default=0)


def approx_value_quantiles(rows, data) -> float:
    records = [r for r in parsing.sheet_records(data) if r.canonical is not None]
    groups = group_by(records, "source_name", "tab_name")
    max_rank_error = 0
    results = group_by(sorted(rows), key=lambda row: row[:2])
    assert results.keys() == groups.keys()
    for group, quantiles in results.items():
        values = sorted(record.canonical for record in groups[group])
        assert [row[2] for row in quantiles] == [0.01, 0.25, 0.5, 0.75, 0.99, 0.999]
        assert [row[6] for row in quantiles] == sorted(row[6] for row in quantiles)
        for _, _, probability, n, min_value, max_value, estimate in quantiles:
            assert (n, min_value, max_value) == (len(values), values[0], values[-1])
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            rank_error = max(min_rank - probability * n, probability * n - max_rank) / (
                0.0005 * n + 1
            )
            assert min_rank <= max_rank and rank_error <= 1
            max_rank_error = max(max_rank_error, rank_error)
    return max_rank_error


def approx_placeholder_keys(rows, data) -> int:
    keyed_records = [r for r in parsing.sheet_records(data) if r.record_key is not None]
    key_counts = Counter((r.source_name, r.record_key) for r in keyed_records)
    source_sizes = Counter(r.source_name for r in keyed_records)
    reported_keys = {row[:2] for row in rows}
    assert len(reported_keys) == len(rows)
    assert reported_keys >= {
        key
        for key, n in key_counts.items()
        if n >= max(10, 0.002 * source_sizes[key[0]])
    }
    for source, key, size, estimate in rows:
        assert size == source_sizes[source] and key_counts[source, key] >= max(
            5, 0.001 * size
        )
        assert abs(estimate - key_counts[source, key]) <= 0.001 * size
    return len(reported_keys)


def defect_risk_model(rows, data) -> float | None:
    risk_scores = {row[0]: row[3] for row in rows}
    holdout = [
        (x.load_id, x.division_id, x.cycle_no) for x in data.loads if x.cycle_no >= 18
    ]
    assert sorted(row[:3] for row in rows) == sorted(holdout)
    assert all(0 <= score <= 1 for score in risk_scores.values())
    labelled = [
        r
        for r in data.load_reviews
        if r.load_id in risk_scores and r.review_label is not None
    ]
    clean_scores = [
        risk_scores[r.load_id] for r in labelled if r.review_label == "clean"
    ]
    defective_scores = [
        risk_scores[r.load_id] for r in labelled if r.review_label != "clean"
    ]
    if not clean_scores or not defective_scores:
        return None
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in defective_scores
        for neg in clean_scores
    )
    assert len(labelled) < 300 or auc >= 0.6
    return auc


def unit_prediction(rows, data) -> dict[str, float]:
    holdout = [
        (*r[:4], r.amount, r.unit)
        for load, r in reports.records_for_loads(data, data.load)
        if (r.amount or 0) > 0
        and (load.cycle_no >= 18 or r.unit not in data.units[r.source_name])
    ]
    assert Counter(row[:6] for row in rows) == Counter(holdout)
    outcomes_by_source = defaultdict(list)
    for _, source, *_, unit, predicted, confidence in rows:
        assert predicted in data.units[source] and 0 <= confidence <= 1
        if unit in data.units[source]:
            outcomes_by_source[source].append(predicted == unit)
    for source, outcomes in outcomes_by_source.items():
        assert len(outcomes) < 1000 or fmean(outcomes) >= (
            0.78 if source == SHIPMENTS else 0.97
        )
    return {source: fmean(outcomes) for source, outcomes in outcomes_by_source.items()}


def directory_column_matching(rows, data) -> float | None:
    field_by_alias = {
        n: f.field_name
        for f in data.fields[DIRECTORY]
        for n in (f.field_name, *f.aliases)
    }
    holdout = []
    for file in data.csv_files:
        if file.source_name == DIRECTORY and (load := data.load.get(file.load_id)):
            header, records = parsing.read_csv(file.file_text)
            for col_idx, name in enumerate(header):
                n = sum(
                    not is_blank(padded(record, len(header))[col_idx])
                    for record in records
                )
                if n and (name not in field_by_alias or load.cycle_no >= 18):
                    holdout.append((load.load_id, col_idx + 1, name, n))
    assert sorted(row[:4] for row in rows) == sorted(holdout)
    assert {row[4] for row in rows} <= {None, *field_by_alias.values()}
    outcomes = [
        row[4] == field_by_alias[row[2]] for row in rows if row[2] in field_by_alias
    ]
    assert len(outcomes) < 200 or fmean(outcomes) >= 0.95
    return fmean(outcomes) if outcomes else None


def expected_totals_model(rows, data) -> float | None:
    loads = get_latest_loads(data.loads)
    series = defaultdict(dict)
    for (load_id, source, plant), records in gate.records_by_tab(data).items():
        if (load := loads.get(load_id)) and data.spec[source].unit_field:
            amount = total(record.canonical for record in records)
            series[load.division_id, source, plant][load.cycle_no] = amount
    train_cycles = {
        key: sorted(c for c in totals if c < 21) for key, totals in series.items()
    }
    expected_keys = [
        (*key, cycle)
        for key in series
        if len(train_cycles[key]) >= 6
        for cycle in (21, 22, 23)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected_keys)
    errors, naive_errors = [], []
    for row in rows:
        totals, (cycle_no, actual, forecast) = series[row[:3]], row[3:]
        assert math.isfinite(forecast) and forecast >= 0
        assert (actual is None) == (cycle_no not in totals)
        if actual is not None and actual > 0:
            assert math.isclose(actual, totals[cycle_no])
            errors.append(abs(forecast - actual) / actual)
            naive_errors.append(
                abs(totals[train_cycles[row[:3]][-1]] - actual) / actual
            )
    if not errors or not median(naive_errors):
        return None
    error_ratio = median(errors) / median(naive_errors)
    assert len(errors) < 1000 or error_ratio <= 0.95
    return error_ratio
