"""Brute-force reference for the vendor, claims and rate catalog tables."""

from __future__ import annotations

from collections import Counter, defaultdict, namedtuple
from itertools import groupby, pairwise

from tests.brute_force import gate, parsing
from tests.brute_force.data import (
    CLAIMS,
    DIRECTORY,
    RATES,
    arrival,
    group_by,
    is_blank,
    listed,
    value,
    year_of,
)

Drop = namedtuple("Drop", "division_id cycle_no load_id records")
Claim = namedtuple(
    "Claim",
    "division_id claim_ref vendor_code plant amount_cents status_code first_cycle last_cycle "
    "last_load_id",
)
Version = namedtuple(
    "Version", "division_id vendor_id from_cycle to_cycle name tax_id status"
)


@listed
def accepted_drops(data, source):
    """Return valid payloads ordered by cycle and arrival, with raw values indexed by record key."""
    valid_keys = set(parsing.contents(data)) - {
        finding[:2] for finding in gate.flat_findings(data)
    }
    rows = group_by(parsing.read_raw_records(data), "load_id", "source_name")
    for load in sorted(data.loads, key=lambda load: (load.cycle_no, *arrival(load))):
        if (load.load_id, source) in valid_keys:
            records = {
                raw.texts[0]: raw.texts[1:]
                for raw in rows.get((load.load_id, source), [])
            }
            yield Drop(load.division_id, load.cycle_no, load.load_id, records)


def get_snapshots(data, source) -> dict[int, list[Drop]]:
    latest_per_cycle = {
        payload[:2]: payload for payload in accepted_drops(data, source)
    }
    return group_by(latest_per_cycle.values(), "division_id")


@listed
def vendor_master_upsert(data):
    for division, payloads in group_by(
        accepted_drops(data, DIRECTORY), "division_id"
    ).items():
        vendors, regions = {}, {}
        for payload in payloads:
            for vendor, (*attributes, _, region) in payload.records.items():
                regions[vendor] = region or regions.get(vendor)
                vendors[vendor] = (
                    *attributes,
                    regions[vendor],
                    payload.cycle_no,
                    payload.load_id,
                )
        for vendor, record in vendors.items():
            yield division, vendor, *record, vendor in payloads[-1].records


@listed
def vendor_history(data):
    for division, snapshots in get_snapshots(data, DIRECTORY).items():
        for vendor in {vendor for s in snapshots for vendor in s.records}:
            states = {s.cycle_no: s.records.get(vendor, [])[:3] for s in snapshots}
            changes = [
                (next(cycles), state) for state, cycles in groupby(states, states.get)
            ]
            for (start, state), (end, _) in pairwise([*changes, (None, None)]):
                if state:
                    yield Version(division, vendor, start, end, *state)


def vendor_identity_groups(data):
    tax_ids_by_vendor = defaultdict(set)
    vendors_by_tax_id = defaultdict(set)
    for raw in parsing.directory_texts(data):
        vendor, _, tax_id = raw.texts[:3]
        if raw.load_id in data.load and not is_blank(vendor):
            vendor_key = data.load[raw.load_id].division_id, vendor
            tax_ids_by_vendor[vendor_key] |= set() if is_blank(tax_id) else {tax_id}
            vendors_by_tax_id[tax_id].add(vendor_key)
    unvisited = set(tax_ids_by_vendor)
    while unvisited:
        component, expanded, tax_ids = set(), {unvisited.pop()}, set()
        while expanded != component:
            component = expanded
            tax_ids = {tax_id for key in component for tax_id in tax_ids_by_vendor[key]}
            expanded = component.union(
                *(vendors_by_tax_id[tax_id] for tax_id in tax_ids)
            )
        unvisited -= component
        counts = (
            len(component),
            len({division for division, _ in component}),
            len(tax_ids),
        )
        for vendor_key in component:
            yield *vendor_key, min(tax_ids, default=None), *counts


@listed
def claims_ledger_merge(data):
    ledger, first_cycles = {}, {}
    for payload in accepted_drops(data, CLAIMS):
        for ref, (vendor, plant, cents, status, _) in payload.records.items():
            key = payload.division_id, ref
            cycles = first_cycles.setdefault(key, payload.cycle_no), payload.cycle_no
            ledger[key] = Claim(
                *key, vendor, plant, int(cents), status, *cycles, payload.load_id
            )
    return ledger.values()


def _claims_with_status(data, *statuses: str) -> list[Claim]:
    return [
        claim for claim in claims_ledger_merge(data) if claim.status_code in statuses
    ]


def claims_vendor_check(data):
    versions = group_by(vendor_history(data), "division_id", "vendor_id")
    for c in _claims_with_status(data, "AP", "PD"):
        effective_statuses = (
            v.status
            for v in versions.get((c.division_id, c.vendor_code), [])
            if v.from_cycle <= c.last_cycle
            and (v.to_cycle is None or c.last_cycle < v.to_cycle)
        )
        if (status := next(effective_statuses, None)) != "ACTIVE":
            reason = "unknown_vendor" if status is None else "inactive_vendor"
            yield *c[:3], c.amount_cents, c.status_code, c.last_cycle, reason, status


def double_billed_claims(data):
    key_columns = "division_id", "vendor_code", "plant", "amount_cents", "first_cycle"
    for (division, *billing_key), claims in group_by(
        _claims_with_status(data, "AP", "PD"), *key_columns
    ).items():
        original_ref, *duplicate_refs = sorted(claim.claim_ref for claim in claims)
        for ref in duplicate_refs:
            yield division, ref, original_ref, *billing_key, len(claims)


def top_vendors_by_spend(data):
    names = {vendor[:2]: vendor[2] for vendor in vendor_master_upsert(data)}
    groups = group_by(
        _claims_with_status(data, "PD"),
        key=lambda c: (c.division_id, year_of(c.last_cycle)),
    )
    for (division, year), claims in groups.items():
        spend_cents, counts = Counter(), Counter(claim.vendor_code for claim in claims)
        for claim in claims:
            spend_cents[claim.vendor_code] += claim.amount_cents
        top_vendors = sorted(
            (-amount, vendor) for vendor, amount in spend_cents.items()
        )[:5]
        for rank, (_, vendor) in enumerate(top_vendors, 1):
            share = (
                100 * spend_cents[vendor] / spend_cents.total()
                if spend_cents.total()
                else None
            )
            name = names.get((division, vendor))
            yield division, year, rank, vendor, name, counts[vendor], spend_cents[
                vendor
            ], share


def rate_catalog_changes(data):
    for division, snapshots in get_snapshots(data, RATES).items():
        for previous, current in pairwise(snapshots):
            for rate_id in previous.records | current.records:
                old = previous.records.get(rate_id)
                new = current.records.get(rate_id)
                prices = old and value(old[2]), new and value(new[2])
                if not old or not new or prices[0] != prices[1]:
                    change_type = (
                        "added" if not old else "repriced" if new else "removed"
                    )
                    key = division, current.cycle_no, rate_id
                    yield *key, previous.cycle_no, change_type, *(new or old)[
                        :2
                    ], *prices
