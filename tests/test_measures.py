"""Tests for report measures and reconciliation, using values that can be checked by hand."""

from __future__ import annotations

import pytest

from loadsluice.reports.measures import render_reports, report_disagreements
from loadsluice.validation.reconcile import reconcile_totals
from tests.brute_force.data import COMPLAINTS, DOWNTIME, RETURNS, SHIPMENTS
from tests.builders import Tables, build_valid_tab
from tests.cases import make_reconciliation_case
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows_by_source = {
        SHIPMENTS: [("A", "20", "kg"), ("A", "10", "lb"), (None, "3", "stone")],
        RETURNS: [("R", "2", "L"), ("S", "250", "mL")],
        DOWNTIME: [("E", "3", "hours"), ("F", "45", "minutes")],
        COMPLAINTS: [],
    }
    tables = Tables()
    tables.add_load().tabs = {
        (source, "IT"): build_valid_tab(
            source, [[key, "NL", "0", *rest] for key, *rest in rows]
        )
        for source, rows in rows_by_source.items()
    }
    return tables.write(tmp_path_factory.mktemp("measures"))


def test_reports_compute_each_measure(spark, folder):
    assert_rows_equal(
        render_reports(spark, folder).drop("load_id"),
        [
            ("shipment_performance", "shipped_kg_total", "IT", 24.53592),
            ("shipment_performance", "shipments_this_period", "IT", 3.0),
            ("returns_and_quality", "returns_volume_l_total", "IT", 2.25),
            ("returns_and_quality", "returns_this_period", "IT", 2.0),
            ("returns_and_quality", "shipments_this_period", "IT", 1.0),
            ("returns_and_quality", "return_rate_pct", "IT", 200.0),
            ("downtime_and_reliability", "downtime_hours_total", "IT", 3.75),
            ("downtime_and_reliability", "downtime_events_this_period", "IT", 2.0),
            ("complaint_summary", "complaints_this_period", "IT", 0.0),
        ],
    )


def test_disagreement_explanation_includes_both_definitions(spark, folder):
    (disagreement,) = report_disagreements(spark, folder).collect()
    assert disagreement.explanation == (
        "shipment_performance counts rows and returns_and_quality counts distinct order ids; "
        "they differ by 2 (rows without an id: 1, rows that repeat one: 1)"
    )


def test_exact_one_percent_difference_matches_despite_float_error(spark, tmp_path):
    assert 100 * (1.0 + 0.01 - 1) > 1
    tables = Tables()
    make_reconciliation_case(["1", "0.01"], "IT,0,1").change(tables.add_load())
    outcomes_df = reconcile_totals(spark, tables.write(tmp_path)).where("sor_total = 1")
    assert_rows_equal(outcomes_df.select("outcome"), [("match",)])
