"""Tests that the models learn the patterns in the data without target leakage."""

from __future__ import annotations

import math
import random

import pytest

from loadsluice.models.column_matching import directory_column_matching
from loadsluice.models.defect_risk import defect_risk_model
from loadsluice.models.expected_totals import expected_totals_model
from loadsluice.models.units import unit_prediction
from tests import accuracy
from tests.brute_force import Data
from tests.brute_force.data import DIRECTORY, SHIPMENTS
from tests.builders import DIRECTORY_HEADER, UNITS, Tables
from tests.compare import assert_rows_equal, rows_of


def build_seasonal_tables() -> Tables:
    """Build tables with seasonal totals and defects that correlate with a missing delivery."""
    tables, rng = Tables(), random.Random(7)
    for division in range(1, 9):
        for cycle in range(24):
            load = tables.add_load(division, cycle)
            seasonal_factor = math.exp(0.25 * math.sin(cycle * math.pi / 6))
            for (source, _), tab in load.tabs.items():
                for row in tab.rows if source in UNITS else []:
                    row[3] = f"{float(row[3]) * seasonal_factor:.3f}"
            is_defective = rng.random() < 0.4
            if rng.random() < (0.8 if is_defective else 0.1):
                load.notices.pop()
            tables.label(load, "missing_source" if is_defective else "clean")
    return tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return build_seasonal_tables().write(tmp_path_factory.mktemp("years"))


def test_defect_risk_ranks_well_without_target_leakage(spark, folder, tmp_path):
    rows = rows_of(defect_risk_model(spark, folder))
    assert accuracy.defect_risk_model(rows, Data(folder)) > 0.7
    modified_tables = build_seasonal_tables()
    for load, label in zip(modified_tables.loads, modified_tables.rows["load_reviews"]):
        if load.cycle_no >= 18:
            label["review_label"] = "type_mismatch"
    assert_rows_equal(defect_risk_model(spark, modified_tables.write(tmp_path)), rows)


def test_defect_risk_defaults_to_one_half_without_labels(spark, tmp_path):
    tables = Tables()
    load = tables.add_load(cycle_no=20)
    assert_rows_equal(
        defect_risk_model(spark, tables.write(tmp_path)), [(load.load_id, 1, 20, 0.5)]
    )


def test_units_are_predicted_without_target_leakage(spark, folder, tmp_path):
    rows = rows_of(unit_prediction(spark, folder))
    accuracy_by_source = accuracy.unit_prediction(rows, Data(folder))
    assert (
        accuracy_by_source.pop(SHIPMENTS) > 0.8
        and min(accuracy_by_source.values()) > 0.99
    )
    modified_tables = build_seasonal_tables()
    for load in modified_tables.loads:
        for tab in load.tabs.values() if load.cycle_no >= 18 else []:
            tab.rows = [row[:4] for row in tab.rows]
    predictions_df = unit_prediction(spark, modified_tables.write(tmp_path)).drop(
        "unit"
    )
    assert_rows_equal(predictions_df, [(*row[:5], *row[6:]) for row in rows])


def test_columns_are_matched_regardless_of_name_and_position(spark, folder, tmp_path):
    rows = rows_of(directory_column_matching(spark, folder))
    assert accuracy.directory_column_matching(rows, Data(folder)) == 1
    modified_tables = build_seasonal_tables()
    load = modified_tables.add_load(cycle_no=5)
    load.files[DIRECTORY] = (
        "a,b,c,d,e,f,g\nCoast,7,PENDING,TX-9-9,Elm Yard,V00077,ring twice"
    )
    predictions_df = directory_column_matching(spark, modified_tables.write(tmp_path))
    assert_rows_equal(
        predictions_df.where(f"load_id = {load.load_id}").select(
            "col_no", "predicted_field"
        ),
        list(enumerate([*reversed(DIRECTORY_HEADER.split(",")), None], 1)),
    )


def test_forecasts_beat_last_value_baseline_without_target_leakage(
    spark, folder, tmp_path
):
    rows = rows_of(expected_totals_model(spark, folder))
    assert accuracy.expected_totals_model(rows, Data(folder)) < 0.9
    modified_tables = build_seasonal_tables()
    modified_tables.loads = [
        load for load in modified_tables.loads if load.cycle_no < 21
    ]
    predictions_df = expected_totals_model(spark, modified_tables.write(tmp_path))
    assert_rows_equal(predictions_df, [(*row[:4], None, row[5]) for row in rows])
