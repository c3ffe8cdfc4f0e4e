"""Tests that inconsistent specs are rejected and that new sources need no code changes."""

from __future__ import annotations

import pytest

from loadsluice.plans.gate import run_gate
from loadsluice.quality.timeliness import late_deliveries
from loadsluice.reports.register import source_register
from loadsluice.sources import read_inputs
from loadsluice.sources.spec_files import parse_spec_file
from loadsluice.sources.tables import SCHEMAS
from loadsluice.specs import SpecError, Specs
from tests.brute_force.data import CLAIMS, COMPLAINTS, SHIPMENTS
from tests.builders import SOURCES, WMS, Tab, Tables, build_spec_rows
from tests.compare import assert_rows_equal

ENERGY_SPEC_YAML = """
source_name: energy
kind: excel
expected_countries: [PT]
unit_field: "Use: Unit"
units: {kWh: 1, MWh: 1000}
expected_columns: [Meter's no, "Use: Amount", "Use: Unit", Day]
natural_key: [Meter's no, Day]
sor_source: bills
sor_column: kwh
api: {page_size: 10}
fields:
  - {name: Meter's no, dtype: str}
  - {name: "Use: Amount", dtype: float, max_value: 5000}
  - {name: "Use: Unit", dtype: str}
  - {name: Day, dtype: int, nullable: true}
"""
BADGES_SPEC_YAML = r"""
source_name: badges
kind: fixed_width
record_length: 5
expected_columns: [badge, doors]
natural_key: [badge]
fields:
  - {name: badge, dtype: str, start: 0, length: 3, pattern: '^B\d\d$'}
  - {name: doors, dtype: int, start: 3, length: 2}
"""
BILLS_SPEC_YAML = """
source_name: bills
kind: csv
expected_columns: [site, kwh, run]
natural_key: [site]
fields: [{name: site}, {name: kwh, dtype: float}, {name: run, dtype: int}]
"""


def build_standard_specs() -> Specs:
    return Specs.from_rows(*build_spec_rows().values())


def test_standard_specs_are_consistent():
    assert build_standard_specs().names == sorted(SOURCES)


@pytest.mark.parametrize(
    ("source", "changes", "complaint"),
    [
        (WMS, {"source_kind": "xml"}, "unknown kind"),
        (
            WMS,
            {"expected_columns": ("plant", "month", "mass")},
            "columns without fields",
        ),
        (WMS, {"natural_key": ("site",)}, "no columns"),
        (SHIPMENTS, {"units": {}}, "needs units"),
        (SHIPMENTS, {"expected_tabs": ()}, "expected tabs"),
        (SHIPMENTS, {"sor_source": "ledger"}, "no declared extract"),
        (COMPLAINTS, {"sor_source": WMS}, "workbook with units"),
        (CLAIMS, {"record_length": None}, "record length"),
        (CLAIMS, {"record_length": 35}, "without gap or overlap"),
        (SHIPMENTS, {"sor_column": "month"}, "sor_column must name"),
        (WMS, {"late_arrival_window_hours": "soon"}, "no window"),
    ],
)
def test_rejects_inconsistent_specs(source, changes, complaint):
    with pytest.raises(SpecError, match=complaint):
        build_standard_specs().with_source(source, **changes)


def test_rejects_units_for_undeclared_source():
    rows = build_spec_rows()
    rows["unit_factors"].append(
        {"source_name": "energy", "unit_name": "kWh", "factor": 1}
    )
    with pytest.raises(SpecError, match="undeclared sources"):
        Specs.from_rows(*rows.values())


@pytest.mark.parametrize(
    ("text", "problems"),
    [
        ("", ["malformed"]),
        ("a: [", ["malformed"]),
        ("kind: csv", ["missing_key"]),
        ("kind: xml", ["missing_key", "unknown_kind"]),
        ("expected_columns: [a]", ["column_without_field", "missing_key"]),
        (ENERGY_SPEC_YAML.replace("max_value", "maximum"), ["malformed"]),
        (ENERGY_SPEC_YAML.replace("sor_source", "sor_sorce"), ["unknown_key"]),
        (BADGES_SPEC_YAML.replace("start: 3", "start: 90"), ["untiled_record"]),
        (
            BADGES_SPEC_YAML.replace("start: 3, length: 2", "start: 2, length: 3"),
            ["untiled_record"],
        ),
    ],
)
def test_invalid_spec_file_error_reports_filename_and_problems(text, problems):
    with pytest.raises(SpecError, match="energy.yaml") as exc_info:
        parse_spec_file("energy.yaml", text)
    assert exc_info.value.problems == problems


def test_late_arrival_window_supports_fractional_hours(spark, tmp_path):
    tables = Tables()
    for cycle_no, hours in enumerate([1.5, 1.75]):
        tables.add_load(cycle_no=cycle_no, hours_late=0).notices = [("bills", hours)]
    input_dir = tables.write(tmp_path)
    (tmp_path / "specs").mkdir()
    (tmp_path / "specs/bills.yaml").write_text(
        BILLS_SPEC_YAML + "late_arrival_window_hours: 1.5"
    )
    assert_rows_equal(
        late_deliveries(spark, input_dir).select("cycle_no", "hours_late"), [(1, 0.25)]
    )
    assert source_register(spark, input_dir).first().late_arrival_window_hours == 1.5


def test_gate_validates_new_sources_defined_only_in_yaml(spark, tmp_path):
    tables = Tables()
    valid_load, invalid_load, overbilled_load = (
        tables.add_load(cycle_no=i) for i in range(3)
    )
    header = ["Meter's no", "Use", None, "Day"], [None, "Amount", "Unit"]
    valid_load.tabs["energy", "PT"] = Tab(*header, [["m", "2", "MWh"]], [(1, 2, 1, 3)])
    invalid_rows = [["m", "6", "MWh", "1"], ["m", "6", "kWh", "1.0"]]
    invalid_load.tabs["energy", "PT"] = Tab(*header, invalid_rows, [(1, 2, 1, 3)])
    overbilled_load.copy_payloads(valid_load)
    for load, kwh in (valid_load, 2000), (invalid_load, 2000), (overbilled_load, 3000):
        load.files["bills"] = f"site,kwh,run\nPT,{kwh},7"
    input_dir = tables.write(tmp_path / "input")
    (tmp_path / "input/specs").mkdir()
    (tmp_path / "input/specs/energy.yaml").write_text(ENERGY_SPEC_YAML)
    (tmp_path / "input/specs/badges.yaml").write_text(BADGES_SPEC_YAML)
    (tmp_path / "input/specs/bills.yaml").write_text(BILLS_SPEC_YAML)
    lines = [
        (valid_load.load_id, "badges", 1, "B01 7"),
        (invalid_load.load_id, "badges", 1, "b01 7"),
    ]
    lines += [(overbilled_load.load_id, "badges", 1, "")]
    inputs = read_inputs(spark, input_dir).with_tables(
        claim_lines=spark.createDataFrame(lines, SCHEMAS["claim_lines"])
    )

    lakehouse = run_gate(inputs, str(tmp_path / "output"))

    assert_rows_equal(
        lakehouse.read("energy").select("Meter's no", "canonical"), [("m", 2000.0)]
    )
    assert_rows_equal(lakehouse.read("badges").select("badge", "doors"), [("B01", 7.0)])
    assert_rows_equal(
        lakehouse.read("bills").select("site", "kwh", "record_run"),
        [("PT", 2000.0, 7.0)],
    )
    assert_rows_equal(
        lakehouse.quarantine().select("row_idx", "field_name", "check_name"),
        [
            (0, "Use: Amount", "out_of_range_value"),
            (0, None, "duplicate_natural_key"),
            (1, None, "duplicate_natural_key"),
            (0, "badge", "fixed_width_field_misaligned"),
            (None, None, "reconciliation_mismatch"),
        ],
    )
