"""Tests that compare inferred specs and proposed repairs with the ground truth."""

from __future__ import annotations

import regex

from loadsluice.models.repairs import propose_payload_repairs
from loadsluice.models.spec_drafts import infer_source_spec
from tests.brute_force import Data
from tests.brute_force.data import CLAIMS, DIRECTORY, RETURNS, SHIPMENTS
from tests.builders import PLANTS, Tables, claim
from tests.cases import CASES
from tests.compare import assert_rows_equal


def test_inference_recovers_specs_despite_defective_loads(spark, tmp_path):
    tables = Tables()
    for i in range(60):
        load = tables.add_load(i, i % 24)
        load.lines = [line.replace("IT", PLANTS[i % 3]) for line in load.lines]
        if i % 3 == 0:
            load.files[DIRECTORY] = load.files[DIRECTORY].replace("tax_id", "tin")
        if i % 4 == 0:
            load.files[DIRECTORY] = load.files[DIRECTORY].replace(",region", "")
        if i % 5 == 0:
            load.files[DIRECTORY] = load.files[DIRECTORY].replace("North", "")
    defects = (
        "swapped labels",
        "null keys",
        "decimal comma",
        "cut line",
        "cut body",
        "padded name",
    )
    for name, load in zip(defects, tables.loads):
        CASES[name].change(load)
    folder = tables.write(tmp_path)
    expected = Data(folder)

    drafts = {
        (d.source_name, d.field_no): d
        for d in infer_source_spec(spark, folder).collect()
    }

    assert len(drafts) == len(expected.field_specs)
    for field in expected.field_specs:
        draft = drafts[field.source_name, field.field_no]
        spec = expected.spec[field.source_name]
        assert draft.source_kind == spec.source_kind
        assert draft.field_name in (field.field_name, f"field_{field.field_no}")
        assert draft.is_key == (field.field_name in spec.natural_key)
        for rule in (
            "dtype",
            "is_nullable",
            "is_required",
            "slice_start",
            "slice_length",
            "aliases",
        ):
            assert draft[rule] == getattr(field, rule), (field.field_name, rule)
    assert (drafts[SHIPMENTS, 4].min_value, drafts[SHIPMENTS, 4].max_value) == (0, 100)
    assert regex.fullmatch(drafts[CLAIMS, 1].pattern, "CLM-000001")
    assert not regex.fullmatch(drafts[CLAIMS, 1].pattern, "LM-000001V")


def test_inference_finds_composite_key_keeps_blank_columns_and_ignores_outliers(
    spark, tmp_path
):
    tables = Tables()
    for load_idx in range(4):
        records = [f"{'AB'[i % 2]},S{i // 2},{i % 30 + 1}," for i in range(60)]
        # Inject an outlier into every file; it must not widen the inferred bounds.
        records.append(f"C,S{load_idx},-5000,")
        tables.add_load().files["stock"] = "\n".join(["site,sku,qty,note", *records])
    drafts_df = infer_source_spec(spark, tables.write(tmp_path)).where(
        "source_name = 'stock'"
    )
    assert_rows_equal(
        drafts_df.select(
            "field_name", "is_key", "is_nullable", "min_value", "max_value"
        ),
        [
            ("site", True, False, None, None),
            ("sku", True, False, None, None),
            ("qty", False, False, 0.0, 100.0),
            ("note", False, True, None, None),
        ],
    )


def test_repairs_restore_malformed_records(spark, tmp_path):
    # All defects in this test are synthetic.
    tables = Tables()
    load = tables.add_load(cycle_no=12)
    swapped_tab = load.tabs[SHIPMENTS, "IT"]
    swapped_tab.sub = [None, None, None, "UNIT", "Quantity "]
    swapped_tab.rows = [
        ["A", "IT", "12", "kg", "5"],
        ["B", "IT", "12", "6", "lb"],
        ["C"],
    ]
    amounts = ["12,5", "1 200", "1.234,5", "1,200", "1,200.5", "7", "about 7", "99 000"]
    load.tabs[RETURNS, "NL"].rows = [
        ["R", "NL", "12", amount, "L"] for amount in amounts
    ]
    line = claim(1, cycle=12)
    load.lines = [
        line,
        line * 2,
        f" {line}\t",
        line.lower(),
        line.replace("0000000500", "       500"),
        f"{line[:17]} {line[17:33]}",
        line[:30],
        line[:20],
        line[:30] + "9",
    ]
    proposals_df = propose_payload_repairs(spark, tables.write(tmp_path))

    fields = ["CLM-000001", "V00001", "IT", "0000000500", "AP", "0012"]
    numbers = [
        ("12.5", True),
        ("1200", True),
        ("1234.5", True),
        ("1.200", False),
        ("1200.5", True),
    ]
    assert_rows_equal(
        proposals_df.select("row_no", "piece_no", "repair", "is_certain", "proposed"),
        [
            (3, 0, "reorder_columns", False, ["A", "IT", "12", "5", "kg"]),
            (4, 0, "restore_header", False, ["B", "IT", "12", "6", "lb"]),
            *(
                (row_no, 0, "local_number", is_certain, ["R", "NL", "12", amount, "L"])
                for row_no, (amount, is_certain) in enumerate(numbers, 3)
            ),
            (5001, 0, "split_glued_line", True, fields),
            (5001, 1, "split_glued_line", True, fields),
            (10001, 0, "trim_padding", True, fields),
            (15001, 0, "tidy_fields", True, fields),
            (20001, 0, "tidy_fields", True, fields),
            (25001, 0, "close_up_shift", False, fields),
            (30001, 0, "restore_ending", False, fields),
        ],
    )
