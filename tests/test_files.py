"""Tests for reading workbook files and landing folders. All file corruption is synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from loadsluice.operators.flat_map import batched_by_size
from loadsluice.plans.landed import gate_landing_folder, scan_landing_folder
from loadsluice.plans.uploads import (
    FILE_QUARANTINE,
    file_records_table,
    run_upload_gate,
)
from loadsluice.session import materialize
from loadsluice.sources import FixedWidthDrops, landing, read_inputs
from loadsluice.sources.signatures import compute_payload_signatures
from loadsluice.sources.xlsx import xlsx_cells
from loadsluice.specs import Specs
from tests.brute_force import expected_rows
from tests.brute_force.data import CLAIMS, DIRECTORY, RATES, SHIPMENTS
from tests.builders import (
    DIRECTORY_HEADER,
    EXTRACTS,
    PLANTS,
    WMS,
    WORKBOOKS,
    Load,
    Tables,
    claim,
    rate,
    build_sheet_xml,
    build_valid_tab,
    build_spec_rows,
    xlsx,
)
from tests.compare import assert_rows_equal, rows_of

SPECS = Specs.from_rows(*build_spec_rows().values())


def land(root: Path, load_id: int) -> Path:
    """Write a valid load's files to a folder under `root` and return that folder."""
    load = Load(load_id, 1, load_id, 1)
    folder = root / f"load_id={load_id}"
    folder.mkdir(parents=True)
    opened_at = load.opened_at.isoformat()
    manifest = {"division_id": 1, "cycle_no": load.cycle_no, "opened_at": opened_at}
    keys = "request_id", "page_cursor", "http_status", "body_text", "fetched_at"
    requests = (
        dict(zip(keys, (i, *r, opened_at))) for i, r in enumerate(load.responses)
    )
    text_files = {
        "manifest.json": json.dumps(manifest),
        f"{RATES}.jsonl": "\n".join(map(json.dumps, requests)),
        f"{CLAIMS}.txt": "\r\n".join(load.lines),
        f"{DIRECTORY}.csv": load.files[DIRECTORY],
        **{
            f"{name}.csv": load.extract_text(source)
            for source, (name, _) in EXTRACTS.items()
        },
    }
    for name, text in text_files.items():
        (folder / name).write_bytes(text.encode())
    for source in WORKBOOKS:
        sheets = {plant: build_sheet_xml(load.tabs[source, plant]) for plant in PLANTS}
        (folder / f"{source}.xlsx").write_bytes(xlsx(sheets))
    return folder


def test_xlsx_cells_parses_every_cell_type(spark, tmp_path):
    sheet_xml = """<sheetData>
        <row r="1"><c r="AA1" t="s"><v>1</v></c><c r="A1" t="s"><v>0</v></c><c r="B1"/></row>
        <row r="7"><c r="B7"><f>1+1</f><v>2.50</v></c><c t="b"><v>1</v></c>
            <c t="e"><v>#REF!</v></c><c t="str"><f>""</f><v/></c><c><f>A1</f></c></row>
        <row><c t="inlineStr"><is><t>a_x000D_&amp;_x005F_x0041_</t></is></c></row>
        </sheetData><mergeCells><mergeCell ref="A1:C2"/><mergeCell ref="E20:F20"/></mergeCells>"""
    strings = [
        "<r><t> two </t></r><r><rPr><b/></rPr><t>runs</t></r><rPh><t>x</t></rPh>",
        "<t/>",
    ]
    tables = Tables()
    tables.upload(SHIPMENTS, xlsx({"R&amp;D": sheet_xml, "Empty": ""}, strings))
    tables.upload(
        SHIPMENTS, xlsx({"Sound": sheet_xml, "Cut": sheet_xml[:150]}, strings)
    )
    tables.upload(SHIPMENTS, xlsx({"No strings": sheet_xml}))
    assert_rows_equal(
        xlsx_cells(spark, tables.write(tmp_path)),
        [
            (1, "R&D", 1, 1, "text", " two runs", 2, 3),
            (1, "R&D", 1, 27, "text", "", 1, 1),
            (1, "R&D", 7, 2, "number", "2.50", 1, 1),
            (1, "R&D", 7, 3, "boolean", "1", 1, 1),
            (1, "R&D", 7, 4, "error", "#REF!", 1, 1),
            (1, "R&D", 7, 5, "text", "", 1, 1),
            (1, "R&D", 8, 1, "text", "a\r&_x0041_", 1, 1),
        ],
    )


def test_upload_gate_writes_either_records_or_findings_per_file(spark, odd, tmp_path):
    inputs = read_inputs(spark, odd.folder)
    run_upload_gate(inputs, str(tmp_path))
    store = run_upload_gate(inputs, str(tmp_path))
    verdicts = expected_rows("xlsx_file_gate", odd.data)
    assert_rows_equal(
        store.read(file_records_table(inputs)).groupBy("file_id").count(),
        [
            (file_id, n_records)
            for file_id, _, accepted, n_records, *_ in verdicts
            if accepted
        ],
    )
    assert_rows_equal(
        store.read(FILE_QUARANTINE).groupBy("file_id").count(),
        [
            (file_id, n_failing)
            for file_id, _, _, _, n_failing, *_ in verdicts
            if n_failing
        ],
    )


def test_corrupt_file_quarantines_only_its_own_load(spark, tmp_path):
    root = tmp_path / "landing area"
    (land(root / "week 1", 1) / "notes.txt").write_text("a stray file")
    (land(root, 2) / f"{SHIPMENTS}.xlsx").write_bytes(b"")
    (land(root, 3) / f"{WMS}.csv").write_bytes(b"plant\xff")
    (land(root, 4) / f"{RATES}.jsonl").write_text('{"request_id": 1, "page_cu')
    (land(root, 5) / "manifest.json").write_text("{}")
    (land(root, 6) / f"{CLAIMS}.txt").write_bytes(b"")
    land(root, 7)
    (root / "again/load_id=7").mkdir(parents=True)
    (root / f"again/load_id=7/{CLAIMS}.txt").write_text(claim(1))

    verdicts_df = gate_landing_folder(spark, str(root), str(tmp_path / "output"), SPECS)

    unreadable = {2: SHIPMENTS, 3: WMS, 4: RATES, 5: "manifest", 7: CLAIMS}
    assert_rows_equal(
        verdicts_df.select("load_id", "n_files", "published", "failed"),
        [(1, 9, True, []), (6, 9, True, [])]
        + [
            (i, 9, False, [f"unreadable_file:{source}"])
            for i, source in unreadable.items()
        ],
    )


def test_incremental_scan_reads_only_new_files(spark, tmp_path):
    folder = tmp_path / "landing/load_id=1"
    output_dir = str(tmp_path / "output")
    folder.mkdir(parents=True)
    specs = Specs([SPECS[CLAIMS], SPECS[DIRECTORY]])
    (folder / f"{DIRECTORY}.csv").write_text("")
    first = (1, DIRECTORY, 0, 0, 5)
    assert_rows_equal(
        scan_landing_folder(spark, str(folder.parent), output_dir, specs), [first]
    )

    (folder / f"{DIRECTORY}.csv").write_text(DIRECTORY_HEADER)
    (folder / f"{CLAIMS}.txt").write_text(f"{claim(1)}\n\n{claim(1)}\n")
    second = (1, CLAIMS, 71, 2, 2)
    assert_rows_equal(
        scan_landing_folder(spark, str(folder.parent), output_dir, specs),
        [first, second],
    )


def test_chunked_read_preserves_all_lines_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "PIECE_BYTES", 35)
    lines = [claim(1), claim(2), "é" * 60, *("x" * n for n in range(1, 40)), claim(3)]
    (tmp_path / "load_id=1").mkdir()
    (tmp_path / f"load_id=1/{CLAIMS}.txt").write_bytes("\n".join(lines).encode())
    folder = landing.LandingFolder(spark, str(tmp_path), Specs([SPECS[CLAIMS]]))
    records_df = FixedWidthDrops(folder.read(folder.files()).inputs).records()
    assert_rows_equal(records_df.select("row_idx", "line_text"), list(enumerate(lines)))


def test_chunk_size_does_not_affect_payloads(spark, tmp_path, monkeypatch):
    vendors = (f'V{i},"Line\r\n""{i}"", and more",T,ACTIVE,1,\r\n' for i in range(40))
    directory_csv = f"\ufeff{DIRECTORY_HEADER}\n{''.join(vendors)}"
    (land(tmp_path, 1) / f"{DIRECTORY}.csv").write_bytes(directory_csv.encode())
    (land(tmp_path, 2) / f"{WMS}.csv").write_bytes(b"a,b\n" * 10_000 + b"\xff")

    def read_landing_folder() -> tuple[list, list]:
        folder = landing.LandingFolder(spark, str(tmp_path), SPECS)
        landed = folder.read(materialize(folder.files()))
        return sorted(rows_of(compute_payload_signatures(landed.inputs))), rows_of(
            landed.unreadable
        )

    baseline = read_landing_folder()
    monkeypatch.setattr(landing, "PIECE_BYTES", 100)
    assert read_landing_folder() == baseline and len(baseline[0]) == 17


def test_batches_are_bounded_by_bytes():
    batches = batched_by_size(["ab", "c", "defgh", "i"], len, 3)
    assert list(batches) == [["ab", "c"], ["defgh"], ["i"]]


def test_rate_catalog_can_be_read_from_plain_json_array(spark, tmp_path):
    dump = json.dumps([rate(i) for i in range(700)])
    for load_id, text in enumerate(
        [dump, "[]", dump[:-1], dump * 2, json.dumps([rate(1)] * 2)]
    ):
        folder = tmp_path / f"landing/load_id={load_id}"
        folder.mkdir(parents=True)
        manifest = {
            "division_id": 1,
            "cycle_no": load_id,
            "opened_at": "2024-06-01T00:00:00Z",
        }
        (folder / "manifest.json").write_text(json.dumps(manifest))
        (folder / f"{RATES}.json").write_text(text)
    specs = Specs([SPECS[RATES]])
    verdicts_df = gate_landing_folder(
        spark, f"{tmp_path}/landing", f"{tmp_path}/output", specs
    )
    failed = [
        [],
        [],
        *[[f"unreadable_file:{RATES}"]] * 2,
        [f"duplicate_natural_key:{RATES}"],
    ]
    assert_rows_equal(verdicts_df.select("load_id", "failed"), enumerate(failed))
    rates_df = spark.read.parquet(f"{tmp_path}/output/records/{RATES}").select(
        "row_idx", "rate_id"
    )
    assert_rows_equal(rates_df, [(i, f"R-{i}") for i in range(700)])


def test_storage_failure_fails_job_instead_of_quarantining_load(spark, tmp_path):
    workbook = land(tmp_path, 1) / f"{SHIPMENTS}.xlsx"
    folder = landing.LandingFolder(spark, str(tmp_path), SPECS)
    files_df = materialize(folder.files())
    workbook.unlink()
    with pytest.raises(PythonException, match="StorageFailure"):
        folder.read(files_df)


def test_date_formatted_quantity_is_a_type_mismatch(spark, tmp_path):
    styles = """<numFmts><numFmt numFmtId="164" formatCode="[h]:mm"/>
        <numFmt numFmtId="165" formatCode="[Red]0.0\\s &quot;days&quot;"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>
        <xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
    rows = [[f"K{i}", "IT", "1", f"#{i}", "kg"] for i in range(4)]
    xml = build_sheet_xml(build_valid_tab(SHIPMENTS, rows))
    for i in range(4):
        xml = xml.replace(
            f't="inlineStr"><is><t>#{i}</t></is>', f's="{i}"><v>45000.5</v>'
        )
    tables = Tables()
    tables.upload(SHIPMENTS, xlsx({"IT": xml}, styles=styles))
    folder = tables.write(tmp_path / "input")
    store = run_upload_gate(read_inputs(spark, folder), f"{tmp_path}/output")
    findings_df = store.read(FILE_QUARANTINE)
    assert_rows_equal(
        findings_df.where("message LIKE '%2023-03-15 12:00%'").select(
            "row_idx", "check_name"
        ),
        [(1, "type_mismatch"), (2, "type_mismatch")],
    )
    numeric_cells_df = (
        xlsx_cells(spark, folder).where("cell_type = 'number'").select("cell_text")
    )
    assert_rows_equal(numeric_cells_df, [("45000.5",)] * 4)
