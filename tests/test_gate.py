"""End-to-end tests for the quality gate: defect detection, stored tables and idempotency."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from loadsluice.operators import spread
from loadsluice.plans.gate import run_gate
from loadsluice.plans.lakehouse import Lakehouse
from loadsluice.plans.publish import control_totals
from loadsluice.sources import read_inputs
from loadsluice.sources.loads import FIRST_YEAR_END, filter_opened_before
from loadsluice.sources.tables import PAYLOAD_TABLES
from loadsluice.specs import EXCEL
from loadsluice.validation.checked import check_payloads
from loadsluice.validation.verdicts import compute_checked_verdicts
from tests.brute_force import gate
from tests.brute_force.data import SHIPMENTS, group_by
from tests.builders import Tables
from tests.cases import CASES
from tests.compare import assert_matches_brute_force, assert_rows_equal


@pytest.fixture(scope="module")
def lakehouse(spark, odd, tmp_path_factory) -> Lakehouse:
    """Gate the edge-case tables in two runs, forcing the large-input code paths in the first."""
    inputs = read_inputs(spark, odd.folder)
    output_dir = str(tmp_path_factory.mktemp("gate"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spread, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(spread, "MAX_WINDOW_ROWS", 6)
        run_gate(filter_opened_before(inputs, FIRST_YEAR_END), output_dir, shards=2)
    return run_gate(inputs, output_dir)


@pytest.fixture(scope="module")
def outcomes(lakehouse, odd) -> dict:
    """Map each case name to its verdict and findings."""
    verdicts = {row.load_id: row for row in lakehouse.verdicts().collect()}
    findings = group_by(lakehouse.quarantine().collect(), "load_id")
    return {
        name: (verdicts[load], findings.get(load, []))
        for name, load in odd.load_ids.items()
    }


@pytest.mark.parametrize("name", CASES)
def test_reports_each_defect_and_publishes_valid_loads(outcomes, name):
    case, (verdict, findings) = CASES[name], outcomes[name]
    expected = [f"{check}:{case.source}" for check in case.checks]
    assert Counter(f"{f.check_name}:{f.source_name}" for f in findings) == Counter(
        expected
    )
    assert verdict.published == (not expected)
    assert (verdict.n_failing, verdict.failed) == (len(expected), sorted(set(expected)))
    assert all(
        f.message.startswith(f"{f.check_name}:{f.source_name}:") for f in findings
    )


@pytest.mark.parametrize(
    ("name", "detail"),
    [
        ("decimal comma", 'tab IT, row 0, Shipment: Quantity, found "12,5"'),
        ("pasted row", 'the key "A" is repeated'),
        ("cut line", 'row 1, found "CLM-000001V00001IT0000000500AP"'),
        ("swapped labels", '"Shipment: Unit","Shipment: Quantity"] instead of'),
        ("unit slip", "tab IT, the total 150.000 is 57.299% off the 95.360"),
        ("lost page", "broken at cursor 10"),
        ("rate too high", 'found "500.01", but it must be at least 0 and at most 500'),
        ("unknown unit", "but it must be kg or lb"),
    ],
)
def test_messages_include_location_value_and_rule(outcomes, name, detail):
    assert any(detail in finding.message for finding in outcomes[name][1])


def test_stored_tables_match_brute_force(lakehouse, odd):
    assert_matches_brute_force(lakehouse.quarantine(), "failing_checks", odd.data)
    assert_matches_brute_force(control_totals(lakehouse), "publish_lakehouse", odd.data)


def test_records_of_quarantined_loads_are_not_written(spark, lakehouse, odd):
    published_ids = {load.load_id for load in gate.published(odd.data)}
    for name in lakehouse.specs.names:
        stored_df = spark.read.parquet(f"{lakehouse.store.root}/records/{name}").select(
            "load_id"
        )
        assert {row.load_id for row in stored_df.distinct().collect()} <= published_ids


def test_rerun_writes_no_new_files(spark, lakehouse, odd):
    paths_before = set(Path(lakehouse.store.root).rglob("*"))
    run_gate(read_inputs(spark, odd.folder), lakehouse.store.root)
    assert set(Path(lakehouse.store.root).rglob("*")) == paths_before


def test_committed_folders_contain_only_live_rows(spark, lakehouse, odd):
    folders = lakehouse.folders(SHIPMENTS)
    live = [
        row[3:5]
        for row in gate.publish_lakehouse(odd.data)
        if row[2] == SHIPMENTS and row[4]
    ]
    assert_rows_equal(spark.read.parquet(*folders).groupBy("load_id").count(), live)
    first_run_folders = set(lakehouse.as_of(1).folders(SHIPMENTS))
    assert first_run_folders & set(folders) and first_run_folders - set(folders)


def test_compaction_preserves_live_rows_and_reads_prune_partitions(
    spark, lakehouse, odd, tmp_path, capsys
):
    compacted = Lakehouse(
        spark, lakehouse.store.compact_into(str(tmp_path)).root, lakehouse.specs
    )
    assert_matches_brute_force(control_totals(compacted), "publish_lakehouse", odd.data)
    assert_matches_brute_force(compacted.quarantine(), "failing_checks", odd.data)
    new_dir, old_dir = (
        f"{lake.store.root}/records/{SHIPMENTS}" for lake in (compacted, lakehouse)
    )
    n_live = lakehouse.read(SHIPMENTS).count()
    assert (
        spark.read.parquet(new_dir).count()
        == n_live
        < spark.read.parquet(old_dir).count()
    )
    with pytest.raises(ValueError, match="in use"):
        lakehouse.store.compact_into(str(tmp_path))

    # Corrupt a file in another cycle so the read fails unless that partition is pruned.
    next(Path(new_dir).glob("*/cycle_no=0/*/*.parquet")).write_bytes(b"not Parquet")
    quarter_df = compacted.read(SHIPMENTS, range(9, 12)).select(
        "load_id", "tab_name", "row_no"
    )
    assert_rows_equal(
        quarter_df, [row[:3] for row in gate.read_published_quarter(odd.data)]
    )
    quarter_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_payloads_are_parsed_once_and_partial_run_cannot_commit(spark, tmp_path):
    tables = Tables()
    tables.add_load(cycle_no=0)
    CASES["rate too high"].change(tables.add_load(cycle_no=1))
    inputs = read_inputs(spark, tables.write(tmp_path / "input"))
    original_conf = spark.conf.getAll
    checked = check_payloads(inputs)
    # Corrupt the raw tables so any attempt to re-read them fails.
    for table in PAYLOAD_TABLES:
        (tmp_path / f"input/{table}.parquet").write_bytes(b"not Parquet")

    verdicts_df = compute_checked_verdicts(checked)
    lakehouse = Lakehouse(spark, str(tmp_path / "output"), inputs.specs)
    with pytest.raises(RuntimeError, match="has not written"):
        lakehouse.commit(
            lakehouse.stage(checked, verdicts_df, inputs.specs.of_kind(EXCEL)),
            verdicts_df,
        )
    lakehouse.commit(lakehouse.stage(checked, verdicts_df), verdicts_df)
    assert (lakehouse.read(SHIPMENTS).count(), lakehouse.quarantine().count()) == (
        18,
        1,
    )
    assert spark.conf.getAll == original_conf
