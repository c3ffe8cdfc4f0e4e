"""Tests that incremental jobs produce the same tables however the input is split across runs."""

from __future__ import annotations

from pathlib import Path

from loadsluice.plans.audit import read_audit, run_audit
from loadsluice.plans.gated_increment import DECISIONS, run_gated_increment
from loadsluice.plans.ingest import INGEST_LOG, WATERMARKS, run_ingest
from loadsluice.sources import read_inputs
from loadsluice.sources.loads import FIRST_YEAR_END, filter_opened_before
from loadsluice.sources.signatures import compute_payload_signatures
from loadsluice.sources.tables import PAYLOAD_TABLES, SCHEMAS
from loadsluice.vendors.directory import VENDOR_MASTER, read_vendor_master
from tests.brute_force.data import DOWNTIME
from tests.brute_force.parsing import contents
from tests.builders import Tables
from tests.compare import assert_matches_brute_force, assert_rows_equal


def test_incremental_ingest_persists_watermarks_and_signatures(spark, odd, tmp_path):
    inputs = read_inputs(spark, odd.folder)
    early_df = inputs["deliveries"].where(
        "landed_at < TIMESTAMP '2024-12-02 09:00:00Z'"
    )
    run_ingest(inputs.with_tables(deliveries=early_df), str(tmp_path))
    run_ingest(inputs, str(tmp_path))
    store = run_ingest(inputs, str(tmp_path))

    assert store.n_runs() == 2
    assert_matches_brute_force(store.read(INGEST_LOG), "incremental_ingest", odd.data)
    assert_matches_brute_force(store.read(WATERMARKS), "watermark_upsert", odd.data)
    signatures = {
        (p.load_id, p.source_name): p.signature
        for p in compute_payload_signatures(inputs).collect()
    }
    assert signatures.keys() == contents(odd.data).keys()
    for row in store.read(WATERMARKS).collect():
        assert row.last_content_hash == signatures.get(
            (row.last_load_id, row.source_name)
        )


def corrupt_data_pages(path: Path) -> None:
    """Corrupt a Parquet file's data but keep its footer, so it can be skipped but not read."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )


def test_small_run_skips_previously_ingested_payloads(spark, tmp_path):
    for i, load_id in enumerate([50, 70, 60]):
        tables = Tables()
        tables.add_load(cycle_no=i).load_id = load_id
        inputs = read_inputs(spark, tables.write(tmp_path / f"batch{i}"))
        history = {
            table: spark.read.schema(SCHEMAS[table]).parquet(
                f"{tmp_path}/batch*/{table}.parquet"
            )
            for table in PAYLOAD_TABLES
        }
        store = run_ingest(inputs.with_tables(**history), str(tmp_path / "output"))
        for table in PAYLOAD_TABLES:
            corrupt_data_pages(tmp_path / f"batch{i}/{table}.parquet")
    assert store.read(INGEST_LOG).where("rows_new > 0").count() == 3 * 9


def test_gated_increment_resumes_from_stored_watermarks(spark, odd, tmp_path):
    inputs = read_inputs(spark, odd.folder)
    run_gated_increment(filter_opened_before(inputs, FIRST_YEAR_END), str(tmp_path))
    lakehouse = run_gated_increment(inputs, str(tmp_path))
    decisions_df = lakehouse.store.read(DECISIONS)

    assert_matches_brute_force(decisions_df, "gated_incremental_load", odd.data)
    tables_by_result = {
        "published": lakehouse.read(DOWNTIME),
        "held": lakehouse.quarantine(),
    }
    for result, df in tables_by_result.items():
        assert_rows_equal(
            df.join(decisions_df, "load_id").select("result").distinct(), [(result,)]
        )


def test_existing_audit_entry_is_unchanged_by_stricter_specs(spark, tmp_path):
    tables = Tables()
    first = tables.add_load(cycle_no=0)
    second = tables.add_load(cycle_no=20)
    inputs = read_inputs(spark, tables.write(tmp_path / "input"))
    output_dir = str(tmp_path / "audit")
    stricter_specs = inputs.specs.with_field(
        DOWNTIME, "Downtime: Duration", max_value=0
    )

    run_audit(filter_opened_before(inputs, FIRST_YEAR_END), output_dir)
    run_audit(inputs.with_specs(stricter_specs), output_dir)

    assert_rows_equal(
        read_audit(spark, output_dir).select("load_id", "audit_table", "n_failing"),
        [
            (first.load_id, "published_loads", None),
            (second.load_id, "quarantined_loads", 18),
        ],
    )


def test_vendor_upsert_is_independent_of_arrival_order(spark, odd, tmp_path):
    inputs = read_inputs(spark, odd.folder)
    for predicate in "cycle_no >= 2", "cycle_no = 0", "true":
        loads_df = inputs["loads"].where(predicate)
        store = VENDOR_MASTER.upsert(inputs.with_tables(loads=loads_df), str(tmp_path))
    assert_matches_brute_force(
        read_vendor_master(store), "vendor_master_upsert", odd.data
    )
