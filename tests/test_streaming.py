"""Tests that streaming jobs match the batch result across restarts and a crash after a write."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadsluice.operators.spread import join_groups
from loadsluice.session import new_scratch_path
from loadsluice.sources import read_inputs
from loadsluice.streaming import notices, payloads
from loadsluice.streaming.job import StreamJob, read_stream
from tests.brute_force.data import SHIPMENTS
from tests.builders import Tables
from tests.compare import assert_matches_brute_force, assert_rows_equal
from tests.side_by_side import run_concurrently

JOBS = {
    "stream_ingest": (notices.continuous_ingest, ["deliveries"]),
    "stream_gate": (notices.continuous_gate, ["deliveries"]),
    "stream_load_completeness": (notices.load_completeness, ["deliveries"]),
    "stream_daily_arrivals": (notices.daily_arrivals, ["deliveries"]),
    "stream_claim_intake": (payloads.claim_intake, ["claim_lines"]),
    "stream_plant_totals": (payloads.plant_totals, ["sheet_rows"]),
    "stream_reconciliation": (
        payloads.early_reconciliation,
        ["sheet_rows", "csv_files"],
    ),
    "stream_duplicate_alerts": (payloads.duplicate_alerts, ["sheet_rows"]),
}


class StreamHarness:
    """Writes input rows to landing directories and builds a new streaming job for each run."""

    def __init__(self, spark, input_dir: str, root: Path, name: str):
        self.spark = spark
        self.folder = input_dir
        self.root = root
        self.make_job, self.tables = JOBS[name]
        for table in self.tables:
            (root / table).mkdir()

    def rows(self, table: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{table}.parquet")

    def land(self, table: str, rows: pa.Table) -> None:
        landing_dir = self.root / table
        pq.write_table(
            rows, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )

    def job(self) -> StreamJob:
        streams = {
            t: read_stream(self.spark, str(self.root / t), t) for t in self.tables
        }
        inputs = read_inputs(self.spark, self.folder).with_tables(**streams)
        return self.make_job(inputs, str(self.root / "output"))


def crash_after_writing(job: StreamJob) -> None:
    def write_then_fail(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, handle=write_then_fail).catch_up()


def run_with_crash_recovery(spark, input_dir: str, root: Path, name: str):
    """Process half the input, crash on the rest, recover, then restart with no new input."""
    harness = StreamHarness(spark, input_dir, root, name)
    remaining_rows = {}
    for table in harness.tables:
        rows = harness.rows(table)
        if name == "stream_ingest":
            rows = rows.sort_by(
                [("landed_at", "ascending"), ("delivery_id", "ascending")]
            )
        if name == "stream_gate":
            rows = rows.sort_by([("landed_at", "descending")])
        midpoint = len(rows) // 2
        harness.land(table, rows[:midpoint])
        remaining_rows[table] = (
            rows[midpoint - 20 :] if table == "deliveries" else rows[midpoint:]
        )
    harness.job().catch_up()

    for table, rows in remaining_rows.items():
        harness.land(table, rows)
    crash_after_writing(harness.job())
    harness.job().catch_up()

    idle_job = harness.job()
    n_runs = idle_job.store.n_runs()
    idle_job.catch_up()
    assert idle_job.store.n_runs() == n_runs
    return idle_job.result()


@pytest.fixture(scope="module")
def outcomes(request, spark, odd, tmp_path_factory):
    roots = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    return run_concurrently(
        request, lambda n: run_with_crash_recovery(spark, odd.folder, roots[n], n)
    )


@pytest.mark.parametrize("name", JOBS)
def test_crash_recovery_does_not_lose_or_duplicate_rows(outcomes, odd, name):
    assert_matches_brute_force(outcomes[name].result(), name, odd.data)


def test_alert_on_partial_total_clears_when_remaining_rows_arrive(spark, tmp_path):
    tables = Tables()
    tables.add_load()
    harness = StreamHarness(
        spark, tables.write(tmp_path / "input"), tmp_path, "stream_reconciliation"
    )
    rows = harness.rows("sheet_rows").sort_by("row_no")
    steps = [
        ("sheet_rows", rows[:24], []),
        ("csv_files", harness.rows("csv_files"), [(True,)] * 3),
        ("sheet_rows", rows[24:], [(False,)] * 3),
    ]
    for table, new_rows, expected_alerts in steps:
        harness.land(table, new_rows)
        job = harness.job()
        job.catch_up()
        assert_rows_equal(
            job.result().where(f"source_name = '{SHIPMENTS}'").select("alert"),
            expected_alerts,
        )


def test_cluster_mode_stores_state_on_disk_and_restores_session_conf(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr("loadsluice.streaming.job.is_local", lambda _: False)
    name = "stream_load_completeness"
    original_conf = spark.conf.getAll
    result_df = run_with_crash_recovery(spark, odd.folder, tmp_path, name)
    assert_matches_brute_force(result_df, name, odd.data)
    assert any(tmp_path.glob("output/_checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_micro_batches_clean_up_scratch_files(spark, odd, tmp_path):
    harness = StreamHarness(spark, odd.folder, tmp_path, "stream_ingest")
    harness.land("deliveries", harness.rows("deliveries")[:5])
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    job = harness.job()
    job.catch_up()
    assert job.result().count() and set(scratch_dir.iterdir()) == paths_before


def test_stream_static_join_handles_tables_above_broadcast_threshold(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr("loadsluice.operators.spread.MAX_BROADCAST_ROWS", 0)
    name = "stream_daily_arrivals"
    result_df = run_with_crash_recovery(spark, odd.folder, tmp_path, name)
    assert_matches_brute_force(result_df, name, odd.data)


def test_stream_static_join_does_not_broadcast_small_files_above_row_limit(
    spark, odd, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("loadsluice.operators.spread.MAX_BROADCAST_ROWS", 0)
    harness = StreamHarness(spark, odd.folder, tmp_path, "stream_daily_arrivals")
    harness.land("deliveries", harness.rows("deliveries"))
    stream_df = read_stream(spark, str(tmp_path / "deliveries"), "deliveries")
    joined_df = join_groups(stream_df, spark.range(100).toDF("load_id"), ["load_id"])
    writer = joined_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_duplicate_alerts_store_state_on_disk_in_local_mode(spark, odd, tmp_path):
    harness = StreamHarness(spark, odd.folder, tmp_path, "stream_duplicate_alerts")
    harness.land("sheet_rows", harness.rows("sheet_rows"))
    harness.job().catch_up()
    assert any(tmp_path.glob("output/_checkpoint/state/**/*.changelog"))
