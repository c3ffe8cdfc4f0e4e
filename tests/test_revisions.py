"""Tests that load releases and withdrawals are idempotent and persist when the gate is rerun."""

from __future__ import annotations

import pytest

from loadsluice.plans.gate import run_gate
from loadsluice.plans.revisions import (
    relaxed_specs,
    release_quarantined_loads,
    withdraw_loads,
)
from loadsluice.sources import read_inputs
from tests.brute_force.data import CLAIMS, SHIPMENTS
from tests.builders import Tables
from tests.compare import assert_rows_equal


def test_releases_and_withdrawals_update_live_load_for_month(spark, tmp_path):
    tables = Tables()
    oldest_load, valid_load, latest_load = (
        tables.add_load(hours_late=hours) for hours in (1, 2, 3)
    )
    for load in oldest_load, latest_load:
        load.tabs[SHIPMENTS, "IT"].rows[0][1] = None
    strict_inputs = read_inputs(spark, tables.write(tmp_path / "input"))
    output_dir = str(tmp_path / "output")
    relaxed_inputs = strict_inputs.with_specs(relaxed_specs(strict_inputs.specs))
    lakehouse = run_gate(strict_inputs, output_dir)

    def build_withdrawals(*loads):
        rows = [(load.load_id, "wrong month") for load in loads]
        return spark.createDataFrame(rows, "load_id bigint, reason string")

    def assert_state(n_runs: int, *live_loads) -> None:
        assert lakehouse.store.n_runs() == n_runs
        for df in (
            lakehouse.read(SHIPMENTS),
            lakehouse.read(CLAIMS),
            lakehouse.live_loads(),
        ):
            assert_rows_equal(
                df.select("load_id").distinct(),
                [(load.load_id,) for load in live_loads],
            )

    for _ in range(2):
        release_quarantined_loads(relaxed_inputs, output_dir)
        assert_state(2, latest_load)
    with pytest.raises(RuntimeError, match="can't be restored"):
        withdraw_loads(
            strict_inputs, output_dir, build_withdrawals(valid_load, latest_load)
        )
    for _ in range(2):
        withdraw_loads(
            relaxed_inputs, output_dir, build_withdrawals(valid_load, latest_load)
        )
        assert_state(3, oldest_load)
    withdraw_loads(relaxed_inputs, output_dir, build_withdrawals(oldest_load))
    run_gate(relaxed_inputs, output_dir)
    assert_state(4)
    assert lakehouse.verdicts().where("published").count() == 1
    assert lakehouse.quarantine().count() == 2
