"""Tests for the command-line interface."""

from __future__ import annotations

import shutil

import pytest

from loadsluice.__main__ import main
from tests.compare import assert_matches_brute_force


def test_list_describes_jobs(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert "run gate_loads\n    Gate every load" in listing
    assert "stream claim_intake" in listing


def test_run_persists_tables_and_writes_result(spark, odd, tmp_path):
    output_dir = str(tmp_path / "output")
    result_dir = str(tmp_path / "result")
    main(["run", "vendor_history", odd.folder, output_dir, "--result", result_dir])
    assert_matches_brute_force(
        spark.read.parquet(result_dir), "vendor_history", odd.data
    )
    assert (tmp_path / "output/vendor_history").is_dir()


def test_job_that_writes_tables_requires_output_folder(odd):
    with pytest.raises(SystemExit, match="needs an output folder"):
        main(["run", "gate_loads", odd.folder])


def test_stream_processes_available_data_and_prints_result(odd, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{odd.folder}/deliveries.parquet", tmp_path / "landing")
    landing = f"deliveries={tmp_path / 'landing'}"
    main(
        [
            "stream",
            "load_completeness",
            odd.folder,
            str(tmp_path / "out"),
            "--landing",
            landing,
        ]
    )
    assert "on_time" in capsys.readouterr().out
