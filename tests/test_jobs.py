"""Tests that compare each batch job with an independent implementation on the edge-case tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

import loadsluice
from loadsluice.catalog import discover_batch_jobs
from loadsluice.sources.tables import SCHEMAS
from tests import accuracy
from tests.brute_force import expected_rows, has_brute_force
from tests.compare import (
    assert_schema_matches,
    assert_matches_brute_force,
    assert_rows_equal,
    rows_of,
)
from tests.side_by_side import run_concurrently

JOBS = discover_batch_jobs()
SQL_FILES = {
    path.stem: path for path in Path(loadsluice.__file__).parent.rglob("*.sql")
}
# These have no single correct output; test_drafts_and_repairs.py checks them against ground truth.
HEURISTIC_JOBS = {"infer_source_spec", "propose_payload_repairs"}


@pytest.fixture(scope="module")
def runs(request, spark, odd):
    return run_concurrently(request, lambda name: JOBS[name](spark, odd.folder))


@pytest.mark.parametrize("name", list(filter(has_brute_force, JOBS)))
def test_matches_brute_force(runs, odd, name):
    assert expected_rows(name, odd.data), "the odd tables give this job nothing to find"
    assert_matches_brute_force(runs[name].result(), name, odd.data)


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(accuracy, name)])
def test_estimates_within_bounds(runs, odd, name):
    assert_schema_matches(runs[name].result(), name)
    rows = rows_of(runs[name].result())
    assert rows
    getattr(accuracy, name)(rows, odd.data)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_matches_sql(request, spark, odd, name, tables):
    folder = odd.folder if tables == "odd" else request.getfixturevalue("sample_folder")
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        relation = conn.sql(SQL_FILES[name].read_text())
        columns = relation.columns
        expected = relation.fetchall()
    result_df = JOBS[name](spark, folder)
    assert expected or tables == "sample"
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)


def test_all_jobs_are_tested():
    tested = {name for name in JOBS if has_brute_force(name) or hasattr(accuracy, name)}
    assert set(JOBS) == tested | set(SQL_FILES) | HEURISTIC_JOBS
