"""Tests for a bulk load whose tab, fixed-width file and API pull each span many blocks."""

from __future__ import annotations

import pytest

from loadsluice.catalog import discover_batch_jobs
from loadsluice.operators import spread
from loadsluice.operators.chains import MAX_SHORT_CHAIN_ROWS
from tests.brute_force import Data
from tests.brute_force.data import SHIPMENTS
from tests.builders import Tables, claim, page, rate
from tests.compare import assert_matches_brute_force
from tests.side_by_side import run_concurrently


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Data:
    """Build a dataset with a skewed bulk load.

    A third of the load's rows, lines and rates share one key. One tab is very sparse.
    """
    tables = Tables()
    tables.add_load(cycle_no=0)
    bulk_load = tables.add_load(cycle_no=1)
    bulk_load.tabs[SHIPMENTS, "IT"].rows = [
        (
            [f"A{i}" if i % 3 else None, "IT", "1", str(i % 977 - 1), "kg"]
            if i % 50
            else []
        )
        for i in range(3 * spread.BLOCK_ROWS)
    ]
    bulk_load.tabs[SHIPMENTS, "NL"].rows = bulk_load.tabs[SHIPMENTS, "IT"].rows[:5000]
    bulk_load.tabs[SHIPMENTS, "NL"].spacing = 10**12
    bulk_load.lines = [claim(i if i % 3 else 0) for i in range(300)]
    cursors = [10 * i for i in range(MAX_SHORT_CHAIN_ROWS + 1)]
    bulk_load.responses = [
        (cursor, 200, page([rate(cursor), rate(cursor + 1), rate(-1)], next_cursor))
        for cursor, next_cursor in zip(cursors, [*cursors[1:], None])
    ]
    return Data(tables.write(tmp_path_factory.mktemp("bulk")))


@pytest.fixture(scope="module")
def runs(request, spark, data):
    jobs = discover_batch_jobs()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spread, "MAX_WINDOW_ROWS", 200)
        return run_concurrently(request, lambda name: jobs[name](spark, data.folder))


@pytest.mark.parametrize(
    "name", ["sheet_records", "validate_workbooks", "validate_claims", "validate_rates"]
)
def test_matches_brute_force(runs, data, name):
    assert_matches_brute_force(runs[name].result(), name, data)
