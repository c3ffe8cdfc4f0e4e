"""Tests that workbook rows and tabs per task stay bounded for any table size or file layout."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from loadsluice.operators import spread
from loadsluice.quality import sketches
from loadsluice.quality.rows import audit_sample
from loadsluice.sources import Workbooks, read_inputs
from tests import accuracy
from tests.brute_force import Data
from tests.brute_force.data import SHIPMENTS
from tests.builders import Tables
from tests.compare import assert_matches_brute_force, assert_rows_equal, rows_of

HUGE_TAB_ROWS = 4 * spread.BLOCK_ROWS


@pytest.fixture(scope="module")
def bulk(spark, tmp_path_factory) -> Data:
    """Build a skewed dataset with one file per table and nearly all rows in a single tab."""
    tables = Tables()
    tables.add_load(cycle_no=0).tabs[SHIPMENTS, "NL"].spacing = 10**12
    tables.add_load(cycle_no=1).tabs[SHIPMENTS, "IT"].rows = [
        [f"A{i}" if i % 3 else "n/a", "IT", "1", "2", "kg"]
        for i in range(HUGE_TAB_ROWS)
    ]
    return Data(tables.write(tmp_path_factory.mktemp("bulk")))


@pytest.fixture
def results_of(monkeypatch):
    """Return a helper that spies on a function and records its return values in a list."""

    def spy(target, name: str) -> list:
        def wrapper(*args, **kwargs):
            results.append(original_fn(*args, **kwargs))
            return results[-1]

        results, original_fn = [], getattr(target, name)
        monkeypatch.setattr(target, name, wrapper)
        return results

    return spy


def get_max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("job", ["approx_placeholder_keys", "approx_distinct_keys"])
def test_sketches_split_large_single_file_tab_across_partitions(
    spark, bulk, results_of, monkeypatch, job
):
    monkeypatch.setattr(spread, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", HUGE_TAB_ROWS // 16)
    record_dfs = results_of(Workbooks, "records")
    getattr(accuracy, job)(rows_of(getattr(sketches, job)(spark, bulk.folder)), bulk)
    assert get_max_partition_size(*record_dfs) < HUGE_TAB_ROWS / 4


def test_tab_to_load_join_parallelism_scales_with_tab_count(spark, odd, monkeypatch):
    inputs = read_inputs(spark, odd.folder)
    workbooks = Workbooks(inputs)
    loads_df = inputs["loads"].select("load_id", "cycle_no")
    expected = rows_of(workbooks.readable().join(loads_df, "load_id"))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", len(expected) // 20)
    assert get_max_partition_size(workbooks.readable(loads_df)) < len(expected) / 5
    assert_rows_equal(workbooks.readable(loads_df), expected)


def test_audit_sample_splits_large_single_file_tab_across_tasks(
    spark, bulk, monkeypatch
):
    def counting_sha2(text, _bits):
        hash_calls_per_task.add(Counter([TaskContext.get().taskAttemptId()]))
        return sha256(text.encode()).hexdigest()

    hash_calls_per_task = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    session = spark.newSession()
    session.udf.register("sha2", counting_sha2)
    monkeypatch.setattr(spread, "BLOCK_ROWS", 100)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", HUGE_TAB_ROWS // 16)
    assert_matches_brute_force(audit_sample(session, bulk.folder), "audit_sample", bulk)
    assert max(hash_calls_per_task.value.values()) < HUGE_TAB_ROWS / 4
