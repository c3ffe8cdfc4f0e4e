"""Tests that each run updates the stored tables atomically."""

from __future__ import annotations

from pathlib import Path

import pytest

from loadsluice.session import run_concurrently, materialize, own_scratch
from loadsluice.store import Store, Table
from tests.compare import assert_rows_equal

SCHEMA = "k string, v int"
APPEND_TABLE = Table("log", SCHEMA, partition_by=("k",))
UPSERT_TABLE = Table("keyed", SCHEMA, key=("k",))
OVERWRITE_TABLE = Table("replaced", SCHEMA, replaced=True)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


def build_writes_for_all_tables(spark, *rows) -> dict:
    return dict.fromkeys(
        [APPEND_TABLE, UPSERT_TABLE, OVERWRITE_TABLE],
        spark.createDataFrame(rows, SCHEMA),
    )


def test_write_supports_append_upsert_and_overwrite(spark, store):
    store.write(build_writes_for_all_tables(spark, ("a", 1), ("b", 1), (None, 1)))
    store.write(build_writes_for_all_tables(spark, ("b", None), (None, 2)))
    assert_rows_equal(
        store.read(APPEND_TABLE),
        [("a", 1), ("b", 1), (None, 1), ("b", None), (None, 2)],
    )
    assert_rows_equal(store.read(UPSERT_TABLE), [("a", 1), ("b", None), (None, 2)])
    assert_rows_equal(store.read(OVERWRITE_TABLE), [("b", None), (None, 2)])


def test_run_overwrites_only_tables_it_writes(spark, store):
    store.write(build_writes_for_all_tables(spark, ("a", 1)))
    store.save(UPSERT_TABLE, spark.createDataFrame([("b", 2)], SCHEMA))
    assert_rows_equal(store.read(OVERWRITE_TABLE), [("a", 1)])
    assert_rows_equal(
        store.save(OVERWRITE_TABLE, spark.createDataFrame([], SCHEMA)), []
    )


def test_uncommitted_run_leaves_tables_unchanged(spark, store):
    for expected in [], [("a", 1)]:
        uncommitted_run = store.begin()
        for table, df in build_writes_for_all_tables(spark, ("a", 9)).items():
            uncommitted_run.write(table, df)
            assert_rows_equal(store.read(table), expected)
        store.write(build_writes_for_all_tables(spark, ("a", 1)))


def test_failed_write_commits_no_tables(spark, store):
    failing_df = spark.range(1).selectExpr(
        "'a' AS k", "int(raise_error('made-up failure')) AS v"
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.write(
            build_writes_for_all_tables(spark, ("a", 1)) | {UPSERT_TABLE: failing_df}
        )
    assert_rows_equal(store.read(APPEND_TABLE), [])


def test_commit_fails_after_concurrent_commit(spark, store):
    stale_run = store.begin()
    store.write(build_writes_for_all_tables(spark, ("a", 1)))
    with pytest.raises(RuntimeError, match="another run"):
        stale_run.commit()


def test_automatic_and_manual_compaction_merge_folders_and_preserve_rows(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("loadsluice.store.MERGE_FOLDERS", 2)
    rows = [("ab"[i % 2], i) for i in range(6)]
    for row in rows:
        store.write(build_writes_for_all_tables(spark, row))
    compacted_store = store.compact_into(str(tmp_path / "copy"))
    for target, n_folders in (store, 2), (compacted_store, 1):
        assert_rows_equal(target.read(APPEND_TABLE), rows)
        assert_rows_equal(target.read(UPSERT_TABLE), rows[-2:])
        assert (
            len(target.snapshot().folders(UPSERT_TABLE))
            == len(target.snapshot().folders(APPEND_TABLE))
            == n_folders
        )
    assert_rows_equal(store.snapshot(3).read(UPSERT_TABLE), rows[1:3])


def test_run_deletes_only_its_own_scratch_files(spark):
    outer_df = materialize(spark.range(1))
    with own_scratch(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: materialize(spark.range(1)).inputFiles()[0]]
        )
    assert (
        outer_df.count() == 1 and not Path(scoped_file.removeprefix("file:")).exists()
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (scratch_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_file
