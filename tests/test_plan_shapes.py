"""Tests for the physical plan properties that job performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from loadsluice.operators import spread
from loadsluice.quality import sketches
from loadsluice.quality.rows import audit_sample
from loadsluice.reports.measures import find_shipment_discrepancies
from loadsluice.sources import READERS, read_inputs
from loadsluice.store import Store
from loadsluice.validation.tally import tally_parts


@pytest.fixture
def plan_of(as_if_large, capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("kind", READERS)
def test_checks_use_codegen_within_jit_method_size_limit(spark, odd, plan_of, kind):
    tally_df = tally_parts([READERS[kind](read_inputs(spark, odd.folder))])
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast|SinglePartition", plan_of(tally_df)
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(tally_df, "codegen"))
    assert max(map(int, method_sizes)) < 8000


def test_validation_scans_workbook_rows_once(spark, odd, plan_of):
    tally_df = tally_parts([READERS["excel"](read_inputs(spark, odd.folder))])
    assert plan_of(tally_df).count("sheet_rows.parquet") == 1


def test_single_source_report_uses_predicate_pushdown_and_column_pruning(
    spark, odd, plan_of
):
    plan = plan_of(find_shipment_discrepancies(read_inputs(spark, odd.folder)))
    (scan,) = re.findall(
        r"sheet_rows\.parquet\]\n(PushedFilters.*\nReadSchema.*)", plan
    )
    assert "EqualTo(source_name,shipment_log)" in scan and "row_no" not in scan


def test_audit_sample_applies_partial_limit_before_shuffle(spark, odd, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(audit_sample(spark, odd.folder))
    )


def test_load_filter_uses_sort_merge_join_above_broadcast_threshold(
    spark, odd, plan_of, monkeypatch
):
    inputs = read_inputs(spark, odd.folder)
    loads_df = inputs["loads"].select("load_id")

    def get_plan() -> str:
        return plan_of(inputs.narrowed_to(loads_df)["sheet_rows"], "simple")

    assert re.findall(r"(\w+Join) .*LeftSemi", get_plan()) == ["BroadcastHashJoin"]
    monkeypatch.setattr(spread, "MAX_BROADCAST_ROWS", 10)
    assert re.findall(r"(\w+Join) .*LeftSemi", get_plan()) == ["SortMergeJoin"]


@pytest.mark.parametrize(
    "job", ["approx_distinct_keys", "approx_value_quantiles", "approx_placeholder_keys"]
)
def test_sketches_do_not_shuffle_raw_rows(spark, odd, plan_of, monkeypatch, job):
    monkeypatch.setattr(Store, "save", lambda _store, _table, df: df)
    plan = plan_of(getattr(sketches, job)(spark, odd.folder), "simple")
    sketch_input_plan = plan.rpartition("partial_")[2]
    assert plan.count("cells:array") == sketch_input_plan.count("cells:array") == 1
    assert "Exchange hashpartitioning" not in sketch_input_plan
