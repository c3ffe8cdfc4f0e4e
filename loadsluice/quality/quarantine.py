"""Quarantine analysis: failure causes, responsible teams and time to resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadsluice.functions.cycles import hours_between
from loadsluice.functions.sql import literal, percent
from loadsluice.operators.spread import with_preceding_aggregates
from loadsluice.session import materialize, new_scratch_path
from loadsluice.sources import PART, Workbooks, read_inputs
from loadsluice.sources.loads import ARRIVAL_ORDER, LOAD_COLUMNS, DIVISION_CYCLE_KEY
from loadsluice.specs import Specs, per_source
from loadsluice.store import Store, Table
from loadsluice.validation.findings import flag_duplicate_keys
from loadsluice.validation.rules import rule_check_name, check_rows, rule_field_name
from loadsluice.validation.tally import count_findings
from loadsluice.validation.verdicts import judge

REJECTED_ROWS = Table(
    "rejected_rows",
    """load_id bigint, source_name string, tab_name string, row_no bigint, owner_team string,
    raw_cells array<string>, reasons array<string>""",
    partition_by=("owner_team", "source_name"),
    replaced=True,
    position="row_no",
)


def quarantine_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank quarantine causes by loads affected, and count loads where each is the only cause."""
    cause_key = ["source_name", "check_name", "field_name"]
    causes_expr = (
        f"transform(causes, c -> array({', '.join(f'c.{name}' for name in cause_key)}))"
    )
    return (
        judge(read_inputs(spark, folder))
        .selectExpr("*", f"size(array_distinct({causes_expr})) = 1 AS is_sole")
        .selectExpr("load_id", "division_id", "is_sole", "inline(causes)")
        .groupBy(*cause_key, "load_id", "division_id", "is_sole")
        .agg(expr("sum(n_findings) AS n_findings"))
        .groupBy(*cause_key)
        .agg(
            expr("sum(n_findings) AS n_findings"),
            expr("count(*) AS n_loads"),
            expr("count(DISTINCT division_id) AS n_divisions"),
            expr("count_if(is_sole) AS n_sole_cause"),
        )
        # The specs bound the number of causes, so an unpartitioned window is safe.
        .selectExpr("*", "rank() OVER (ORDER BY n_loads DESC) AS cause_rank")
    )


def quarantine_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Link each quarantined load to the published load that fixed it and the interim fallback."""
    verdicts = materialize(
        judge(read_inputs(spark, folder)).select(*LOAD_COLUMNS, "published")
    )
    history = with_preceding_aggregates(
        verdicts,
        DIVISION_CYCLE_KEY,
        order=["opened_at", "load_id"],
        n_before=("sum", "1"),
        n_published_before=("sum", "int(published)"),
        fallback=("max", f"if(published, {ARRIVAL_ORDER}, NULL)"),
    ).fillna(0, ["n_before", "n_published_before"])
    # A quarantined load and the next published load have the same `n_published_before`.
    join_key = [*DIVISION_CYCLE_KEY, "n_published_before"]
    fix_expr = "struct(load_id, opened_at, n_before) AS fix"
    fixes = history.where("published").selectExpr(*join_key, fix_expr)
    return (
        history.where("NOT published")
        .join(fixes, join_key, "left")
        .selectExpr(
            "load_id",
            *DIVISION_CYCLE_KEY,
            "fix.load_id AS fixed_by_load_id",
            f"{hours_between('opened_at', 'fix.opened_at')} AS hours_to_fix",
            "fix.n_before - n_before - 1 AS n_held_between",
            "fallback.load_id AS fallback_load_id",
        )
    )


def source_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute failure counts and the first-pass rate per source, owner team and cycle."""
    inputs = read_inputs(spark, folder)
    n_findings = count_findings("filter(causes, c -> c.source_name = source_name)")
    return (
        judge(inputs)
        .selectExpr(
            *LOAD_COLUMNS,
            "causes",
            f"explode({literal(inputs.specs.names)}) AS source_name",
        )
        .selectExpr(*LOAD_COLUMNS, "source_name", f"{n_findings} AS n")
        .groupBy("source_name", *DIVISION_CYCLE_KEY)
        .agg(
            expr("count(*) AS n_loads"),
            expr("count_if(n > 0) AS n_failed"),
            expr("sum(n) AS n_findings"),
            expr(f"min_by(n, {ARRIVAL_ORDER}) = 0 AS passed_first"),
        )
        .groupBy(
            "source_name",
            "cycle_no",
            expr(f"{_owner_team_expr(inputs.specs)} AS owner_team"),
        )
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_loads", "n_failed", "n_findings")
            ),
            expr(f"{percent('count_if(passed_first)', 'count(*)')} AS first_pass_pct"),
        )
    )


def publication_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each division's consecutive months with no published load (quarantined or unsent)."""
    last_published_cycle = """max(if(covered, cycle_no, NULL)) OVER (PARTITION BY division_id
        ORDER BY cycle_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        judge(read_inputs(spark, folder))
        .groupBy(*DIVISION_CYCLE_KEY)
        .agg(expr("any(published) AS covered"))
        .selectExpr("*", f"{last_published_cycle} AS covered_before")
        # Each group is a run of quarantined cycles plus the published cycle that ends it, if any.
        .groupBy("division_id", "covered_before")
        .agg(
            expr("coalesce(covered_before + 1, min(cycle_no)) AS first_cycle"),
            expr("max(cycle_no - int(covered)) AS last_cycle"),
            expr("count_if(NOT covered) AS n_held_cycles"),
        )
        .where("first_cycle <= last_cycle")
        .selectExpr(
            "* EXCEPT (covered_before)",
            "last_cycle - first_cycle + 1 - n_held_cycles AS n_unsent_cycles",
        )
    )


def rejected_rows_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write rejected workbook rows with raw cells and all failure reasons, by team and source."""
    inputs = read_inputs(spark, folder)
    workbooks = Workbooks(inputs)
    checked_rows = flag_duplicate_keys(check_rows(workbooks, all_texts=True))
    invalid_rows = materialize(checked_rows.where("size(broken) > 0"))
    reason_expr = f"concat_ws(':', {rule_check_name('rule')}, {rule_field_name('rule', workbooks.sources)})"
    rejected = workbooks.place(
        invalid_rows, workbooks.readable(), numbered=False
    ).selectExpr(
        *PART,
        "row_no",
        f"{_owner_team_expr(inputs.specs)} AS owner_team",
        f"slice(texts, 2, {len(workbooks.positions)}) AS raw_cells",
        f"sort_array(transform(broken, rule -> {reason_expr})) AS reasons",
    )
    return Store(spark, output or new_scratch_path(spark, "rejected")).save(
        REJECTED_ROWS, rejected
    )


def _owner_team_expr(specs: Specs) -> str:
    return per_source(specs, lambda source: literal(source.owner_team))
