"""Aggregate the finding counts that verdicts need in one payload scan, without listing each finding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.functions.sql import struct
from loadsluice.session import materialize_each, union
from loadsluice.sources import PART, Reader
from loadsluice.specs import SourceSpec
from loadsluice.validation.checked import CheckedPayloads
from loadsluice.validation.rules import (
    DUPLICATE_KEY_RULE,
    rule_check_name,
    check_rows,
    rule_field_name,
)


def cause_struct(
    check_name: str,
    detail: str = "NULL",
    field_name: str = "NULL",
    n_findings: str = "1",
    source_name: str = "source_name",
    tab_name: str = "tab_name",
    bound: str = "NULL",
    measured: str = "NULL",
) -> str:
    """Build a struct summarizing the findings for one check, field and part from SQL expressions.

    Part-level findings include a `detail`. Row-level findings are only counted.
    """
    return struct(
        source_name=source_name,
        tab_name=tab_name,
        field_name=f"string({field_name})",
        check_name=check_name,
        detail=f"string({detail})",
        n_findings=f"bigint({n_findings})",
        bound=f"double({bound})",
        measured=f"double({measured})",
    )


def count_findings(causes: str) -> str:
    """Return a SQL expression that sums `n_findings` over an array of causes."""
    return f"aggregate({causes}, 0L, (n, cause) -> n + cause.n_findings)"


def tally_parts(
    readers: list[Reader], *extra_builders: Callable[[], DataFrame]
) -> DataFrame:
    """Return one row per part with `is_readable`, `causes`, `n_records`, `sheet_total` and `sor_total`.

    `extra_builders` supply additional facts: rows keyed by `PART` with `faults` or a `sor_total`.
    The result is partitioned by load. Its row count per load is bounded by the specs, regardless
    of the load's size.
    """
    sources = [source for reader in readers for source in reader.sources]
    builders = [
        *(
            lambda r=reader: _build_facts(check_rows(r), r.parts())
            for reader in readers
        ),
        *extra_builders,
    ]
    facts = (
        materialize_each(readers[0].inputs.spark, builders)
        if builders[1:]
        else builders[0]()
    )
    return _aggregate_facts(facts, sources)


def tally_checked(checked: CheckedPayloads, *extra_facts: DataFrame) -> DataFrame:
    """Return the same summary as `tally_parts` for payloads that have already been checked."""
    hot_predicate = checked.is_hot or "false"
    small_part_facts = _count_small_part_facts(
        checked.rows.where(f"NOT {hot_predicate}")
    )
    remaining_facts = _build_facts(checked.rows.where(hot_predicate), checked.parts)
    return _aggregate_facts(
        union([small_part_facts, remaining_facts, *extra_facts]), checked.sources
    )


def _aggregate_facts(facts: DataFrame, sources: list[SourceSpec]) -> DataFrame:
    row_cause = cause_struct(
        rule_check_name("broken.rule"),
        field_name=rule_field_name("broken.rule", sources),
        n_findings="broken.n",
    )
    part_cause = cause_struct("fault.check_name", "fault.detail", "fault.field_name")
    return (
        facts.repartition("load_id")
        .groupBy(*PART)
        .agg(
            expr("count(faults) > 0 AS is_delivered"),
            expr("flatten(collect_list(faults)) AS faults"),
            expr("collect_list(if(n > 0, struct(rule, n), NULL)) AS broken_rules"),
            expr("coalesce(sum(n_records), 0) AS n_records"),
            expr("coalesce(sum(total), 0D) AS sheet_total"),
            expr("max(sor_total) AS sor_total"),
        )
        .where("is_delivered")
        .selectExpr(
            *PART,
            "size(faults) = 0 AS is_readable",
            f"""if(size(faults) = 0, transform(broken_rules, broken -> {row_cause}),
                transform(faults, fault -> {part_cause})) AS causes""",
            "if(size(faults) = 0, n_records, 0) AS n_records",
            "if(size(faults) = 0, sheet_total, NULL) AS sheet_total",
            "sor_total",
        )
    )


def _build_facts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Count violations in the checked `rows` per part and rule as `n`, and union them with `parts`.

    Each row is counted once per violated rule, and once by key with a null rule. The latter also
    gives the part's totals. Map-side aggregation collapses hot keys before the shuffle.
    """
    counts = (
        rows.selectExpr(
            *PART, "key", "canonical", "explode(array_append(broken, NULL)) AS rule"
        )
        .groupBy(*PART, "rule", expr("if(rule IS NULL, key, NULL) AS key"))
        .agg(expr("count(*) AS n"), expr("sum(canonical) AS total"))
        .groupBy(*PART, expr(f"coalesce(rule, '{DUPLICATE_KEY_RULE}') AS rule"))
        .agg(
            expr("sum(if(rule IS NULL AND n = 1, 0, n)) AS n"),
            expr("sum(if(rule IS NULL, n, 0)) AS n_records"),
            expr("sum(if(rule IS NULL, total, NULL)) AS total"),
            expr("double(NULL) AS sor_total"),
        )
    )
    return union([counts, parts])


def _count_small_part_facts(rows: DataFrame) -> DataFrame:
    """Compute the `_build_facts` counts for parts that fit in one task, shuffling each as a key array."""
    adjacent_duplicate_count = """transform(array(sort_array(keys)), sorted -> size(filter(sorted,
        (key, i) -> key = get(sorted, i - 1) OR key = get(sorted, i + 1))))[0]"""
    n_duplicates = f"""if(n_records - size(keys) > 1, n_records - size(keys), 0)
        + if(keys_differ, 0, {adjacent_duplicate_count})"""
    key_fact = struct(
        rule=f"'{DUPLICATE_KEY_RULE}'",
        n=n_duplicates,
        n_records="n_records",
        total="total",
    )
    n_violations = "bigint(size(broken) - size(array_remove(broken, rule)))"
    rule_fact = struct(
        rule="rule", n=n_violations, n_records="0L", total="double(NULL)"
    )
    rule_facts = f"transform(array_distinct(broken), rule -> {rule_fact})"
    return (
        rows.selectExpr(
            *PART, "key", "canonical", "if(size(broken) > 0, broken, NULL) AS broken"
        )
        .groupBy(*PART)
        .agg(
            expr("count(*) AS n_records"),
            expr("sum(canonical) AS total"),
            expr("collect_list(key) AS keys"),
            expr("flatten(collect_list(broken)) AS broken"),
        )
        .selectExpr("*", "size(array_distinct(keys)) = size(keys) AS keys_differ")
        .selectExpr(*PART, f"inline(concat(array({key_fact}), {rule_facts}))")
    )
