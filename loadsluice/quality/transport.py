"""Transport checks: delivery notice reconciliation and rate-limit compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import literal, is_in
from loadsluice.operators.spread import with_preceding_aggregates
from loadsluice.session import union
from loadsluice.sources import PAYLOAD, read_inputs


def unmatched_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each load's expected sources with its delivery notices and stored payloads.

    A payload without a notice is never ingested and blocks streaming validation of its load. A
    notice without a payload advances the high-water mark with no rows. Data from an unknown load
    or an undeclared source is never validated.
    """
    inputs = read_inputs(spark, folder)
    tables = ("deliveries", "sheet_tabs", "csv_files", "rate_pages", "claim_lines")
    problem_expr = f"""CASE
        WHEN division_id IS NULL THEN 'unknown_load'
        WHEN NOT {is_in('source_name', inputs.specs.names)} THEN 'undeclared_source'
        WHEN NOT has_payload AND NOT has_notice THEN 'never_sent'
        WHEN NOT has_payload THEN 'no_payload'
        WHEN NOT has_notice THEN 'no_notice' END AS problem"""
    expected_sources = f"explode({literal(inputs.specs.names)}) AS source_name"
    received = (
        inputs[t].selectExpr(*PAYLOAD, f"{t == 'deliveries'} AS is_notice")
        for t in tables
    )
    return (
        union([*received, inputs["loads"].selectExpr("load_id", expected_sources)])
        .where("source_name IS NOT NULL")
        .groupBy(*PAYLOAD)
        .agg(
            expr("any(is_notice IS TRUE) AS has_notice"),
            expr("any(is_notice IS FALSE) AS has_payload"),
        )
        .join(inputs["loads"], "load_id", "left")
        .selectExpr(
            *PAYLOAD,
            "division_id",
            "cycle_no",
            problem_expr,
            "has_notice",
            "has_payload",
        )
        .where("problem IS NOT NULL")
    )


def throttle_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the client respected the vendor's Retry-After on each throttled catalog pull.

    A retry is the next request for the same cursor after a 429. It is early if it came before the
    response's Retry-After had elapsed. A 429 with no subsequent request counts as abandoned.
    """
    columns = ["request_id", "fetched_at", "http_status", "retry_after_s"]
    page_key = ["load_id", "page_cursor"]
    order_by = ["fetched_at", "request_id"]
    requests = (
        read_inputs(spark, folder)["rate_pages"].select(*page_key, *columns).distinct()
    )
    previous_request = (
        "max",
        "struct(fetched_at, request_id, http_status, retry_after_s)",
    )
    delay_expr = "unix_micros(fetched_at) - unix_micros(previous.fetched_at)"
    return (
        with_preceding_aggregates(
            requests, page_key, order_by, previous=previous_request
        )
        .selectExpr(
            "*", f"if(previous.http_status = 429, {delay_expr}, NULL) AS waited_micros"
        )
        .groupBy("load_id")
        .agg(
            expr("count_if(http_status = 429) AS n_throttled"),
            expr(
                "count_if(waited_micros / 1e6 < previous.retry_after_s) AS n_early_retries"
            ),
            expr("count_if(http_status = 429) - count(waited_micros) AS n_abandoned"),
            expr("coalesce(sum(waited_micros), 0) / 1e6 AS waited_s"),
        )
        .where("n_throttled > 0")
    )
