"""Incremental ingestion: ingest a source's cycle only if it is above the high-water mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.functions.sql import literal, struct
from loadsluice.operators.marks import IS_ABOVE_WATERMARK, with_watermarks
from loadsluice.operators.pruning import build_key_predicates
from loadsluice.operators.spread import salt_by_hash, join_groups, with_group_aggregates
from loadsluice.session import (
    materialize,
    materialize_and_count,
    own_scratch,
    new_scratch_path,
)
from loadsluice.sources import PAYLOAD, Inputs, read_inputs
from loadsluice.sources.loads import (
    FIRST_YEAR_END,
    DIVISION_CYCLE_KEY,
    declared_deliveries,
)
from loadsluice.sources.signatures import compute_payload_signatures
from loadsluice.store import Store, Table

# Watermarks are tracked per division and source.
FEED_KEY = ("division_id", "source_name")

INGEST_LOG = Table(
    "ingest_log",
    """delivery_id bigint, load_id bigint, division_id bigint, source_name string, cycle_no int,
    result string, rows_new bigint, watermark int""",
)
WATERMARKS = Table(
    "source_watermarks",
    """division_id bigint, source_name string, last_watermark int, last_result string,
    last_row_count bigint, last_load_id bigint, last_content_hash string, updated_at timestamp""",
    key=FEED_KEY,
)


def notices(inputs: Inputs) -> DataFrame:
    """Return distinct deliveries of declared sources for known loads, with division and cycle."""
    deliveries = (
        declared_deliveries(inputs)
        .select("delivery_id", *PAYLOAD, "landed_at")
        .distinct()
    )
    return join_groups(
        deliveries, inputs["loads"].select("load_id", *DIVISION_CYCLE_KEY), ["load_id"]
    )


def classify_deliveries(
    deliveries: DataFrame, watermarks: DataFrame | None = None
) -> DataFrame:
    """Add each delivery's `result` ('ingested' or 'no-op') and the resulting `watermark`.

    Verdicts and content are ignored, so redeliveries, corrections and late cycles are no-ops.
    """
    watermarked = with_watermarks(
        deliveries, watermarks, FEED_KEY, order=("landed_at", "delivery_id")
    )
    return watermarked.selectExpr(
        "*", f"if({IS_ABOVE_WATERMARK}, 'ingested', 'no-op') AS result"
    )


def run_ingest(inputs: Inputs, output: str) -> Store:
    """Classify deliveries missing from the ingest log, append them and upsert the watermarks.

    The log and the loads are pruned to the ids in the batch, and payloads and watermarks are read
    only for new deliveries, so the cost of a run scales with the batch size.
    """
    store = Store(inputs.spark, output)
    with own_scratch(inputs.spark):
        delivery_filter, load_filter = build_key_predicates(
            inputs["deliveries"], "delivery_id", "load_id"
        )
        deliveries = notices(
            inputs.with_tables(loads=inputs["loads"].where(load_filter))
        )
        logged = store.read(INGEST_LOG).where(delivery_filter).hint("merge")
        new_deliveries, n_new = materialize_and_count(
            deliveries.join(logged, "delivery_id", "left_anti")
        )
        if n_new:
            new_inputs = inputs.narrowed_to(
                new_deliveries.select(*PAYLOAD), n_new
            ).sieved()
            _log_deliveries(
                store, new_deliveries, compute_payload_signatures(new_inputs)
            )
    return store


def incremental_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest all deliveries, rerun to demonstrate idempotency, and return the ingest log."""
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "ingest")
    run_ingest(inputs, output)
    return run_ingest(inputs, output).read(INGEST_LOG)


def watermark_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = FIRST_YEAR_END,
) -> DataFrame:
    """Ingest the deliveries before `cutoff`, then the rest, and return the stored watermarks."""
    inputs = read_inputs(spark, folder)
    output = output or new_scratch_path(spark, "marks")
    first_batch = inputs["deliveries"].where(f"landed_at < {literal(cutoff)}")
    run_ingest(inputs.with_tables(deliveries=first_batch), output)
    return run_ingest(inputs, output).read(WATERMARKS)


def dropped_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find the changed resubmissions and late cycles that the watermarks silently dropped."""
    inputs = read_inputs(spark, folder)
    payloads = materialize(
        classify_deliveries(notices(inputs))
        .groupBy(*PAYLOAD, *DIVISION_CYCLE_KEY)
        .agg(
            expr("any(result = 'ingested') taken"),
            expr("min(landed_at) first_landed_at"),
        )
        .join(compute_payload_signatures(inputs), PAYLOAD, "left")
    )
    ingested_agg = ("max", "if(taken, struct(load_id, signature), NULL)")
    return (
        with_group_aggregates(
            payloads,
            [*DIVISION_CYCLE_KEY, "source_name"],
            salt_by_hash("load_id"),
            ingested=ingested_agg,
        )
        .where(
            "signature IS NOT NULL AND signature IS DISTINCT FROM ingested.signature"
        )
        .selectExpr(
            *PAYLOAD,
            *DIVISION_CYCLE_KEY,
            "if(ingested IS NULL, 'late_cycle', 'changed_content') AS reason",
            "ingested.load_id AS ingested_load_id",
            "n_rows",
            "first_landed_at",
        )
    )


def _log_deliveries(
    store: Store, new_deliveries: DataFrame, signatures: DataFrame
) -> None:
    watermarks = store.read(WATERMARKS).where(
        *build_key_predicates(new_deliveries, "division_id")
    )
    classified = materialize(
        classify_deliveries(
            new_deliveries, watermarks.withColumnRenamed("last_watermark", "watermark")
        )
        .join(signatures.hint("merge"), PAYLOAD, "left")
        .selectExpr("*", "if(result = 'ingested', coalesce(n_rows, 0), 0) AS rows_new")
    )
    watermark_struct = struct(
        last_watermark="watermark",
        last_result="result",
        last_row_count="rows_new",
        last_load_id="load_id",
        last_content_hash="signature",
        updated_at="landed_at",
    )
    latest = expr(f"max_by({watermark_struct}, struct(landed_at, delivery_id)) AS last")
    store.write(
        {
            INGEST_LOG: classified,
            WATERMARKS: classified.groupBy(*FEED_KEY)
            .agg(latest)
            .select(*FEED_KEY, "last.*"),
        }
    )
