"""Streaming jobs that consume delivery notices from `inputs["deliveries"]`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadsluice.functions.cycles import day_start, add_hours
from loadsluice.functions.sql import array, literal, struct
from loadsluice.operators.pruning import build_key_predicates
from loadsluice.plans.gate import run_gate
from loadsluice.plans.ingest import FEED_KEY, INGEST_LOG, notices, run_ingest
from loadsluice.plans.lakehouse import Lakehouse
from loadsluice.quality.timeliness import due_at
from loadsluice.session import materialize, materialize_and_count
from loadsluice.sources import Inputs
from loadsluice.sources.loads import DIVISION_CYCLE_KEY, declared_deliveries
from loadsluice.store import Store, Table
from loadsluice.streaming.job import StreamJob, upsert_job

COMPLETENESS = Table(
    "load_completeness",
    """load_id bigint, first_at timestamp, n_sources int, complete_at timestamp,
    missing_at_deadline array<string>, load_state string""",
    key=("load_id",),
)
DAILY_ARRIVALS = Table(
    "daily_arrivals",
    "source_name string, day_start timestamp, n_deliveries bigint, n_late bigint",
    key=("source_name", "day_start"),
)

_IS_COMPLETE = "forall(arrivals, arrival -> arrival.at IS NOT NULL)"


def continuous_ingest(inputs: Inputs, output: str) -> StreamJob:
    """Incrementally ingest deliveries in arrival order, using a high-water mark.

    Each micro-batch runs the batch ingest job, which uses the ingest log to detect duplicates and
    replays. The result aggregates that log by division and source.
    """
    store = Store(inputs.spark, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_inputs = inputs.refreshed().with_tables(
            deliveries=materialize(batch_df, inputs.spark)
        )
        run_ingest(batch_inputs, output)

    def read_result() -> DataFrame:
        return (
            store.read(INGEST_LOG)
            .groupBy(*FEED_KEY)
            .agg(
                expr("max(watermark) AS watermark"),
                expr("count_if(result = 'ingested') AS n_ingested"),
                expr("count_if(result = 'no-op') AS n_no_op"),
                expr("sum(rows_new) AS rows_ingested"),
            )
        )

    return StreamJob(store, inputs["deliveries"], process_batch, read_result)


def continuous_gate(inputs: Inputs, output: str) -> StreamJob:
    """Run the quality gate once per load, as soon as all its sources have arrived.

    Incomplete loads are tracked in streaming state. In the result, `is_live` marks the loads
    visible to readers; an older load that completes late does not supersede a newer one.
    """
    lakehouse = Lakehouse(inputs.spark, output, inputs.specs)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        complete_df = materialize(
            batch_df.where(_IS_COMPLETE).select("load_id"), inputs.spark
        )
        batch_inputs = inputs.refreshed()
        pruned_df = batch_inputs["loads"].where(
            *build_key_predicates(complete_df, "load_id")
        )
        loads_and_count = materialize_and_count(
            pruned_df.join(complete_df, "load_id", "left_semi")
        )
        run_gate(batch_inputs.of_loads(*loads_and_count), output)

    def read_result() -> DataFrame:
        live_df = lakehouse.live_loads().selectExpr("load_id", "true AS is_live")
        return (
            lakehouse.verdicts()
            .join(live_df, "load_id", "left")
            .selectExpr(
                "load_id",
                *DIVISION_CYCLE_KEY,
                "published",
                "n_failing",
                "is_live IS TRUE AS is_live",
            )
        )

    return StreamJob(
        lakehouse.store, _aggregate_first_arrivals(inputs), process_batch, read_result
    )


def load_completeness(
    inputs: Inputs, output: str, deadline_hours: int = 168
) -> StreamJob:
    """Track completeness, flagging loads incomplete `deadline_hours` after their first delivery."""
    deadline = add_hours("array_min(arrivals.at)", str(deadline_hours))
    load_state_expr = """CASE WHEN complete_at IS NULL THEN 'incomplete'
        WHEN size(missing_at_deadline) = 0 THEN 'on_time' ELSE 'overdue' END AS load_state"""

    def compute_completeness(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "load_id",
            "array_min(arrivals.at) AS first_at",
            "size(array_compact(arrivals.at)) AS n_sources",
            f"if({_IS_COMPLETE}, array_max(arrivals.at), NULL) AS complete_at",
            f"filter(arrivals, a -> (a.at <= {deadline}) IS NOT TRUE).name AS missing_at_deadline",
        ).selectExpr("*", load_state_expr)

    return upsert_job(
        output, COMPLETENESS, _aggregate_first_arrivals(inputs), compute_completeness
    )


def daily_arrivals(inputs: Inputs, output: str) -> StreamJob:
    """Count distinct deliveries, total and late, by source and arrival date."""
    counts_df = (
        notices(inputs)
        .groupBy("source_name", expr(f"{day_start('landed_at')} AS day_start"))
        .agg(
            expr("count(*) AS n_deliveries"),
            expr(f"count_if(landed_at > {due_at(inputs.specs)}) AS n_late"),
        )
    )
    return upsert_job(output, DAILY_ARRIVALS, counts_df)


def _aggregate_first_arrivals(inputs: Inputs) -> DataFrame:
    """Return each declared source's first arrival per load. State is one timestamp per source."""
    arrivals = array(
        struct(name=name, at=f"min(if(source_name = {name}, landed_at, NULL))")
        for name in map(literal, inputs.specs.names)
    )
    return (
        declared_deliveries(inputs)
        .groupBy("load_id")
        .agg(expr(f"{arrivals} AS arrivals"))
    )
