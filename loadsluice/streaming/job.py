"""Shared streaming utilities: file source, checkpointing and exactly-once output."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadsluice.session import default_settings, is_local, own_scratch
from loadsluice.sources.tables import SCHEMAS
from loadsluice.store import Store, Table

# Streaming state never expires, so on a cluster keep it on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across all partitions on an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `landing_dir`, using the schema of the raw table `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class StreamJob:
    """A stream (`changes`) with its micro-batch handler (`handle`) and output reader (`result`).

    The checkpoint is kept in the store's folder, so a job on the same folder resumes where the last
    one stopped. Spark may replay the last micro-batch on restart, so `handle` must be idempotent.
    Set `large_state` to use the RocksDB state store even in local mode.
    """

    store: Store
    changes: DataFrame
    handle: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    large_state: bool = False

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query, passing `trigger` to `DataStreamWriter.trigger`."""
        spark = self.store.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with own_scratch(spark):
                self.handle(batch_df, batch_id)

        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .foreachBatch(process_batch)
        )
        local_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        settings = local_settings if is_local(spark) else ROCKSDB_STATE_SETTINGS
        # The query copies the session config at startup.
        with default_settings(
            spark, settings | ROCKSDB_STATE_SETTINGS if self.large_state else settings
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def upsert_job(
    output: str,
    table: Table,
    changes_df: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    shown: str = "true",
    large_state: bool = False,
) -> StreamJob:
    """Build a job that syncs `table` with a streaming aggregate by upserting the updated groups.

    `transform_batch` converts each micro-batch to the table's schema. Upserts are idempotent. The
    job's result is filtered by the SQL predicate `shown`.
    """
    store = Store(changes_df.sparkSession, output)
    return StreamJob(
        store,
        changes_df,
        handle=lambda batch_df, _: store.write({table: transform_batch(batch_df)}),
        result=lambda: store.read(table).where(shown),
        large_state=large_state,
    )


def append_once(store: Store, batch_id: int, tables: Mapping[Table, DataFrame]) -> None:
    """Atomically append a micro-batch to `tables`, skipping a replay of the last committed one."""
    label = f"batch{batch_id}"
    if store.snapshot().label != label:
        store.write(tables, label)
