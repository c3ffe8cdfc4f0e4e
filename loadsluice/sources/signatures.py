"""Content signatures for detecting unchanged resubmissions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadsluice.operators.spread import salt_by_hash, with_group_aggregates
from loadsluice.session import materialize_each
from loadsluice.sources import PAYLOAD, Inputs, Reader, read_inputs, readers_for


def compute_payload_signatures(inputs: Inputs) -> DataFrame:
    """Return one materialized row per payload with `n_rows` and a 128-bit content `signature`.

    Each record is hashed with its position and the hashes are combined with XOR, so the signature
    is order-sensitive without any task having to process a whole payload. It detects accidental
    changes but does not protect against tampering.
    """
    return materialize_each(
        inputs.spark,
        [partial(_compute_signatures, reader) for reader in readers_for(inputs)],
    )


def payload_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payload's row count, its signature and the first load with the same content."""
    signatures = compute_payload_signatures(read_inputs(spark, folder))
    return with_group_aggregates(
        signatures,
        ["source_name", "signature"],
        salt_by_hash("load_id"),
        first_load_id=("min", "load_id"),
    ).select(*PAYLOAD, "n_rows", "signature", "first_load_id")


def _compute_signatures(reader: Reader) -> DataFrame:
    hash_exprs = (
        f"lpad(hex(bit_xor(xxhash64({seed}, tab_name, coalesce(row_idx, -1), content))), 16, '0')"
        for seed in (1, 2)
    )
    return (
        reader.contents()
        .groupBy(*PAYLOAD)
        .agg(
            expr("count(row_idx) AS n_rows"),
            expr(f"concat({', '.join(hash_exprs)}) AS signature"),
        )
    )
