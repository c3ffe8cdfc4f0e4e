"""Build document keys and join computed results back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from loadsluice.llm.batches import flatten_struct, temp_column_name
from loadsluice.operators.spread import salted_join

DOC_KEY_TYPE = "struct<id: bigint, digest: bigint>"
MAX_ID = 2**63 - 1


def doc_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash that works even with null or duplicate ids.

    Keys sort by id, nulls last, then by text hash.
    """
    return struct(
        coalesce(col(id_col).cast("bigint"), lit(MAX_ID)).alias("id"),
        xxhash64(col(text_col).cast("string")).alias("digest"),
    )


def join_results(df: DataFrame, join_key: Column, results_df: DataFrame) -> DataFrame:
    """Left join the non-key columns of `results_df`, which must have at most one row per `key`."""
    result_col = temp_column_name()
    keyed_df = df.select(join_key.alias("key"), struct("*").alias("row"))
    lookup_df = results_df.select("key", struct("*").alias(result_col))
    joined_df = salted_join(keyed_df, lookup_df, ["key"], "left").select(
        "row.*", result_col
    )
    return flatten_struct(joined_df, result_col, results_df.drop("key").columns)
