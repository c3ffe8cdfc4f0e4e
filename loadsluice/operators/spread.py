"""Skew-tolerant joins and window aggregates for groups that may be too large for one task.

A hot group is split into blocks. Values needed across blocks are computed on one summary row per
block and joined back on the group keys and block, so each block can run in its own task.

The input DataFrame is evaluated more than once, mostly for its keys alone, so materialize it first
if it is expensive. Group keys must not be null. An aggregate is a (function, expression) pair whose
function can merge its own partial results (sum, min or max).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    nvl,
    sequence,
    spark_partition_id,
    xxhash64,
)

from loadsluice.functions.sql import is_in, quoted
from loadsluice.session import materialize, materialize_and_count, default_task_count

BLOCK_ROWS = 8192
SALT_BUCKETS = 4096
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 512
MAX_HOT_KEYS = 4096
# Maximum number of rows in a group that a single task may sort.
MAX_WINDOW_ROWS = 250_000
BLOCKS_PER_TASK = 4
STREAM_SALT_BUCKETS = 16
ROWS_PER_TASK = 500_000

Aggregate = tuple[str, str]


def salt_by_position(position: str = "row_no") -> str:
    """Build a salt from row number ranges, with at most `SALT_BUCKETS` values even if sparse."""
    return salt_by_hash(f"{position} DIV {BLOCK_ROWS}")


def salt_by_hash(*columns: str) -> str:
    """Build a salt expression that hashes `columns` into unordered buckets."""
    return f"pmod(xxhash64({', '.join(columns)}), {SALT_BUCKETS})"


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is at most `MAX_BROADCAST_ROWS`. Assumes narrow rows."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def estimate_partitions(rows: DataFrame, n_extra_rows: int = 0) -> int:
    """Estimate the partitions needed to sort `rows` plus `n_extra_rows` in bounded memory.

    Spark sizes shuffle partitions by compressed bytes, which greatly underestimates repetitive data.
    """
    return estimate_partitions_for_count(rows.sparkSession, rows.count() + n_extra_rows)


def estimate_partitions_for_count(spark: SparkSession, n_rows: int) -> int:
    """Like `estimate_partitions`, but for a known row count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (1 + n_rows // (cores * ROWS_PER_TASK))


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_groups: int | None = None,
    block: str = "0",
) -> DataFrame:
    """Join `rows` to the narrow table `groups`, broadcasting it if small and salting otherwise.

    `groups` is materialized and counted here unless the caller has done so and passes `n_groups`.
    If it has only key columns and contains nearly every key of `rows` exactly once, the missing and
    duplicate keys are broadcast instead. `block` splits hot groups as in `salted_join`.
    """
    if n_groups is None:
        groups, n_groups = materialize_and_count(groups)
    if n_groups <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(groups), list(keys), how)
    if not rows.isStreaming:
        if how == "inner" and set(groups.columns) == set(keys):
            irregular_keys, n_irregular = materialize_and_count(
                _find_missing_or_duplicate_keys(rows, groups, keys)
            )
            if n_irregular <= MAX_BROADCAST_ROWS:
                return _replicate_per_match(rows, irregular_keys, keys)
        return salted_join(
            rows, groups, keys, how, estimate_partitions(rows, n_groups), block
        )
    # Skew can't be measured up front on a stream, so salt every key.
    salted = rows.selectExpr("*", f"pmod(hash(*), {STREAM_SALT_BUCKETS}) AS _salt")
    replicated = groups.selectExpr(
        "*", f"explode(sequence(0, {STREAM_SALT_BUCKETS - 1})) AS _salt"
    )
    # Without the hint, Spark would broadcast the replicated side based on its compressed file size.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_tasks: int | None = None,
    block: str = "0",
) -> DataFrame:
    """Join `rows` to `table`, which has few rows per key, detecting and salting hot keys.

    A hot key's rows are distributed across salt buckets, and its `table` rows are replicated to
    each bucket. Only the list of hot keys is broadcast; a key cut off by the list's size limit has
    under 1 / `MAX_HOT_KEYS` of the rows. Null keys never match but are still salted.

    `how` is inner, left, left_semi or left_anti. Passing `n_tasks` forces a sort-merge join with
    that many partitions; otherwise Spark chooses the join strategy. A key's rows from the same
    partition share a salt, unless a `block` expression such as `salt_by_hash` splits them.
    """
    key_hash = xxhash64(*keys)
    n_salts = f"least(ceil(count / {ROWS_PER_SALT}), {SALT_BUCKETS}) AS _salts"
    hot_keys = _largest_groups(rows, keys, ROWS_PER_SALT).selectExpr("_hot", n_salts)

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
        return joined.withColumn("_salt", salt_fn(nvl("_salts", lit(1)))).drop(
            "_hot", "_salts"
        )

    # Salting by partition ID also splits identical rows and is deterministic across task retries.
    salted = add_salt(
        rows, lambda n_buckets: (spark_partition_id() + expr(block)) % n_buckets
    )
    replicated = add_salt(
        table, lambda n_buckets: explode(sequence(lit(0), n_buckets - 1))
    )
    if n_tasks:
        salted = salted.repartition(n_tasks, *keys, "_salt")
        replicated = replicated.repartition(n_tasks, *keys, "_salt").hint("merge")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def spread_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    block: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `groups`, which has few rows per key but too many keys to broadcast."""
    rows = rows.selectExpr("*", f"{block} AS _block")
    blocks = rows.select(*keys, "_block").distinct().join(groups, list(keys), how)
    return _join_block_aggregates(rows, blocks, keys).drop("_block")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], block: str, **aggregates: Aggregate
) -> DataFrame:
    """Add aggregates over each row's whole group."""
    rows = rows.selectExpr("*", f"{block} AS _block")
    blocks = _aggregate_blocks(rows, keys, aggregates, frame="")
    return _join_block_aggregates(rows, blocks, keys).drop("_block")


def hot_groups(rows: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a predicate matching the groups too large for one task, or None if there are none."""
    hashes = [
        row["_hot"] for row in _largest_groups(rows, keys, MAX_WINDOW_ROWS).collect()
    ]
    return is_in(f"xxhash64({', '.join(keys)})", hashes) if hashes else None


def collect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Collect the `keys` and key hash (`_hot`) of the groups that `hot_groups` detects."""
    return (
        rows.groupBy(*keys)
        .count()
        .where(f"count > {MAX_WINDOW_ROWS}")
        .orderBy(desc("count"), *keys)
        .select(*keys, xxhash64(*keys).alias("_hot"))
        .take(MAX_HOT_KEYS)
    )


def with_preceding_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Aggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; null for a group's first row.

    The `order` columns must uniquely identify a row within its group.
    """
    return _with_preceding_aggregates(
        rows, keys, order, aggregates, hot_groups(rows, keys)
    )


def with_row_index(
    rows: DataFrame, keys: Sequence[str], is_hot: str | None, n_tasks: int | None = None
) -> DataFrame:
    """Add `row_idx`, a consecutive zero-based index within each group, ordered by `row_no`.

    `is_hot` is the `hot_groups` predicate for these rows or a superset of them. The remaining
    groups are shuffled into `n_tasks` partitions, or as many as Spark chooses.
    """
    indexed = _with_preceding_aggregates(
        rows, keys, ["row_no"], {"row_idx": ("sum", "1")}, is_hot, n_tasks
    )
    return indexed.withColumn("row_idx", expr("coalesce(row_idx, 0)"))


def _find_missing_or_duplicate_keys(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys missing from or duplicated in `groups`, with their count as `_matches`."""
    all_keys = rows.select(*keys, expr("0 AS _matches")).union(
        groups.select(*keys, lit(1))
    )
    return (
        all_keys.groupBy(*keys)
        .agg(expr("int(sum(_matches)) AS _matches"))
        .where("_matches != 1")
    )


def _replicate_per_match(
    rows: DataFrame, irregular_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        rows.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        .join(broadcast(irregular_keys), list(keys), "left")
        .withColumn("_match", expr("explode(array_repeat(0, coalesce(_matches, 1)))"))
        .drop("_match", "_matches")
    )


def _largest_groups(rows: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the key hash `_hot` and `count` of the top `MAX_HOT_KEYS` groups above `threshold`."""
    return (
        rows.groupBy(xxhash64(*keys).alias("_hot"))
        .count()
        .where(f"count > {threshold}")
        .orderBy(desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
    )


def _with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Aggregate],
    is_hot: str | None,
    n_tasks: int | None = None,
) -> DataFrame:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def window_expr(function: str, value: str, *block: str) -> str:
        window = f"PARTITION BY {', '.join([*keys, *block])} ORDER BY {', '.join(order)} {frame}"
        return f"{function}({value}) OVER ({window})"

    window_cols = {
        name: expr(window_expr(*aggregate)) for name, aggregate in aggregates.items()
    }
    non_hot_df = rows.where(f"NOT {is_hot}") if is_hot else rows
    non_hot_df = (
        non_hot_df.repartition(n_tasks, *keys) if n_tasks else non_hot_df
    ).withColumns(window_cols)
    if not is_hot:
        return non_hot_df
    # Range partitioning samples the data, so blocks are balanced for any sort key distribution.
    n_blocks = BLOCKS_PER_TASK * default_task_count(rows.sparkSession)
    partitioned = rows.where(is_hot).repartitionByRange(n_blocks, *keys, *order)
    hot_df = materialize(partitioned.withColumn("_block", spark_partition_id()))
    blocks = _aggregate_blocks(
        hot_df, keys, aggregates, frame=f"ORDER BY _block {frame}"
    )
    combined_cols = {
        name: expr(_combine(function, name, window_expr(function, value, "_block")))
        for name, (function, value) in aggregates.items()
    }
    hot_result = (
        _join_block_aggregates(hot_df, blocks, keys)
        .withColumns(combined_cols)
        .drop("_block")
    )
    return non_hot_df.unionByName(hot_result)


def _aggregate_blocks(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, Aggregate], frame: str
) -> DataFrame:
    """Return one row per block, with each aggregate computed over the blocks in `frame`."""
    window = f"PARTITION BY {', '.join(keys)} {frame}"
    partials = (
        expr(f"{fn}({value}) AS {name}") for name, (fn, value) in aggregates.items()
    )
    totals = (
        f"{fn}({name}) OVER ({window}) AS {name}"
        for name, (fn, _) in aggregates.items()
    )
    return (
        rows.groupBy(*keys, "_block")
        .agg(*partials)
        .selectExpr(*keys, "_block", *totals)
    )


def _join_block_aggregates(
    rows: DataFrame, blocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Both sides grow with the data, and only a sort-merge join can spill to disk.
    return rows.join(blocks.hint("merge"), [*keys, "_block"])


def _combine(function: str, left: str, right: str) -> str:
    if function == "sum":
        return f"coalesce({left} + {right}, {left}, {right})"
    return f"{'greatest' if function == 'max' else 'least'}({left}, {right})"
