"""Build filters from the keys of a small incremental batch to prune scans of large tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr

from loadsluice.functions.sql import literal, is_in
from loadsluice.session import materialize

MAX_LISTED_KEYS = 500
# Maximum Bloom filter size in 64-bit words. It rejects 95% of non-matching keys even when it
# contains two million keys.
BLOOM_FILTER_WORDS = 2**18


def build_key_predicates(keys_df: DataFrame, *columns: str) -> list[str]:
    """Build one predicate per integer column that matches all its non-null values in `keys_df`.

    Uses an IN list for few values and a min/max range otherwise. Unlike a join, these predicates
    are pushed down to the scan, where Parquet uses statistics to skip row groups.
    """
    rows = keys_df.select(*columns).take(MAX_LISTED_KEYS + 1)
    if len(rows) <= MAX_LISTED_KEYS:
        return [
            is_in(name, sorted({row[name] for row in rows} - {None}))
            for name in columns
        ]
    ranges = keys_df.select(
        *(array(F.min(name), F.max(name)) for name in columns)
    ).first()
    return [
        f"({name} >= {literal(min_value)} AND {name} <= {literal(max_value)})"
        for name, (min_value, max_value) in zip(columns, ranges)
    ]


def build_bloom_filter(
    keys_df: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose `column` is in `keys_df`, plus a few false positives.

    The Bloom filter is a broadcast table of bounded size, so applying it needs no shuffle regardless
    of the number of keys.
    """
    word_idx = f"pmod(xxhash64({column}), {BLOOM_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(xxhash64({column}, {seed}) & 63))" for seed in range(3)
    )
    words = keys_df.groupBy(expr(f"{word_idx} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    bloom_filter = broadcast(materialize(words))
    might_contain = expr(f"{word_idx} = _word AND (({mask}) & ~_bits) = 0")
    return lambda df: df.join(bloom_filter, might_contain, "left_semi")
