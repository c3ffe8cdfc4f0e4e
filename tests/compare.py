"""Compare a DataFrame with expected rows, ignoring row order and allowing a float tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.brute_force import Data, expected_rows
from tests.columns import EXPECTED_SCHEMAS

# The exact text of these columns is unspecified, so they are tested separately.
FREE_TEXT_COLUMNS = ("message", "explanation", "signature", "last_content_hash")


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual, expected = (sorted(rows, key=_sort_key) for rows in (rows_of(df), expected))
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _rows_match(a, e)]
    assert not mismatches, f"{df.columns}: got, expected = {mismatches[:3]}"
    n = min(len(actual), len(expected))
    assert len(actual) == len(
        expected
    ), f"surplus {actual[n:][:3]}, lacking {expected[n:][:3]}"


def assert_schema_matches(df: DataFrame, query_name: str) -> None:
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query_name]).simpleString()
    )


def assert_matches_brute_force(df: DataFrame, query_name: str, data: Data) -> None:
    assert_schema_matches(df, query_name)
    assert_rows_equal(df.drop(*FREE_TEXT_COLUMNS), expected_rows(query_name, data))


def _sort_key(row: tuple) -> tuple:
    exact = (
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    )
    return repr(list(exact)), [v for v in row if type(v) is float]


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
            if type(a) is type(e) is float
            else a == e
        )
        for a, e in zip(actual, expected)
    )
