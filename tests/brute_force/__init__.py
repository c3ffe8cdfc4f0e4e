"""Row-by-row reference implementations of the queries in pure Python, independent of the library.

Each function is named after its query, takes `Data`, and produces tuples in the query's column order.
"""

from __future__ import annotations

from tests.brute_force import (
    gate,
    parsing,
    quality,
    reports,
    revisions,
    streams,
    vendors,
)
from tests.brute_force.data import Data

__all__ = ["Data", "expected_rows", "has_brute_force"]

_MODULES = (parsing, gate, revisions, reports, quality, vendors, streams)


def has_brute_force(query_name: str) -> bool:
    return any(hasattr(module, query_name) for module in _MODULES)


def expected_rows(query_name: str, data: Data) -> list[tuple]:
    module = next(module for module in _MODULES if hasattr(module, query_name))
    return [tuple(row) for row in getattr(module, query_name)(data)]
