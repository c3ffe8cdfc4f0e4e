"""Convert Python values, such as the contents of a spec, to Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime


def literal(value) -> str:
    """Build a SQL literal from None, a bool, number, string, aware datetime or sequence of them."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape "${" so it doesn't trigger Spark's variable substitution.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return array(map(literal, value))


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, colons or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    pairs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def is_in(expr: str, values: Iterable) -> str:
    """Build an IN predicate. Empty `values` gives false; otherwise a null `expr` gives null."""
    in_list = ", ".join(map(literal, values))
    return f"({expr} IN ({in_list}))" if in_list else "false"


def case_when(expr: str, branches: Mapping[object, str], default: str = "NULL") -> str:
    """Build a CASE expression that looks up `expr` in `branches`, falling back to `default`."""
    values_by_result: dict[str, list] = {}
    for value, result in branches.items():
        values_by_result.setdefault(result, []).append(value)
    when_clauses = [
        f"WHEN {is_in(expr, values)} THEN {result}"
        for result, values in values_by_result.items()
        if result != default
    ]
    return (
        f"CASE {' '.join(when_clauses)} ELSE {default} END" if when_clauses else default
    )


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, or null if `total` is null or 0."""
    return f"try_divide(100D * ({part}), {total})"
